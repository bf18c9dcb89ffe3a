"""Token counts of a corpus, kept in a cache of content digests so that no text is counted twice."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitflow.llm.bpe import ByteBPE
from commitflow.session import checkpoint_frame, path_exists

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Digest of the vocabulary file: counts of another version are never used."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def count_tokens(texts: DataFrame, path: str) -> DataFrame:
    """``(content, text)`` -> ``(content, n_tokens)`` with the vocabulary at ``path``."""
    if path.endswith(".model"):
        import sentencepiece

        def counter():
            pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            return lambda text: len(pieces.encode(text, num_threads=1))
    else:

        def counter():
            bpe = ByteBPE(path)
            return lambda text: len(bpe.encode(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter()
        for batch in batches:
            counts = np.array([count(x.as_py()) for x in batch.column(1)], np.int64)
            yield pa.record_batch([batch.column(0), pa.array(counts)], ["content", "n_tokens"])

    return texts.select("content", "text").mapInArrow(run, "content string, n_tokens long")


def cached_token_counts(docs: DataFrame, path: str, cache: str) -> DataFrame:
    """``(doc_id, text)`` -> ``(doc_id, n_bytes, n_tokens)``, one row per row of ``docs``.

    ``path`` names a byte-level BPE JSON file or a sentencepiece ``.model`` file, ``cache`` a
    Parquet folder of earlier counts, made if absent.  Texts are normalised only from null to
    empty, as any further change could change the count.  Contents that the cache lacks are
    encoded once each and appended to it.  A run that fails before the append leaves the
    cache as it was; two runs at once may append the same counts, which does no harm.
    """
    spark, version = docs.sparkSession, tokenizer_version(path)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    content = F.sha2("text", 256).alias("content")
    digests = checkpoint_frame(texts.select("doc_id", content, F.octet_length("text").cast("long").alias("n_bytes")))

    def known() -> DataFrame:
        if not path_exists(spark, cache):
            return spark.createDataFrame([], CACHE_SCHEMA)
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    # One document speaks for each missing content, so only ids and digests are grouped.
    missing = digests.groupBy("content").agg(F.min("doc_id").alias("speaker")).join(known(), "content", "left_anti")
    speaks = F.col("doc_id").eqNullSafe(F.col("speaker")) & (F.sha2("text", 256) == F.col("content"))
    counted = count_tokens(texts.join(missing.hint("shuffle_hash"), speaks), path).dropDuplicates(["content"])
    counted.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    return digests.join(known(), "content", "left").select("doc_id", "n_bytes", "n_tokens")


def default_vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
