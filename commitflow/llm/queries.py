"""The operators applied to whole corpus tables, with routine parameters.

Every function takes the session and the folder of the tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitflow.llm.bpe import bpe_decode, bpe_encode
from commitflow.llm.centroids import hashed_starts, integer_kmeans, integer_vectors, with_inertia
from commitflow.llm.html_text import extract_main_text
from commitflow.llm.language import LanguageModel, identify_languages, train_language_model
from commitflow.llm.licenses import license_notices, train_license_model
from commitflow.llm.mixing import mix_plan
from commitflow.llm.shared_passages import repeated_passages
from commitflow.llm.simhash import simhash_groups
from commitflow.llm.token_alignment import align_tokens, alignment_facts
from commitflow.llm.token_counts import cached_token_counts, default_vocabulary
from commitflow.llm.vector_dedup import near_vectors
from commitflow.llm.vector_search import exact_top_k, quantized
from commitflow.llm.warc import page_key, read_archives, write_archives
from commitflow.session import fresh_output_dir

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of 3-word shingles differ in at most 2 bits."""
    return simhash_groups(table(spark, tables_dir, "documents"), width=3, radius=2)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    found = extract_main_text(table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, at most twice its own."""
    plan = mix_plan(table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, share=1.5, most=2.0)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    path = default_vocabulary()
    coded = bpe_decode(bpe_encode(table(spark, tables_dir, "documents"), path), path)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and say what each record holds or revisits."""
    folder = fresh_output_dir(spark, "archives")
    write_archives(table(spark, tables_dir, "pages"), folder)
    records = read_archives(spark, folder).select(
        "record_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to"
    )
    responses = records.where("record_type = 'response'")
    facts = responses.select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = records.where("record_type = 'revisit'").select("record_id", "record_type", "refers_to").join(facts, "refers_to")
    return responses.unionByName(revisits).select(
        page_key("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_key("refers_to").alias("refers_to")
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more, and which one of each group to keep."""
    return near_vectors(table(spark, tables_dir, "embeddings"), threshold=0.9)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All licence notices in the documents, with the family each belongs to."""
    docs = table(spark, tables_dir, "documents")
    return license_notices(docs, train_license_model(docs))


def held_out(doc_id) -> F.Column:
    """Every third document, by a checksum of its id, is kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def language_model(documents: DataFrame) -> LanguageModel:
    """Learn languages from the labelled documents that aren't held out."""
    return train_language_model(documents.where(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out from training."""
    docs = table(spark, tables_dir, "documents")
    found = identify_languages(docs, language_model(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 other embeddings of largest integer inner product for every 50th embedding."""
    vectors = quantized(table(spark, tables_dir, "embeddings"))
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 512 tokens."""
    cache = fresh_output_dir(spark, "token-counts")
    counts = cached_token_counts(table(spark, tables_dir, "documents"), default_vocabulary(), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of 8 centroids of every embedding, after 10 rounds of integer k-means."""
    vectors = integer_vectors(table(spark, tables_dir, "embeddings"))
    return with_inertia(*integer_kmeans(vectors, hashed_starts(vectors)))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their links are in the corpus."""
    docs = table(spark, tables_dir, "documents")
    return alignment_facts(align_tokens(docs, default_vocabulary(), default_vocabulary("piece_bpe_32k.model")))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, and what is left without passages of 35 or more words found elsewhere too."""
    found = repeated_passages(table(spark, tables_dir, "documents"), length=35)
    removed = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["stop"] - p["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
