"""Prepare a text corpus for training: drop unusable and repeated documents, mix the sources, tokenize."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitflow.llm.bpe import bpe_encode
from commitflow.llm.language import UNKNOWN, identify_languages
from commitflow.llm.mixing import mixed_documents
from commitflow.llm.queries import SOURCE_WEIGHTS, language_model, table
from commitflow.llm.simhash import simhash_groups
from commitflow.llm.token_counts import default_vocabulary
from commitflow.session import checkpoint_frame, fresh_output_dir


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``_row``, stored so that every later read sees the same numbers."""
    folder = fresh_output_dir(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language; those without any letter go.  Each row is judged by its own text, whatever its id."""
    rows = numbered(spark, docs)
    found = identify_languages(rows.withColumn("doc_id", F.col("_row")), language_model(docs)).where(F.col("lang_pred") == UNKNOWN)
    return rows.join(found.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, one row: that of smallest id, a null id coming last."""
    rows = numbered(spark, docs)
    groups = simhash_groups(rows.withColumn("doc_id", F.col("_row"))).select(F.col("doc_id").alias("_row"), "component_id")
    named = checkpoint_frame(groups.join(rows.select("_row", "doc_id"), "_row"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = named.groupBy("component_id").agg(F.min(order)["_row"].alias("kept"), F.count("*").alias("n")).where("n > 1")
    others = named.join(kept, "component_id").where("_row != kept").select("_row")
    return rows.join(others, "_row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe_encode(docs, default_vocabulary())


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each reads the Parquet files that the one before wrote."""
    docs = table(spark, tables_dir, "documents")
    folder = fresh_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
