"""Typed loading of the scanned history tables.

Every table is read with its declared schema, so a file whose column types differ fails
the read instead of being silently coerced.  Tables that may hold exact repeats
(``commits``, ``tree_entries``, ``blobs``, ``ref_updates``) have ``distinct_*`` helpers
that drop them on the table's key, which is safe because rows equal in the key are copies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PERSON = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
        T.StructField("offset_min", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "repos": T.StructType(
        [
            T.StructField("repo_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("remote_url", T.StringType()),
            T.StructField("object_format", T.StringType()),
        ]
    ),
    "refs": T.StructType(
        [
            T.StructField("repo_id", T.LongType()),
            T.StructField("full_name", T.StringType()),
            T.StructField("target_oid", T.StringType()),
        ]
    ),
    "tags": T.StructType(
        [
            T.StructField("repo_id", T.LongType()),
            T.StructField("tag_oid", T.StringType()),
            T.StructField("tag_name", T.StringType()),
            T.StructField("target_oid", T.StringType()),
            T.StructField("target_type", T.StringType()),
        ]
    ),
    "commits": T.StructType(
        [
            T.StructField("repo_id", T.LongType()),
            T.StructField("oid", T.StringType()),
            T.StructField("tree_oid", T.StringType()),
            T.StructField("message", T.StringType()),
            T.StructField("author", PERSON),
            T.StructField("committer", PERSON),
            T.StructField("parents", T.ArrayType(T.StringType())),
        ]
    ),
    "tree_entries": T.StructType(
        [
            T.StructField("repo_id", T.LongType()),
            T.StructField("tree_oid", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("oid", T.StringType()),
        ]
    ),
    "blobs": T.StructType(
        [
            T.StructField("repo_id", T.LongType()),
            T.StructField("oid", T.StringType()),
            T.StructField("size", T.LongType()),
            T.StructField("content", T.BinaryType()),
        ]
    ),
    "checkpoints": T.StructType(
        [
            T.StructField("repo_id", T.LongType()),
            T.StructField("ref", T.StringType()),
            T.StructField("ref_type", T.StringType()),
            T.StructField("tip_oid", T.StringType()),
            T.StructField("updated_at", T.StringType()),
            T.StructField("version", T.IntegerType()),
            T.StructField("generated_at", T.StringType()),
            T.StructField("repository_path", T.StringType()),
        ]
    ),
    "requests": T.StructType(
        [
            T.StructField("repo_id", T.LongType()),
            T.StructField("ref_order", T.IntegerType()),
            T.StructField("ref", T.StringType()),
        ]
    ),
    "ref_updates": T.StructType(
        [
            T.StructField("update_id", T.LongType()),
            T.StructField("repo_id", T.LongType()),
            T.StructField("full_name", T.StringType()),
            T.StructField("old_oid", T.StringType()),
            T.StructField("new_oid", T.StringType()),
            T.StructField("pushed_at", T.TimestampType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    ),
    "repo_labels": T.StructType(
        [
            T.StructField("repo_id", T.LongType()),
            T.StructField("name_override", T.StringType()),
            T.StructField("url_override", T.StringType()),
        ]
    ),
}

# Key of each table; rows equal in the key are exact copies of each other.
KEYS: dict[str, list[str]] = {
    "repos": ["repo_id"],
    "refs": ["repo_id", "full_name"],
    "tags": ["repo_id", "tag_oid"],
    "commits": ["repo_id", "oid"],
    "tree_entries": ["repo_id", "tree_oid", "name"],
    "blobs": ["repo_id", "oid"],
    "requests": ["repo_id", "ref_order"],
    "ref_updates": ["update_id"],
    "repo_labels": ["repo_id"],
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one history table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


# Object tables that the loader (``jobs.load_history_tables``) writes without repeats.
LOADED_TABLES = ("commits", "tree_entries", "blobs", "refs", "tags")


class HistoryTables:
    """Lazy accessors for the history tables of one directory.

    ``raw(name)`` returns the table as stored; the named properties return it with exact
    repeats removed on the table's key.  With ``loaded_dir`` (the ``kept`` folder of the
    loader) the object tables come from there and are read as they are: the loader
    already removed repeats once, so no job shuffles a whole table again to do it.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, loaded_dir: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.loaded_dir = loaded_dir

    def _loaded(self, name: str) -> bool:
        return self.loaded_dir is not None and name in LOADED_TABLES

    def raw(self, name: str) -> DataFrame:
        folder = self.loaded_dir if self._loaded(name) else self.tables_dir
        return read_table(self.spark, folder, name)

    def distinct(self, name: str) -> DataFrame:
        key = KEYS.get(name)
        df = self.raw(name)
        return df.dropDuplicates(key) if key and not self._loaded(name) else df

    @property
    def repos(self) -> DataFrame:
        return self.raw("repos")

    @property
    def refs(self) -> DataFrame:
        return self.distinct("refs")

    @property
    def tags(self) -> DataFrame:
        return self.distinct("tags")

    @property
    def commits(self) -> DataFrame:
        return self.distinct("commits")

    @property
    def tree_entries(self) -> DataFrame:
        return self.distinct("tree_entries")

    @property
    def blobs(self) -> DataFrame:
        """Blobs as stored; line counting deduplicates only the blobs it needs."""
        return self.raw("blobs")

    @property
    def checkpoints(self) -> DataFrame:
        return self.raw("checkpoints")

    @property
    def requests(self) -> DataFrame:
        return self.distinct("requests")

    @property
    def ref_updates(self) -> DataFrame:
        return self.distinct("ref_updates")

    @property
    def repo_labels(self) -> DataFrame:
        return self.raw("repo_labels")
