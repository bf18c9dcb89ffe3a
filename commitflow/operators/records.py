"""Repository labelling, format validation and projection of commits into output records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitflow.functions.columns import (
    derived_repo_name,
    local_iso_timestamp,
    message_body,
    message_subject,
)


def effective_format(col: Column | str) -> Column:
    """Object format trimmed of white space and lower-cased; unset or empty means sha1."""
    c = F.col(col) if isinstance(col, str) else col
    f = F.lower(F.regexp_replace(c, r"\A\s+|\s+\z", ""))
    return F.coalesce(F.nullif(f, F.lit("")), F.lit("sha1"))


def validate_repositories(repos: DataFrame) -> DataFrame:
    """One ``(repo_id, format)`` row per repository whose format is not sha1."""
    return (
        repos.select("repo_id", effective_format("object_format").alias("format"))
        .filter(F.col("format") != "sha1")
    )


def supported_repositories(repos: DataFrame) -> DataFrame:
    """Repositories that pass format validation: ``(repo_id, path, remote_url)``."""
    return repos.filter(effective_format("object_format") == "sha1").select("repo_id", "path", "remote_url")


def repository_names(repos: DataFrame, repo_labels: DataFrame, overrides: bool = True) -> DataFrame:
    """``(repo_id, repo_name, repo_url)`` as embedded in records.

    The derived name comes from the origin URL, else the directory; a non-null override
    wins, even the empty string.
    """
    base = repos.select(
        "repo_id",
        derived_repo_name("remote_url", "path").alias("repo_name"),
        F.col("remote_url").alias("repo_url"),
    )
    if not overrides:
        return base
    lab = repo_labels.select("repo_id", "name_override", "url_override")
    return base.join(lab, "repo_id", "left").select(
        "repo_id",
        F.coalesce("name_override", "repo_name").alias("repo_name"),
        F.when(F.col("url_override").isNotNull(), F.col("url_override")).otherwise(F.col("repo_url")).alias("repo_url"),
    )


def split_messages(commits: DataFrame) -> DataFrame:
    return commits.select(
        "repo_id", "oid", message_subject("message").alias("subject"), message_body("message").alias("body")
    )


def local_timestamps(commits: DataFrame) -> DataFrame:
    return commits.select(
        "repo_id",
        "oid",
        local_iso_timestamp("author.epoch_s", "author.offset_min").alias("author_ts"),
        local_iso_timestamp("committer.epoch_s", "committer.offset_min").alias("committer_ts"),
    )


RECORD_COLUMNS = [
    "subject",
    "body",
    "author_name",
    "author_email",
    "author_ts",
    "committer_name",
    "committer_email",
    "committer_ts",
    "parents",
]


def commit_record_columns() -> list[Column]:
    """The record fields of one commit row, flat."""
    return [
        message_subject("message").alias("subject"),
        message_body("message").alias("body"),
        F.col("author.name").alias("author_name"),
        F.col("author.email").alias("author_email"),
        local_iso_timestamp("author.epoch_s", "author.offset_min").alias("author_ts"),
        F.col("committer.name").alias("committer_name"),
        F.col("committer.email").alias("committer_email"),
        local_iso_timestamp("committer.epoch_s", "committer.offset_min").alias("committer_ts"),
        F.col("parents"),
    ]


def commit_records(commits: DataFrame, names: DataFrame) -> DataFrame:
    """Project commits into records: split message, local times, parents, repository labels.

    ``commits`` must already be distinct on ``(repo_id, oid)``; extra columns such as
    ``ref_order`` pass through.  ``names`` is :func:`repository_names`.
    """
    extra = [c for c in commits.columns if c not in ("repo_id", "oid", "tree_oid", "message", "author", "committer", "parents")]
    rec = commits.select("repo_id", *extra, "oid", *commit_record_columns(), F.col("committer.epoch_s").alias("_epoch"))
    return rec.join(names, "repo_id", "left").drop("_epoch")


def record_struct(prefix: str = "") -> Column:
    """The record as a struct in serialization order (commit grain)."""
    return F.struct(
        F.col("oid"),
        F.col("subject"),
        F.col("body"),
        F.struct(
            F.col("author_name").alias("name"), F.col("author_email").alias("email"), F.col("author_ts").alias("timestamp")
        ).alias("author"),
        F.struct(
            F.col("committer_name").alias("name"),
            F.col("committer_email").alias("email"),
            F.col("committer_ts").alias("timestamp"),
        ).alias("committer"),
        F.col("parents"),
        F.struct(F.col("repo_name").alias("name"), F.col("repo_url").alias("url")).alias("repository"),
    )


def json_line(record: Column) -> Column:
    """Compact JSON in field order with explicit nulls."""
    return F.to_json(record, {"ignoreNullFields": "false"})
