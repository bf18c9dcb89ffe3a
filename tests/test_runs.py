"""Incremental runs keep their records and state together: repeats, failures and what each event says."""

import pytest
from helpers import commits_df, oid, table

from commitflow import jobs

NAMES = {oid(n): n for n in "abcdef"}
WHEN = "2026-01-01T00:00:00Z"


def tables(spark, folder, history, head, fmt=None):
    """One repository whose branch main points at ``head`` and whose last run ended at commit b."""
    rows = {
        "repos": [(1, "/r/one", None, fmt)],
        "refs": [(1, "refs/heads/main", oid(head))],
        "tags": [],
        "tree_entries": [],
        "blobs": [],
        "repo_labels": [],
        "requests": [(1, 0, "main"), (1, 1, "gone")],
        "checkpoints": [(1, "main", "branch", oid("b"), WHEN, 2, WHEN, "/r/one")],
    }
    for name, given in rows.items():
        table(spark, name, given).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    commits_df(spark, history).write.mode("overwrite").parquet(f"{folder}/commits.parquet")
    return str(folder)


LINE = {"a": [], "b": ["a"], "c": ["b"], "d": ["c"]}


def test_events_follow_their_own_rules(spark, tmp_path):
    history = {**LINE, "a": ["lost"]}
    found = jobs.run_diagnostics(spark, tables(spark, tmp_path, history, "d", fmt="sha256")).collect()
    assert sorted((r.code, r.level, r.subject) for r in found) == [
        ("incomplete_history", "error", None), ("missing_ref", "warning", "gone"), ("stale_boundary", "warning", "main"), ("unsupported_format", "error", None),
    ]


def test_long_words_and_lines_are_parsed_at_once(spark):
    import time

    from commitflow.operators.enrich import message_facts

    many = 1_000_000
    texts = ["warm up", "a" * many, "x\n\n" + "a/" * (many // 2), "x\n\n" + " " * many + "y", "x\n\n" + "#" * many, "x\n\nfix b/" + "a" * many + "#7"]
    took = []
    for text in texts:
        start = time.monotonic()
        row = spark.createDataFrame([(text,)], "message string").select(*message_facts("message")).select("references").first()
        took.append(time.monotonic() - start)
    assert row.references[0].action == "fix" and row.references[0].owner == "b" and len(row.references[0].repository) == many
    assert max(took[1:]) < 10, took  # quadratic time would take hours
