"""Nothing is lost or cut: record positions at many partitions, long messages, large ids, rewritten tables."""

from __future__ import annotations

import pytest
from helpers import commits_df, oid

from commitflow import jobs
from commitflow.operators import enrich, graph
from commitflow.streaming.ref_updates import new_commits_of_updates


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_export_comes_back_whole(spark, data_root, many_partitions):
    found = jobs.export_round_trip(spark, f"{data_root}/sf0.1", n=100)
    expected = jobs.snapshot_extract_commits(spark, f"{data_root}/sf0.1").count()
    assert [tuple(r) for r in found.groupBy("status").count().collect()] == [("same", expected)]


def message_facts(spark, message: str):
    # Messages are made up for the test.
    return spark.createDataFrame([(message,)], "message string").select(enrich.conventional_commits_payload("message").alias("f")).first()["f"]


def test_messages_of_very_many_blank_lines(spark):
    blank = " \n" * 100_000
    found = message_facts(spark, f"{blank}fix(io): read on\n\nfirst{blank}last{blank}")
    assert (found["type"], found["scope"], found["subject"]) == ("fix", "io", "read on")
    assert found["body"].startswith("first") and found["body"].endswith("last")


def test_references_in_the_header_and_merges(spark):
    found = message_facts(spark, "feat: add login (#12)\n\nCloses acme/web#7")
    assert [(r["owner"], r["issue"], r["action"]) for r in found["references"]] == [(None, "12", None), ("acme", "7", "closes")]
    assert found["merge"] is None
    assert message_facts(spark, "Merge branch 'topic' into main\n")["merge"] == "Merge branch 'topic' into main"


def test_notes_of_several_lines(spark):
    found = message_facts(spark, "feat: x\n\nBREAKING CHANGE: the port\nmoved to 81.\n\nSee the guide.\nReviewed-by: Ann\nBREAKING-CHANGE: second")
    assert [n["text"] for n in found["notes"]] == ["the port\nmoved to 81.\n\nSee the guide.", "second"]


@pytest.mark.parametrize("update_id", [2**53 + 1, 2**63 - 1, -5])
def test_pushes_with_large_ids_keep_their_commits(spark, update_id):
    commits = commits_df(spark, {"a": [], "b": ["a"], "c": ["b"]})
    updates = spark.createDataFrame(
        [(1, update_id, "refs/heads/main", oid("a"), oid("c"))], "repo_id long, update_id long, full_name string, old_oid string, new_oid string"
    )
    found = new_commits_of_updates(updates, commits).collect()
    assert {(r.update_id, r.oid) for r in found} == {(update_id, oid("b")), (update_id, oid("c"))}


def test_closure_sees_a_table_rewritten_in_place(spark, out_root):
    path = f"{out_root}/rewritten"
    seeds = spark.createDataFrame([(1, 1, oid("new"))], "repo_id long, key long, oid string")
    sizes = []
    for spec in ({"old": []}, {"old": [], "new": ["old"]}):
        pdf = commits_df(spark, spec).coalesce(1)
        pdf.write.mode("overwrite").parquet(path)
        sizes.append(graph.reachable(spark.read.parquet(path), seeds).count())
    assert sizes == [0, 2]
