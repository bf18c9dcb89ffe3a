"""Round trips through written files: the rotating JSON Lines export and the push-log streams."""

from __future__ import annotations

import json
import os
import re
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from commitflow import jobs
from commitflow.streaming import ref_updates as stream_jobs
from commitflow.streaming import ref_updates_sql as qs

from helpers import HISTORY_TABLES, commits_df, oid, rows_of, table


def test_export_round_trip(spark, data_root, out_root):
    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(out_root, "export")
    got = jobs.export_jsonl_rotated(spark, tables, out_dir=out, run_ts="2024-01-15T09:05:00Z", max_bytes=2048).toPandas()
    expected = jobs.snapshot_extract_commits(spark, tables).select("repo_id", "oid").toPandas()
    # Every selected commit is written exactly once.
    written = [(int(r), json.loads(line)["oid"]) for r, line in zip(got["repo_id"], got["line"])]
    assert sorted(written) == sorted(zip(expected["repo_id"].astype(int), expected["oid"]))
    records = {
        (r["repo_id"], r["oid"]): json.loads(r["line"]) for r in jobs.record_json_lines(spark, tables).collect()
    }
    for repo_id in sorted(set(got["repo_id"])):
        folder = os.path.join(out, str(repo_id))
        files = sorted(os.listdir(folder))
        seqs = [int(re.fullmatch(r".+-20240115T090500Z-(\d{6})\.jsonl", f).group(1)) for f in files]
        assert seqs == list(range(1, len(files) + 1))
        for i, f in enumerate(files):
            data = open(os.path.join(folder, f), "rb").read()
            assert data.endswith(b"\n")
            lines = data.decode("utf-8").split("\n")[:-1]
            # A file closes at the first write that reaches the limit, so dropping its last
            # line leaves it under the limit; every file but the last reaches it.
            assert len(data) - len(lines[-1].encode()) - 1 < 2048
            if i < len(files) - 1:
                assert len(data) >= 2048
            for line in lines:
                rec = json.loads(line)
                assert list(rec) == ["oid", "subject", "body", "author", "committer", "parents", "repository"]
                assert rec == records[(repo_id, rec["oid"])]
    with pytest.raises(Exception):
        jobs.export_jsonl_rotated(spark, tables, out_dir=out, run_ts="2024-01-15T09:05:00Z", max_bytes=2048)


def test_unrotated_file_spanning_tasks_keeps_record_order(spark, data_root, out_root):
    """One file per repository, written by several tasks, still lists records in order."""
    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(out_root, "export-ordered")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = jobs.export_jsonl_rotated(spark, tables, out_dir=out, max_lines=None, max_bytes=None).toPandas()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    order = jobs.ref_major_order(spark, tables).toPandas().sort_values(["repo_id", "position"])
    expected = {int(r): list(g["oid"]) for r, g in order.groupby("repo_id")}
    assert got.groupby("repo_id")["file_seq"].nunique().max() == 1
    for repo_id in sorted(set(got["repo_id"])):
        folder = os.path.join(out, str(repo_id))
        (name,) = os.listdir(folder)
        lines = open(os.path.join(folder, name), "rb").read().decode("utf-8").split("\n")[:-1]
        assert [json.loads(line)["oid"] for line in lines] == expected[int(repo_id)]


def test_repository_with_no_records_gets_no_file(spark, data_root, out_root):
    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(out_root, "export-ids")
    got = jobs.export_jsonl_rotated(spark, tables, out_dir=out, max_lines=50, max_bytes=None).toPandas()
    assert sorted(os.listdir(out)) == sorted(str(r) for r in set(got["repo_id"]))


@pytest.fixture(scope="module")
def split_log(spark, data_root, tmp_path_factory):
    """A tables folder whose push log is a folder of four files, in arrival order."""
    src = os.path.join(data_root, "sf0.001")
    folder = str(tmp_path_factory.mktemp("tables"))
    for t in HISTORY_TABLES:
        if t != "ref_updates":
            os.symlink(os.path.join(src, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    log = spark.read.parquet(os.path.join(src, "ref_updates.parquet"))
    parts = os.path.join(str(tmp_path_factory.mktemp("parts")), "log")
    log.withColumn("part", F.ntile(4).over(Window.orderBy("received_at", "update_id"))).write.partitionBy("part").parquet(parts)
    return folder, parts


def _arrive(spark, parts: str, folder: str, part: int) -> None:
    df = spark.read.parquet(os.path.join(parts, f"part={part}"))
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, "ref_updates.parquet"))


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in HISTORY_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet/**/*.parquet', union_by_name=true)"
                    if t == "ref_updates" else f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def test_stream_resumes_without_loss_or_repeats(spark, split_log, out_root):
    folder, parts = split_log
    out = os.path.join(out_root, "stream-commits")
    tips_out = os.path.join(out_root, "stream-tips")
    for part in (1, 2):
        _arrive(spark, parts, folder, part)
    stream_jobs.stream_commits_from_ref_updates(spark, folder, out_dir=out)
    stream_jobs.current_ref_tips_stream(spark, folder, out_dir=tips_out)
    # The job stopped; more pushes arrive, including late ones, and it is started again.
    for part in (3, 4):
        _arrive(spark, parts, folder, part)
    commits = stream_jobs.stream_commits_from_ref_updates(spark, folder, out_dir=out).toPandas()
    tips = stream_jobs.current_ref_tips_stream(spark, folder, out_dir=tips_out).toPandas()
    # A third start with nothing new changes nothing.
    again = stream_jobs.stream_commits_from_ref_updates(spark, folder, out_dir=out).toPandas()
    con = _duck(folder)
    assert rows_of(commits) == rows_of(con.execute(qs.PUSHED_COMMITS_SQL).df())
    assert rows_of(tips) == rows_of(con.execute(qs.CURRENT_REF_TIPS_SQL).df())
    assert rows_of(again) == rows_of(commits)


def test_a_log_of_many_small_files_takes_one_batch(spark, tmp_path):
    when = [datetime(2024, 1, day) for day in range(1, 7)]
    for n in range(6):
        row = (n, 1, f"refs/heads/{n % 2}", oid("a"), oid(str(n)), when[n], when[n])
        table(spark, "ref_updates", [row]).coalesce(1).write.mode("append").parquet(str(tmp_path / "ref_updates.parquet"))
    out = tmp_path / "tips"
    tips = {(r.full_name, r.tip_oid, r.updates) for r in stream_jobs.current_ref_tips_stream(spark, str(tmp_path), str(out)).collect()}
    assert tips == {("refs/heads/0", oid("4"), 3), ("refs/heads/1", oid("5"), 3)}
    assert len([d for d in os.listdir(out / "tips") if d.startswith("batch=") and any((out / "tips" / d).glob("part-*"))]) == 1
    # A later push stores only the ref that it moved.
    table(spark, "ref_updates", [(9, 1, "refs/heads/0", oid("4"), oid("9"), when[5], when[5])]).write.mode("append").parquet(str(tmp_path / "ref_updates.parquet"))
    again = {(r.full_name, r.tip_oid, r.updates) for r in stream_jobs.current_ref_tips_stream(spark, str(tmp_path), str(out)).collect()}
    assert again == {("refs/heads/0", oid("9"), 4), ("refs/heads/1", oid("5"), 3)}
    assert spark.read.parquet(str(out / "tips")).count() == 3


def test_commits_of_many_small_push_files_are_stored_in_one_batch(spark, tmp_path):
    zero, when = "0" * 40, datetime(2024, 1, 1)
    commits_df(spark, {"a": [], "b": ["a"], "c": ["b"]}).write.parquet(str(tmp_path / "commits.parquet"))
    table(spark, "repos", [(1, "/made/up", None, "sha1")]).write.parquet(str(tmp_path / "repos.parquet"))
    table(spark, "repo_labels", []).write.parquet(str(tmp_path / "repo_labels.parquet"))
    for n, (old, new) in enumerate([(zero, oid("a")), (oid("a"), oid("b")), (oid("b"), oid("c"))]):
        row = (n, 1, "refs/heads/main", old, new, when, when)
        table(spark, "ref_updates", [row]).coalesce(1).write.mode("append").parquet(str(tmp_path / "ref_updates.parquet"))
    found = stream_jobs.stream_commits_from_ref_updates(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {(r.oid, r.first_update_id) for r in found} == {(oid("a"), 0), (oid("b"), 1), (oid("c"), 2)}
    assert len([d for d in os.listdir(tmp_path / "out" / "commits") if d.startswith("batch=")]) == 1


def test_new_branches_are_credited_without_a_walk_for_each(spark, tmp_path, monkeypatch):
    zero, when = "0" * 40, datetime(2024, 1, 1)
    commits_df(spark, {"a": [], "b": ["a"], "c": ["b"], "d": ["b"]}).write.parquet(str(tmp_path / "commits.parquet"))
    table(spark, "repos", [(1, "/made/up", None, "sha1")]).write.parquet(str(tmp_path / "repos.parquet"))
    table(spark, "repo_labels", []).write.parquet(str(tmp_path / "repo_labels.parquet"))
    moves = [(zero, oid("b")), (oid("lost"), oid("c")), (oid("b"), oid("d")), (zero, oid("d")), (oid("a"), zero)]
    rows = [(n + 5, 1, f"refs/heads/{n}", old, new, when, when) for n, (old, new) in enumerate(moves)]
    table(spark, "ref_updates", rows).write.parquet(str(tmp_path / "ref_updates.parquet"))
    walked, walk = [], stream_jobs.new_commits_of_updates

    def noted(updates, commits):
        walked.extend(r.update_id for r in updates.collect())
        return walk(updates, commits)

    monkeypatch.setattr(stream_jobs, "new_commits_of_updates", noted)
    found = stream_jobs.stream_commits_from_ref_updates(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {(r.oid, r.first_update_id, r.full_name) for r in found} == {
        (oid("a"), 5, "refs/heads/0"), (oid("b"), 5, "refs/heads/0"), (oid("c"), 6, "refs/heads/1"), (oid("d"), 7, "refs/heads/2"),
    }
    assert sorted(walked) == [7, 9]


def test_updates_that_cannot_be_followed_give_warnings(spark):
    zero, when = "0" * 40, datetime(2024, 1, 1)
    moves = [(zero, "a"), ("a", "b"), ("a", zero), ("b", "lost"), ("lost", "b"), ("lost", "gone")]
    rows = [(n, 1, f"refs/heads/{n}", *(x if x == zero else oid(x) for x in move), when, when) for n, move in enumerate(moves)]
    found = stream_jobs.update_warnings(table(spark, "ref_updates", rows), commits_df(spark, {"a": [], "b": ["a"]})).collect()
    assert sorted((r.update_id, r.full_name, r.code) for r in found) == [
        (2, "refs/heads/2", "deleted_ref"), (3, "refs/heads/3", "missing_tip"), (4, "refs/heads/4", "missing_old_tip"), (5, "refs/heads/5", "missing_tip"),
    ]


def test_file_stream_matches_batch_file_changes(spark, data_root, out_root):
    tables = os.path.join(data_root, "sf0.001")
    files = stream_jobs.stream_files_from_ref_updates(spark, tables, out_dir=os.path.join(out_root, "stream-files")).toPandas()
    commits = stream_jobs.stream_commits_from_ref_updates(spark, tables, out_dir=os.path.join(out_root, "stream-commits-2")).toPandas()
    counts = jobs.line_change_counts(spark, tables).toPandas()
    changes = jobs.first_parent_file_changes(spark, tables).toPandas()
    expected = (
        changes.merge(commits[["repo_id", "oid", "first_update_id"]], on=["repo_id", "oid"])
        .merge(counts, on=["repo_id", "oid", "path"])[["repo_id", "oid", "path", "first_update_id", "status", "additions", "deletions"]]
    )
    assert rows_of(files) == rows_of(expected)
