"""Scheduled ingestion against a plain walk, and its behaviour when a write fails."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import DataFrameWriter

from commitflow import jobs
from commitflow.operators import graph
from commitflow.plans import ingest
from helpers import commits_df, oid, table


def plain_ingestion(updates, commits, runs):
    parents = {(r.repo_id, r.oid): r.parents for r in commits}
    dataset = {}
    for number, instant in enumerate(runs, 1):
        last = {}
        for u in updates:
            if u.full_name.startswith("refs/heads/") and u.pushed_at < instant.replace(tzinfo=None):
                key = (u.repo_id, u.full_name)
                last[key] = max(last.get(key, (u.pushed_at, u.update_id, u.new_oid)), (u.pushed_at, u.update_id, u.new_oid))
        reached, broken = {}, set()
        for (repo, _), (*_, tip) in last.items():
            if tip == "0" * 40 or (repo, tip) not in parents:
                continue
            todo, seen = [tip], reached.setdefault(repo, set())
            while todo:
                oid = todo.pop()
                if oid in seen:
                    continue
                if (repo, oid) not in parents:
                    broken.add(repo)
                    continue
                seen.add(oid)
                todo += parents[repo, oid]
        for repo, oids in reached.items():
            for oid in oids if repo not in broken else ():
                dataset.setdefault((repo, oid), number)
    return dataset


def test_runs_equal_a_plain_walk_and_survive_a_failed_write(spark, data_root, out_root, monkeypatch):
    folder, runs, out = f"{data_root}/sf0.001", ingest.yearly(2018, 2027)[::3], f"{out_root}/ingestion"
    updates = spark.read.parquet(f"{folder}/ref_updates.parquet").collect()
    commits = spark.read.parquet(f"{folder}/commits.parquet").select("repo_id", "oid", "parents").collect()
    expected = plain_ingestion(updates, commits, runs)
    write = DataFrameWriter.parquet

    def fails_at_state(self, path, *args, **kwargs):
        if path.endswith("state/run=2"):
            raise OSError("disk full")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", fails_at_state)
    with pytest.raises(OSError, match="disk full"):
        jobs.scheduled_ingestion(spark, folder, runs, out)
    assert {r.run for r in spark.read.parquet(f"{out}/state").select("run").distinct().collect()} <= {1}
    monkeypatch.undo()
    for _ in range(2):  # the repeat, and one that finds nothing to do
        found = jobs.scheduled_ingestion(spark, folder, runs, out).collect()
        assert len(found) == len(expected)
        assert {(r.repo_id, r.oid): r.run for r in found} == expected
    assert len(set(expected.values())) > 1


def test_all_runs_share_one_look_at_the_history(spark, out_root, monkeypatch):
    looks, missing_parents = [], graph.missing_parents
    monkeypatch.setattr(graph, "missing_parents", lambda commits: looks.append(1) or missing_parents(commits))
    whole, cut = commits_df(spark, {"a": [], "b": ["a"], "c": ["b"]}), commits_df(spark, {"x": [], "y": ["x", "gone"]}, repo_id=2)
    commits = whole.union(cut).union(whole).dropDuplicates(["repo_id", "oid"])
    pushes = [(1, "main", "b", 2020), (1, "main", "c", 2021), (1, "lost", "nowhere", 2021), (2, "main", "x", 2020), (2, "main", "y", 2021), (None, "main", "a", 2020)]
    rows = [
        (i, repo, f"refs/heads/{branch}", "0" * 40, oid(tip), datetime(year, 5, 1), datetime(year, 5, 1))
        for i, (repo, branch, tip, year) in enumerate(pushes + pushes[:1])
    ]
    runs, out = [datetime(year, 1, 1, tzinfo=timezone.utc) for year in (2020, 2021, 2022)], f"{out_root}/shared-look"
    for _ in range(2):  # the second time, all runs are complete
        ingest.ingest_runs(table(spark, "ref_updates", rows), commits, out, runs)
    found = {(r.repo_id, r.oid, r.run) for r in ingest.ingested_commits(spark, out, 3).collect()}
    assert found == {(1, oid("a"), 2), (1, oid("b"), 2), (2, oid("x"), 2), (1, oid("c"), 3)}
    warnings = {(r.repo_id, r.full_name, r.warning) for r in spark.read.parquet(f"{out}/warnings/run=3").collect()}
    assert warnings == {(1, "refs/heads/lost", "tip is missing"), (2, None, "history is incomplete"), (None, "refs/heads/main", "tip is missing")}
    state = {(r.repo_id, r.tip_oid) for r in spark.read.parquet(f"{out}/state/run=3").collect()}
    assert state == {(1, oid("c")), (2, oid("x"))}
    assert len(looks) == 1
