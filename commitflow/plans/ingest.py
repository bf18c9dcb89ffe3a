"""Scheduled ingestion: each run appends the commits its branches newly reach, then stores its tips as state.

Everything lies in one dataset folder: ``commits/run=N`` holds what run N added,
``state/run=N`` the tips it ended with, ``warnings/run=N`` what it passed over.  A run writes
its commits before its state, and the state counts once Spark has marked its folder complete.
So a run that fails on the way leaves the former state in force, and its repeat writes the
same folders anew: no commit is stored twice.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitflow.functions.columns import ZERO_OID, message_subject
from commitflow.operators import graph
from commitflow.plans.extract import incomplete_repositories
from commitflow.session import checkpoint_frame, path_exists

TIPS = "repo_id long, full_name string, tip_oid string"
INGESTED = "repo_id long, oid string, run_ts timestamp, subject string"


def branch_tips(updates: DataFrame, instant: datetime) -> DataFrame:
    """``(repo_id, full_name, tip_oid)``: where each branch stood just before ``instant``."""
    pushed = updates.where(F.col("full_name").startswith("refs/heads/") & (F.col("pushed_at") < F.lit(instant)))
    last = pushed.groupBy("repo_id", "full_name").agg(F.max_by("new_oid", F.struct("pushed_at", "update_id")).alias("tip_oid"))
    return last.where(F.col("tip_oid") != ZERO_OID)


def _stored(spark: SparkSession, folder: str, kind: str, run: int, schema: str) -> DataFrame:
    """What completed runs before ``run`` left of one kind."""
    if not path_exists(spark, f"{folder}/{kind}"):
        return spark.createDataFrame([], f"{schema}, run int")
    return spark.read.schema(f"{schema}, run int").parquet(f"{folder}/{kind}").where(F.col("run") < run)


def ingest_runs(updates: DataFrame, commits: DataFrame, folder: str, runs: list[datetime]) -> None:
    """Bring the dataset in ``folder`` up to each instant of ``runs`` in turn; runs that are complete already do nothing.

    Tips that aren't in ``commits`` are passed over with a warning.  A repository whose tips
    reach a commit that is missing gets no commits, keeps its former state and is reported.
    """
    spark = commits.sparkSession
    due = [(run, instant) for run, instant in enumerate(runs, 1) if not path_exists(spark, f"{folder}/state/run={run}/_SUCCESS")]
    if not due:
        return
    # All runs ask the same of the history: which pushed tips it holds, and where parents are missing.
    pushed = updates.select("repo_id", F.col("new_oid").alias("oid"))
    held = checkpoint_frame(commits.select("repo_id", "oid").join(pushed, ["repo_id", "oid"], "left_semi"))
    missing = checkpoint_frame(graph.missing_parents(commits))
    for run, instant in due:
        _ingest_run(updates, commits, held, missing, folder, run, instant)


def _ingest_run(
    updates: DataFrame, commits: DataFrame, held: DataFrame, missing: DataFrame, folder: str, run: int, instant: datetime
) -> None:
    """One run; ``held`` has the pushed tips that are in ``commits``, ``missing`` the parents that aren't."""
    spark = commits.sparkSession
    before = _stored(spark, folder, "state", run, TIPS).where(F.col("run") == run - 1).drop("run")
    known = held.select("repo_id", F.col("oid").alias("tip_oid"))
    tips = checkpoint_frame(branch_tips(updates, instant), small=True)
    present = checkpoint_frame(tips.join(known, ["repo_id", "tip_oid"], "left_semi").select("repo_id", "full_name", "tip_oid"), small=True)

    # Histories of the former tips are complete and stored, so only moved branches are followed.
    moved = present.join(before.select("repo_id", "tip_oid"), ["repo_id", "tip_oid"], "left_anti")
    seeds = moved.select("repo_id", F.lit(0).alias("key"), F.col("tip_oid").alias("oid"), F.lit(0).alias("value")).distinct()
    reached = graph.closure(commits, seeds, track="label").select("repo_id", "oid")
    failed = checkpoint_frame(incomplete_repositories(reached, commits, missing).select("repo_id").distinct(), small=True)
    stored = _stored(spark, folder, "commits", run, INGESTED).select("repo_id", "oid")
    new = reached.join(failed, "repo_id", "left_anti").join(stored, ["repo_id", "oid"], "left_anti")
    added = commits.join(new, ["repo_id", "oid"], "left_semi")
    added = added.select("repo_id", "oid", F.lit(instant).cast("timestamp").alias("run_ts"), message_subject("message").alias("subject"))
    added.write.mode("overwrite").parquet(f"{folder}/commits/run={run}")

    absent = tips.join(present, ["repo_id", "full_name"], "left_anti").select("repo_id", "full_name", F.lit("tip is missing").alias("warning"))
    broken = failed.select("repo_id", F.lit(None).cast("string").alias("full_name"), F.lit("history is incomplete").alias("warning"))
    absent.union(broken).write.mode("overwrite").parquet(f"{folder}/warnings/run={run}")

    kept = before.join(failed, "repo_id", "left_semi").select("repo_id", "full_name", "tip_oid")
    after = present.join(failed, "repo_id", "left_anti").union(kept)
    after.write.mode("overwrite").parquet(f"{folder}/state/run={run}")


def ingested_commits(spark: SparkSession, folder: str, runs: int) -> DataFrame:
    """``(repo_id, oid, run, run_ts, subject)``: the dataset after the first ``runs`` runs."""
    return _stored(spark, folder, "commits", runs + 1, INGESTED).select("repo_id", "oid", "run", "run_ts", "subject")


def yearly(first: int = 2016, last: int = 2027) -> list[datetime]:
    """The first instant of each year, in UTC."""
    return [datetime(year, 1, 1, tzinfo=timezone.utc) for year in range(first, last + 1)]
