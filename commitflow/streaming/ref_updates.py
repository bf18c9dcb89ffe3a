"""Continuous ingestion driven by a push log of ref movements.

The push log ``ref_updates (update_id, repo_id, full_name, old_oid, new_oid, pushed_at,
received_at)`` is read as a stream.  Newness is decided by reachability, not by time: an
update adds ``R(new_oid) - R(old_oid)``, so a late or redelivered push changes nothing
but the smallest update id credited to a commit.  No event-time watermark is used,
because one would drop late pushes.

Each micro-batch runs in ``foreachBatch``: it closes the batch's updates over the commit
graph and appends the records of the commits found, and warnings about updates that can't be followed,
under folders named by the batch id, so a replayed batch overwrites its own output and adds
nothing.  Progress lives in the stream's checkpoint
folder, so a stopped job resumes where it left off.  Final tables fold the appended
batches: each commit keeps its smallest update id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitflow.functions.columns import ZERO_OID
from commitflow.operators import graph, lines, trees, walks
from commitflow.operators.records import commit_records, repository_names
from commitflow.session import checkpoint_frame, fresh_output_dir, is_file, path_exists
from commitflow.sources.tables import SCHEMAS, HistoryTables, table_path


def read_updates_stream(spark: SparkSession, tables_dir: str, batch_bytes: int = 1 << 28) -> DataFrame:
    """The push log as a streaming DataFrame with its declared schema.

    New Parquet files dropped into ``ref_updates.parquet/`` are picked up as they arrive, about
    ``batch_bytes`` of them at a time, so that a log of many small files takes few batches.  A log stored as a single file is read through its
    folder with a file-name filter, as a one-file stream.
    """
    path = table_path(tables_dir, "ref_updates")
    reader = spark.readStream.schema(SCHEMAS["ref_updates"]).option("maxBytesPerTrigger", batch_bytes)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)



def current_tips(updates: DataFrame) -> DataFrame:
    """Latest update per ref (greatest ``pushed_at``, then ``update_id``) and its count.

    Works on a batch or a streaming DataFrame of distinct updates.
    """
    latest = F.struct("pushed_at", "update_id")
    return updates.groupBy("repo_id", "full_name").agg(
        F.max_by("new_oid", latest).alias("tip_oid"),
        F.max_by("pushed_at", latest).alias("pushed_at"),
        F.count("*").alias("updates"),
    )


def _stream_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or fresh_output_dir(spark, name)


def current_ref_tips_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current tip of every ref, maintained as streaming state over the push log.  A batch stores the refs that it changed."""
    out_dir = _stream_folder(spark, out_dir, "ref-tips")
    updates = read_updates_stream(spark, tables_dir).dropDuplicates(["update_id"])
    tips = current_tips(updates)
    table = os.path.join(out_dir, "tips")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id:012d}"))

    q = (
        tips.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    last = F.max_by(F.struct("tip_oid", "pushed_at", "updates"), "batch").alias("last")
    state = spark.read.parquet(table).groupBy("repo_id", "full_name").agg(last)
    return state.select("repo_id", "full_name", "last.*").filter(F.col("tip_oid") != ZERO_OID)


def new_commits_of_updates(updates: DataFrame, commits: DataFrame) -> DataFrame:
    """``(repo_id, oid, update_id, full_name)``: commits each update newly makes reachable.

    A deletion or a new tip absent from ``commits`` adds nothing; an old tip that is
    all zeros or absent counts as empty history, so the whole new history is credited.
    """
    u = updates.select("repo_id", "update_id", "full_name", "old_oid", "new_oid")
    known = commits.select("repo_id", "oid").distinct()
    new_ok = u.join(known.withColumnRenamed("oid", "new_oid"), ["repo_id", "new_oid"], "left_semi")
    # Update ids may use all 64 bits, which the walk's keys allow.
    pairs = new_ok.select("repo_id", F.col("update_id").alias("key"), F.col("new_oid").alias("left"), F.col("old_oid").alias("right"))
    found = walks.walk(commits, walks.pair_seeds(pairs), "left").select("repo_id", F.col("key").alias("update_id"), "oid")
    return found.join(u.select("repo_id", "update_id", "full_name"), ["repo_id", "update_id"])


def first_credits(updates: DataFrame, commits: DataFrame) -> DataFrame:
    """``(repo_id, oid, first_update_id, full_name)``: commits the updates newly make reachable, each under the smallest such update.

    An update without a known old tip brings the whole history of its new one.  New branches of a
    repository share most of their histories, so all of these are closed in one pass that visits a commit once.
    """
    u = updates.select("repo_id", "update_id", "full_name", "old_oid", "new_oid").where("update_id IS NOT NULL")
    left = u.select("repo_id", F.col("old_oid").alias("oid")).distinct()
    known = checkpoint_frame(commits.select("repo_id", "oid").join(left, ["repo_id", "oid"], "left_semi").distinct(), small=True)
    known = known.withColumnRenamed("oid", "old_oid")
    whole = u.join(known, ["repo_id", "old_oid"], "left_anti").select("repo_id", F.col("update_id").alias("label"), F.col("new_oid").alias("oid"))
    brought = graph.first_reaching(commits, whole).withColumnRenamed("label", "update_id")
    moved = new_commits_of_updates(u.join(known, ["repo_id", "old_oid"], "left_semi"), commits)
    found = brought.unionByName(moved.select("repo_id", "oid", "update_id")).groupBy("repo_id", "oid").agg(F.min("update_id").alias("first_update_id"))
    return found.join(u.select("repo_id", F.col("update_id").alias("first_update_id"), "full_name"), ["repo_id", "first_update_id"])


def update_warnings(updates: DataFrame, commits: DataFrame) -> DataFrame:
    """``(update_id, repo_id, full_name, code)`` of updates that can't be followed from their old to their new tip.

    ``deleted_ref`` and ``missing_tip`` (the new tip isn't in ``commits``) add no commits;
    ``missing_old_tip`` adds the whole history of the new one.
    """
    tips = updates.select("repo_id", F.explode(F.array("old_oid", "new_oid")).alias("oid")).distinct()
    known = commits.select("repo_id", "oid").join(tips, ["repo_id", "oid"], "left_semi").distinct()
    new, old = (known.select("repo_id", F.col("oid").alias(side), F.lit(True).alias(f"has_{side}")) for side in ("new_oid", "old_oid"))
    code = (
        F.when(F.col("new_oid") == ZERO_OID, "deleted_ref")
        .when(F.col("has_new_oid").isNull(), "missing_tip")
        .when((F.col("old_oid") != ZERO_OID) & F.col("has_old_oid").isNull(), "missing_old_tip")
    )
    judged = updates.join(new, ["repo_id", "new_oid"], "left").join(old, ["repo_id", "old_oid"], "left").withColumn("code", code)
    return judged.where("code IS NOT NULL").select("update_id", "repo_id", "full_name", "code")


def _run_commit_stream(spark: SparkSession, tables_dir: str, out_dir: str, with_files: bool) -> None:
    t = HistoryTables(spark, tables_dir)
    commits_log = os.path.join(out_dir, "commits")
    files_log = os.path.join(out_dir, "files")
    names = repository_names(t.repos, t.repo_labels)

    def process(batch: DataFrame, batch_id: int) -> None:
        updates = batch.dropDuplicates(["update_id"])
        part = f"batch={batch_id:012d}"
        update_warnings(updates, t.commits).write.mode("overwrite").parquet(os.path.join(out_dir, "warnings", part))
        new_commits = t.commits.join(first_credits(updates, t.commits), ["repo_id", "oid"])
        commit_records(new_commits, names).write.mode("overwrite").parquet(os.path.join(commits_log, part))
        if not with_files:
            return
        fresh = spark.read.parquet(os.path.join(commits_log, part)).select("repo_id", "oid")
        if path_exists(spark, files_log):
            done = spark.read.parquet(files_log).filter(F.col("batch") < batch_id).select("repo_id", "oid").distinct()
            fresh = fresh.join(done, ["repo_id", "oid"], "left_anti")
        changes = trees.first_parent_file_changes(fresh, t.commits, t.raw("tree_entries"))
        counted = lines.line_change_counts(changes, t.blobs).select(
            "repo_id", "oid", "path", "status", "additions", "deletions"
        )
        counted.write.mode("overwrite").parquet(os.path.join(files_log, part))

    q = (
        read_updates_stream(spark, tables_dir)
        .writeStream.option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _first_credit(found: DataFrame, *record: str) -> DataFrame:
    """Each commit once, under the smallest update id that brought it, with the ``record`` fields asked for."""
    kept = [F.first(c).alias(c) for c in record]  # the same in every copy
    return found.groupBy("repo_id", "oid").agg(
        F.min_by("full_name", "first_update_id").alias("full_name"), F.min("first_update_id").alias("first_update_id"), *kept
    )


def stream_commits_from_ref_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records of the commits each push newly makes reachable, appended per micro-batch with warnings beside them."""
    out_dir = _stream_folder(spark, out_dir, "ref-commits")
    _run_commit_stream(spark, tables_dir, out_dir, with_files=False)
    return _first_credit(spark.read.parquet(os.path.join(out_dir, "commits")), "subject", "committer_ts").select(
        "repo_id", "oid", "first_update_id", "full_name", "subject", "committer_ts"
    )


def stream_files_from_ref_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Changed files of the commits each push newly makes reachable, appended per micro-batch."""
    out_dir = _stream_folder(spark, out_dir, "ref-files")
    _run_commit_stream(spark, tables_dir, out_dir, with_files=True)
    credit = _first_credit(spark.read.parquet(os.path.join(out_dir, "commits")))
    files = spark.read.parquet(os.path.join(out_dir, "files")).drop("batch").dropDuplicates(["repo_id", "oid", "path"])
    return files.join(credit.select("repo_id", "oid", "first_update_id"), ["repo_id", "oid"]).select(
        "repo_id", "oid", "path", "first_update_id", "status", "additions", "deletions"
    )
