"""Runnable jobs: each takes a session and the folder holding the history tables.

Every job reads the tables it needs with their declared schemas, runs the operators and
returns the result DataFrame without collecting it.  Parameters default to the values a
routine run uses and can be passed as keyword arguments.  Jobs that write files (the
export, the table loader, incremental state) write into ``out_dir``; when none is given
they take a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import os
import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commitflow.functions.columns import is_sha1_oid
from commitflow.operators import checkpoints as cp
from commitflow.operators import enrich as en
from commitflow.operators import graph, lines, refs as refops, rotation, trees
from commitflow.operators.records import (
    commit_records,
    json_line,
    local_timestamps as local_timestamps_op,
    record_struct,
    repository_names as repository_names_op,
    split_messages as split_messages_op,
    validate_repositories as validate_repositories_op,
)
from commitflow.plans import extract, ingest, reports
from commitflow.plans.runs import RunStore
from commitflow.session import checkpoint_frame, fresh_output_dir
from commitflow.sources import git_scan
from commitflow.sources.jsonl import run_stamp, write_jsonl
from commitflow.sources.tables import SCHEMAS, HistoryTables, read_table, table_path

COMMIT_RECORD_COLUMNS = [
    "subject",
    "body",
    "author_name",
    "author_email",
    "author_ts",
    "committer_name",
    "committer_email",
    "committer_ts",
    "parents",
    "repo_name",
    "repo_url",
]
DEFAULT_FIELDS = {"branch": "develop", "run_id": 1234, "is_backfill": False, "notes": None}


def _tables(spark, tables_dir) -> HistoryTables:
    return HistoryTables(spark, tables_dir)


# Projections and scalar functions ------------------------------------------------------


def split_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject (first line, untrimmed) and trimmed body of every commit message."""
    return split_messages_op(_tables(spark, tables_dir).commits)


def local_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author and committer instants as ISO-8601 wall time in their own offsets."""
    return local_timestamps_op(_tables(spark, tables_dir).commits)


def repository_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name and URL of every repository, overrides applied."""
    t = _tables(spark, tables_dir)
    return repository_names_op(t.repos, t.repo_labels)


def validate_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories whose object format is not sha1, with the effective format."""
    return validate_repositories_op(_tables(spark, tables_dir).repos)


def commit_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every commit projected into its output record."""
    t = _tables(spark, tables_dir)
    rec = commit_records(t.commits, repository_names_op(t.repos, t.repo_labels))
    return rec.select("repo_id", "oid", *COMMIT_RECORD_COLUMNS)


def record_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every commit record serialized as one compact JSON line."""
    rec = commit_records_job(spark, tables_dir)
    return rec.select("repo_id", "oid", json_line(record_struct()).alias("line"))


def oid_shape_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object ids that are not 40 lower-case hex digits in refs, checkpoints and the push log."""
    t = _tables(spark, tables_dir)
    parts = [
        t.raw("refs").select(F.lit("refs.target_oid").alias("source"), "repo_id", F.col("target_oid").alias("value")),
        t.checkpoints.select(F.lit("checkpoints.tip_oid").alias("source"), "repo_id", F.col("tip_oid").alias("value")),
        t.raw("ref_updates").select(F.lit("ref_updates.old_oid").alias("source"), "repo_id", F.col("old_oid").alias("value")),
        t.raw("ref_updates").select(F.lit("ref_updates.new_oid").alias("source"), "repo_id", F.col("new_oid").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(~is_sha1_oid("value")).distinct()


def since_date_filter(spark: SparkSession, tables_dir: str, since: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Commits whose committer instant is strictly after ``since`` (milliseconds)."""
    c = _tables(spark, tables_dir).commits
    since_ms = _epoch_ms(since)
    return c.filter(F.col("committer.epoch_s") * 1000 > F.lit(since_ms)).select(
        "repo_id", "oid", F.col("committer.epoch_s").alias("committer_epoch_s")
    )


def _epoch_ms(instant: str) -> int:
    t = datetime.fromisoformat(instant.replace("Z", "+00:00"))
    return int(round(t.timestamp() * 1000))


def output_file_names(
    spark: SparkSession, tables_dir: str, run_ts: str = "2024-01-15T09:05:00Z", n: int = 3, prefix: str | None = None
) -> DataFrame:
    """The first ``n`` export file names of every repository."""
    t = _tables(spark, tables_dir)
    names = repository_names_op(t.repos, t.repo_labels, overrides=False)
    p = F.lit(prefix) if prefix else F.col("repo_name")
    seqs = names.select("repo_id", p.alias("prefix"), F.explode(F.sequence(F.lit(1), F.lit(n))).alias("seq"))
    return seqs.select(
        "repo_id", F.col("seq").cast("int"), F.format_string("%s-%s-%06d.jsonl", "prefix", F.lit(run_stamp(run_ts)), "seq").alias("name")
    )


# Refs ---------------------------------------------------------------------------------------


def resolve_requested_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested ref resolved to its head commit and classified."""
    t = _tables(spark, tables_dir)
    return refops.resolve_refs(t.requests, t.refs, t.tags, t.commits)


def peel_tag_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag ref mapped to the commit it finally points at."""
    t = _tables(spark, tables_dir)
    return refops.peel_tag_refs(t.refs, t.tags, t.commits)


def dangling_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refs whose targets are missing or lead to no commit."""
    t = _tables(spark, tables_dir)
    return refops.dangling_refs(t.refs, t.tags, t.commits, t.tree_entries)


# Graph --------------------------------------------------------------------------------------


def _resolved(t: HistoryTables) -> DataFrame:
    return refops.resolve_refs(t.requests, t.refs, t.tags, t.commits)


def ancestor_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R(head) of every resolved request, with least depth and missing-parent flags."""
    t = _tables(spark, tables_dir)
    heads = _resolved(t).filter("resolved").select(
        "repo_id", F.col("ref_order").cast("long").alias("key"), F.col("head_oid").alias("oid")
    )
    reach = graph.reachable(t.commits, heads)
    miss = graph.missing_parents(t.commits).select("repo_id", "oid").distinct().withColumn("missing", F.lit(True))
    return reach.join(miss, ["repo_id", "oid"], "left").select(
        "repo_id",
        F.col("key").cast("int").alias("ref_order"),
        "oid",
        "depth",
        F.coalesce("missing", F.lit(False)).alias("missing"),
    )


def dedupe_across_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union of request closures with shared history once, under the first request."""
    t = _tables(spark, tables_dir)
    resolved = _resolved(t)
    heads = resolved.filter("resolved").select(
        "repo_id", F.col("ref_order").cast("long").alias("key"), F.col("head_oid").alias("oid")
    )
    reach = graph.reachable(t.commits, heads)
    g = reach.groupBy("repo_id", "oid").agg(
        F.min("key").cast("int").alias("ref_order"), F.countDistinct("key").cast("int").alias("shared")
    )
    return g.join(resolved.select("repo_id", "ref_order", "ref"), ["repo_id", "ref_order"]).select(
        "repo_id", "oid", "ref_order", "ref", "shared"
    )


def _incremental(t: HistoryTables, missing_state: str = "error") -> extract.IncrementalRun:
    return extract.incremental_selection(t.repos, t.requests, t.refs, t.tags, t.commits, t.checkpoints, missing_state)


def validate_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first state violation of every repository whose checkpoints are invalid."""
    t = _tables(spark, tables_dir)
    return cp.validate_checkpoints(t.checkpoints, t.repos)


def new_branch_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge base of all checkpointed branch tips per repository."""
    t = _tables(spark, tables_dir)
    return cp.new_branch_boundaries(t.checkpoints, t.commits)


def extraction_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusion boundary of every resolved request of repositories with valid state."""
    t = _tables(spark, tables_dir)
    return cp.extraction_boundaries(_resolved(t), t.checkpoints, t.repos, t.commits)


def repair_stale_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundaries whose commit or history is missing."""
    t = _tables(spark, tables_dir)
    b = cp.extraction_boundaries(_resolved(t), t.checkpoints, t.repos, t.commits)
    return cp.repair_stale_boundaries(b, t.commits)


def commit_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R(head) minus R(boundary) per request, boundaries repaired."""
    t = _tables(spark, tables_dir)
    # Boundaries are one row per request: materialize them once for the closures below.
    b = checkpoint_frame(cp.extraction_boundaries(checkpoint_frame(_resolved(t), small=True), t.checkpoints, t.repos, t.commits), small=True)
    b = cp.apply_repairs(b, checkpoint_frame(cp.repair_stale_boundaries(b, t.commits), small=True))
    return extract.request_ranges(t.commits, b.select("repo_id", "ref_order", "head_oid", "exclude_oid"))


def merge_base_of_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge base, ahead and behind of every branch against the main branch."""
    t = _tables(spark, tables_dir)
    return reports.merge_base_of_branches(t.refs, t.commits)


def reachable_counts_per_ref(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History size, merges and roots of every ref that peels to a commit."""
    t = _tables(spark, tables_dir)
    return reports.reachable_counts_per_ref(refops.peeled_ref_tips(t.refs, t.tags, t.commits), t.commits)


def unreachable_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits no ref reaches."""
    t = _tables(spark, tables_dir)
    return reports.unreachable_commits(refops.peeled_ref_tips(t.refs, t.tags, t.commits), t.commits)


def fork_shared_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits present in more than one repository."""
    return reports.fork_shared_history(_tables(spark, tables_dir).commits)


def clock_skew_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits whose committer time is earlier than a parent's."""
    return reports.clock_skew_commits(_tables(spark, tables_dir).commits)


# Extraction at commit grain -----------------------------------------------------------------


def _records_of(t: HistoryTables, selected: DataFrame) -> DataFrame:
    base = t.commits.join(selected, ["repo_id", "oid"])
    return commit_records(base, repository_names_op(t.repos, t.repo_labels))


def _snapshot_commits(t: HistoryTables, sel: extract.Selection) -> DataFrame:
    return _records_of(t, sel.commits).select("repo_id", "ref_order", "oid", *COMMIT_RECORD_COLUMNS)


def snapshot_extract_commits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full extraction at commit grain: every commit reachable from the requested refs, once.

    Under ``out_dir``: ``events`` (warnings and errors), ``commits`` (the records returned) and
    ``summary`` (records per repository, counted from what was written).
    """
    t = _tables(spark, tables_dir)
    out_dir = out_dir or fresh_output_dir(spark, "snapshot")
    sel = extract.snapshot_selection(t.repos, t.requests, t.refs, t.tags, t.commits)
    extract.selection_events(sel).write.parquet(f"{out_dir}/events")
    _snapshot_commits(t, sel).write.parquet(f"{out_dir}/commits")
    records = spark.read.parquet(f"{out_dir}/commits")
    records.groupBy("repo_id").agg(F.count("*").alias("commits")).write.parquet(f"{out_dir}/summary")
    return records


def since_ref_extract_commits(spark: SparkSession, tables_dir: str, since_ref: str = "origin/main") -> DataFrame:
    """Snapshot extraction bounded by one since-ref applied to every request."""
    t = _tables(spark, tables_dir)
    sel = extract.since_ref_selection(t.repos, t.requests, t.refs, t.tags, t.commits, since_ref)
    return _records_of(t, sel.commits).select(
        "repo_id", "ref_order", "oid", "subject", "body", "committer_ts", "parents", "repo_name"
    )


def snapshot_diagnostics(spark: SparkSession, tables_dir: str, since_ref: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Run a snapshot, with or without a since-ref; write its diagnostics beside its records and return them.

    The diagnostics are written first, so they are there even if writing the records fails.
    """
    t = _tables(spark, tables_dir)
    out_dir = out_dir or fresh_output_dir(spark, "snapshot")
    folder = os.path.join(out_dir, "diagnostics")
    extract.snapshot_events(t.repos, t.requests, t.refs, t.tags, t.commits, since_ref).write.parquet(folder)
    if since_ref is None:
        records = _snapshot_commits(t, extract.snapshot_selection(t.repos, t.requests, t.refs, t.tags, t.commits))
    else:
        records = since_ref_extract_commits(spark, tables_dir, since_ref)
    records.write.parquet(os.path.join(out_dir, "commits"))
    return spark.read.parquet(folder)


def since_date_extract_commits(spark: SparkSession, tables_dir: str, since: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Snapshot extraction keeping commits strictly after ``since``, over full reachability."""
    t = _tables(spark, tables_dir)
    sel = extract.snapshot_selection(t.repos, t.requests, t.refs, t.tags, t.commits)
    rec = _records_of(t, sel.commits)
    epochs = t.commits.select("repo_id", "oid", F.col("committer.epoch_s").alias("_epoch"))
    rec = rec.join(epochs, ["repo_id", "oid"]).filter(F.col("_epoch") * 1000 > F.lit(_epoch_ms(since)))
    return rec.select("repo_id", "ref_order", "oid", "subject", "committer_ts", "parents", "repo_name")


def extract_all_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every local branch's history, once, under the first branch in name order."""
    t = _tables(spark, tables_dir)
    sel = extract.all_branches_selection(t.refs, t.commits)
    rec = _records_of(t, sel)
    return rec.select("repo_id", "oid", "branch", "subject", "committer_ts", "incomplete")


def ref_major_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot records numbered so each requested ref's records precede the next ref's."""
    t = _tables(spark, tables_dir)
    sel = extract.snapshot_selection(t.repos, t.requests, t.refs, t.tags, t.commits)
    epochs = t.commits.select("repo_id", "oid", F.col("committer.epoch_s").alias("_epoch"))
    r = sel.commits.join(epochs, ["repo_id", "oid"])
    pos = rotation.dense_positions(r, [F.col("ref_order"), F.col("_epoch").desc(), F.col("oid")])
    return pos.select("repo_id", "oid", "ref_order", "position")


RUN_TS = "2027-01-08T00:00:00Z"


def _incremental_run(spark: SparkSession, tables_dir: str, out_dir: str | None, missing_state: str, run_ts: str, records) -> str:
    """Extract what is new since the stored state, store ``records(tables, run)`` and then the new state; return the run's folder.

    The state is that of the last complete run in ``out_dir``, or the ``checkpoints`` table before any.
    """
    t, store = _tables(spark, tables_dir), RunStore(spark, out_dir or fresh_output_dir(spark, "incremental"))
    before = store.state(t.checkpoints)
    run = extract.incremental_selection(t.repos, t.requests, t.refs, t.tags, t.commits, before, missing_state)
    after = cp.advance_checkpoints(before, run.resolved, run.succeeded, t.repos, run_ts)
    return store.write(records(t, run), run.diagnostics, after)


def _new_commits(t: HistoryTables, run: extract.IncrementalRun) -> DataFrame:
    return _records_of(t, run.commits).select("repo_id", "ref_order", "oid", *COMMIT_RECORD_COLUMNS)


def incremental_extract_commits(
    spark: SparkSession, tables_dir: str, missing_state: str = "error", out_dir: str | None = None, run_ts: str = RUN_TS
) -> DataFrame:
    """Per requested ref, only the commits new since its checkpointed tip; then the state moves on.

    Repeated runs with one ``out_dir`` each start from the state that the last complete one left.
    """
    return spark.read.parquet(f"{_incremental_run(spark, tables_dir, out_dir, missing_state, run_ts, _new_commits)}/records")


def run_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings and errors of an incremental run that falls back to snapshots."""
    t = _tables(spark, tables_dir)
    return _incremental(t, "snapshot").diagnostics


def scheduled_ingestion(
    spark: SparkSession, tables_dir: str, runs: list[datetime] | None = None, out_dir: str | None = None
) -> DataFrame:
    """The commits dataset after scheduled runs, each of which appends new commits and then stores its state."""
    t = _tables(spark, tables_dir)
    out_dir = out_dir or fresh_output_dir(spark, "ingestion")
    runs = ingest.yearly() if runs is None else runs
    updates = checkpoint_frame(t.ref_updates)
    ingest.ingest_runs(updates, t.commits, out_dir, runs)
    return ingest.ingested_commits(spark, out_dir, len(runs))


def advance_checkpoints(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS, out_dir: str | None = None) -> DataFrame:
    """State after a successful incremental run: resolved heads replace each repository's state once its records are stored."""
    return spark.read.parquet(f"{_incremental_run(spark, tables_dir, out_dir, 'error', run_ts, _new_commits)}/state")


# File grain ------------------------------------------------------------------------------


def first_parent_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files every commit adds, modifies or deletes against its first parent."""
    t = _tables(spark, tables_dir)
    return trees.first_parent_file_changes(t.commits, t.commits, t.raw("tree_entries"))


def _all_counts(t: HistoryTables, max_diff_size: int | None = None) -> DataFrame:
    ch = trees.first_parent_file_changes(t.commits, t.commits, t.raw("tree_entries"))
    return lines.line_change_counts(ch, t.blobs, max_diff_size)


def line_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added and deleted lines of every changed file; null for binary content."""
    c = _all_counts(_tables(spark, tables_dir))
    return c.select("repo_id", "oid", "path", "additions", "deletions")


def diff_size_guard(spark: SparkSession, tables_dir: str, limit: int = 100000) -> DataFrame:
    """Line counts masked where a side's blob is strictly larger than ``limit`` bytes."""
    c = _all_counts(_tables(spark, tables_dir), limit)
    return c.select("repo_id", "oid", "path", "guarded", F.col("additions").isNull().alias("skipped"), "additions", "deletions")


def binary_blob_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every blob flagged binary when a NUL occurs in its first 8,000 bytes."""
    return lines.binary_blob_flags(_tables(spark, tables_dir).blobs)


def text_encoding_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoding facts of every text blob."""
    return lines.text_encoding_issues(_tables(spark, tables_dir).blobs)


def file_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each changed file with every field of its commit's record."""
    t = _tables(spark, tables_dir)
    counts = _all_counts(t)
    rec = commit_records(t.commits, repository_names_op(t.repos, t.repo_labels))
    j = counts.select("repo_id", "oid", "path", "status", "additions", "deletions").join(rec, ["repo_id", "oid"])
    return j.select(
        "repo_id",
        "oid",
        "path",
        "status",
        "additions",
        "deletions",
        "subject",
        "body",
        "author_name",
        "author_email",
        "author_ts",
        "committer_ts",
        "parents",
        "repo_name",
        "repo_url",
    )


def empty_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that change no file against their first parent."""
    t = _tables(spark, tables_dir)
    c = t.commits.select("repo_id", "oid", "parents", F.get(F.col("parents"), 0).alias("first_parent"))
    known = t.commits.select("repo_id", F.col("oid").alias("first_parent")).distinct()
    with_parent = c.join(known, ["repo_id", "first_parent"], "left_semi")
    changed = trees.first_parent_file_changes(with_parent, t.commits, t.raw("tree_entries")).select("repo_id", "oid").distinct()
    return with_parent.join(changed, ["repo_id", "oid"], "left_anti").select(
        "repo_id", "oid", (F.size("parents") >= 2).alias("merge")
    )


def files_at_ref_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full file listing of every branch tip's tree, with blob sizes."""
    t = _tables(spark, tables_dir)
    heads = t.refs.filter(F.col("full_name").startswith("refs/heads/")).select("repo_id", "full_name", F.col("target_oid").alias("oid"))
    roots = heads.join(t.commits.select("repo_id", "oid", F.col("tree_oid").alias("tree")), ["repo_id", "oid"]).select(
        "repo_id", "full_name", "tree"
    )
    listing = trees.flatten_trees(roots, t.raw("tree_entries"))
    sizes = t.blobs.select("repo_id", "oid", "size").dropDuplicates(["repo_id", "oid"])
    j = listing.join(sizes, ["repo_id", "oid"], "left")
    return j.select(
        "repo_id", "full_name", "path", "kind", "oid", F.when(F.col("kind") == "blob", F.col("size")).alias("size")
    )


def _snapshot_files(t: HistoryTables, max_diff_size: int | None = None):
    sel = extract.snapshot_selection(t.repos, t.requests, t.refs, t.tags, t.commits)
    ch = trees.first_parent_file_changes(sel.commits, t.commits, t.raw("tree_entries"))
    counts = lines.line_change_counts(ch, t.blobs, max_diff_size)
    return sel, counts.join(sel.commits, ["repo_id", "oid"])


FILE_RECORD_COLUMNS = ["repo_id", "ref_order", "oid", "subject", "committer_ts", "path", "status", "additions", "deletions", "repo_name"]


def _file_records(t: HistoryTables, selected: DataFrame, counts: DataFrame) -> DataFrame:
    rec = _records_of(t, selected.select("repo_id", "oid"))
    return counts.join(rec.select("repo_id", "oid", "subject", "committer_ts", "repo_name"), ["repo_id", "oid"]).select(*FILE_RECORD_COLUMNS)


def snapshot_extract_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full extraction at file grain with line counts; the records are written under ``out_dir``, warnings and errors beside them."""
    t = _tables(spark, tables_dir)
    out_dir = out_dir or fresh_output_dir(spark, "snapshot-files")
    sel, counts = _snapshot_files(t)
    extract.selection_events(sel).write.parquet(f"{out_dir}/events")
    _file_records(t, sel.commits, counts).write.parquet(f"{out_dir}/files")
    return spark.read.parquet(f"{out_dir}/files")


def incremental_extract_files(
    spark: SparkSession,
    tables_dir: str,
    missing_state: str = "error",
    max_diff_size: int | None = None,
    out_dir: str | None = None,
    run_ts: str = RUN_TS,
) -> DataFrame:
    """Changed files of the commits new since each ref's checkpoint, with line counts; then the state moves on."""

    def records(t: HistoryTables, run: extract.IncrementalRun) -> DataFrame:
        selected = checkpoint_frame(run.commits)
        changes = trees.first_parent_file_changes(selected, t.commits, t.raw("tree_entries"))
        counts = lines.line_change_counts(changes, t.blobs, max_diff_size).join(selected, ["repo_id", "oid"])
        return _file_records(t, selected, counts)

    return spark.read.parquet(f"{_incremental_run(spark, tables_dir, out_dir, missing_state, run_ts, records)}/records")


def run_summary(spark: SparkSession, tables_dir: str, max_diff_size: int = 100000) -> DataFrame:
    """Per-repository counters of a file-grain snapshot run.

    ``bytes`` is the size of the export: one JSON line of the commit's record for each file row.
    A line is sized once per commit, however many files the commit changed.
    """
    t = _tables(spark, tables_dir)
    sel, counts = _snapshot_files(t, max_diff_size)
    files = counts.groupBy("repo_id", "oid").agg(F.count("*").alias("records"), F.count_if(F.col("additions").isNull()).alias("skipped_diffs"))
    sizes = _records_of(t, sel.commits.select("repo_id", "oid")).select("repo_id", "oid", (F.octet_length(json_line(record_struct())) + 1).alias("size"))
    per_files = sizes.join(files, ["repo_id", "oid"], "left").groupBy("repo_id").agg(
        F.count("*").alias("commits"), F.sum("records").alias("records"), F.sum("skipped_diffs").alias("skipped_diffs"), F.sum(F.col("records") * F.col("size")).alias("bytes")
    )
    per_refs = sel.resolved.filter("resolved").groupBy("repo_id").agg(F.count("*").alias("resolved_refs"))
    j = t.repos.select("repo_id").join(per_refs, "repo_id", "left").join(per_files, "repo_id", "left").withColumn("files", F.col("records"))
    counters = ["resolved_refs", "commits", "records", "files", "skipped_diffs", "bytes"]
    return j.select("repo_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counters))


# Enrichment -----------------------------------------------------------------------------


def conventional_commit_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conventional-commit type, scope and subject of every commit header."""
    return en.conventional_commit_fields(_tables(spark, tables_dir).commits)


def commit_references_and_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body, footer, notes, references, mentions, merge and revert facts of every message."""
    c = _tables(spark, tables_dir).commits
    return c.select("repo_id", "oid", *en.message_facts("message"))


def breaking_change_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits declaring a breaking change by a '!' marker or a BREAKING CHANGE note."""
    return en.breaking_change_commits(_tables(spark, tables_dir).commits)


def custom_fields(spark: SparkSession, tables_dir: str, fields: dict | None = None) -> DataFrame:
    """The same validated static fields on every commit."""
    fields = DEFAULT_FIELDS if fields is None else fields
    cols = en.custom_field_columns(fields)
    return _tables(spark, tables_dir).commits.select("repo_id", "oid", *cols)


def commit_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of conventional-commit types per repository and year."""
    return reports.commit_type_mix(_tables(spark, tables_dir).commits)


def enriched_file_extract(spark: SparkSession, tables_dir: str, fields: dict | None = None) -> DataFrame:
    """File-grain snapshot with conventional-commit and custom fields on every row."""
    fields = {k: v for k, v in DEFAULT_FIELDS.items() if k != "notes"} if fields is None else fields
    cf = en.custom_field_columns(fields, prefix="cf_")
    t = _tables(spark, tables_dir)
    sel, counts = _snapshot_files(t)
    # Parsed once per commit, then carried to each of its file rows.
    cc = t.commits.join(sel.commits.select("repo_id", "oid"), ["repo_id", "oid"], "left_semi").select(
        "repo_id", "oid", *en.conventional_fields("message")
    )
    j = counts.join(cc, ["repo_id", "oid"], "left")
    return j.select(
        "repo_id",
        "oid",
        "path",
        "status",
        "additions",
        "deletions",
        F.col("type").alias("cc_type"),
        F.col("scope").alias("cc_scope"),
        F.col("subject").alias("cc_subject"),
        *cf,
    )


def _default_enrichers() -> list:
    return [
        en.ColumnEnricher("conventional-commits", lambda: en.conventional_commits_payload("message")),
        en.ColumnEnricher("custom-field", lambda: en.custom_fields_payload({"branch": "develop", "run_id": 1234})),
    ]


def _enricher_input(t: HistoryTables) -> DataFrame:
    """Commit records with the whole message, as enrichers see them."""
    messages = t.commits.select("repo_id", "oid", "message")
    return commit_records(t.commits, repository_names_op(t.repos, t.repo_labels)).join(messages, ["repo_id", "oid"])


def namespaced_enrichment(spark: SparkSession, tables_dir: str, enrichers: list | None = None) -> DataFrame:
    """Commit records with an ``extensions`` struct, one field per enricher namespace."""
    out, _ = en.enrich(_enricher_input(_tables(spark, tables_dir)), enrichers or _default_enrichers())
    return out.select("repo_id", "oid", "subject", "extensions")


def enricher_startup_checks(spark: SparkSession, tables_dir: str, enrichers: list | None = None) -> DataFrame:
    """One row per enricher: whether it started, what was wrong, and how many records it then filled.

    All enrichers are started first.  If any fails, no history is read and the counts are null.
    """
    enrichers = enrichers or _default_enrichers()
    records = _enricher_input(_tables(spark, tables_dir))
    problems = en.start_enrichers(records, enrichers)
    rows = [(n, e.namespace, p is None, p) for n, (e, p) in enumerate(zip(enrichers, problems, strict=True))]
    started = spark.createDataFrame(rows, "n int, namespace string, started boolean, problem string")
    if any(problems):
        return started.select("namespace", "started", "problem", *[F.lit(None).cast("long").alias(c) for c in ("filled", "skipped")])
    out, _ = en.enrich(records, enrichers)
    filled = F.array(*[F.count(F.col("extensions").getField(e.namespace)) for e in enrichers])
    counts = out.agg(F.count("*").alias("records"), filled.alias("each")).select("records", F.posexplode("each").alias("n", "filled"))
    return started.join(counts, "n").select("namespace", "started", "problem", "filled", (F.col("records") - F.col("filled")).alias("skipped"))


def _conventional_only(message: str):
    """Example enricher: the commit type, skipping messages that are not conventional."""
    m = re.match(r"([A-Za-z0-9_]*)(?:\([^)\r\n]*\))?: ", message or "")
    if not m:
        return "skip", "not a conventional commit"
    return "success", m.group(1)


def enrichment_failure_policy(spark: SparkSession, tables_dir: str, policy: str = "skip-fact") -> DataFrame:
    """Outcome per commit of an enricher that skips non-conventional messages, under ``policy``."""
    t = _tables(spark, tables_dir)
    enricher = en.PythonEnricher(
        "commit-type", lambda r: _conventional_only(r["message"]), data_type=T.StringType()
    )
    recs = t.commits.select("repo_id", "oid", "message")
    out, warnings = en.enrich(recs, [enricher], policy=policy)
    w = warnings.select("repo_id", F.col("subject").alias("oid"), F.col("message").alias("warning"))
    return out.select("repo_id", "oid", F.col("extensions").getField("commit-type").alias("payload")).join(
        w, ["repo_id", "oid"], "left"
    )


# Reports ------------------------------------------------------------------------------------


def commits_per_author_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits and merges per exact author email and UTC month."""
    return reports.commits_per_author_month(_tables(spark, tables_dir).commits)


def new_contributors_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors whose first commit in a repository falls in each month, with a running total."""
    return reports.new_contributors_per_month(_tables(spark, tables_dir).commits)


def weekly_commit_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits and authors per ISO week of the main branch's history."""
    t = _tables(spark, tables_dir)
    return reports.weekly_commit_cadence(t.refs, t.commits)


def time_between_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between consecutive release tags and commits landed in each release."""
    t = _tables(spark, tables_dir)
    tips = refops.peel_tag_refs(t.refs, t.tags, t.commits).filter(F.col("commit_oid").isNotNull())
    return reports.time_between_releases(tips.select("repo_id", "full_name", "commit_oid"), t.commits)


def lead_time_to_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first release tag that holds each commit, and the days from authoring to that release."""
    t = _tables(spark, tables_dir)
    tags = refops.peel_tag_refs(t.refs, t.tags, t.commits).filter(F.col("commit_oid").isNotNull())
    return reports.lead_time_to_release(tags.select("repo_id", "full_name", "commit_oid"), t.commits)


def merge_cycle_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits and authors that each merge into the main branch landed, and the days from first work to merge."""
    t = _tables(spark, tables_dir)
    return reports.merge_cycle_time(t.refs, t.commits)


def files_changed_together(spark: SparkSession, tables_dir: str, min_commits: int = 3) -> DataFrame:
    """Pairs of files that keep changing in the same commits."""
    t = _tables(spark, tables_dir)
    return reports.files_changed_together(trees.first_parent_file_changes(t.commits, t.commits, t.raw("tree_entries")), t.commits, min_commits)


def fleet_repository_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per repository with history size, people and time span."""
    t = _tables(spark, tables_dir)
    return reports.fleet_repository_overview(t.repos, repository_names_op(t.repos, t.repo_labels), t.commits, t.refs)


def contributor_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name and email spelling of the fleet's people, with the person it belongs to."""
    return reports.contributor_identities(_tables(spark, tables_dir).commits)


def hot_files_topk(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequently changed paths per repository."""
    t = _tables(spark, tables_dir)
    return reports.hot_files_topk(trees.first_parent_file_changes(t.commits, t.commits, t.raw("tree_entries")), k)


def timezone_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits per committer UTC offset per repository."""
    return reports.timezone_mix(_tables(spark, tables_dir).commits)


def largest_blobs_topk(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest blobs per repository with an example file name."""
    t = _tables(spark, tables_dir)
    return reports.largest_blobs_topk(t.blobs, t.tree_entries, k)


def file_churn_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime changes and moved lines per path."""
    return reports.file_churn_per_path(_all_counts(_tables(spark, tables_dir)))


def change_volume_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines added and deleted per top-level directory and month."""
    t = _tables(spark, tables_dir)
    return reports.change_volume_by_area(_all_counts(t), t.commits)


# Rotation and export ---------------------------------------------------------------------


def _commit_order(t: HistoryTables) -> list:
    return [F.col("_epoch").desc(), F.col("oid")]


def rotate_by_lines(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """File of every commit record when each file holds at most ``n`` lines."""
    t = _tables(spark, tables_dir)
    c = t.commits.select("repo_id", "oid", F.col("committer.epoch_s").alias("_epoch"))
    pos = rotation.dense_positions(c, _commit_order(t))
    return rotation.rotate_by_lines(pos, n).select("repo_id", "oid", "file_seq")


def _json_records(t: HistoryTables) -> DataFrame:
    rec = commit_records(t.commits, repository_names_op(t.repos, t.repo_labels))
    epochs = t.commits.select("repo_id", "oid", F.col("committer.epoch_s").alias("_epoch"))
    return rec.join(epochs, ["repo_id", "oid"]).select("repo_id", "oid", "_epoch", json_line(record_struct()).alias("line"))


def rotate_by_bytes(spark: SparkSession, tables_dir: str, max_bytes: int = 1048576, max_lines: int | None = None) -> DataFrame:
    """File of every commit record when a file closes once its bytes reach ``max_bytes``."""
    t = _tables(spark, tables_dir)
    recs = _json_records(t).withColumn("_bytes", F.octet_length("line") + 1)
    pos = rotation.dense_positions(recs, _commit_order(t))
    return rotation.rotate_by_bytes(pos, "_bytes", max_bytes, max_lines).select("repo_id", "oid", "file_seq")


def _write_export(t: HistoryTables, out_dir: str, run_ts: str, prefix: str | None, max_lines: int | None, max_bytes: int | None):
    """Write the snapshot's records as rotating files; return the records and the file manifest."""
    sel = extract.snapshot_selection(t.repos, t.requests, t.refs, t.tags, t.commits)
    rec = checkpoint_frame(_records_of(t, sel.commits))
    epochs = t.commits.select("repo_id", "oid", F.col("committer.epoch_s").alias("_epoch"))
    lined = rec.join(epochs, ["repo_id", "oid"]).withColumn("line", json_line(record_struct()))
    lined = lined.select("repo_id", "oid", "ref_order", "_epoch", "line", (F.octet_length("line") + 1).alias("_bytes"))
    pos = rotation.dense_positions(lined, [F.col("ref_order"), F.col("_epoch").desc(), F.col("oid")])
    if max_bytes is None and max_lines is not None:
        files = rotation.rotate_by_lines(pos, max_lines)
    else:
        files = rotation.rotate_by_bytes(pos, "_bytes", max_bytes, max_lines)
    names = repository_names_op(t.repos, t.repo_labels, overrides=False)
    prefixes = names.select("repo_id", (F.lit(prefix) if prefix else F.col("repo_name")).alias("prefix"))
    return rec, write_jsonl(files, out_dir, prefixes, run_ts)


def _file_of_line() -> list:
    """Repository and name of the file a line was read from: each repository has its own folder."""
    path = F.col("_metadata.file_path")
    return [F.regexp_extract(path, r"([^/]+)/[^/]+$", 1).cast("long").alias("repo_id"), F.col("_metadata.file_name").alias("name")]


def export_jsonl_rotated(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    run_ts: str = "2024-01-15T09:05:00Z",
    prefix: str | None = None,
    max_lines: int | None = None,
    max_bytes: int | None = 1048576,
) -> DataFrame:
    """Write the snapshot's commit records as rotating JSON Lines files; return the lines read back."""
    out_dir = out_dir or fresh_output_dir(spark, "export")
    _, manifest = _write_export(_tables(spark, tables_dir), out_dir, run_ts, prefix, max_lines, max_bytes)
    written = spark.read.text(os.path.join(out_dir, "*", "*.jsonl")).select(*_file_of_line(), F.col("value").alias("line"))
    return written.join(manifest.select("repo_id", "file_seq", "name"), ["repo_id", "name"]).select("name", "line", "repo_id", "file_seq")


_PERSON = "struct<name:string,email:string,timestamp:string>"
EXPORT_SCHEMA = (
    f"oid string, subject string, body string, author {_PERSON}, committer {_PERSON}, parents array<string>, "
    "repository struct<name:string,url:string>"
)


def export_round_trip(spark: SparkSession, tables_dir: str, n: int = 1000, out_dir: str | None = None) -> DataFrame:
    """Export the snapshot's records, ``n`` lines per file, read all files back and compare.

    One row per line read (``same``, ``changed``, or ``extra`` for a line without a record or a
    record's further lines) and one per record without a line (``lost``).  Lines that don't
    fit the declared schema end the run.  The stacked dataset is written beside the files.
    """
    out_dir = out_dir or fresh_output_dir(spark, "round-trip")
    lines_dir = os.path.join(out_dir, "lines")
    records, manifest = _write_export(_tables(spark, tables_dir), lines_dir, "2024-01-15T09:05:00Z", None, n, None)
    read = spark.read.schema(EXPORT_SCHEMA).option("mode", "FAILFAST").json(os.path.join(lines_dir, "*", "*.jsonl"))
    people = [F.col(f"{who}.{part}").alias(f"{who}_{short}") for who in ("author", "committer") for part, short in (("name", "name"), ("email", "email"), ("timestamp", "ts"))]
    back = read.select(
        *_file_of_line(), "oid", "subject", "body", *people, "parents",
        F.col("repository.name").alias("repo_name"), F.col("repository.url").alias("repo_url"),
    ).join(manifest.select("repo_id", "file_seq", "name"), ["repo_id", "name"])
    values = F.struct(*COMMIT_RECORD_COLUMNS)
    first = Window.partitionBy("repo_id", "oid").orderBy("file_seq")
    back = back.select("repo_id", "oid", "file_seq", values.alias("back")).withColumn("copy", F.row_number().over(first))
    expected = records.select("repo_id", "oid", values.alias("record"))
    both = back.join(expected, ["repo_id", "oid"], "full")
    status = (
        F.when(F.col("back").isNull(), "lost")
        .when(F.col("record").isNull() | (F.col("copy") > 1), "extra")
        .when(F.to_json("back", {"ignoreNullFields": "false"}) == F.to_json("record", {"ignoreNullFields": "false"}), "same")
        .otherwise("changed")
    )
    stacked = os.path.join(out_dir, "records")
    both.select("repo_id", "oid", "file_seq", status.alias("status"), "back.*").write.parquet(stacked)
    return spark.read.parquet(stacked)


# Scanning ------------------------------------------------------------------------------------


def _scanned(spark: SparkSession, tables_dir: str, out_dir: str) -> HistoryTables:
    """Scan the archived repositories of ``repo_files`` into history tables under ``out_dir``."""
    files = spark.read.parquet(os.path.join(tables_dir, "repo_files.parquet"))
    git_scan.scan_history(spark, git_scan.unpack_folders(files, os.path.join(out_dir, "folders")), out_dir)
    return HistoryTables(spark, out_dir)


def scan_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every ref, tag, commit, tree entry and blob of the archived repositories, one row each.

    The history tables, the ``repos`` table and the rejected folders are written under ``out_dir``.
    """
    t = _scanned(spark, tables_dir, out_dir or fresh_output_dir(spark, "scan"))
    fields = [(who, field) for who in ("author", "committer") for field in ("name", "email", "epoch_s", "offset_min")]
    people = [F.col(f"{who}.{field}").alias(f"{who}_{field}") for who, field in fields]
    target = F.col("target_oid")
    items = [
        t.refs.select("repo_id", F.lit("ref").alias("item"), target.alias("oid"), F.col("full_name").alias("name")),
        t.tags.select("repo_id", F.lit("tag").alias("item"), F.col("tag_oid").alias("oid"), F.col("tag_name").alias("name"), target, F.col("target_type").alias("kind")),
        t.tree_entries.select("repo_id", F.lit("tree_entry").alias("item"), F.col("tree_oid").alias("oid"), "name", F.col("oid").alias("target_oid"), "kind"),
        t.blobs.select("repo_id", F.lit("blob").alias("item"), "oid", F.lit("").alias("name"), "size"),
        t.commits.select("repo_id", F.lit("commit").alias("item"), "oid", F.lit("").alias("name"), F.col("tree_oid").alias("target_oid"), "parents", "message", *people),
    ]
    out = items[0]
    for item in items[1:]:
        out = out.unionByName(item, allowMissingColumns=True)
    return out.select(
        "repo_id", "item", "oid", "name", "target_oid", "kind", "size", "parents", "message", *(f"{who}_{field}" for who, field in fields)
    )


def folders_to_file_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """From archived repositories to one record per file that each commit of HEAD's history changes.

    Under ``out_dir``: the scanned tables, the records (``file_records``), the folders that
    can't be scanned (``rejected.parquet``) and the repositories whose history is incomplete (``failed``).
    """
    out_dir = out_dir or fresh_output_dir(spark, "folders")
    t = _scanned(spark, tables_dir, out_dir)
    head = t.refs.filter("full_name = 'HEAD'").select("repo_id", F.lit(0).alias("label"), F.col("target_oid").alias("oid"))
    reached = graph.first_reaching(t.commits, head).select("repo_id", "oid")
    failed = checkpoint_frame(extract.incomplete_repositories(reached, t.commits), small=True)
    failed.withColumn("reason", F.lit("incomplete_history")).write.parquet(os.path.join(out_dir, "failed"))
    selected = checkpoint_frame(reached.join(failed, "repo_id", "left_anti"))
    counts = lines.line_change_counts(trees.first_parent_file_changes(selected, t.commits, t.raw("tree_entries")), t.blobs)
    chosen = t.commits.join(selected, ["repo_id", "oid"], "left_semi")
    facts = split_messages_op(chosen).select("repo_id", "oid", "subject").join(
        local_timestamps_op(chosen).select("repo_id", "oid", "committer_ts"), ["repo_id", "oid"]
    )
    urls = t.repos.select("repo_id", F.col("remote_url").alias("repo_url"))
    records = counts.join(facts, ["repo_id", "oid"]).join(urls, "repo_id", "left")
    records = records.select("repo_id", "oid", "path", "status", "additions", "deletions", "subject", "committer_ts", "repo_url")
    records.write.parquet(os.path.join(out_dir, "file_records"))
    return spark.read.parquet(os.path.join(out_dir, "file_records"))


# Loading -------------------------------------------------------------------------------------

_OID_COLUMNS = {
    "commits": ["oid", "tree_oid"],
    "tree_entries": ["tree_oid", "oid"],
    "blobs": ["oid"],
    "refs": ["target_oid"],
    "tags": ["tag_oid", "target_oid"],
}


def _failing_column(name: str):
    checks = [(c, ~is_sha1_oid(c)) for c in _OID_COLUMNS[name]]
    if name == "commits":
        checks.append(("parents", ~F.forall("parents", lambda p: is_sha1_oid(p))))
    expr = F.lit(None).cast("string")
    for col, bad in reversed(checks):
        expr = F.when(bad, F.lit(col)).otherwise(expr)
    return expr


def load_history_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the scanned tables with declared schemas, drop exact repeats, split off bad ids.

    Writes ``{out_dir}/kept/{table}.parquet`` and ``{out_dir}/quarantine/{table}.parquet``
    (with the failing column) and returns per-table counts.  Later jobs read the kept
    tables through ``HistoryTables(spark, tables_dir, loaded_dir=f"{out_dir}/kept")``
    without deduplicating them again.
    """
    out_dir = out_dir or fresh_output_dir(spark, "load")
    stats = []
    for name in _OID_COLUMNS:
        raw = read_table(spark, tables_dir, name)
        _check_schema(spark, tables_dir, name)
        counted = raw.groupBy(*raw.columns).agg(F.count("*").alias("_copies"))
        flagged = counted.withColumn("failing_column", _failing_column(name))
        flagged = checkpoint_frame(flagged)
        flagged.filter(F.col("failing_column").isNull()).drop("_copies", "failing_column").write.mode("error").parquet(
            table_path(os.path.join(out_dir, "kept"), name)
        )
        flagged.filter(F.col("failing_column").isNotNull()).drop("_copies").write.mode("error").parquet(
            table_path(os.path.join(out_dir, "quarantine"), name)
        )
        stats.append(
            flagged.agg(
                F.sum("_copies").cast("long").alias("rows_read"),
                F.count_if(F.col("failing_column").isNull()).cast("long").alias("rows_kept"),
                F.count_if(F.col("failing_column").isNotNull()).cast("long").alias("rows_quarantined"),
                (F.sum("_copies") - F.count("*")).cast("long").alias("duplicates"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out


def _check_schema(spark: SparkSession, tables_dir: str, name: str) -> None:
    """Fail when the stored schema differs from the declared one in a column's type."""
    stored = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")).schema
    declared = SCHEMAS[name]
    stored_types = {f.name: f.dataType for f in stored.fields}
    for f in declared.fields:
        if f.name not in stored_types:
            raise ValueError(f"{name}: column {f.name} is missing")
        if stored_types[f.name].simpleString() != f.dataType.simpleString():
            raise ValueError(f"{name}: column {f.name} is {stored_types[f.name].simpleString()}, expected {f.dataType.simpleString()}")
