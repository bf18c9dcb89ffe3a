"""Extraction jobs: which commits a run selects, and under which requested ref.

A run resolves each repository's requested refs to heads, takes ``R(head)`` minus
``R(boundary)`` per request and keeps shared history once, under the first request in
order that holds it.  Everything is keyed by ``repo_id``, so one job serves a fleet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitflow.operators import graph, walks
from commitflow.operators.checkpoints import (
    apply_repairs,
    extraction_boundaries,
    repair_stale_boundaries,
    validate_checkpoints,
)
from commitflow.operators.records import supported_repositories, validate_repositories
from commitflow.operators.refs import peel_tags, resolve_refs
from commitflow.session import checkpoint_frame


@dataclass
class Selection:
    """Result of selecting commits: ``commits (repo_id, oid, ref_order)`` and side tables."""

    commits: DataFrame
    resolved: DataFrame
    failed: DataFrame  # (repo_id, code, level, subject)


def _diag(df: DataFrame, code: str, level: str, subject: str | None = None) -> DataFrame:
    subj = F.col(subject) if subject else F.lit(None).cast("string")
    return df.select("repo_id", F.lit(code).alias("code"), F.lit(level).alias("level"), subj.alias("subject"))


def resolved_requests(repos, requests, refs, tags, commits, peeled=None) -> DataFrame:
    """Requests of supported repositories, resolved and classified."""
    ok = supported_repositories(repos).select("repo_id")
    req = requests.join(ok, "repo_id", "left_semi")
    return resolve_refs(req, refs, tags, commits, peeled)


def incomplete_repositories(selected: DataFrame, commits: DataFrame, missing: DataFrame | None = None) -> DataFrame:
    """Repositories whose selected history names a parent absent from ``commits``.

    ``missing`` is the result of :func:`graph.missing_parents`, for callers that ask more than once.
    """
    missing = graph.missing_parents(commits) if missing is None else missing
    miss = missing.select("repo_id", "oid").distinct()
    return selected.select("repo_id", "oid").join(miss, ["repo_id", "oid"]).select("repo_id").distinct()


def snapshot_selection(repos, requests, refs, tags, commits, *, block_rows=graph.DEFAULT_BLOCK_ROWS) -> Selection:
    """Every commit reachable from a repository's resolved requests, once, with ``ref_order``.

    A repository whose heads reach a parent absent from ``commits`` fails as a whole.
    """
    # Requests are few next to history: materialize them once, since the closure and the
    # run's other outputs all read them.
    resolved = checkpoint_frame(resolved_requests(repos, requests, refs, tags, commits), small=True)
    seeds = resolved.filter("resolved").select("repo_id", F.col("ref_order").alias("label"), F.col("head_oid").alias("oid"))
    reached = graph.first_reaching(commits, seeds, block_rows=block_rows).withColumnRenamed("label", "ref_order")
    bad = incomplete_repositories(reached, commits)
    selected = reached.join(bad, "repo_id", "left_anti").withColumn("ref_order", F.col("ref_order").cast("int"))
    failed = _diag(bad, "incomplete_history", "error").unionByName(
        _diag(validate_repositories(repos), "unsupported_format", "error")
    )
    return Selection(selected, resolved, failed)


def request_ranges(commits: DataFrame, bounds: DataFrame, block_rows: int = graph.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``R(head) - R(exclude)`` of every request: ``(repo_id, ref_order, oid)``.

    ``bounds (repo_id, ref_order, head_oid, exclude_oid)``.  The walk ends at the boundary, so
    a request with few new commits costs few visits however long its history is.
    """
    pairs = bounds.select("repo_id", F.col("ref_order").alias("key"), F.col("head_oid").alias("left"), F.col("exclude_oid").alias("right"))
    found = walks.walk(commits, walks.pair_seeds(pairs), "left", block_rows=block_rows, slice_rows=min(block_rows, walks.SLICE_ROWS))
    return found.select("repo_id", F.col("key").cast("int").alias("ref_order"), "oid")


def commit_ranges(commits: DataFrame, bounds: DataFrame, block_rows: int = graph.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The union of all requests' ranges, each commit once under its smallest ``ref_order``."""
    return request_ranges(commits, bounds, block_rows).groupBy("repo_id", "oid").agg(F.min("ref_order").alias("ref_order"))


def selection_events(selection: Selection) -> DataFrame:
    """Warnings and errors of a selection: failed repositories, and requests that didn't resolve."""
    return selection.failed.unionByName(_diag(selection.resolved.filter(~F.col("resolved")), "missing_ref", "warning", "ref"))


def since_ref_selection(repos, requests, refs, tags, commits, since_ref: str, *, block_rows=graph.DEFAULT_BLOCK_ROWS) -> Selection:
    """Requests bounded by one since-ref, resolved per repository; unresolved since-ref fails."""
    peeled = peel_tags(tags)
    resolved = checkpoint_frame(resolved_requests(repos, requests, refs, tags, commits, peeled), small=True)
    ok = supported_repositories(repos).select("repo_id")
    since_req = ok.select("repo_id", F.lit(0).alias("ref_order"), F.lit(since_ref).alias("ref"))
    since = checkpoint_frame(resolve_refs(since_req, refs, tags, commits, peeled), small=True)
    since_ok = since.filter("resolved").select("repo_id", F.col("head_oid").alias("since_oid"))
    missing = since.filter(~F.col("resolved")).select("repo_id")
    bounds = (
        resolved.filter("resolved")
        .join(since_ok, "repo_id")
        .select("repo_id", "ref_order", "head_oid", F.col("since_oid").alias("exclude_oid"))
    )
    # The since commit bounds every request, so R(since) is computed once per repository.
    heads = bounds.select("repo_id", F.col("ref_order").alias("label"), F.col("head_oid").alias("oid"))
    reached = graph.first_reaching(commits, heads, block_rows=block_rows).withColumnRenamed("label", "ref_order")
    since_closure = graph.reachable(
        commits, since_ok.select("repo_id", F.lit(0).cast("long").alias("key"), F.col("since_oid").alias("oid")), block_rows=block_rows
    ).select("repo_id", "oid")
    rng = reached.join(since_closure, ["repo_id", "oid"], "left_anti")
    bad = incomplete_repositories(rng, commits)
    selected = rng.join(bad, "repo_id", "left_anti").withColumn("ref_order", F.col("ref_order").cast("int"))
    failed = (
        _diag(missing, "missing_since_ref", "error")
        .unionByName(_diag(bad, "incomplete_history", "error"))
        .unionByName(_diag(validate_repositories(repos), "unsupported_format", "error"))
    )
    return Selection(selected, resolved, failed)


def snapshot_events(repos, requests, refs, tags, commits, since_ref: str | None = None, *, block_rows=graph.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Warnings and errors of a snapshot run: ``(repo_id, code, level, subject)``.

    An unsupported object format or a since-ref that doesn't resolve ends a repository's run,
    so nothing else is reported for it.  Other repositories report each request that doesn't
    resolve, and once if the history of their requests reaches a commit absent from ``commits``.
    """
    peeled = peel_tags(tags)
    ended = _diag(validate_repositories(repos), "unsupported_format", "error")
    if since_ref is not None:
        asking = requests.select("repo_id").distinct().join(ended, "repo_id", "left_anti")
        since = resolve_refs(asking.select("repo_id", F.lit(0).alias("ref_order"), F.lit(since_ref).alias("ref")), refs, tags, commits, peeled)
        ended = ended.unionByName(_diag(since.filter(~F.col("resolved")), "missing_since_ref", "error", "ref"))
    ended = checkpoint_frame(ended, small=True)
    resolved = checkpoint_frame(resolve_refs(requests.join(ended, "repo_id", "left_anti"), refs, tags, commits, peeled), small=True)
    heads = resolved.filter("resolved").select("repo_id", F.col("ref_order").alias("label"), F.col("head_oid").alias("oid"))
    bad = incomplete_repositories(graph.first_reaching(commits, heads, block_rows=block_rows), commits)
    return ended.unionByName(_diag(resolved.filter(~F.col("resolved")), "missing_ref", "warning", "ref")).unionByName(
        _diag(bad, "incomplete_history", "error")
    )


def all_branches_selection(refs: DataFrame, commits: DataFrame, *, block_rows=graph.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Union of the histories of every local branch: ``(repo_id, oid, branch, incomplete)``.

    Branches are ordered by full name in byte order and each commit goes to the first
    branch whose history holds it.  A repository whose histories reach a missing parent
    is kept, flagged ``incomplete``.
    """
    ck = commits.select("repo_id", F.col("oid").alias("target_oid")).distinct()
    heads = refs.filter(F.col("full_name").startswith("refs/heads/")).join(ck, ["repo_id", "target_oid"], "left_semi")
    w = Window.partitionBy("repo_id").orderBy(F.col("full_name").cast("binary"))
    heads = heads.withColumn("label", F.row_number().over(w))
    reached = graph.first_reaching(
        commits, heads.select("repo_id", "label", F.col("target_oid").alias("oid")), block_rows=block_rows
    )
    names = heads.select("repo_id", "label", F.col("full_name").alias("branch"))
    bad = incomplete_repositories(reached, commits).withColumn("incomplete", F.lit(True))
    return (
        reached.join(names, ["repo_id", "label"])
        .join(bad, "repo_id", "left")
        .select("repo_id", "oid", "branch", F.coalesce("incomplete", F.lit(False)).alias("incomplete"))
    )


@dataclass
class IncrementalRun:
    commits: DataFrame  # (repo_id, oid, ref_order)
    resolved: DataFrame
    boundaries: DataFrame  # after repair
    stale: DataFrame
    diagnostics: DataFrame
    succeeded: DataFrame  # (repo_id)


def incremental_selection(
    repos, requests, refs, tags, commits, checkpoints, missing_state: str = "error", *, block_rows=graph.DEFAULT_BLOCK_ROWS
) -> IncrementalRun:
    """Per requested ref, the commits not reachable from its boundary, with diagnostics."""
    if missing_state not in ("error", "snapshot"):
        raise ValueError("missing_state must be 'error' or 'snapshot'")
    peeled = peel_tags(tags)
    all_resolved = checkpoint_frame(resolve_refs(requests, refs, tags, commits, peeled), small=True)
    supported = supported_repositories(repos).select("repo_id")
    resolved = all_resolved.join(supported, "repo_id", "left_semi")
    invalid = validate_checkpoints(checkpoints, repos)
    stated = checkpoints.select("repo_id").distinct()
    # Boundaries of unsupported repositories are only reported on.
    bounds = checkpoint_frame(extraction_boundaries(all_resolved, checkpoints, repos, commits), small=True)
    stale = checkpoint_frame(repair_stale_boundaries(bounds, commits), small=True)
    bounds = apply_repairs(bounds, stale)
    plan = bounds.join(supported, "repo_id", "left_semi").select("repo_id", "ref_order", "head_oid", "exclude_oid")
    no_state = repos.select("repo_id").join(stated, "repo_id", "left_anti")
    if missing_state == "snapshot":
        fresh = (
            resolved.filter("resolved")
            .join(no_state, "repo_id", "left_semi")
            .select("repo_id", "ref_order", "head_oid", F.lit(None).cast("string").alias("exclude_oid"))
        )
        plan = plan.unionByName(fresh)
    plan = checkpoint_frame(plan, small=True)
    heads = all_resolved.filter("resolved").select("repo_id", F.col("head_oid").alias("oid"))
    bad = checkpoint_frame(walks.incomplete(commits, heads).select("repo_id").distinct(), small=True)
    selected = commit_ranges(commits, plan, block_rows).join(bad, "repo_id", "left_anti")

    unsupported = validate_repositories(repos).select("repo_id")
    diags = (
        _diag(unsupported, "unsupported_format", "error")
        .unionByName(_diag(invalid, "invalid_state", "error"))
        .unionByName(_diag(no_state, "missing_state", "warning" if missing_state == "snapshot" else "error"))
        .unionByName(_diag(all_resolved.filter(~F.col("resolved")), "missing_ref", "warning", "ref"))
        .unionByName(_diag(stale.join(bounds.select("repo_id", "ref_order", "ref"), ["repo_id", "ref_order"]), "stale_boundary", "warning", "ref"))
        .unionByName(_diag(all_resolved.filter(F.col("resolved") & (F.col("ref_type") != "branch")), "static_ref", "warning", "ref"))
        .unionByName(_diag(bad, "incomplete_history", "error"))
    )
    failed = unsupported.unionByName(invalid.select("repo_id")).unionByName(bad)
    if missing_state == "error":
        failed = failed.unionByName(no_state)
    succeeded = resolved.filter("resolved").select("repo_id").distinct().join(failed, "repo_id", "left_anti")
    return IncrementalRun(selected, resolved, bounds, stale, diags, succeeded)
