"""Every job that SQL can state is compared with an independent DuckDB statement.

The statements live beside the jobs (``commitflow.jobs_sql`` and
``commitflow.streaming.ref_updates_sql``).  Both sides run over the same Parquet tables:
the smallest scale and a copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from commitflow import jobs
from commitflow import jobs_sql as q
from commitflow.streaming import ref_updates as stream_jobs
from commitflow.streaming import ref_updates_sql as qs

from helpers import HISTORY_TABLES, rows_of

CASES = {
    "split_messages": (jobs.split_messages, q.MESSAGE_PARTS_SQL),
    "local_timestamps": (jobs.local_timestamps, q.LOCAL_TIMESTAMPS_SQL),
    "repository_names": (jobs.repository_names, q.REPOSITORY_NAMES_SQL),
    "validate_repositories": (jobs.validate_repositories, q.UNSUPPORTED_FORMATS_SQL),
    "commit_records": (jobs.commit_records_job, q.COMMIT_RECORDS_SQL),
    "oid_shape_check": (jobs.oid_shape_check, q.MALFORMED_OIDS_SQL),
    "since_date_filter": (jobs.since_date_filter, q.COMMITS_AFTER_INSTANT_SQL),
    "output_file_names": (jobs.output_file_names, q.EXPORT_FILE_NAMES_SQL),
    "resolve_requested_refs": (jobs.resolve_requested_refs, q.RESOLVED_REQUESTS_SQL),
    "peel_tag_refs": (jobs.peel_tag_refs, q.PEELED_TAG_REFS_SQL),
    "dangling_refs": (jobs.dangling_refs, q.DANGLING_REFS_SQL),
    "binary_blob_flags": (jobs.binary_blob_flags, q.BINARY_BLOBS_SQL),
    "text_encoding_issues": (jobs.text_encoding_issues, q.TEXT_ENCODING_SQL),
    "commits_per_author_month": (jobs.commits_per_author_month, q.COMMITS_PER_AUTHOR_MONTH_SQL),
    "new_contributors_per_month": (jobs.new_contributors_per_month, q.NEW_CONTRIBUTORS_SQL),
    "timezone_mix": (jobs.timezone_mix, q.COMMITTER_OFFSETS_SQL),
    "clock_skew_commits": (jobs.clock_skew_commits, q.CLOCK_SKEW_SQL),
    "fork_shared_history": (jobs.fork_shared_history, q.SHARED_FORK_COMMITS_SQL),
    "fleet_repository_overview": (jobs.fleet_repository_overview, q.REPOSITORY_OVERVIEW_SQL),
    "validate_checkpoints": (jobs.validate_checkpoints, q.CHECKPOINT_VIOLATIONS_SQL),
    "largest_blobs_topk": (jobs.largest_blobs_topk, q.LARGEST_BLOBS_SQL),
    "rotate_by_lines": (jobs.rotate_by_lines, q.LINE_ROTATION_SQL),
    "conventional_commit_fields": (jobs.conventional_commit_fields, q.CONVENTIONAL_HEADERS_SQL),
    "commit_type_mix": (jobs.commit_type_mix, q.COMMIT_TYPE_SHARES_SQL),
    "custom_fields": (jobs.custom_fields, q.STATIC_FIELDS_SQL),
    "ancestor_closure": (jobs.ancestor_closure, q.ANCESTOR_CLOSURE_SQL),
    "dedupe_across_refs": (jobs.dedupe_across_refs, q.FIRST_REQUEST_PER_COMMIT_SQL),
    "reachable_counts_per_ref": (jobs.reachable_counts_per_ref, q.HISTORY_SIZE_PER_REF_SQL),
    "unreachable_commits": (jobs.unreachable_commits, q.UNREACHABLE_COMMITS_SQL),
    "snapshot_extract_commits": (jobs.snapshot_extract_commits, q.SNAPSHOT_COMMITS_SQL),
    "since_date_extract_commits": (jobs.since_date_extract_commits, q.SNAPSHOT_COMMITS_AFTER_INSTANT_SQL),
    "extract_all_branches": (jobs.extract_all_branches, q.ALL_BRANCH_COMMITS_SQL),
    "weekly_commit_cadence": (jobs.weekly_commit_cadence, q.WEEKLY_CADENCE_SQL),
    "merge_base_of_branches": (jobs.merge_base_of_branches, q.BRANCH_MERGE_BASES_SQL),
    "new_branch_boundaries": (jobs.new_branch_boundaries, q.CHECKPOINT_MERGE_BASE_SQL),
    "time_between_releases": (jobs.time_between_releases, q.RELEASE_INTERVALS_SQL),
    "since_ref_extract_commits": (jobs.since_ref_extract_commits, q.SINCE_REF_COMMITS_SQL),
    "extraction_boundaries": (jobs.extraction_boundaries, q.EXTRACTION_BOUNDARIES_SQL),
    "repair_stale_boundaries": (jobs.repair_stale_boundaries, q.STALE_BOUNDARIES_SQL),
    "commit_range": (jobs.commit_range, q.COMMIT_RANGES_SQL),
    "incremental_extract_commits": (jobs.incremental_extract_commits, q.INCREMENTAL_COMMITS_SQL),
    "files_at_ref_tips": (jobs.files_at_ref_tips, q.BRANCH_TIP_FILES_SQL),
    "first_parent_file_changes": (jobs.first_parent_file_changes, q.FIRST_PARENT_CHANGES_SQL),
    "hot_files_topk": (jobs.hot_files_topk, q.HOT_FILES_SQL),
    "empty_commits": (jobs.empty_commits, q.EMPTY_COMMITS_SQL),
    "snapshot_diagnostics": (jobs.snapshot_diagnostics, q.SNAPSHOT_DIAGNOSTICS_SQL),
    "lead_time_to_release": (jobs.lead_time_to_release, q.LEAD_TIME_SQL),
    "merge_cycle_time": (jobs.merge_cycle_time, q.MERGE_CYCLE_SQL),
    "files_changed_together": (jobs.files_changed_together, q.FILE_PAIRS_SQL),
    "contributor_identities": (jobs.contributor_identities, q.CONTRIBUTORS_SQL),
    "current_ref_tips_stream": (stream_jobs.current_ref_tips_stream, qs.CURRENT_REF_TIPS_SQL),
    "stream_commits_from_ref_updates": (stream_jobs.stream_commits_from_ref_updates, qs.PUSHED_COMMITS_SQL),
}

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for scale in SCALES:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in HISTORY_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_root, scale, t)}.parquet')")
        cons[scale] = con
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, duck, name, scale):
    job, sql = CASES[name]
    got = job(spark, os.path.join(data_root, scale)).toPandas()
    expected = duck[scale].execute(sql).df()
    assert list(got.columns) == list(expected.columns)
    assert rows_of(got) == rows_of(expected)
