"""The table loader: counts, clean output, and jobs that read its output as it is."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from commitflow import jobs
from commitflow.functions.columns import is_sha1_oid
from commitflow.plans import extract
from commitflow.sources.tables import LOADED_TABLES, HistoryTables, table_path

OID_COLUMNS = {
    "commits": ["oid", "tree_oid"],
    "tree_entries": ["tree_oid", "oid"],
    "blobs": ["oid"],
    "refs": ["target_oid"],
    "tags": ["tag_oid", "target_oid"],
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_loader_counts_and_clean_output(spark, data_root, out_root, scale):
    src = os.path.join(data_root, scale)
    out = os.path.join(out_root, f"load-{scale}")
    stats = {r.table_name: r for r in jobs.load_history_tables(spark, src, out).collect()}
    assert set(stats) == set(LOADED_TABLES)
    con = duckdb.connect()
    for name, s in stats.items():
        path = table_path(src, name)
        read = con.execute(f"SELECT count(*) FROM read_parquet('{path}')").fetchall()[0][0]
        distinct = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM read_parquet('{path}'))").fetchall()[0][0]
        assert (s.rows_read, s.duplicates, s.rows_kept + s.rows_quarantined) == (read, read - distinct, distinct)
        kept = spark.read.parquet(table_path(os.path.join(out, "kept"), name))
        quarantined = spark.read.parquet(table_path(os.path.join(out, "quarantine"), name))
        assert kept.count() == s.rows_kept == kept.distinct().count()
        assert quarantined.count() == s.rows_quarantined
        assert quarantined.filter(F.col("failing_column").isNull()).isEmpty()
        ok = [is_sha1_oid(c) for c in OID_COLUMNS[name]]
        if name == "commits":
            ok.append(F.forall("parents", lambda p: is_sha1_oid(p)))
        cond = ok[0]
        for c in ok[1:]:
            cond = cond & c
        assert kept.filter(~cond).isEmpty()


def test_jobs_read_loaded_tables_without_repeats(spark, data_root, out_root):
    src = os.path.join(data_root, "odd")
    out = os.path.join(out_root, "load-for-jobs")
    stats = {r.table_name: r for r in jobs.load_history_tables(spark, src, out).collect()}
    raw = HistoryTables(spark, src)
    loaded = HistoryTables(spark, src, loaded_dir=os.path.join(out, "kept"))
    assert loaded.commits.count() == stats["commits"].rows_kept
    if stats["commits"].rows_quarantined == 0 and stats["refs"].rows_quarantined == 0 and stats["tags"].rows_quarantined == 0:
        def snapshot(t):
            sel = extract.snapshot_selection(t.repos, t.requests, t.refs, t.tags, t.commits)
            return sorted(map(tuple, sel.commits.select("repo_id", "oid", "ref_order").collect()))

        assert snapshot(loaded) == snapshot(raw)
