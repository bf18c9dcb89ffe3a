"""Small builders for hand-made history tables and result comparison."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from commitflow.sources.tables import SCHEMAS

HISTORY_TABLES = [
    "repos", "refs", "tags", "commits", "tree_entries", "blobs", "checkpoints", "requests", "ref_updates", "repo_labels",
]


def oid(name: str | int) -> str:
    """A well-formed 40-hex object id derived from a short name."""
    return str(name).encode().hex().ljust(40, "0")[:40]


def person(epoch_s: int = 1_700_000_000, offset_min: int = 0, name: str = "Ann", email: str = "ann@example.com"):
    return (name, email, epoch_s, offset_min)


def commits_df(spark: SparkSession, spec: dict, repo_id: int = 1, times: dict | None = None, trees: dict | None = None) -> DataFrame:
    """Commits from ``{name: [parent names]}``; committer time grows with insertion order."""
    rows = []
    for i, (name, parents) in enumerate(spec.items()):
        t = (times or {}).get(name, 1_600_000_000 + 60 * i)
        tree = (trees or {}).get(name, oid(f"t{name}"))
        rows.append((repo_id, oid(name), tree, f"commit {name}", person(t), person(t), [oid(p) for p in parents]))
    return spark.createDataFrame(rows, SCHEMAS["commits"])


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else round(float(v), 9)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == datetime.time() else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame) -> list:
    return sorted((tuple(norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)), key=repr)
