"""Ranges and merge bases by pruned walks, against plain set differences; and how much history a walk visits."""

import random

import pytest
from helpers import person

from commitflow.operators import history_counts
from commitflow.sources.tables import SCHEMAS


def random_history(n, seed):
    """Parents of made-up commits c0, c1, ...: lines, merges, several roots, and now and then a missing parent."""
    r = random.Random(seed)
    parents = {}
    for i in range(n):
        several = r.sample(range(max(0, i - 12), i), min(i, r.choice([0, 1, 1, 1, 1, 2, 3]) if r.random() < 0.9 else 1))
        parents[f"c{i:04d}"] = [f"c{p:04d}" for p in several] + (["gone"] if r.random() < 0.02 else [])
    return parents


def history_of(parents, tip):
    found, stack = set(), [tip]
    while stack:
        oid = stack.pop()
        if oid in parents and oid not in found:
            found.add(oid)
            stack += parents[oid]
    return found


def lowest(parents, common):
    return common - {p for oid in common for p in parents[oid]}


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 40, "slice_rows": 17}])
def test_compared_histories_equal_set_differences(spark, monkeypatch, sizes):
    monkeypatch.setattr(history_counts, "PAIRS_AT_ONCE", 16)
    parents = random_history(150, seed=6)
    commits = spark.createDataFrame([(1, oid, "t", "", person(), person(), above) for oid, above in parents.items()], SCHEMAS["commits"])
    r, names = random.Random(2), sorted(parents)
    pairs = [(1, key, r.choice([*names, None]), r.choice([*names, None, "gone"])) for key in range(1, 41)]
    found = history_counts.compare_histories(commits, spark.createDataFrame(pairs, "repo_id long, key long, left string, right string"), **sizes)
    expected = set()
    for _, key, a, b in pairs:
        left, right = history_of(parents, a), history_of(parents, b)
        n_parents = [len(parents[oid]) for oid in left - right]
        counts = len(n_parents), sum(n > 1 for n in n_parents), n_parents.count(0), len(right - left)
        if left or right:
            expected.add((1, key, *counts, min(lowest(parents, left & right), default=None)))
    assert {tuple(row) for row in found.collect()} == expected


def test_counting_histories_makes_a_row_per_tip_not_per_commit():
    import pandas as pd

    line = [f"c{i:04d}" for i in range(2000)]
    edges = pd.DataFrame({"slice": 0, "oid": line, "parents": [[], *([oid] for oid in line[:-1])], "generation": range(1, 2001)})
    tips = pd.DataFrame({"repo_id": 1, "part": 0, "oid": line[-50:], "left": [f"{1 << i:x}" for i in range(50)], "right": "0", "below": "0"})
    found = history_counts._count_slice(edges, tips)
    assert found["ahead"].tolist() == list(range(1951, 2001))
