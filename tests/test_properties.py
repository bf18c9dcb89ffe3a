"""Property tests: the distributed operators against naive single-process versions."""

from __future__ import annotations

import random
import time
import tracemalloc

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from commitflow.operators import graph

from helpers import commits_df, oid

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@st.composite
def dags(draw):
    """A random commit DAG: each commit's parents are earlier commits (or missing ones)."""
    n = draw(st.integers(min_value=1, max_value=25))
    spec = {}
    for i in range(n):
        k = draw(st.integers(min_value=0, max_value=min(i, 3)))
        parents = draw(st.lists(st.integers(min_value=0, max_value=i - 1), min_size=k, max_size=k, unique=True)) if i else []
        if draw(st.integers(min_value=0, max_value=9)) == 0:
            parents.append(1000 + i)  # a parent outside the table, as in a shallow history
        spec[str(i)] = [str(p) for p in parents]
    seeds = draw(st.lists(st.integers(min_value=0, max_value=n - 1), min_size=1, max_size=3))
    return spec, [str(s) for s in seeds]


def naive_depths(spec, seed):
    depth, frontier, d = {}, [seed], 0
    while frontier:
        nxt = []
        for x in frontier:
            if x in depth or x not in spec:
                continue
            depth[x] = d
            nxt.extend(spec[x])
        frontier, d = nxt, d + 1
    return depth


@SLOW
@given(case=dags(), block_rows=st.sampled_from([1, 3, 1000]))
def test_closure_matches_breadth_first_search(spark, case, block_rows):
    spec, seeds = case
    commits = commits_df(spark, spec)
    seed_df = spark.createDataFrame([(1, i, oid(s)) for i, s in enumerate(seeds)], "repo_id bigint, key bigint, oid string")
    got = {(r["key"], r["oid"], r["depth"]) for r in graph.reachable(commits, seed_df, block_rows=block_rows).collect()}
    expected = {(i, oid(x), d) for i, s in enumerate(seeds) for x, d in naive_depths(spec, s).items()}
    assert got == expected


@SLOW
@given(case=dags(), block_rows=st.sampled_from([2, 1000]))
def test_first_reaching_label_is_smallest(spark, case, block_rows):
    spec, seeds = case
    commits = commits_df(spark, spec)
    seed_df = spark.createDataFrame([(1, i, oid(s)) for i, s in enumerate(seeds)], "repo_id bigint, label bigint, oid string")
    got = {r["oid"]: r["label"] for r in graph.first_reaching(commits, seed_df, block_rows=block_rows).collect()}
    expected = {}
    for i, s in enumerate(seeds):
        for x in naive_depths(spec, s):
            expected.setdefault(oid(x), i)
    assert got == expected


def lcs_table(a, b):
    t = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a)):
        for j in range(len(b)):
            t[i + 1][j + 1] = t[i][j] + 1 if a[i] == b[j] else max(t[i][j + 1], t[i + 1][j])
    return t[len(a)][len(b)]


texts = st.lists(st.sampled_from(["a\n", "b\n", "c\n", "a\r\n", "a", "\n", "é\n"]), max_size=30).map(lambda xs: "".join(xs).encode())


items = st.lists(st.integers(min_value=0, max_value=4), max_size=30)


def naive_files(sizes, max_bytes, max_lines):
    out, seq, nb, nl = [], 1, 0, 0
    for s in sizes:
        out.append(seq)
        nb, nl = nb + s, nl + 1
        if (max_bytes and nb >= max_bytes) or (max_lines and nl >= max_lines):
            seq, nb, nl = seq + 1, 0, 0
    return out


def test_prepared_graph_follows_new_table_files(spark, tmp_path):
    """A closure over a table that gains files sees the new commits, never a stale graph."""
    from commitflow.operators import graph
    from commitflow.sources.tables import SCHEMAS
    from helpers import oid, person

    folder = str(tmp_path / "commits.parquet")
    first = [(1, oid("a"), oid("ta"), "a", person(), person(), []), (1, oid("b"), oid("tb"), "b", person(), person(), [oid("a")])]
    spark.createDataFrame(first, SCHEMAS["commits"]).write.parquet(folder)
    seeds = spark.createDataFrame([(1, 0, oid("c"))], "repo_id long, key long, oid string")

    def reached():
        commits = spark.read.schema(SCHEMAS["commits"]).parquet(folder).dropDuplicates(["repo_id", "oid"])
        return sorted(r.oid for r in graph.reachable(commits, seeds).collect())

    assert reached() == []
    later = [(1, oid("c"), oid("tc"), "c", person(), person(), [oid("b")])]
    spark.createDataFrame(later, SCHEMAS["commits"]).write.mode("append").parquet(folder)
    assert reached() == sorted([oid("a"), oid("b"), oid("c")])
