"""Reachability over commit graphs: ancestor closure and shared-history dedup.

Histories are deep and narrow, so one join per generation would need as many Spark jobs
as the longest path.  Instead the closure is partition-centric (Tian et al., "From 'Think
Like a Vertex' to 'Think Like a Graph'", PVLDB 7(3), 2013):

1. The distinct commits of each repository are cut into blocks of at most ``block_rows``
   commits by committer time.  A typical repository is one block; only a very large one
   (a monorepo) is cut, so no task ever holds an unbounded group.
2. Each round cogroups every block with the frontier routed to it and closes the frontier
   inside the block with an in-memory breadth-first search (pandas in, pandas out).
3. Parents that leave the block become the next frontier, minus what was already reached
   at an equal or better value.  The round's output is checkpointed, so lineage stays
   short and a lost executor only repeats one round.

A fleet of one-block repositories finishes in one round.

Seeds are ``(repo_id, key, oid, value)`` rows.  Two tracking modes share the engine:

- ``depth``: every key is closed separately and ``value`` becomes the least number of
  parent steps from the seed (seeds start at 0).
- ``label``: the key is ignored and every commit gets the smallest seed ``value``
  (for example ``ref_order``) whose closure holds it.  This is the shared-history dedup
  of multi-ref extraction, and it costs one visit per commit instead of one per seed.
"""

from __future__ import annotations

from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commitflow.session import checkpoint_by, checkpoint_frame, prepared_once

DEFAULT_BLOCK_ROWS = 2_000_000

_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("repo_id", T.LongType()),
        T.StructField("key", T.LongType()),
        T.StructField("oid", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("exit", T.BooleanType()),
    ]
)


def commit_edges(commits: DataFrame) -> DataFrame:
    """Distinct ``(repo_id, oid, parents, epoch_s)`` of a commits table."""
    return commits.select(
        "repo_id", "oid", "parents", F.col("committer.epoch_s").alias("epoch_s")
    ).dropDuplicates(["repo_id", "oid"])


def assign_blocks(edges: DataFrame, block_rows: int) -> DataFrame:
    """Add ``block``: repositories over ``block_rows`` commits are cut into spans of time with about as many commits each."""
    size = edges.groupBy("repo_id").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("nblocks"))
    days = edges.join(size.where("nblocks > 1"), "repo_id").groupBy("repo_id", "nblocks", F.col("epoch_s").alias("at")).agg(F.count("*").alias("n"))
    up_to = Window.partitionBy("repo_id").orderBy("at")
    block = F.least(F.floor((F.sum("n").over(up_to) - F.col("n")) / block_rows), F.col("nblocks") - 1)
    spans = days.select("repo_id", F.col("at").alias("epoch_s"), block.alias("block"))
    cut = edges.join(size, "repo_id").join(spans, ["repo_id", "epoch_s"], "left")
    return cut.withColumn("block", F.coalesce("block", F.lit(0)).cast("long")).withColumn("nblocks", F.col("nblocks").cast("long"))


def prepared_graph(commits: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``(repo_id, block, oid, parents, nblocks)``: the commit graph ready for closures.

    Distinct commits with their block, hash-partitioned on ``(repo_id, block)`` and
    checkpointed.  The cogroup of every round needs exactly that partitioning, so a round
    shuffles only its frontier, never the graph.  The graph is prepared once per session
    and table version: a table that gains files is a new version.
    """

    def build(c: DataFrame) -> DataFrame:
        edges = assign_blocks(commit_edges(c), block_rows).select("repo_id", "block", "oid", "parents", "nblocks")
        return checkpoint_by(edges, "repo_id", "block")

    return prepared_once(commits, ("commit_graph", block_rows), build)


def _close_blocks(inc: int):
    """Per-block closure function for ``cogroup(...).applyInPandas``."""

    def close(edges: pd.DataFrame, front: pd.DataFrame) -> pd.DataFrame:
        if front.empty or edges.empty:
            return pd.DataFrame(columns=list(_RESULT_SCHEMA.fieldNames()))
        repo_id = int(edges["repo_id"].iloc[0])
        # In a repository that is one block, a parent outside the block is missing from
        # the table altogether, so there is nothing to route to another round.
        route_exits = int(edges["nblocks"].iloc[0]) > 1
        parents = dict(zip(edges["oid"], edges["parents"]))
        out_key, out_oid, out_val, out_exit = [], [], [], []
        for key, grp in front.groupby("key", sort=True):
            by_val: dict[int, list[str]] = {}
            for o, v in zip(grp["oid"], grp["value"]):
                by_val.setdefault(int(v), []).append(o)
            vals = sorted(by_val)
            best: set[str] = set()
            exited: dict[str, int] = {}
            i, cur, frontier = 0, 0, []
            while True:
                if not frontier:
                    if i >= len(vals):
                        break
                    cur = vals[i]
                while i < len(vals) and vals[i] == cur:
                    frontier.extend(by_val[vals[i]])
                    i += 1
                nxt = []
                for o in frontier:
                    if o in best:
                        continue
                    best.add(o)
                    out_key.append(key)
                    out_oid.append(o)
                    out_val.append(cur)
                    out_exit.append(False)
                    ps = parents.get(o)
                    if ps is None:
                        continue
                    for p in ps:
                        if p in parents:
                            if p not in best:
                                nxt.append(p)
                        elif route_exits and (p not in exited or exited[p] > cur + inc):
                            exited[p] = cur + inc
                frontier = nxt
                cur += inc
            for p, v in exited.items():
                out_key.append(key)
                out_oid.append(p)
                out_val.append(v)
                out_exit.append(True)
        return pd.DataFrame(
            {
                "repo_id": pd.Series([repo_id] * len(out_oid), dtype="int64"),
                "key": pd.Series(out_key, dtype="int64"),
                "oid": pd.Series(out_oid, dtype="object"),
                "value": pd.Series(out_val, dtype="int64"),
                "exit": pd.Series(out_exit, dtype="bool"),
            }
        )

    return close


def closure(
    commits: DataFrame,
    seeds: DataFrame,
    *,
    track: str = "depth",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Close ``seeds (repo_id, key, oid, value)`` over all parents within each repository.

    Returns ``(repo_id, key, oid, value)``: one row per reached commit and key (``depth``)
    or per reached commit with ``key`` 0 (``label``).  Seeds whose oid is not a commit of
    their repository reach nothing.  A parent absent from ``commits`` is not emitted.
    """
    if track not in ("depth", "label"):
        raise ValueError("track must be 'depth' or 'label'")
    inc = 1 if track == "depth" else 0
    edges = prepared_graph(commits, block_rows)
    block_map = edges.select("repo_id", "oid", "block")

    key = F.col("key").cast("long") if track == "depth" else F.lit(0).cast("long")
    frontier = (
        seeds.select("repo_id", key.alias("key"), "oid", F.col("value").cast("long").alias("value"))
        .join(block_map, ["repo_id", "oid"])
        .groupBy("repo_id", "key", "oid", "block")
        .agg(F.min("value").alias("value"))
    )

    reached_parts: list[DataFrame] = []
    for round_no in count():
        if round_no > 0:
            active = frontier.select("repo_id", "block").distinct()
            block_edges = edges.join(active, ["repo_id", "block"], "left_semi")
        else:
            block_edges = edges
        # Fresh aliases keep the two cogrouped sides apart: both descend from ``edges``.
        front = frontier.select(*[F.col(c).alias(c) for c in ("repo_id", "block", "key", "oid", "value")])
        out = (
            block_edges.groupBy("repo_id", "block")
            .cogroup(front.groupBy("repo_id", "block"))
            .applyInPandas(_close_blocks(inc), _RESULT_SCHEMA)
        )
        out = checkpoint_frame(out)
        reached = out.filter(~F.col("exit")).drop("exit")
        reached_parts.append(reached)
        if out.filter(F.col("exit")).isEmpty():
            break
        exits = out.filter(F.col("exit")).drop("exit").join(block_map, ["repo_id", "oid"])
        seen = _union_all(reached_parts).groupBy("repo_id", "key", "oid").agg(
            F.min("value").alias("seen_value")
        )
        frontier = (
            exits.groupBy("repo_id", "key", "oid", "block")
            .agg(F.min("value").alias("value"))
            .join(seen, ["repo_id", "key", "oid"], "left")
            .filter(F.col("seen_value").isNull() | (F.col("value") < F.col("seen_value")))
            .drop("seen_value")
        )
        frontier = checkpoint_frame(frontier)
        if frontier.isEmpty():
            break

    result = _union_all(reached_parts)
    if len(reached_parts) > 1:
        result = result.groupBy("repo_id", "key", "oid").agg(F.min("value").alias("value"))
    return result


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reachable(commits: DataFrame, seeds: DataFrame, **kw) -> DataFrame:
    """R(seed) per key: seeds ``(repo_id, key, oid)`` to ``(repo_id, key, oid, depth)``."""
    s = seeds.select("repo_id", "key", "oid", F.lit(0).alias("value"))
    return closure(commits, s, track="depth", **kw).withColumnRenamed("value", "depth").withColumn(
        "depth", F.col("depth").cast("int")
    )


def first_reaching(commits: DataFrame, seeds: DataFrame, **kw) -> DataFrame:
    """Smallest seed label whose closure holds each commit.

    Seeds ``(repo_id, label, oid)``; returns ``(repo_id, oid, label)`` over the union of
    all seeds' closures.
    """
    s = seeds.select("repo_id", F.lit(0).alias("key"), "oid", F.col("label").alias("value"))
    return closure(commits, s, track="label", **kw).select(
        "repo_id", "oid", F.col("value").alias("label")
    )


def missing_parents(commits: DataFrame) -> DataFrame:
    """``(repo_id, oid, missing_oid)``: parents named by a commit but absent from ``commits``."""
    edges = commit_edges(commits)
    named = edges.select("repo_id", "oid", F.explode("parents").alias("missing_oid"))
    known = edges.select("repo_id", F.col("oid").alias("missing_oid"))
    return named.join(known, ["repo_id", "missing_oid"], "left_anti")
