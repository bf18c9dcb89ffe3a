"""Sizes of many histories of a repository, and what pairs of them have apart and in common.

A commit carries one bit per pair whose tips reach it, so one pass over a repository serves a thousand
pairs.  Only their counts leave the pass: no row is made for a tip and a commit of its history.
The pass goes down the slices of :func:`commitflow.operators.walks.commit_facts`, newest first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitflow.operators.walks import commit_facts
from commitflow.session import checkpoint_frame, small_side

PAIRS_AT_ONCE = 1024
_COUNTS = ["ahead", "merges", "roots", "behind"]
_MASKS = ["left", "right", "below"]
_STEP = "repo_id long, part long, oid string, left string, right string, below string, key long, ahead long, merges long, roots long, behind long, base string"


class _BitCounts:
    """How often each bit is set in the masks added."""

    def __init__(self, width: int):
        self.n_bytes = -(-width // 8)
        self.total = np.zeros(self.n_bytes * 8, np.int64)
        self.held: list[bytes] = []

    def add(self, mask: int) -> None:
        if mask:
            self.held.append(mask.to_bytes(self.n_bytes, "little"))
            if len(self.held) == 4096:
                self.flush()

    def flush(self) -> np.ndarray:
        masks = np.frombuffer(b"".join(self.held), np.uint8).reshape(-1, self.n_bytes)
        self.total += np.unpackbits(masks, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        self.held = []
        return self.total


def _count_slice(edges: pd.DataFrame, front: pd.DataFrame) -> pd.DataFrame:
    """Counts of each pair within one slice, and the commits of lower slices that it leads to."""
    names = ["repo_id", "part", "oid", *_MASKS, "key", *_COUNTS, "base"]
    if edges.empty or front.empty:
        return pd.DataFrame(columns=names)
    repo_id, part = int(front["repo_id"].iloc[0]), int(front["part"].iloc[0])
    reached: dict[str, tuple[int, int, int]] = {}

    def reach(oid: str, left: int, right: int, below: int) -> None:
        old = reached.get(oid)
        reached[oid] = (left, right, below) if old is None else (old[0] | left, old[1] | right, old[2] | below)

    for oid, *masks in zip(front["oid"], *(front[c] for c in _MASKS)):
        reach(oid, *(int(mask, 16) for mask in masks))
    width = max((left | right).bit_length() for left, right, _ in reached.values())
    ahead, merges, roots, behind = counts = [_BitCounts(width) for _ in _COUNTS]
    bases: dict[int, str] = {}
    edges = edges.sort_values("generation", ascending=False)
    for oid, parents in zip(edges["oid"], edges["parents"]):
        if oid not in reached:
            continue
        left, right, below = reached.pop(oid)
        shared, own = left & right, left & ~right
        ahead.add(own)
        behind.add(right & ~left)
        if len(parents) != 1:
            (merges if len(parents) else roots).add(own)
        fresh = shared & ~below  # pairs whose histories first meet here
        while fresh:
            bit = (fresh & -fresh).bit_length() - 1
            bases[bit] = min(oid, bases.get(bit, oid))
            fresh &= fresh - 1
        for parent in parents:
            reach(parent, left, right, below | shared)
    totals = np.stack([c.flush() for c in counts], axis=1)
    first = part * PAIRS_AT_ONCE + 1
    rows = [(repo_id, part, None, None, None, None, first + bit, *map(int, totals[bit]), bases.get(bit)) for bit in range(width) if totals[bit].any() or bit in bases]
    if edges["slice"].iloc[0] > 0:  # otherwise what is left is absent from the table
        rows += [(repo_id, part, oid, *(f"{mask:x}" for mask in masks), *[None] * 6) for oid, masks in reached.items()]
    # Whole numbers stay whole beside nulls.
    return pd.DataFrame(rows, columns=names, dtype=object).astype({c: "Int64" for c in ("repo_id", "part", "key", *_COUNTS)})


def compare_histories(commits: DataFrame, pairs: DataFrame, **kw) -> DataFrame:
    """``(repo_id, key, ahead, merges, roots, behind, base)`` of ``pairs (repo_id, key, left, right)``.

    ``key`` numbers the pairs of a repository from 1.  ``ahead`` counts the commits that only ``left``
    reaches, ``merges`` and ``roots`` those among them with several and with no parents, ``behind`` the
    commits that only ``right`` reaches.  ``base`` is the smallest of the lowest common ancestors.  A tip
    that is null or no commit reaches nothing; a pair of two such tips has no row.
    """
    facts = commit_facts(commits, **kw)
    places = facts.select("repo_id", "oid", "slice")
    tips = pairs.select("repo_id", "key", F.posexplode(F.array("left", "right")).alias("side", "oid")).where("oid is not null")
    placed = places.join(small_side(checkpoint_frame(tips, small=True)), ["repo_id", "oid"])
    bit = (F.col("key") - 1) % PAIRS_AT_ONCE
    mask = F.concat(F.element_at(F.array(*map(F.lit, "1248")), (bit % 4 + 1).cast("int")), F.repeat(F.lit("0"), F.floor(bit / 4).cast("int")))
    sides = [F.when(F.col("side") == n, mask).otherwise("0").alias(c) for n, c in enumerate(("left", "right"))]
    part = F.floor((F.col("key") - 1) / PAIRS_AT_ONCE).alias("part")
    pending = checkpoint_frame(placed.select("repo_id", "oid", "slice", part, *sides, F.lit("0").alias("below")), small=True)
    group = ["repo_id", "slice", "part"]
    result = None
    while True:
        ranked = pending.withColumn("top", F.max("slice").over(Window.partitionBy("repo_id", "part")))
        front = ranked.where("slice = top").select(*group, "oid", *_MASKS)
        near = facts.join(front.select(*group).distinct(), ["repo_id", "slice"])
        # Fresh aliases keep the two cogrouped sides apart, as they share columns.
        near = near.select(*(F.col(c).alias(c) for c in (*group, "oid", "parents", "generation")))
        out = checkpoint_frame(near.groupBy(*group).cogroup(front.groupBy(*group)).applyInPandas(_count_slice, _STEP))
        counted = out.where("key is not null").select("repo_id", "key", *_COUNTS, "base")
        result = counted if result is None else result.unionByName(counted)
        later, rest = out.where("key is null").select("repo_id", "part", "oid", *_MASKS), ranked.where("slice < top").drop("top")
        if later.isEmpty() and rest.isEmpty():
            break
        pending = checkpoint_frame(rest.unionByName(places.join(small_side(later, 100_000), ["repo_id", "oid"])))
    return result.groupBy("repo_id", "key").agg(*(F.sum(c).alias(c) for c in _COUNTS), F.min("base").alias("base"))
