"""Exact top-k search by inner product over an index of pivots and distances."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitflow.llm.vectors import finite, matrix
from commitflow.session import checkpoint_frame

SAFE = float(1 << 53)


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, embedding)`` -> ``(vec_id, q)`` with floor(scale * x) per component, without rows that aren't finite."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(F.col("vec_id").isNotNull() & finite("embedding")).select("vec_id", scaled.alias("q"))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products, by floating-point multiplication where that is exact."""
    top = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if top < SAFE:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class PivotSpace:
    """Distances in a space where the nearest vectors are those of the largest inner product.

    Candidates get one more component that brings them all to the norm ``longest``; queries
    get zero there.  Then distance squared = |q|^2 + longest^2 - 2 * inner product.
    """

    def __init__(self, pivots: np.ndarray, longest: float):
        self.longest = longest
        self.pivots = self.lifted(pivots.astype(np.float64))

    def lifted(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.longest**2 - (x * x).sum(1)))
        return np.hstack([x, rest[:, None]])

    def to_pivots(self, x: np.ndarray) -> np.ndarray:
        """Distances of rows (with their last component) to every pivot."""
        square = (x * x).sum(1)[:, None] + (self.pivots**2).sum(1) - 2 * x @ self.pivots.T
        return np.sqrt(np.maximum(0, square))


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the ``k`` best of ``scores``, equal ones by smaller id; ``ids`` ascend."""
    if scores.shape[1] > 4 * k:
        bound = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
        row, col = np.nonzero(scores >= bound[:, None])
        order = np.lexsort((col, -scores[row, col], row))
        row, col = row[order], col[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        row, col = row[place < k], col[place < k]
        return row, col
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.repeat(np.arange(len(scores)), order.shape[1]), order.ravel()


def exact_top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 32, rings: int = 32, pack: int = 4096, query_block: int = 1024
) -> DataFrame:
    """``(vec_id, q)`` integer vectors -> ``(query_id, rank, vec_id, score)``, the ``k`` best of all other rows per query.

    Index: the space is cut around ``pivots`` sampled vectors; a vector is filed under its
    nearest pivot and the ring its distance falls in, in packs of up to ``pack`` rows.
    Search, in two expansions: each query first reads the rings nearest to it until they hold
    enough rows, which gives it a k-th best score.  Then it reads every further ring that the
    triangle inequality can't rule out against that score.  Queries travel in blocks.  What
    the driver sees is a count per ring (``pivots`` x ``rings`` rows) and the pivots.
    Vectors of unequal length compare as if zeros followed the shorter one.  Equal scores go
    to the smaller ``vec_id``.  Where several rows have a query's ``vec_id``, the one of the smallest
    vector asks, and none of them is a candidate; other repeated rows are candidates each.  An
    empty table gives no rows.
    """
    facts = vectors.agg(F.max(F.size("q")), F.max(F.aggregate("q", F.lit(0.0), lambda s, x: s + x.cast("double") * x)), F.count("*")).first()
    result = "query_id long, rank int, vec_id long, score long"
    if not facts[2]:
        return vectors.sparkSession.createDataFrame([], result)
    width, longest = max(1, facts[0]), float(np.sqrt(facts[1])) + 1e-6
    sampled = vectors.select("q").orderBy(F.xxhash64("vec_id")).limit(pivots).toArrow()["q"].combine_chunks()
    space = PivotSpace(matrix(sampled, width), longest)
    ring_width = 2 * longest / rings + 1e-9

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = space.to_pivots(space.lifted(matrix(batch.column(1), width)))
            near = away.argmin(1)
            distance = away[np.arange(len(away)), near]
            ring = (near * rings + np.minimum(distance // ring_width, rings - 1)).astype(np.int32)
            yield pa.record_batch([*batch.columns, pa.array(ring), pa.array(distance)], ["vec_id", "q", "ring", "distance"])

    filed = checkpoint_frame(vectors.select("vec_id", "q").mapInArrow(file, "vec_id long, q array<long>, ring int, distance double"))
    stats = filed.groupBy("ring").agg(F.count("*").alias("n"), F.min("distance").alias("lo"), F.max("distance").alias("hi")).toArrow().sort_by("ring")
    ring, n, lo, hi = (stats[c].to_numpy() for c in ("ring", "n", "lo", "hi"))

    def ring_bounds(q: np.ndarray) -> np.ndarray:
        """Least possible distance from each query to the vectors of each ring."""
        away = space.to_pivots(np.hstack([q, np.zeros((len(q), 1))]))[:, ring // rings]
        return np.maximum(0, np.maximum(lo - away, away - hi))

    def packed(rows: DataFrame, key: str, size: int, *fields: str) -> DataFrame:
        """Rows gathered into packs of about ``size`` under ``key``, dealt by a hash so that no key fills one task."""
        counts = rows.groupBy(key).agg(F.ceil(F.count("*") / size).alias("packs"))
        dealt = rows.join(F.broadcast(counts), key).withColumn("pack", F.pmod(F.xxhash64("vec_id", F.lit(3)), "packs"))
        return dealt.groupBy(key, "pack").agg(F.sort_array(F.collect_list(F.struct("vec_id", "q", *fields))).alias("rows"))

    def route(first: bool):
        """Blocks of queries with the rings they have to read now."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k_row in range(batch.num_rows):
                    part = batch.slice(k_row, 1)
                    rows = part.column(0).flatten()
                    q = matrix(rows.field("q"), width)
                    bounds = ring_bounds(q)
                    order = np.argsort(bounds, axis=1, kind="stable")
                    enough = np.cumsum(n[order], axis=1) - n[order] <= 4 * k  # the query itself may be among them
                    near = np.zeros(bounds.shape, bool)
                    np.put_along_axis(near, order, enough, 1)
                    seen = near.any(0)
                    if first:
                        wanted = seen
                    else:
                        floor = rows.field("floor").to_numpy(zero_copy_only=False).astype(np.float64)
                        reach = np.sqrt(np.maximum(0, (q * q).sum(1) + longest**2 - 2 * np.nan_to_num(floor, nan=-np.inf)))
                        wanted = (bounds <= reach[:, None] * (1 + 1e-9) + 1e-6).any(0) & ~seen
                    rings_now = ring[wanted]
                    take = pa.array(np.zeros(len(rings_now), np.int32))
                    yield pa.record_batch([pa.array(rings_now), part.column(0).take(take)], ["ring", "queries"])

        return run

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asked, rows = (batch.column(c).slice(row, 1).flatten() for c in (0, 1))
                q_ids, ids = (x.field("vec_id").to_numpy() for x in (asked, rows))
                scores = _products(matrix(asked.field("q"), width, np.int64), matrix(rows.field("q"), width, np.int64))
                own = q_ids[:, None] == ids
                scores[own] = 1 - (1 << 63)  # below all others
                i, j = _top(ids, scores, k)
                other = ~own[i, j]
                i, j = i[other], j[other]
                yield pa.record_batch([pa.array(q_ids[i]), pa.array(ids[j]), pa.array(scores[i, j])], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def search(blocks: DataFrame, first: bool) -> DataFrame:
        routed = blocks.select("rows").mapInArrow(route(first), f"ring int, queries {query_type}")
        # Unhinted, Spark takes one side for small and sends all its vectors through the driver.
        met = routed.join(packs.hint("merge"), "ring").select("queries", "rows").mapInArrow(compare, "query_id long, vec_id long, score long")
        return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    packs = checkpoint_frame(packed(filed, "ring", pack).select("ring", "rows"))
    query_type = "array<struct<vec_id:bigint,q:array<bigint>,floor:bigint>>"
    asked = filed.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
    asked = asked.groupBy("vec_id").agg(F.min(F.struct("q", "ring")).alias("one")).select("vec_id", "one.*")
    asked = asked.select("vec_id", "q", F.floor(F.col("ring") / rings).alias("pivot"))  # queries of a block need like rings

    unbounded = asked.withColumn("floor", F.lit(None).cast("long"))
    nearest = checkpoint_frame(search(packed(unbounded, "pivot", query_block, "floor"), True))
    floors = nearest.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    further = search(packed(asked.join(floors, "vec_id", "left"), "pivot", query_block, "floor"), False)
    both = nearest.drop("rank").union(further.drop("rank")).withColumn("rank", F.row_number().over(best))
    return both.where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
