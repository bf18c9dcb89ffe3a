"""Near-duplicate embeddings: a neighbour graph refined by NN-descent, with exact link counts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitflow.llm.components import find_roots, merge_links
from commitflow.llm.vectors import finite, matrix
from commitflow.operators.components import connected_components
from commitflow.session import checkpoint_frame

FOUND = "a long, b long, sim double, link boolean"


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True, initial=1e-300)  # else squares of very large or small numbers are lost
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _found(nodes: np.ndarray, sims: np.ndarray, k: int, threshold: float, floor: np.ndarray | None = None) -> list[np.ndarray]:
    """What one block of vectors shows: the ``k`` nearest of each as neighbours, and its links as a forest."""
    own = np.arange(len(nodes))
    root = own.copy()
    i, j = np.nonzero(np.triu(sims >= threshold, 1))
    merge_links(root, i, j)
    root = find_roots(root, root)
    tied = root != own
    np.fill_diagonal(sims, -np.inf)
    k = min(k, len(nodes) - 1)
    near = np.argpartition(-sims, k - 1, axis=1)[:, :k] if 0 < k < len(nodes) - 1 else np.argsort(-sims, axis=1)[:, :k]
    a, b, s = np.repeat(own, k), near.ravel(), np.take_along_axis(sims, near, 1).ravel()
    if floor is not None:
        better = s > floor[a]
        a, b, s = a[better], b[better], s[better]
    links = np.repeat([False, True], [len(a), tied.sum()])
    return [nodes[np.concatenate((a, own[tied]))], nodes[np.concatenate((b, root[tied]))], np.concatenate((s, np.ones(tied.sum()))), links]


def _runs(key: np.ndarray) -> list[tuple[int, int]]:
    ends = np.flatnonzero(np.append(key[1:] != key[:-1], True)) + 1 if len(key) else np.zeros(0, int)
    return list(zip(np.concatenate(([0], ends[:-1])).tolist(), ends.tolist(), strict=True)) if len(ends) else []


def _whole_keys(batches: Iterator[pa.RecordBatch], least: int = 4096) -> Iterator[pa.RecordBatch]:
    """Batches cut anew so that rows of equal first column, which follow each other, stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < least:
            continue
        table = pa.concat_batches(held)
        key = table.column(0).to_numpy()
        start = int(np.flatnonzero(np.append(True, key[1:] != key[:-1]))[-1])
        if start:
            yield table.slice(0, start)
        held = [table.slice(start)]
    if held and sum(b.num_rows for b in held):
        yield pa.concat_batches(held)


def _first_lists(nodes: DataFrame, width: int, seed: int, block: int, k: int, threshold: float) -> DataFrame:
    """Neighbours of each vector among those that lie on the same sides of random planes.

    Rows are ordered by their sides and cut into blocks of ``block`` rows, so that a crowd of
    like vectors spreads over many blocks.
    """
    planes = np.random.default_rng(seed).standard_normal((width, 40))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = matrix(batch.column(1), width) @ planes > 0
            code = signs @ (1 << np.arange(40, dtype=np.int64)[::-1])
            yield pa.record_batch([*batch.columns, pa.array(code)], ["node", "v", "code"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def show(rows: pa.RecordBatch) -> pa.RecordBatch:
            unit = _unit(matrix(rows.column(1), width))
            return pa.record_batch([pa.array(c) for c in _found(rows.column(0).to_numpy(), unit @ unit.T, k, threshold)], ["a", "b", "sim", "link"])

        held = None
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            while held.num_rows >= 2 * block:
                yield show(held.slice(0, block))
                held = held.slice(block)
        if held is not None and held.num_rows:
            for at in range(0, held.num_rows, block):
                yield show(held.slice(at, block))

    ordered = nodes.select("node", "v").mapInArrow(sides, "node long, v array<double>, code long").repartitionByRange("code", "node")
    return ordered.sortWithinPartitions("code", "node").select("node", "v").mapInArrow(compare, FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest neighbours of each node among all found, with ``age`` 1 for those that are new."""
    one = found.groupBy("a", "b").agg(F.max("sim").alias("sim"), F.min("age").alias("age"))
    return one.withColumn("place", F.row_number().over(Window.partitionBy("a").orderBy(F.desc("sim"), "b"))).where(F.col("place") <= k)


def _descend(lists: DataFrame, nodes: DataFrame, width: int, k: int, threshold: float) -> DataFrame:
    """Compare the neighbours of each node, in either direction, with each other."""
    back = Window.partitionBy("b").orderBy(F.desc("sim"), "a")
    reverse = lists.withColumn("n", F.row_number().over(back)).where(F.col("n") <= k)  # lists[b] reaches the others
    floors = lists.groupBy("a").agg(F.when(F.count("*") >= k, F.min("sim")).alias("floor"))
    members = (
        lists.select(F.col("a").alias("hub"), F.col("b").alias("node"))
        .union(reverse.select(F.col("b").alias("hub"), F.col("a").alias("node")))
        .union(lists.select(F.col("a").alias("hub"), F.col("a").alias("node")))
        .distinct()
    )
    known = nodes.join(floors.withColumnRenamed("a", "node"), "node", "left").select("node", "v", F.coalesce("floor", F.lit(-2.0)).alias("floor"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_keys(batches):
            ids, floor, unit = rows.column(1).to_numpy(), rows.column(3).to_numpy(), _unit(matrix(rows.column(2), width))
            parts = [
                _found(ids[a:b], unit[a:b] @ unit[a:b].T, k, threshold, floor[a:b]) for a, b in _runs(rows.column(0).to_numpy()) if b - a > 1
            ]
            if parts:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], ["a", "b", "sim", "link"])

    met = members.join(known, "node").select("hub", "node", "v", "floor").repartition("hub").sortWithinPartitions("hub")
    return met.mapInArrow(compare, FOUND)


def _count_links(grouped: DataFrame, width: int, threshold: float, block: int) -> DataFrame:
    """``(node, v, weight, component)`` -> ``(node, others)``: the weight of all linked nodes of the same component.

    Components are cut into parts of about ``block`` nodes, and each pair of parts is compared in
    one place; only sums leave it.
    """
    sizes = grouped.groupBy("component").agg(F.ceil(F.count("*") / block).alias("parts"))
    part = F.pmod(F.xxhash64("node", F.lit(11)), "parts")
    cells = grouped.join(sizes, "component").withColumn("part", part).withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
    cells = cells.select(
        F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
        "node", "v", "weight", (F.col("part") > F.col("other")).alias("second"), (F.col("part") != F.col("other")).alias("mixed"),
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_keys(batches):
            ids, weight, unit = rows.column(1).to_numpy(), rows.column(3).to_numpy(), _unit(matrix(rows.column(2), width))
            second, mixed = (rows.column(c).to_numpy(zero_copy_only=False) for c in (4, 5))
            sums = np.zeros(len(ids), np.int64)
            for a, b in _runs(rows.column(0).to_numpy()):
                for at in range(a, b, 4096):
                    to = min(b, at + 4096)
                    near = unit[at:to] @ unit[a:b].T >= threshold
                    if mixed[a]:
                        near &= second[at:to, None] != second[a:b]
                    else:
                        near[np.arange(to - at), np.arange(at - a, to - a)] = False
                    sums[at:to] = near @ weight[a:b]
            yield pa.record_batch([pa.array(ids), pa.array(sums)], ["node", "others"])

    counted = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(count, "node long, others long")
    return counted.groupBy("node").agg(F.sum("others").alias("others"))


def _missed(n: int, grouped: DataFrame, width: int, threshold: float, sample: int) -> DataFrame:
    """Audit: links between a sample of the ``n`` nodes and all of them, as far as they join two components."""
    some = grouped.where(F.pmod(F.xxhash64("node", F.lit(17)), F.lit(max(1, n // (4 * sample)))) == 0)
    asked = some.orderBy(F.xxhash64("node", F.lit(13))).limit(sample).select("node", "v", "component").toArrow().combine_chunks()
    if not asked.num_rows:
        return grouped.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    asked_ids, asked_in = asked["node"].to_numpy(), asked["component"].to_numpy()
    queries = _unit(matrix(asked["v"].combine_chunks(), width))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, component = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            i, j = np.nonzero((_unit(matrix(batch.column(1), width)) @ queries.T >= threshold) & (component[:, None] != asked_in))
            yield pa.record_batch([pa.array(ids[i]), pa.array(asked_ids[j])], ["a", "b"])

    return grouped.select("node", "v", "component").mapInArrow(compare, "a long, b long")


def near_vectors(
    vectors: DataFrame, threshold: float = 0.9, k: int = 10, trees: int = 3, rounds: int = 6, block: int = 1024, audit: int = 1024, recall: float = 0.99
) -> DataFrame:
    """``(vec_id, embedding)`` -> ``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors``.

    Vectors link when their cosine, in double precision, is ``threshold`` or more.  Each
    vector starts with ``k`` neighbours from blocks of like vectors, and its neighbours'
    neighbours replace them as long as over 1% of the lists' entries change.  Every link met on the way
    counts, in the lists or not.  A list of links alone is saturated: there may be more than
    it holds.  Such lists grow to the vector's whole component, within which all links are
    counted exactly.  An audit then compares ``audit`` sampled vectors with all others; while
    the share of them with a missed link exceeds ``1 - recall``, new blocks and rounds follow.

    Equal vectors are compared once and counted in full.  Null and zero vectors and those with
    null or non-finite components link with nothing.  A shorter vector is taken to end in
    zeros.  Rows without ``vec_id`` have no links.
    """
    usable = F.col("vec_id").isNotNull() & finite("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"), F.coalesce(usable, F.lit(False)).alias("usable"))
    nodes = checkpoint_frame(rows.where("usable").groupBy("v").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight")))
    n, width = nodes.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()

    lists, links, seed = None, None, 0
    while n:
        first = None
        for seed in range(seed + 1, seed + 1 + trees):
            found = _first_lists(nodes, width, seed, block, k, threshold)
            first = found if first is None else first.union(found)
        found = checkpoint_frame(first)
        for _ in range(rounds):
            tied = found.where("link").select("a", "b")
            links = tied if links is None else links.union(tied)
            fresh = found.where("not link").select("a", "b", "sim", F.lit(1).alias("age"))
            lists = checkpoint_frame(_best(fresh if lists is None else fresh.union(lists.select("a", "b", "sim", F.lit(0).alias("age"))), k))
            if lists.agg(F.coalesce(F.avg("age"), F.lit(0.0))).first()[0] <= 0.01:
                break
            found = checkpoint_frame(_descend(lists, nodes, width, k, threshold))
        groups = connected_components(links)
        grouped = checkpoint_frame(nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
        missed = checkpoint_frame(_missed(n, grouped, width, threshold, audit), small=True)
        wrong = missed.select("b").distinct().count()
        links = links.union(missed)
        if wrong <= (1 - recall) * min(audit, n):
            break
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if wrong:
        groups = connected_components(links)
        grouped = checkpoint_frame(nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    alone = grouped.groupBy("component").count().where("count > 1").select("component")
    counts = _count_links(grouped.join(alone, "component"), width, threshold, block * 4)
    facts = grouped.join(counts, "node", "left").select(
        "v", F.col("component").alias("component_id"), (F.coalesce("others", F.lit(0)) + F.col("weight") - 1).alias("n_links")
    )
    linked = rows.where("usable").join(facts, "v").select("vec_id", "n_links", "component_id")
    single = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(single).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
