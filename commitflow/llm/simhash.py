"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitflow.llm.components import find_roots, merge_links
from commitflow.operators.components import connected_components
from commitflow.session import checkpoint_frame

SEED = 42
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def fingerprint(text: bytes, width: int = 3, window: int = 1 << 20) -> int:
    """SimHash of the word shingles of ``text``; zero if it has no word.

    Words end at ASCII white space and A-Z is lower-cased.  A text of fewer than ``width``
    words is one shingle.  The text is read in windows, so memory doesn't grow with it.
    """
    ones, total, carried, start = np.zeros(64, np.int64), 0, [], 0
    while start < len(text):
        cut = _SPACE.search(text, start + window)
        end = cut.start() if cut else len(text)
        words = carried + text[start:end].lower().split()
        start = end
        if len(words) < width:
            carried = words
            continue
        joined = memoryview(b" ".join(words))
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
        for k in range(0, len(hashes), 1 << 16):
            part = hashes[k : k + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
        carried = words[len(words) - width + 1 :]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(carried), SEED) if carried else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``(doc_id, text)`` -> ``(doc_id, fp)``, the fingerprint as a signed long.  A null text has no word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py() or b"", width) for x in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, fp long")


def near_pairs(fps: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j of fingerprints at most ``radius`` bits apart, for j before ``ends[i]`` at least.

    Bit b of 64 neighbouring fingerprints forms one word of plane b.  A fingerprint is
    compared with such a block by one exclusive-or per plane; carry-save counters add up its
    64 distances at once and overflow beyond the radius.  A block leaves the work when all
    its distances have overflowed.
    """
    n = len(fps)
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = fps
    planes = [np.packbits((padded >> np.uint64(b)).astype(np.uint8) & 1, bitorder="little").view("<u8") for b in range(64)]
    digits = radius.bit_length()
    begin = (1 << digits) - radius - 1
    asking, step = np.flatnonzero(ends - np.arange(n) > 1), 0
    while asking.size:
        asking = asking[(asking // 64 + step) * 64 < ends[asking]]
        for k in range(0, asking.size, 1 << 15):
            one = asking[k : k + (1 << 15)]
            block = one // 64 + step
            over = np.zeros(one.size, np.uint64)
            counts = [np.full(one.size, ALL if begin >> d & 1 else 0, np.uint64) for d in range(digits)]
            for b in range(64):
                carry = planes[b][block] ^ (np.uint64(0) - (fps[one] >> np.uint64(b) & np.uint64(1)))
                for d in range(digits):
                    counts[d], carry = counts[d] ^ carry, counts[d] & carry
                over |= carry
                if b % 8 == 7:
                    live = over != ALL
                    if not live.any():
                        break
                    if live.mean() < 0.8:
                        one, block, over, counts = one[live], block[live], over[live], [c[live] for c in counts]
            else:
                hits = np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                row, lane = np.nonzero(hits)
                i, j = one[row], block[row] * 64 + lane
                keep = (j > i) & (j < n)
                yield i[keep], j[keep]
        step += 1


def _links_of_runs(radius: int):
    """Arrow rows ``(cell, fp, node)`` sorted by cell -> ``(a, b)``: each node tied to the root of its links."""

    def close(cell: np.ndarray, fp: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        last = np.flatnonzero(np.append(cell[1:] != cell[:-1], True)) + 1
        ends = np.repeat(last, np.diff(last, prepend=0))
        root = np.arange(len(fp))
        for i, j in near_pairs(fp.view(np.uint64), ends, radius):
            merge_links(root, i, j)
        root = find_roots(root, root)
        tied = root != np.arange(len(fp))
        return pa.record_batch([pa.array(node[tied]), pa.array(node[root[tied]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate((h, c.to_numpy(zero_copy_only=False))) for h, c in zip(held, batch.columns, strict=True)]
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if whole >= 1 << 14:  # all cells but the last are complete
                yield close(*(h[:whole] for h in held))
                held = [h[whole:] for h in held]
        if len(held[0]):
            yield close(*held)

    return run


def near_fingerprints(distinct: DataFrame, radius: int = 2, run_rows: int = 1 << 16) -> DataFrame:
    """``(fp, node)``, one row per fingerprint -> ``(a, b)`` links that join all nodes within ``radius`` bits.

    The 64 bits fall into ``radius + 2`` blocks.  Two near fingerprints agree on two of them
    at least, so each fingerprint is filed once per pair of blocks.  A file of over
    ``run_rows`` fingerprints is cut into parts, and each pair of parts is compared in a
    task of its own.  Links come as a forest: at most one row for each fingerprint and file.
    """
    width = 64 / (radius + 2)
    edges = [round(k * width) for k in range(radius + 3)]
    block = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [(m | n) - (1 << 64 if (m | n) >> 63 else 0) for m, n in combinations(block, 2)]
    filed = distinct.dropna().select(
        "fp", "node", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m)) for m in masks))).alias("table", "key")
    )
    large = filed.groupBy("table", "key").count().where(F.col("count") > run_rows)
    large = large.select("table", "key", F.ceil(F.col("count") / run_rows).alias("parts"))
    part = F.pmod(F.xxhash64("fp", F.lit(7)), "parts")
    cells = (
        filed.join(large, ["table", "key"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(F.xxhash64("table", "key", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "fp", "node")
    )
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_links_of_runs(radius), "a long, b long")


def simhash_groups(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, text)`` -> ``(doc_id, fingerprint, component_id)``, one row per document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable by links, the document's own
    included.  Texts without a word (null, empty or blank) have fingerprint zero and are
    linked like any other.  A row without ``doc_id`` gets the component of its fingerprint,
    if any.  Equal fingerprints are compared once, whatever their number.
    """
    marked = checkpoint_frame(fingerprints(docs, width))
    nodes = marked.groupBy("fp").agg(F.min("doc_id").alias("node"))
    groups = connected_components(near_fingerprints(nodes, radius))
    named = nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
