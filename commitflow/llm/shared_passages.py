"""Passages that occur more than once in a corpus: seeds picked from shared word runs, extended both ways."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitflow.session import fresh_output_dir

BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2^64
MIX = np.uint64(0xD6E8FEB86659FD93)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTE = np.random.default_rng(35).integers(1 << 63, size=256, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    return np.cumprod(np.append(np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)), dtype=np.uint64)


def _prefix_hashes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of values times rising powers, from which the hash of any run follows, and the powers that shift it."""
    size = 1 << int(len(values)).bit_length()
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _powers(size, BASE)[: len(values)], dtype=np.uint64)))
    return sums, _powers(size, pow(BASE, -1, 1 << 64))


class Words:
    """The words of several texts in one row: ``data`` holds the texts' bytes and ``ends`` where each text ends."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        self.data = data
        gap = SPACE[data]
        first, last = ~gap, ~gap
        first[1:] &= gap[:-1]
        last[:-1] &= gap[1:]
        begins = np.concatenate(([0], ends[:-1]))[np.diff(ends, prepend=0) > 0]
        first[begins] = ~gap[begins]
        stops = ends[np.diff(ends, prepend=0) > 0] - 1
        last[stops] = ~gap[stops]
        self.start, self.stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.text = np.searchsorted(ends, self.start, "right")
        self.ends = np.searchsorted(self.text, np.arange(len(ends) + 1))

    def hashes(self, step: int = 1 << 20) -> np.ndarray:
        """A hash of each word, found for about ``step`` bytes at a time."""
        found, at = [np.zeros(0, np.uint64)], 0
        while at < len(self.start):
            until = max(at + 1, int(np.searchsorted(self.stop, self.start[at] + step)))
            base = self.start[at]
            sums, shift = _prefix_hashes(BYTE[self.data[base : self.stop[until - 1]]])
            start, stop = self.start[at:until] - base, self.stop[at:until] - base
            found.append(_mixed((sums[stop] - sums[start]) * shift[start] + (stop - start).astype(np.uint64)))
            at = until
        return np.concatenate(found)


class Seeds:
    """Every stretch of ``length`` words in a text, filed under the one run of words that is its seed.

    Of the runs of half its length in a stretch, the seed is the one with the smallest hash, the
    first of equal ones.  So equal stretches have equal seeds at equal places.  Neighbouring
    stretches mostly share their seed; together they are its surroundings: the text around the
    seed, extended left and right as far as it is the seed of what it lies in.
    """

    def __init__(self, words: Words, length: int):
        one = words.hashes()
        self.length, self.sums = length, [_prefix_hashes(_mixed(one + np.uint64(kind))) for kind in (1, 2)]
        run = (length + 1) // 2
        span = length - run + 1
        grams = np.arange(max(0, len(one) - run + 1))
        value = self.run_hash(grams, grams + run, 0)
        best, reach = grams, 1
        while reach < span:
            step = min(reach, span - reach)
            left, right = best[: len(best) - step], best[step:]
            best, reach = np.where(value[right] < value[left], right, left), reach + step
        starts = np.arange(max(0, len(one) - length + 1))
        starts = starts[words.text[starts] == words.text[starts + length - 1]]
        seed = best[starts]
        first = np.flatnonzero(np.diff(seed, prepend=-1))
        self.low = starts[first]
        self.high = self.low + np.diff(first, append=len(starts))  # stretches start at low <= start < high
        key = value[seed[first]]
        around = self.run_hash(self.low, self.high - 1 + length, 1)
        around = _mixed(around + (seed[first] - self.low).astype(np.uint64) * MIX + (self.high - self.low).astype(np.uint64))
        self.keys, self.at, times = np.unique(key, return_inverse=True, return_counts=True)
        self.around = np.zeros(len(self.keys), np.uint64)
        self.around[self.at] = around
        self.mixed = np.bincount(self.at, self.around[self.at] != around, minlength=len(times)) > 0
        self.again = times > 1

    def run_hash(self, start: np.ndarray, stop: np.ndarray, kind: int) -> np.ndarray:
        """Hash of the words ``start`` to ``stop``; the two kinds are independent."""
        sums, shift = self.sums[kind]
        return _mixed((sums[stop] - sums[start]) * shift[start])

    def stretches(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of all stretches whose seed is among ``chosen`` (one flag per key), and their keys' numbers."""
        rows = np.flatnonzero(chosen[self.at])
        n = self.high[rows] - self.low[rows]
        return np.arange(n.sum()) + np.repeat(self.low[rows] - n.cumsum() + n, n), np.repeat(self.at[rows], n)


def text_blocks(docs: DataFrame, most: int = 1 << 22) -> DataFrame:
    """``(doc_id, text)`` in compressed blocks of about ``most`` bytes: ``(block, doc_ids, ends, packed)``, stored for rereading."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, size, ids, texts = TaskContext.get().partitionId(), 0, 0, [], []
        codec = pa.Codec("zstd", compression_level=6)

        def block() -> pa.RecordBatch:
            packed = codec.compress(b"".join(texts), asbytes=True)
            columns = [pa.array([task << 32 | number]), pa.array([ids], pa.list_(pa.int64())), pa.array([np.cumsum([*map(len, texts)])]), pa.array([packed])]
            return pa.record_batch(columns, ["block", "doc_ids", "ends", "packed"])

        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                text = text.as_buffer().to_pybytes() if text.is_valid else b""
                if ids and size + len(text) > most:
                    yield block()
                    number, size, ids, texts = number + 1, 0, [], []
                ids.append(doc_id.as_py())
                texts.append(text)
                size += len(text) + 8
        if ids:
            yield block()

    spark, folder = docs.sparkSession, fresh_output_dir(docs.sparkSession, "texts")
    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "block long, doc_ids array<long>, ends array<long>, packed binary")
    packed.write.parquet(folder)
    return spark.read.parquet(folder)


def _unpacked(ends: pa.ListScalar, packed: pa.BinaryScalar) -> Words:
    ends = ends.values.to_numpy()
    data = pa.decompress(packed.as_buffer(), int(ends[-1]), "zstd") if ends[-1] else b""
    return Words(np.frombuffer(data, np.uint8), ends)


def repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """``(doc_id, text)`` -> ``(doc_id, n_words, passages, kept)``, one row per row of ``docs``.

    ``passages`` are the maximal stretches of words covered by runs of ``length`` words that also
    start elsewhere in the corpus, the same text included: ``(start, stop)`` in words.  ``kept``
    is the rest, joined by single spaces.  Words are divided by ASCII white space only and
    compared unchanged.  A null text has no words.

    Texts meet at shared seeds.  Where a seed has the same surroundings everywhere, the match
    extends over all of them.  Elsewhere it ends within them, and every run around the seed is
    compared.  Texts are never paired: a block of texts sends one row per distinct seed or run,
    so a passage in millions of texts costs a row per block.  Equality is that of 128 bits of hashes.
    """
    blocks = text_blocks(docs)

    def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *packed in zip(*batch.columns, strict=True):
                seeds = Seeds(_unpacked(*packed), length)
                number = np.arange(len(seeds.keys)) * 4 + seeds.again * 2 + seeds.mixed
                columns = [np.full(len(number), block.as_py()), number, seeds.keys.view(np.int64), seeds.around.view(np.int64)]
                yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["block", "number", "key", "around"])

    seeds = blocks.select("block", "ends", "packed").mapInArrow(find_seeds, "block long, number long, key long, around long")
    same = Window.partitionBy("key")
    again, mixed = F.col("number").bitwiseAND(2) > 0, F.col("number").bitwiseAND(1) > 0
    alike = (F.min("around").over(same) == F.max("around").over(same)) & ~F.max(mixed).over(same)
    shared = seeds.withColumn("alike", alike).withColumn("met", F.count("*").over(same)).where((F.col("met") > 1) | again)
    shared = shared.groupBy("block").agg(F.collect_list(F.struct(F.shiftright("number", 2).alias("i"), "alike")).alias("shared"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (block, *packed, _) in enumerate(zip(*batch.columns, strict=True)):
                seeds, told = Seeds(_unpacked(*packed), length), batch.column(3).slice(k, 1).flatten()
                i, alike = told.field("i").to_numpy(), told.field("alike").to_numpy(zero_copy_only=False)
                whole, part = np.zeros((2, len(seeds.keys)), bool)
                whole[i[alike]], part[i[~alike]] = True, True
                start, owner = seeds.stretches(part)
                keys, runs = seeds.keys[owner], seeds.run_hash(start, start + length, 1)
                order = np.lexsort((start, runs, keys))
                start, keys, runs = start[order], keys[order], runs[order]
                new = np.flatnonzero((np.diff(keys, prepend=~keys[:1]) != 0) | (np.diff(runs, prepend=~runs[:1]) != 0))
                known = seeds.stretches(whole)[0]  # matched already; a start given twice needs no partner
                starts = pa.array(np.concatenate((start, known, known[:1])), pa.int32())
                lists = pa.ListArray.from_arrays(pa.array([*new, len(start), *[len(starts)] * (len(known) > 0)], pa.int32()), starts)
                hashes = [np.append(x[new], np.uint64(block.as_py()))[: len(lists)].view(np.int64) for x in (keys, runs)]
                yield pa.record_batch([pa.array(np.full(len(lists), block.as_py())), *map(pa.array, hashes), lists], ["block", "key", "run", "starts"])

    near = blocks.select("block", "ends", "packed").join(shared, "block")
    runs = near.mapInArrow(extend, "block long, key long, run long, starts array<int>")
    runs = runs.withColumn("met", F.count("*").over(Window.partitionBy("key", "run"))).where((F.col("met") > 1) | (F.size("starts") > 1))
    repeated = runs.groupBy("block").agg(F.flatten(F.collect_list("starts")).alias("starts"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (_, *packed, starts) in enumerate(zip(*batch.columns, strict=True)):
                words = _unpacked(*packed)
                edge = np.zeros(len(words.start) + length + 1, np.int64)
                if starts.is_valid:
                    np.add.at(edge, starts.values.to_numpy(), 1)
                    np.add.at(edge, starts.values.to_numpy() + length, -1)
                gone = edge.cumsum()[: len(words.start)] > 0
                yield pa.record_batch([batch.column(0).slice(k, 1).flatten(), *_kept(words, gone)], ["doc_id", "n_words", "passages", "kept"])

    result = "doc_id long, n_words long, passages array<struct<start:int,stop:int>>, kept string"
    return blocks.join(repeated, "block", "left").select("doc_ids", "ends", "packed", "starts").mapInArrow(remove, result)


def _kept(words: Words, gone: np.ndarray) -> list[pa.Array]:
    """Per text its number of words, the stretches that are gone, and the other words joined by spaces."""
    new_text = np.diff(words.text, prepend=-1) > 0
    last = np.append(new_text[1:], True)[: len(gone)]
    first = np.flatnonzero(gone & (new_text | ~np.concatenate(([False], gone[:-1]))))
    stop = np.flatnonzero(gone & (last | ~np.append(gone[1:], False))) + 1
    base = words.ends[words.text[first]]
    spans = pa.StructArray.from_arrays([pa.array(first - base, pa.int32()), pa.array(stop - base, pa.int32())], ["start", "stop"])
    passages = pa.ListArray.from_arrays(pa.array(np.searchsorted(first, words.ends), pa.int32()), spans)
    # A word with another after it has white space behind it, which is kept as one space.
    rest = np.flatnonzero(~gone)
    more = np.diff(words.text[rest], append=-1) == 0
    data, edge = words.data.copy(), np.zeros(len(words.data) + 2, np.int8)
    data[words.stop[rest[more]]] = 0x20
    edge[words.start[rest]] += 1
    edge[words.stop[rest] + more] -= 1
    data = data[edge.cumsum(dtype=np.int8)[: len(data)] > 0]
    sizes = np.bincount(words.text[rest], words.stop[rest] - words.start[rest] + more, minlength=len(words.ends) - 1)
    ends = np.concatenate(([0], sizes.cumsum())).astype(np.int64)
    kept = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(ends), pa.py_buffer(data))
    return [pa.array(np.diff(words.ends)), passages, kept.cast(pa.string())]
