"""How the tokens of two vocabularies cover the same text, and which of them belong together across a corpus."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitflow.llm.bpe import ByteBPE
from commitflow.session import checkpoint_frame

# Neither vocabulary has a token that crosses from a letter or digit to a space after it.
_SEAM = re.compile(r"\w(?= )")
FAN_IN = 32  # a string holds under 2^31 bytes, so three levels of 32 join all its pieces of 2^16 characters
ALIGNED = "a array<int>, b array<int>, a_cuts array<int>, b_cuts array<int>"


class Fragment:
    """The tokens of both vocabularies that end within one byte range, and the cuts: places where both end.

    ``cuts`` holds, per cut, how many tokens of each side come before it.  Tokens between two
    cuts are a closed group.  Those before the first cut and after the last are open: their
    group may go on in the neighbouring ranges.  Adding the next range joins the open ends.
    So addition is associative, and ranges may be added in any grouping.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray, cuts: np.ndarray):
        self.a, self.b, self.cuts = a, b, cuts

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> Fragment:
        base = min(a_ends[:1].min(initial=0), b_ends[:1].min(initial=0))
        in_a, in_b = np.zeros((2, max(a_ends[-1:].max(initial=0), b_ends[-1:].max(initial=0)) - base + 1), bool)
        in_a[a_ends - base], in_b[b_ends - base] = True, True
        return cls(a, b, np.stack([np.flatnonzero(in_b[a_ends - base]), np.flatnonzero(in_a[b_ends - base])]) + 1)

    def __add__(self, after: Fragment) -> Fragment:
        shift = np.array([[len(self.a)], [len(self.b)]])
        return Fragment(np.concatenate((self.a, after.a)), np.concatenate((self.b, after.b)), np.hstack((self.cuts, after.cuts + shift)))


NOTHING = Fragment(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros((2, 0), np.int64))


class TokenPair:
    """A byte-level BPE vocabulary (a) and a sentencepiece model that puts a space before every text (b)."""

    def __init__(self, bpe_path: str, piece_path: str):
        self.bpe = ByteBPE(bpe_path)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.lengths = np.array([len(x) for x in self.bytes])

    def fragment(self, text: str, low: int = 0, high: int | None = None) -> Fragment | None:
        """Tokens of ``text``, which begins with a space, that end in bytes ``low`` to ``high``; None if b changes the text."""
        a = np.array(self.bpe.coder.encode_ordinary(text), np.int32)
        b = np.array(self.pieces.encode(text[1:], num_threads=1), np.int32)
        if b"".join(map(self.bytes.__getitem__, b.tolist())) != text.encode():
            return None
        a_ends, b_ends = self.bpe.lengths[a].cumsum(), self.lengths[b].cumsum()
        if low or high is not None:
            (i, j), (k, m) = (np.searchsorted(ends, [low, high], "right") for ends in (a_ends, b_ends))
            a, a_ends, b, b_ends = a[i:j], a_ends[i:j], b[k:m], b_ends[k:m]
        return Fragment.of(a, b, a_ends, b_ends)


def text_ranges(text: str, most: int) -> list[tuple[str, int, int]]:
    """``text`` in ranges of about ``most`` characters: ``(context, low, high)`` with the range as bytes of its context.

    A context reaches to the nearest seams around its range, beyond which nothing changes its
    tokens.  A cut without a seam near it on both sides is left out, so the range grows.
    """
    cuts = [(0, 0, 0)]
    for at in range(most, len(text), most):
        ahead = _SEAM.search(text, at, min(len(text), at + most))
        back = text.rfind(" ", at - most, at)
        while back > 0 and not _SEAM.match(text, back - 1):
            back = text.rfind(" ", at - most, back)
        if ahead and back > 0 and ahead.end() < len(text):
            cuts.append((back, at, ahead.end()))
    cuts.append((len(text),) * 3)
    found = []
    for (start, at, _), (_, until, stop) in zip(cuts, cuts[1:], strict=False):
        low = len(text[start:at].encode())
        found.append((text[start:stop], low, low + len(text[at:until].encode())))
    return found


def _lists(rows: list[np.ndarray]) -> pa.Array:
    values = np.concatenate(rows) if rows else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(values.astype(np.int32)))


def _columns(fragments: list[Fragment]) -> list[pa.Array]:
    return [_lists(x) for x in ([f.a for f in fragments], [f.b for f in fragments], [f.cuts[0] for f in fragments], [f.cuts[1] for f in fragments])]


def align_tokens(docs: DataFrame, bpe_path: str, piece_path: str, piece_chars: int = 1 << 16) -> DataFrame:
    """``(doc_id, text)`` -> ``(doc_id, a, b, a_cuts, b_cuts)``, one row per row of ``docs``.

    ``a`` and ``b`` are the ids of a space and the text in both vocabularies, where special
    strings are ordinary text.  Group ``g`` ends before token ``a_cuts[g]`` and ``b_cuts[g]``.
    A null or empty text, or one that the second vocabulary can't give back byte by byte, has
    no tokens.  Texts over ``piece_chars`` characters are cut into byte ranges that spread
    over the cluster; their fragments are added up a tree.
    """
    names = ["a", "b", "a_cuts", "b_cuts"]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenPair(bpe_path, piece_path)
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                found = [pair.fragment(" " + t) or NOTHING if (t := x.as_py()) else NOTHING for x in part.column(1)]
                yield pa.record_batch([part.column(0), *_columns(found)], ["doc_id", *names])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*batch.columns, strict=True):
                ranges = text_ranges(" " + text.as_py(), piece_chars)
                same = [pa.array([x.as_py()] * len(ranges), pa.int64()) for x in (row, doc_id)]
                context, low, high = zip(*ranges, strict=True)
                rest = [pa.array(range(len(ranges)), pa.int32()), pa.array(context), pa.array(low, pa.int64()), pa.array(high, pa.int64())]
                yield pa.record_batch([*same, *rest], ["row", "doc_id", "piece", "text", "low", "high"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenPair(bpe_path, piece_path)
        for batch in batches:
            found = [pair.fragment(*(x.as_py() for x in row)) for row in zip(*batch.columns[3:], strict=True)]
            exact = pa.array([f is not None for f in found])
            yield pa.record_batch([*batch.columns[:3], exact, *_columns([f or NOTHING for f in found])], ["row", "doc_id", "piece", "exact", *names])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                parts = batch.column(4).slice(k, 1).flatten()
                columns = [parts.field(n) for n in names]
                total = NOTHING
                for a, b, a_cuts, b_cuts in zip(*columns, strict=True):
                    cuts = np.stack([x.values.to_numpy(zero_copy_only=False).astype(np.int64) for x in (a_cuts, b_cuts)])
                    total = total + Fragment(a.values.to_numpy(), b.values.to_numpy(), cuts)
                if not batch.column(3)[k].as_py():
                    total = NOTHING
                yield pa.record_batch([*(c.slice(k, 1) for c in batch.columns[:4]), *_columns([total])], ["row", "doc_id", "piece", "exact", *names])

    short = texts.where(F.length("text") <= piece_chars).mapInArrow(whole, f"doc_id long, {ALIGNED}")
    long = texts.where(F.length("text") > piece_chars).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    ranges = long.mapInArrow(split, "row long, doc_id long, piece int, text string, low long, high long").repartition("row", "piece")
    level = ranges.mapInArrow(encode, f"row long, doc_id long, piece int, exact boolean, {ALIGNED}")
    for _ in range(3):
        above = level.groupBy("row", F.floor(F.col("piece") / FAN_IN).cast("int").alias("up")).agg(
            F.first("doc_id").alias("doc_id"), F.min("exact").alias("exact"), F.sort_array(F.collect_list(F.struct("piece", *names))).alias("parts")
        )
        level = above.select("row", "doc_id", "up", "exact", "parts").mapInArrow(add, f"row long, doc_id long, piece int, exact boolean, {ALIGNED}")
    return short.union(level.select("doc_id", *names))


def _linked(f: Fragment) -> tuple[np.ndarray, np.ndarray]:
    """Distinct id pairs (``a << 32 | b``) linked by the groups, and how often each is."""
    sizes = np.diff(f.cuts, prepend=0, axis=1)
    starts = f.cuts - sizes
    large = sizes.prod(0) > 1 << 16
    n_a, n_b = sizes[:, ~large]
    links = n_a * n_b
    group = np.repeat(np.arange(len(links)), links)
    place = np.arange(len(group)) - np.repeat(links.cumsum() - links, links)
    first_a, first_b = starts[:, ~large]
    pairs = [f.a[first_a[group] + place // n_b[group]].astype(np.int64) << 32 | f.b[first_b[group] + place % n_b[group]]]
    times = [np.ones(len(group), np.int64)]
    for g in np.nonzero(large)[0]:  # in large groups ids recur, so each distinct pair is formed once
        (a, in_a), (b, in_b) = (np.unique(ids[s : s + n], return_counts=True) for ids, s, n in zip((f.a, f.b), starts[:, g], sizes[:, g], strict=True))
        pairs.append((a.astype(np.int64)[:, None] << 32 | b).ravel())
        times.append(np.outer(in_a, in_b).ravel())
    found, at = np.unique(np.concatenate(pairs), return_inverse=True)
    total = np.zeros(len(found), np.int64)
    np.add.at(total, at, np.concatenate(times))
    return found, total


class GroupText(dict):
    """Writes groups as ``a1,a2|b1;a3|b2,b3``; the string of each id and mark is made once."""

    def __missing__(self, key: int) -> bytes:
        self[key] = f"{key // 3}{',|;'[key % 3]}".encode()
        return self[key]

    def write(self, f: Fragment) -> bytes:
        (a_cuts, b_cuts), order = f.cuts, np.zeros(len(f.a) + len(f.b), np.int64)
        a_marks, b_marks = np.zeros(len(f.a), np.int64), np.zeros(len(f.b), np.int64)
        a_marks[a_cuts - 1], b_marks[b_cuts - 1] = 1, 2
        # Each token moves back by the other side's tokens that are written before it.
        order[np.arange(len(f.a)) + np.repeat(b_cuts - np.diff(b_cuts, prepend=0), np.diff(a_cuts, prepend=0))] = f.a.astype(np.int64) * 3 + a_marks
        order[np.arange(len(f.b)) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))] = f.b.astype(np.int64) * 3 + b_marks
        return b"".join(map(self.__getitem__, order.tolist()))[:-1]


FACTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def link_blocks(aligned: DataFrame, most: int = 1 << 19) -> DataFrame:
    """Aligned documents in blocks of about ``most`` links, each with its distinct id pairs listed once.

    ``(block, docs, ends, at, times, pairs, held)``: document ``d`` of ``docs`` links the pairs
    ``at[ends[d - 1]:ends[d]]`` so many ``times``; ``held`` counts the block's documents per pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, task, number, size = GroupText(), TaskContext.get().partitionId(), 0, 0
        facts, pairs, times = [], [], []

        def block() -> pa.RecordBatch:
            distinct, at = np.unique(np.concatenate(pairs), return_inverse=True)
            held = np.bincount(at, minlength=len(distinct))
            columns = [np.cumsum([*map(len, pairs)]), at, np.concatenate(times), distinct, held]
            lists = [pa.array([x], pa.list_(kind)) for x, kind in zip(columns, [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32()], strict=True)]
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
            docs = pa.StructArray.from_arrays([pa.array(x, pa.string() if n == "groups_sha256" else pa.int64()) for n, x in zip(names, zip(*facts, strict=True), strict=True)], names)
            docs = pa.ListArray.from_arrays(pa.array([0, len(facts)], pa.int32()), docs)
            return pa.record_batch([pa.array([task << 32 | number]), docs, *lists], ["block", "docs", "ends", "at", "times", "pairs", "held"])

        for batch in batches:
            for doc_id, a, b, a_cuts, b_cuts in zip(*batch.columns, strict=True):
                f = Fragment(a.values.to_numpy(), b.values.to_numpy(), np.stack([a_cuts.values.to_numpy(), b_cuts.values.to_numpy()]).astype(np.int64))
                found, n = _linked(f)
                digest = hashlib.sha256(text.write(f)).hexdigest() if len(f.a) else ""
                facts.append((doc_id.as_py(), len(f.a), len(f.b), f.cuts.shape[1], int(n.sum()), digest))
                pairs.append(found)
                times.append(n)
                size += len(found) + 1
                if size >= most:
                    yield block()
                    facts, pairs, times, number, size = [], [], [], number + 1, 0
        if facts:
            yield block()

    schema = f"block long, docs array<struct<{FACTS.replace(' ', ':').replace(',:', ',')}>>, ends array<int>, at array<int>, times array<long>, pairs array<long>, held array<int>"
    return aligned.select("doc_id", "a", "b", "a_cuts", "b_cuts").mapInArrow(run, schema)


def linked_ids(blocks: DataFrame) -> DataFrame:
    """``(pair, a, documents, best)``: how many documents link each id pair, and whether its a id has no more frequent one."""
    held = blocks.select(F.explode(F.arrays_zip("pairs", "held")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.held").alias("documents"))
    counts = held.withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("pair", "a", "documents", (F.col("documents") == F.col("most")).alias("best"))


def alignment_facts(aligned: DataFrame) -> DataFrame:
    """Per document its tokens, groups and links, and how usual its links are across the corpus.

    ``n_best`` counts links to the partner that most documents link with the same a id, and
    ``count_sum`` adds up, over all links, how many documents hold the linked pair.  A block
    of documents asks once for each of its pairs, so that frequent pairs cost a row per block
    and not per document.
    """
    blocks = checkpoint_frame(link_blocks(aligned))
    asked = blocks.select("block", F.posexplode("pairs").alias("i", "pair"))
    told = asked.join(checkpoint_frame(linked_ids(blocks)).select("pair", "documents", "best"), "pair")
    told = told.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("i", "documents", "best"))).alias("told"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                docs, ends, at, times, known = (batch.column(c).slice(k, 1).flatten() for c in range(5))
                at, times = at.to_numpy(), times.to_numpy()
                documents, best = (known.field(n).to_numpy(zero_copy_only=False) if len(known) else np.zeros(0, np.int64) for n in ("documents", "best"))
                sums = [np.concatenate(([0], np.cumsum(times * x[at]))) for x in (best.astype(np.int64), documents)]
                ends = np.concatenate(([0], ends.to_numpy()))
                n_best, count_sum = (pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums)
                yield pa.record_batch([*docs.flatten(), n_best, count_sum], [*(x.name for x in docs.type), "n_best", "count_sum"])

    joined = blocks.select("block", "docs", "ends", "at", "times").join(told, "block", "left")
    return joined.select("docs", "ends", "at", "times", "told").mapInArrow(run, f"{FACTS}, n_best long, count_sum long")
