"""Byte-level BPE encoding and decoding; long texts are encoded in parallel pieces and joined exactly."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that byte-level BPE vocabularies of this kind were trained with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write each byte as one printable letter: itself, or the next one from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteBPE:
    """A byte-level BPE vocabulary read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_of_letter()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.coder = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.lengths = np.zeros(max([*ranks.values(), *special.values()], default=-1) + 1, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.lengths[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; special strings in it count as special tokens, as the file's library has it."""
        return self.coder.encode_to_numpy(text, allowed_special="all")

    def decode(self, ids) -> str:
        """Text of ids; bytes that are no UTF-8 become U+FFFD."""
        return self.coder.decode_bytes(ids).decode("utf-8", "replace")

    def join(self, text: bytes, cut: int, left: np.ndarray, right: np.ndarray, reach: int = 64, agree: int = 4) -> np.ndarray:
        """Ids of ``text`` from those of ``text[:cut]`` and ``text[cut:]``.

        The text around the cut is encoded anew, ``reach`` tokens to each side.  If the new
        ids begin and end with ``agree`` ids that the sides have at the same places, the
        sides hold beyond them; otherwise the window grows, at last to the whole text.
        """
        while True:
            i, j = max(0, len(left) - reach), min(len(right), reach)
            a, b = cut - int(self.lengths[left[i:]].sum()), cut + int(self.lengths[right[:j]].sum())
            while i > 0 and text[a] & 0xC0 == 0x80:  # tokens may end inside a character
                i -= 1
                a -= int(self.lengths[left[i]])
            while j < len(right) and text[b] & 0xC0 == 0x80:
                b += int(self.lengths[right[j]])
                j += 1
            middle = self.encode(text[a:b].decode("utf-8"))
            begins = i == 0 or np.array_equal(middle[:agree], left[i : i + agree])
            ends = j == len(right) or np.array_equal(middle[-agree:], right[max(0, j - agree) : j])
            if begins and ends:
                return np.concatenate((left[:i], middle, right[j:]))
            reach *= 2


def halves(text: str, most: int) -> list[str]:
    """``text`` halved until no piece has over ``most`` characters."""
    if len(text) <= most:
        return [text]
    return halves(text[: len(text) // 2], most) + halves(text[len(text) // 2 :], most)


def join_tree(bpe: ByteBPE, pieces: list[tuple[bytes, np.ndarray]]) -> np.ndarray:
    """Ids of the whole text, joining neighbouring pieces level by level."""
    while len(pieces) > 1:
        pairs = zip(pieces[::2], pieces[1::2], strict=False)
        joined = [(a + b, bpe.join(a + b, len(a), x, y)) for (a, x), (b, y) in pairs]
        pieces = joined + pieces[len(pieces) // 2 * 2 :]
    return pieces[0][1]


def _ids(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    values = np.concatenate(rows).astype(np.int32) if rows else np.zeros(0, np.int32)
    if ends[-1] >= 1 << 31:
        raise ValueError("a batch holds over 2^31 tokens; lower spark.sql.execution.arrow.maxRecordsPerBatch")
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def bpe_encode(docs: DataFrame, path: str, piece_chars: int = 1 << 16) -> DataFrame:
    """``(doc_id, text)`` -> ``(doc_id, ids)``, one row per row of ``docs``; null and empty texts have no ids.

    Texts over ``piece_chars`` characters are halved until their pieces are shorter.  The
    pieces spread over the cluster, and their ids are joined pairwise into exactly those of
    the whole text.  Shorter texts, which are most, are encoded where they are read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBPE(path)
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                rows = [bpe.encode(x.as_py()) for x in part.column(1)]
                yield pa.record_batch([part.column(0), _ids(rows)], ["doc_id", "ids"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*batch.columns, strict=True):
                parts = halves(text.as_py(), piece_chars)
                same = [pa.array([x.as_py()] * len(parts), pa.int64()) for x in (row, doc_id)]
                yield pa.record_batch([*same, pa.array(range(len(parts)), pa.int32()), pa.array(parts)], ["row", "doc_id", "piece", "text"])

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBPE(path)
        for batch in batches:
            rows = [bpe.encode(x.as_py()) for x in batch.column(3)]
            yield pa.record_batch([*batch.columns, _ids(rows)], [*batch.schema.names, "ids"])

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBPE(path)
        for batch in batches:
            for doc_id, pieces in zip(*batch.columns, strict=True):
                level = [(p["text"].as_py().encode(), p["ids"].values.to_numpy()) for p in pieces]
                yield pa.record_batch([pa.array([doc_id.as_py()], pa.int64()), _ids([join_tree(bpe, level)])], ["doc_id", "ids"])

    short = texts.where(F.length("text") <= piece_chars).mapInArrow(whole, "doc_id long, ids array<int>")
    long = texts.where(F.length("text") > piece_chars).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    pieces = long.mapInArrow(split, "row long, doc_id long, piece int, text string").repartition("row", "piece")
    encoded = pieces.mapInArrow(encode_pieces, "row long, doc_id long, piece int, text string, ids array<int>")
    gathered = encoded.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.struct("piece", "text", "ids"))).alias("pieces")
    )
    joined = gathered.select("doc_id", "pieces").mapInArrow(join_pieces, "doc_id long, ids array<int>")
    return short.union(joined)


def bpe_decode(encoded: DataFrame, path: str) -> DataFrame:
    """``(doc_id, ids)`` -> ``(doc_id, ids, text)``; a null list of ids decodes as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBPE(path)
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                texts = [bpe.decode(x.values.to_numpy()) if x.is_valid else "" for x in part.column(1)]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
