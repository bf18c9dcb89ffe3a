"""Language identification in two steps: the language family, then the language within it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# ISO 639-1 codes by family; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky",
    "indic": "hi bn mr ne gu pa ur",
    "semitic": "ar he mt",
}
_FAMILY = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
_NO_LETTER = re.compile(r"[\W\d_]+")
BINS = 1 << 13


def features(text: str, window: int = 1 << 20) -> np.ndarray:
    """Hashed byte three- and five-grams of the letters of a text, as a vector of length one; zero without a letter."""
    counts = np.zeros(BINS)
    for k in range(0, len(text), window):
        letters = _NO_LETTER.sub(" ", text[k : k + window].lower()).strip()
        if not any(map(str.isalpha, set(letters))):  # signs such as fractions count as word characters
            continue
        code = np.frombuffer(f"  {letters}  ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
        three = code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA6B) + code[2:] * np.uint32(0xC2B2AE35)
        five = three[:-2] * np.uint32(31) + three[2:] * np.uint32(0x27D4EB2F)
        for grams in (three, five):
            counts += np.bincount(grams >> np.uint32(19), minlength=BINS)
    counts = np.sqrt(counts)
    norm = np.linalg.norm(counts)
    return counts / norm if norm else counts


def train_svm(x: np.ndarray, rows: np.ndarray, positive: np.ndarray, cost: float = 10.0, passes: int = 20) -> np.ndarray:
    """Weights (last one the bias) of a linear support vector machine with squared hinge loss, by dual coordinate descent.

    ``rows`` of ``x`` are the examples, ``positive`` says which of them are on the positive side.
    """
    sign = np.where(positive, 1.0, -1.0)
    share = np.where(positive, max(1, positive.sum()), max(1, (~positive).sum()))
    soft = share / (2 * cost * share.mean())  # both sides weigh the same, however many examples they have
    dual, weights, bias = np.zeros(len(rows)), np.zeros(x.shape[1], x.dtype), 0.0
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            example = x[rows[i]]
            gradient = sign[i] * (float(example @ weights) + bias) - 1 + soft[i] * dual[i]
            new = max(0.0, dual[i] - gradient / (2 + soft[i]))  # examples and the bias input have length one each
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights += x.dtype.type(step) * example
                bias += step
                dual[i] = new
    return np.append(weights, bias)


@dataclass
class LanguageModel:
    """Family machines (one against the rest) and, per family, one machine for each two of its languages."""

    families: dict[str, list[str]] = field(default_factory=dict)
    family_weights: np.ndarray | None = None
    pair_weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, langs: np.ndarray) -> LanguageModel:
        model = cls()
        for lang in sorted(set(langs)):
            model.families.setdefault(_FAMILY.get(lang, lang), []).append(lang)
        family = np.array([_FAMILY.get(lang, lang) for lang in langs])
        if len(model.families) > 1:
            everything = np.arange(len(x))
            model.family_weights = np.array([train_svm(x, everything, family == name) for name in model.families])
        for name, own in model.families.items():
            pairs = [(np.flatnonzero((langs == a) | (langs == b)), a) for a, b in combinations(own, 2)]
            if pairs:
                model.pair_weights[name] = np.array([train_svm(x, both, langs[both] == a) for both, a in pairs])
        return model

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Languages and scores from 0 to 1 of feature rows; rows without a letter are ``und`` with score 0."""
        langs, scores = np.full(len(x), UNKNOWN, object), np.zeros(len(x))
        letters = x.any(1)
        if not self.families:
            return langs.tolist(), scores
        ones = np.hstack([x, np.ones((len(x), 1))])
        names = list(self.families)
        if self.family_weights is None:
            chosen, sure = np.zeros(len(x), int), np.ones(len(x))
        else:
            margins = ones @ self.family_weights.T
            chosen, sure = margins.argmax(1), _odds(margins.max(1))
        for k, name in enumerate(names):
            rows, own = np.flatnonzero(letters & (chosen == k)), self.families[name]
            if len(own) == 1:
                langs[rows], scores[rows] = own[0], sure[rows]
                continue
            margins = ones[rows] @ self.pair_weights[name].T
            votes, least = np.zeros((len(rows), len(own))), np.full((len(rows), len(own)), np.inf)
            for p, (a, b) in enumerate(combinations(range(len(own)), 2)):
                for lang, margin in ((a, margins[:, p]), (b, -margins[:, p])):
                    votes[:, lang] += (margin >= 0) + np.tanh(margin) / (4 * len(own))  # margins break ties of votes
                    least[:, lang] = np.minimum(least[:, lang], margin)
            best = votes.argmax(1)
            langs[rows] = np.array(own, object)[best]
            scores[rows] = sure[rows] * _odds(least[np.arange(len(rows)), best])
        return langs.tolist(), scores


def _odds(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-4 * np.clip(margin, -20, 20)))


def _rows(texts: pa.Array) -> np.ndarray:
    return np.array([features(x.as_py() or "") for x in texts]).reshape(len(texts), BINS)


def train_language_model(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """Learn from ``(doc_id, text, lang)``: of each language at most ``per_language`` texts, those of smallest id hash.

    That bound keeps the examples, as vectors, small enough to train on at once.  Rows without text or
    language, or whose text has no letter, teach nothing.
    """
    chosen = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "lang")
    salt = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(64))
    for keys in (["lang", salt], ["lang"]):  # first within parts of a language, so that none fills one task
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).drop("place")
    examples = labelled.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column(1)).astype(np.float32)
            yield pa.record_batch([batch.column(0), pa.array([v.tobytes() for v in x], pa.binary())], ["lang", "x"])

    found = examples.select("lang", "text").mapInArrow(run, "lang string, x binary").toArrow()
    if not found.num_rows:
        return LanguageModel()
    x = np.empty((found.num_rows, BINS), np.float32)
    for row, value in zip(x, found["x"], strict=True):
        row[:] = np.frombuffer(value.as_buffer(), np.float32)
    langs = np.array(found["lang"].to_pylist(), object)
    order = np.lexsort((x @ np.arange(BINS, dtype=np.float32), langs.astype(str)))  # tasks may end in any order
    order = order[x.any(1)[order]]
    del found
    return LanguageModel.fit(x[order], langs[order])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, text)`` -> ``(doc_id, lang_pred, score)`` from the whole text alone.

    Null texts and texts without a letter are ``und`` with score 0, as is everything under a
    model that saw no example.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                langs, scores = model.predict(_rows(part.column(1)))
                yield pa.record_batch([part.column(0), pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
