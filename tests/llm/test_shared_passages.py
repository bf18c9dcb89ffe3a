"""Repeated passages against counting every run of words."""

import random
import re
from collections import Counter

import pytest

from commitflow.llm.shared_passages import repeated_passages


def plain(texts, length):
    split = [re.findall(r"[^\x20\x09-\x0d]+", t or "") for t in texts]
    runs = Counter(tuple(w[i : i + length]) for w in split for i in range(len(w) - length + 1))
    found = []
    for words in split:
        gone = set()
        for i in range(len(words) - length + 1):
            if runs[tuple(words[i : i + length])] > 1:
                gone.update(range(i, i + length))
        found.append((len(words), gone, " ".join(w for i, w in enumerate(words) if i not in gone)))
    return found


def corpus(length, seed):
    """Made-up texts that share passages of a common text, some with a changed word."""
    r = random.Random(seed)
    common = [str(r.randrange(6 if length < 35 else 500)) for _ in range(400)]
    texts = [None, "", " \t ", "a " * 100, "a\x0bb\x1cc d é", "a\x0bb\x1cc d é"]
    for _ in range(50):
        at = r.randrange(300)
        words = common[at : at + r.randrange(1, 90)] + [str(r.randrange(50)) for _ in range(r.randrange(20))]
        if r.random() < 0.3:
            words[r.randrange(len(words))] = "x"
        texts.append("  ".join(words))
    return texts


@pytest.mark.parametrize("length", [1, 2, 7, 35])
def test_passages_equal_those_of_counting_all_runs(spark, length):
    texts = corpus(length, seed=length)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in repeated_passages(docs, length).collect()}
    for i, (n, gone, kept) in enumerate(plain(texts, length)):
        assert (found[i].n_words, found[i].kept) == (n, kept), texts[i]
        covered = [k for p in found[i].passages for k in range(p.start, p.stop)]
        assert covered == sorted(gone)
        assert all(a.stop < b.start for a, b in zip(found[i].passages, found[i].passages[1:], strict=False))


def test_repeated_ids_and_empty_tables(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "z"), (1, "y")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_words, r.kept) for r in repeated_passages(docs).collect())
    assert found == [(0, 1, "z"), (1, 1, "y"), (1, 40, ""), (1, 40, "")]
    assert repeated_passages(docs.limit(0)).collect() == []
