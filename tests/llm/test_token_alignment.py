"""Token groups and links against a plain version that uses the vocabularies' own libraries."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from commitflow.llm.token_alignment import align_tokens, alignment_facts, text_ranges

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
WORDS = ["hello", "wörld", "日本語", "tokenization", " ", "\n", "🙂🙃", "x" * 30, "12345", "<|endoftext|>", "</s>", "don't", "...", "naïve\t", "ﷺ"]


def texts():
    """Made-up texts of odd words, signs and letters of several scripts."""
    r = random.Random(2)
    found = [None, "", " ", "a▁b", "\x00\x01", "a" * 900, "ab cd " * 3 + " " * 500 + "z", "".join(r.choice("日本語漢字🙂かな") for _ in range(700))]
    return found + [" ".join(r.choice(WORDS) for _ in range(r.choice([5, 40, 900]))) for _ in range(30)]


def groups(text, bpe, pieces):
    """Groups by walking both token lists; offsets of the first vocabulary are found by decoding ever longer beginnings."""
    if not text:
        return []
    letters = {}
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    for b in range(256):
        letters[chr(b) if b in plain else chr(256 + sum(x not in plain for x in range(b)))] = b
    coded = bpe.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(letters[c] for c in token)) for i, token in zip(coded.ids, coded.tokens, strict=True)]
    b = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text, num_threads=1)]
    b = [(i, bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode()) for i, p in b]
    if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
        return []
    found, own, other, at, to = [], [], [], 0, 0
    b.reverse()
    for i, x in a:
        own.append(i)
        at += len(x)
        while to < at:
            j, y = b.pop()
            other.append(j)
            to += len(y)
        if to == at:
            found.append((own, other))
            own, other = [], []
    return found


@pytest.mark.parametrize("piece_chars", [1 << 16, 40])  # the small size cuts most texts into many ranges
def test_groups_and_links_equal_those_of_a_plain_version(spark, piece_chars):
    bpe, pieces = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    bpe.encode_special_tokens = True
    given = texts()
    expected = [groups(t, bpe, pieces) for t in given]
    links = [Counter((a, b) for own, other in g for a in own for b in other) for g in expected]
    documents = Counter(pair for each in links for pair in each)
    most = {}
    for (a, _), n in documents.items():
        most[a] = max(n, most.get(a, 0))
    docs = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in alignment_facts(align_tokens(docs, *PATHS, piece_chars)).collect()}
    assert len(found) == len(given)
    for i, (g, each) in enumerate(zip(expected, links, strict=True)):
        text = ";".join(f"{','.join(map(str, own))}|{','.join(map(str, other))}" for own, other in g)
        row = found[i]
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(x) for x, _ in g), sum(len(x) for _, x in g), len(g)), given[i]
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if g else "")
        best = sum(n for pair, n in each.items() if documents[pair] == most[pair[0]])
        assert (row.n_links, row.n_best, row.count_sum) == (each.total(), best, sum(n * documents[p] for p, n in each.items()))


def test_ranges_cover_a_text_once_and_empty_tables_give_no_rows(spark):
    text = " " + " ".join(WORDS * 20)
    ranges = text_ranges(text, 50)
    assert len(ranges) > 5 and b"".join(context.encode()[low:high] for context, low, high in ranges) == text.encode()
    assert alignment_facts(align_tokens(spark.createDataFrame([], "doc_id long, text string"), *PATHS)).collect() == []
