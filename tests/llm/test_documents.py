"""Operators on documents, against plain versions on small rows.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from commitflow.llm import bpe, language, licenses, mixing, queries, simhash, token_counts

DOCS = "doc_id long, text string, lang string, source string, fp string, node string, size string, ids string"
VOCABULARY = token_counts.default_vocabulary()


def frame(spark, rows):
    """Rows of (doc_id, text, lang, source) with further columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, *[None] * (4 - len(r)), "x", "y", "z", "w") for r in rows], DOCS)


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def near_texts(seed: int, groups: int = 12) -> list[str | None]:
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)]
    out: list[str | None] = [None, "", " \t\n", "one", "One", "one two", " ", "É é x", "a b c\x0bd", "a\x1cb"]
    for _ in range(groups):
        base = rng.choices(vocabulary, k=rng.choice([4, 60, 400]))
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            out.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    return out


def test_near_duplicate_groups_equal_all_pairs(spark):
    texts = near_texts(1)
    found = {r.doc_id: r for r in simhash.simhash_groups(frame(spark, list(enumerate(texts, 5)))).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 5)}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    assert {len(r.fingerprint) for r in found.values()} == {16}
    expected = plain_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert len(set(expected.values())) < len(expected)


def test_fingerprint_does_not_depend_on_the_reading_window():
    text = " ".join(t or "" for t in near_texts(2)).encode()
    assert {simhash.fingerprint(text, 3, w) for w in (1, 7, 100, 1 << 20)} == {plain_fingerprint(text.decode())}


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_sliced_comparison_finds_every_near_pair(spark, radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 1 << 63, 40, np.uint64)
    flips = rng.integers(0, 64, (40, 9, 4), np.uint64)
    near = centres[:, None] ^ np.bitwise_xor.reduce(np.uint64(1) << flips, axis=2)
    fps = np.unique(np.concatenate((near.ravel(), centres)))
    pairs = {(a, b) for i, j in simhash.near_pairs(fps, np.full(len(fps), len(fps)), radius) for a, b in zip(i.tolist(), j.tolist(), strict=True)}
    assert pairs == {(a, b) for a in range(len(fps)) for b in range(a + 1, len(fps)) if int(fps[a] ^ fps[b]).bit_count() <= radius}
    # The same through files that are cut into parts: links join exactly the same sets.
    nodes = spark.createDataFrame([(int(f.astype(np.int64)), k) for k, f in enumerate(fps)], "fp long, node long")
    links = {(r.a, r.b) for r in simhash.near_fingerprints(nodes, radius, run_rows=8).collect()}
    ids = list(range(len(fps)))
    both = plain_components(ids, lambda a, b: (a, b) in links or (b, a) in links)
    assert both == plain_components(ids, lambda a, b: (a, b) in pairs)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    sources = ["a", "b", "c", "d", None, "é"]
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 20, 200, 900])) if i % 50 else None, "en", sources[min(5, int(rng.expovariate(0.7)))]) for i in range(1500)]
    found = mixing.mix_plan(frame(spark, rows), [5.0, 2.0, 1.0]).collect()
    assert sorted(r.doc_id for r in found) == list(range(1500))
    words = {i: len((t or "").split()) for i, t, *_ in rows}
    owner = {i: s for i, _, _, s in rows}
    totals = {s: sum(words[i] for i in words if owner[i] == s) for s in sources}
    order = sorted((s for s in sources if s is not None)) + [None]
    weight = {s: [5, 2, 1][k % 3] for k, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), 1.5 * sum(totals.values()), set(order)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * totals[s]}
        for s in full or free:
            target[s] = 2.0 * totals[s] if full else level * weight[s]
            left -= target[s] if full else 0
        free = free - full if full else set()
    taken = dict.fromkeys(order, 0)
    for r in found:
        assert (r.size, r.source_size) == (words[r.doc_id], totals[owner[r.doc_id]])
        assert r.target == pytest.approx(target[owner[r.doc_id]])
        assert 0 <= r.copies <= 2
        taken[owner[r.doc_id]] += r.copies * r.size
    for s in order:
        assert abs(taken[s] - target[s]) <= max(0.03 * target[s], 900)
    assert sorted(found) == sorted(mixing.mix_plan(frame(spark, rows).repartition(7), [5.0, 2.0, 1.0]).collect())
    mixed = mixing.mixed_documents(frame(spark, rows), [5.0, 2.0, 1.0])
    assert mixed.columns == DOCS.replace(" long", "").replace(" string", "").split(", ")
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r.doc_id for r in found for _ in range(r.copies))


ODD_TEXTS = [
    None, "", " ", "a", "a" * 3000, " " * 999 + "x", "ab1" * 700, "\n" * 500, "é" * 900, "日本語の長い文" * 120, "x's 'll" * 200, "<|endoftext|>" * 60,
    "foo<|endoftext|> bar" * 40, "a  b   c" * 150, "🙂👩‍👩‍👧" * 130, "don''t" * 250, "\t \n " * 200, "0123456789" * 90, "   " * 120, "the cat sat. " * 100,
]


def test_encoding_in_pieces_equals_the_library(spark):
    library = Tokenizer.from_file(VOCABULARY)
    rng = random.Random(5)
    mixed = ["".join(rng.choice(["a", " ", "  ", "'s", "ing", "é", "\n", "9", "...", "日", "<|endoftext|>", "the "]) for _ in range(600)) for _ in range(60)]
    texts = dict(enumerate(ODD_TEXTS + mixed))
    expected = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    for piece in (37, 150, 1 << 16):
        coded = bpe.bpe_decode(bpe.bpe_encode(frame(spark, list(texts.items())), VOCABULARY, piece_chars=piece), VOCABULARY).collect()
        assert {r.doc_id: r.ids for r in coded} == expected
        assert {r.doc_id: r.text for r in coded} == {i: library.decode(e, skip_special_tokens=False) for i, e in expected.items()}


def test_repeated_long_rows_stay_apart(spark):
    rows = [(1, "a" * 300), (1, "a" * 300), (1, "b " * 200), (None, "c" * 300)]
    coded = bpe.bpe_encode(frame(spark, rows), VOCABULARY, piece_chars=50).collect()
    assert len(coded) == 4


def test_token_counts_use_the_cache(spark, out_root):
    library = Tokenizer.from_file(VOCABULARY)
    rows = [*enumerate(ODD_TEXTS), (90, "a"), (91, "a"), (None, "only here"), (None, "a")]
    expected = sorted((str(i), len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    cache = f"{out_root}/token-cache"
    for docs in (rows[:5], rows, rows):
        found = token_counts.cached_token_counts(frame(spark, docs), VOCABULARY, cache).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found) == expected
    assert spark.read.parquet(cache).count() == len({t or "" for _, t in rows})


def test_languages_of_held_out_documents(spark, data_root):
    docs = queries.table(spark, f"{data_root}/sf0.01", "documents")
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    found = [r for r in queries.document_languages(spark, f"{data_root}/sf0.01").collect() if r.held_out]
    assert len(found) > 200
    assert sum(r.lang_pred == truth[r.doc_id] for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_close_languages_are_told_apart_and_texts_without_letters_are_not(spark):
    words = {
        "sv": "och att det som en på är av för med den till inte han jag", "da": "og at det som en på er af for med den til ikke han jeg",
        "fr": "et le la les des une dans pour qui est pas sur avec", "xx": "zuq kwov brezzik olmo tarn wexi",
    }
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choices(words[lang].split(), k=12)), lang) for k, lang in enumerate(["sv", "da", "fr", "xx"] * 40)]
    model = language.train_language_model(frame(spark, [*rows, (998, None, "sv"), (999, "och", None), (1000, "123", "da")]))
    asked = [(k, " ".join(rng.choices(words[lang].split(), k=20)), lang) for k, (_, _, lang) in enumerate(rows)]
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(frame(spark, [*asked, (500, None), (501, "12 %"), (502, "")]), model).collect()}
    assert [found[k] for k in (500, 501, 502)] == ["und"] * 3
    assert sum(found[k] == lang for k, _, lang in asked) >= 0.97 * len(asked)
    nothing = language.identify_languages(frame(spark, asked[:2]), language.train_language_model(frame(spark, []))).collect()
    assert [(r.lang_pred, r.score) for r in nothing] == [("und", 0.0)] * 2


def test_license_notices_need_both_classifier_and_template(spark):
    rng = random.Random(2)
    prose = "the river ran past a mill where they ground work and general version of public corn under law".split()
    plain = [(k, "\n".join(" ".join(rng.choices(prose, k=15)) for _ in range(4))) for k in range(150)]
    notices = {
        200: "Some text.\n\nReleased under the MIT License.", 201: "Licensed under the Apache License, Version 2.0.\r\nMore.",
        202: "This work is licensed under the GNU General Public License, version 3.", 203: "Licensed under CC BY-NC 4.0.",
        204: "My driving license is under the car, version unknown.", 205: "The apache helicopter landed.", 206: None, 207: "",
    }
    docs = frame(spark, [*plain, *notices.items()])
    found = licenses.license_notices(docs, licenses.train_license_model(docs)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(200, 2, "mit"), (201, 0, "apache"), (202, 0, "gpl"), (203, 0, "cc-by-nc")}


WRAPPED = {
    "mit": """The MIT License (MIT)

Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell""",
    "bsd": """/*
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are
 * met:
 */
int main() { return 0; }""",
    "gpl": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
import os""",
}


def prose(seed: int, rows: int = 150) -> list:
    rng = random.Random(seed)
    words = "the river ran past a mill where they ground work and general version of public corn under law".split()
    return [(k, "\n".join(" ".join(rng.choices(words, k=15)) for _ in range(4))) for k in range(rows)]


def test_wrapped_license_notices_are_found(spark):
    docs = frame(spark, [*prose(4), *((200 + k, text) for k, text in enumerate(WRAPPED.values())), (300, f"{prose(5)[0][1]}\n{WRAPPED['gpl']}")])
    found = licenses.license_notices(docs, licenses.train_license_model(docs)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(200, 0, "mit"), (200, 4, "mit"), (201, 1, "bsd"), (202, 0, "gpl"), (300, 4, "gpl")}


def test_notices_in_the_corpus_do_not_count_as_ordinary_text(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."
    rest = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."
    docs = frame(spark, [*prose(6), *((200 + k, (grant, rest)[k % 2]) for k in range(100)), (400, "Released under the MIT License.")])
    found = licenses.license_notices(docs, licenses.train_license_model(docs)).collect()
    assert {(r.doc_id, r.family) for r in found} == {(400, "mit"), *((200 + k, ("mit", "bsd")[k % 2]) for k in range(100))}


def test_notices_of_further_and_unknown_families(spark):
    notices = {
        "Copyright (c) 2020 A. Writer. All rights reserved.": "all-rights-reserved", "All rights reserved.": "all-rights-reserved",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice": "isc",
        "// Distributed under the Boost Software License, Version 1.0.": "boost", "SPDX-License-Identifier: Zlib": "zlib", "MIT License": "mit",
        "Licensed under the Eclipse Public License, version 2.0.": "epl", "Unauthorized copying of this file, via any medium is strictly prohibited": "proprietary",
        "This tool is licensed under the Mill Owners' Terms.": "unknown", "SPDX-License-Identifier: Mill-1.0": "unknown", "License: Mill 1.0": "unknown",
        "He lost his license at the mill.": None, "They asked permission of the miller.": None, "The MIT license came up in the talk.": None,
    }
    docs = frame(spark, [*prose(7), *((200 + k, f"The mill.\n{text}") for k, text in enumerate(notices)), (300, "Released under the MIT License.\nAll rights reserved.")])
    found = licenses.license_notices(docs, licenses.train_license_model(docs)).collect()
    expected = {(200 + k, 1, family) for k, family in enumerate(notices.values()) if family}
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == expected | {(300, 0, "mit"), (300, 1, "all-rights-reserved")}


def test_the_classifier_names_the_family_and_a_template_confirms_it(spark):
    # Each also holds the whole of the short notice "Released under the MIT License".
    mixed = {
        "parts you may not use except in compliance with the apache license version 2.0 are released under the mit license": "apache",
        "gnu lesser general public license mozilla public license released under the mit license eclipse public license v1 0 which accompanies this distribution": "unknown",
    }
    elsewhere = {
        "Alle Rechte vorbehalten.": "all-rights-reserved", "ВСЕ ПРАВА ЗАЩИЩЕНЫ": "all-rights-reserved", "Tous droits réservés": "all-rights-reserved",
        "Veröffentlicht unter der Mühlen-Lizenz.": "unknown", "Er hat eine Lizenz zum Fahren.": None,
    }
    texts = mixed | elsewhere
    docs = frame(spark, [*prose(8), *((200 + k, text) for k, text in enumerate(texts))])
    found = licenses.license_notices(docs, licenses.train_license_model(docs)).collect()
    assert {(r.doc_id, r.family) for r in found} == {(200 + k, family) for k, family in enumerate(texts.values()) if family}


def test_every_ordinary_line_trains_the_license_model(spark):
    # Made-up lines.  Those of equal word pairs count as one example of their weight.
    texts = ["in the mill of the river\nof the river, in the mill", "the river\n\nin the mill we sat", "Released under the MIT License."] * 300
    known = ["in the", "of the"]
    found = licenses._ordinary_lines(frame(spark, list(enumerate(texts))), known).collect()
    assert {tuple(r.pairs): r.fitted + r.kept for r in found} == {("in the", "of the"): 600, (): 300, ("in the",): 300}
    assert all(r.fitted and r.kept for r in found)


def test_words_of_a_line_are_split_once_for_the_license_model(spark):
    lines = licenses._ordinary_lines(frame(spark, [(1, "in the mill")]), ["in the"])
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(r"[^\p{L}\p{N}]+") == 1


def test_empty_tables(spark, out_root):
    none = frame(spark, [])
    assert simhash.simhash_groups(none).count() == 0
    assert mixing.mix_plan(none, [1.0]).count() == mixing.mixed_documents(none, [1.0]).count() == 0
    assert bpe.bpe_encode(none, VOCABULARY).count() == 0
    assert token_counts.cached_token_counts(none, VOCABULARY, f"{out_root}/no-counts").count() == 0
    assert licenses.license_notices(none, licenses.train_license_model(none)).count() == 0


def test_digests_of_the_round_trip(spark, data_root):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in queries.table(spark, f"{data_root}/odd", "documents").collect()}
    found = queries.token_round_trip(spark, f"{data_root}/odd").collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), texts[r.doc_id])]
        assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == [len(ids), *digests]


def test_every_word_of_a_notice_is_found_by_its_parts(spark):
    words = """license LICENCE licença licenza Lizenz Лицензия Copyright SPDX permission Permitted redistribute warranty liable proprietary prohibited
        public_domain RIGHTS_RESERVED alle_Rechte_vorbehalten droits_réservés DERECHOS_RESERVADOS direitos_reservados diritti_riservati rechten_voorbehouden
        prawa_zastrzeżone HAKLARI_SAKLIDIR hakları_saklıdır Права_защищены LİCENSE lıcense permi\u017fsion \u212a""".replace("_", " ").split("\n")
    texts = [t for line in words for t in [line.strip(), *line.split()]] + ["an ordinary line", "reliable", ""]
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string")
    found = rows.select("text", licenses._has_cue(F.col("text")), F.col("text").rlike(licenses.CUE)).collect()
    assert [r[1] for r in found] == [r[2] for r in found]
    assert {r[0] for r in found if r[1]} >= {"LİCENSE", "lıcense", "permi\u017fsion", "Лицензия", "Lizenz"}
