"""Licence notices in documents: a trained paragraph classifier names the family, templates confirm it, and wordings tell notices of any licence."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NONE = "none"
# Usual wordings of licence notices, by licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS basis, without warranties or conditions of any kind, either express or implied.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "SPDX-License-Identifier: Apache",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.",
        "The MIT License (MIT)",
        "SPDX-License-Identifier: MIT",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Licensed under the GNU Affero General Public License version 3.",
        "This program is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of merchantability or fitness for a particular purpose. See the GNU General Public License for more details.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "SPDX-License-Identifier: GPL",
        "SPDX-License-Identifier: AGPL",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "This software is provided by the copyright holders and contributors as is and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed.",
        "SPDX-License-Identifier: BSD",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "SPDX-License-Identifier: CC-BY-NC",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work under CC0 1.0.",
        "SPDX-License-Identifier: CC0",
        "SPDX-License-Identifier: Unlicense",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ],
    "zlib": [
        "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions.",
        "Released under the zlib License.",
        "SPDX-License-Identifier: Zlib",
    ],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at",
        "Licensed under the Eclipse Public License, version 2.0.",
        "SPDX-License-Identifier: EPL",
    ],
    "boost": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the Software) to use, reproduce, display, distribute, execute, and transmit the Software.",
        "SPDX-License-Identifier: BSL",
    ],
    "proprietary": [
        "This software is the confidential and proprietary information of the company.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "Proprietary and confidential.",
    ],
    "all-rights-reserved": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Todos os direitos reservados.",
        "Tutti i diritti riservati.",
        "Alle rechten voorbehouden.",
        "Wszelkie prawa zastrzeżone.",
        "Tüm hakları saklıdır.",
        "Все права защищены.",
    ],
}
# Titles of licence files; a paragraph is one if it says nothing else.
TITLES = {
    "apache": ["Apache License", "Apache License Version 2.0, January 2004"],
    "mit": ["MIT License", "The MIT License"],
    "gpl": ["GNU General Public License", "GNU General Public License Version 3, 29 June 2007", "GNU Affero General Public License"],
    "lgpl": ["GNU Lesser General Public License"],
    "bsd": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License"],
    "mpl": ["Mozilla Public License Version 2.0"],
    "isc": ["ISC License"],
    "zlib": ["zlib License"],
    "epl": ["Eclipse Public License v 2.0"],
    "boost": ["Boost Software License Version 1.0 August 17th, 2003"],
}
UNKNOWN = "unknown"
# "Rights reserved" and "licensed under" in other languages.
RESERVED_ELSEWHERE = (
    "alle rechte vorbehalten|droits réservés|derechos reservados|direitos reservados|diritti riservati|rechten voorbehouden|prawa zastrzeżone|hakları saklıdır"
    "|права защищены"
)
LICENSED_ELSEWHERE = "lizenziert unter|unter der [^.;]{0,60}lizenz|sous licence|bajo (?:la )?licencia|sob (?:a )?licença|sotto (?:la )?licenza|на условиях лицензии"
# What a notice of any licence says, in lower-case words with one space between.
STATEMENT = (
    rf"{RESERVED_ELSEWHERE}|{LICENSED_ELSEWHERE}|"
    r"\blicen[sc]ed (?:under|to you|for use|solely|only|subject to)\b|\bspdx licen[sc]e identifier \w|\brights reserved\b|\bend user licen[sc]e agreement\b"
    r"|\b(?:released|distributed|redistributed|available|published|provided|governed|covered|used|offered|copied|modified) (?:\w+ )?"
    r"(?:under|by|subject to|according to|in accordance with) (?:\w+ ){0,12}licen[sc]e\b|\b(?:terms|conditions) of (?:\w+ ){0,8}licen[sc]e\b"
    r"|\bpermission (?:is (?:hereby )?granted|to use copy|to copy)\b|\b(?:redistribution|reproduction|copying) (?:\w+ ){0,12}(?:permitted|prohibited|forbidden|allowed)\b"
)
FIELD = r"(?i)^\W*licen[sc]e\W{0,2}[:=]\s*\S"  # as in the description of a package
# Every notice holds one of these words.
CUE = rf"(?iu)licen[scçz]|lizen[sz]|лицензи|{RESERVED_ELSEWHERE}|copyright|spdx|rights reserved|permission|permitted|redistribut|warrant|\bliab|public domain|proprietary|prohibited"
# Parts of those words in lower case, one of which is in any text that holds such a word; except that letters whose
# other case is an ordinary one, such as the Kelvin sign, may stand in a word too.
CUE_PARTS = [
    "licen", "lizen", "лицензи", "vorbehalten", "droits r", "derechos", "direitos", "diritti", "rechten", "zastrze", "sakl", "защищ", "copyright",
    "spdx", "rights reserved", "permission", "permitted", "redistribut", "warrant", "liab", "public domain", "proprietary", "prohibited",
]
ODD_LETTERS = "\u017f\u212a\u0130\u0131"
RESERVED_OPENINGS = "|".join(notice.rstrip(".") for notice in NOTICES["all-rights-reserved"][1:])
# Where a notice begins, at the start of a line or after a sentence.
OPENING = (
    r"(?:^\W*|(?<=[.!?;)]\s{1,3}))(?=SPDX-|Copyright|Licen[sc]ed |Released |Distributed |Permission |Redistribution |Unauthori[sz]ed |Unless required"
    rf"|To the extent|Use of this |This (?:work|program|library|project|software|file|Source|is free))|(?=(?iu:all rights reserved|{RESERVED_OPENINGS}))"
)


@dataclass
class LicenseModel:
    """A fitted pipeline and the least probability at which a paragraph counts as a notice."""

    pipeline: PipelineModel
    least: float


def _word_pairs(notice: str) -> list[str]:
    """Distinct pairs of neighbouring words of a notice, as :func:`_pairs` has them."""
    return list(dict.fromkeys(map(" ".join, pairwise(re.findall(r"[^\W_]+", notice.lower())))))


def _known_pairs() -> list[str]:
    """All word pairs of the notices above."""
    return sorted({pair for notices in NOTICES.values() for notice in notices for pair in _word_pairs(notice)})


def _once(value, result) -> F.Column:
    """``result(value)``; the value is computed once, however often the result names it."""
    return F.transform(F.array(value), result)[0]


def _pairs(column) -> F.Column:
    """Pairs of neighbouring words of a text, lower-cased."""
    words = F.filter(F.split(F.lower(column), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def paired(w) -> F.Column:
        pairs = F.zip_with(w, F.slice(w, F.lit(2), F.greatest(F.size(w), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
        return F.slice(pairs, F.lit(1), F.greatest(F.size(w) - 1, F.lit(1)))

    return _once(words, paired)


def _has_cue(text) -> F.Column:
    """Whether a text matches ``CUE``; the pattern is only tried where a plain search finds part of one of its words."""

    def held(lowered) -> F.Column:
        return reduce(or_, [F.contains(lowered, F.lit(part)) for part in CUE_PARTS])

    maybe = F.exists(F.array(F.lower(text)), held)  # lower-cased once for all parts
    return reduce(or_, [F.contains(text, F.lit(letter)) for letter in ODD_LETTERS], maybe) & text.rlike(CUE)


def _shares_pairs(pairs) -> F.Column:
    """Whether half of a line's distinct word pairs are those of notices, as in each line of a wrapped one."""
    known = _known_pairs()
    return _once(F.array_distinct(pairs), lambda own: 2 * F.size(F.filter(own, lambda pair: pair.isin(known))) >= F.greatest(F.size(own), F.lit(1)))


def _like_a_notice(line) -> F.Column:
    """Whether a line speaks of licences or shares half of its word pairs with the notices."""
    return _has_cue(line) | _shares_pairs(_pairs(line))


def passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` -> ``(doc_id, paragraph, body)``: neighbouring lines that may be part of a notice, joined.

    ``paragraph`` is the number of the line, from 0, on which the passage begins.  It ends at any
    other line, at one without a word (comment marks aren't words), and where another notice opens.
    """

    def marked(line, number) -> F.Column:
        mark = F.concat(F.lit("\r"), number.cast("string"), F.lit("\u2028"))  # no line holds these line breaks
        opened = F.regexp_replace(line, F.lit(OPENING), F.concat(F.lit("\n"), mark))
        return F.when(_like_a_notice(line), F.concat(mark, opened)).otherwise("\n")

    lines = F.transform(F.split("text", r"\R"), marked)
    runs = docs.where(_has_cue(F.col("text"))).select("doc_id", F.explode(F.split(F.array_join(lines, ""), "\n+")).alias("run"))
    number = F.regexp_extract("run", "^\r(\\d+)", 1).cast("int")
    found = runs.select("doc_id", number.alias("paragraph"), F.trim(F.regexp_replace("run", "\r\\d+\u2028", " ")).alias("body"))
    return found.where(F.col("body").rlike(r"[\p{L}\p{N}]"))


def _examples(spark: SparkSession) -> DataFrame:
    """Every notice as it is, in halves, and with one word in five left out."""
    rows = []
    for family, notices in NOTICES.items():
        for notice in notices + TITLES.get(family, []):
            words = notice.split()
            cuts = [words, words[: len(words) // 2 + 2], words[len(words) // 2 - 2 :] if len(words) > 8 else words]
            cuts += [[w for n, w in enumerate(words) if n % 5 != k] for k in range(5)] if len(words) > 8 else []
            rows += [(family, " ".join(cut)) for cut in cuts]
    return spark.createDataFrame(rows, "family string, body string")


def _template_shares() -> F.Column:
    """``(share, family)`` per notice: the share of its word pairs that the paragraph holds.

    A notice of fewer than four pairs has to be there as a whole, and a title has to be all there is.
    """
    known = [
        F.struct(F.lit(family).alias("family"), F.lit(titles).alias("title"), F.lit(",".join(_word_pairs(notice))).alias("pairs"))
        for templates, titles in ((NOTICES, False), (TITLES, True))
        for family, notices in templates.items()
        for notice in notices
    ]

    def share(template) -> F.Column:
        pairs = F.split(template["pairs"], ",")
        size = F.when(template["title"], F.greatest(F.size(pairs), F.size("pairs"))).otherwise(F.size(pairs))
        held = F.size(F.array_intersect(pairs, F.col("pairs"))) / size
        return F.struct(F.when((size >= 4) | (held == 1), held).otherwise(0.0).alias("share"), template["family"].alias("family"))

    return F.transform(F.array(*known), share)


def _ordinary_lines(docs: DataFrame, known: list[str]) -> DataFrame:
    """``(pairs, fitted, kept)``: all lines that can't be part of a notice, counted by the ``known`` word pairs they hold.

    The classifier sees nothing else of a line, so lines that hold the same pairs are one example
    of so much more weight.  About half of them are ``fitted``, the others ``kept`` for calibration.
    """

    def held(pairs) -> F.Column:
        return F.when(~_shares_pairs(pairs), F.array_sort(F.filter(pairs, lambda pair: pair.isin(known))))

    def judged(line) -> F.Column:
        return F.when(line.rlike(r"\S") & ~_has_cue(line), _once(_pairs(line), held))

    # An outer explode, as Spark would judge every line twice to leave out texts without any.
    lines = docs.select("doc_id", F.posexplode_outer(F.transform(F.split("text", r"\R"), judged)).alias("paragraph", "pairs")).where("pairs IS NOT NULL")
    fitted = F.xxhash64("doc_id", "paragraph") % 2 == 0
    return lines.select("pairs", fitted.alias("fits")).groupBy("pairs").agg(F.count_if("fits").alias("fitted"), F.count_if(~F.col("fits")).alias("kept"))


def train_license_model(docs: DataFrame, ordinary: int = 2000, false_rate: float = 0.01) -> LicenseModel:
    """Multinomial logistic regression on words and word pairs of notices, against all ordinary lines of the corpus.

    Ordinary lines are those that can't be part of a notice, wrapped or not.  Together they weigh
    no more than ``ordinary`` of them would, so that notices aren't drowned by a large corpus.  Half
    of them calibrate the unknown class: at most ``false_rate`` of them are as likely to be a
    notice as a finding has to be.
    """
    spark = docs.sparkSession
    words = RegexTokenizer(inputCol="body", outputCol="words", pattern=r"[^\p{L}\p{N}]+")
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    examples = pairs.transform(words.transform(_examples(spark)))
    vocabulary = examples.select(F.explode("pairs").alias("gram")).distinct().orderBy("gram")
    known = [row.gram for row in vocabulary.collect()]  # as many as the notices above have
    lines = _ordinary_lines(docs, known).persist()
    total = lines.agg(F.sum("fitted")).first()[0] or 0
    weight = F.col("fitted") * (0.2 * min(1.0, ordinary / max(total, 1)))
    plain = lines.where("fitted > 0").select(F.lit(NONE).alias("family"), "pairs", weight.alias("weight"))
    number = F.array_position(F.array(*map(F.lit, [NONE, *NOTICES])), F.col("family")) - 1
    rows = examples.select("family", "pairs", F.lit(1.0).alias("weight")).union(plain).withColumn("label", number.cast("double"))

    counts = CountVectorizerModel.from_vocabulary(known, inputCol="pairs", outputCol="features", minTF=1.0)
    regression = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40, weightCol="weight", standardization=False)
    fitted = Pipeline(stages=[counts, regression]).fit(rows)
    likely = 1 - vector_to_array("probability")[0]
    doubt = fitted.transform(lines.where("kept > 0")).agg(F.percentile(likely, 1 - false_rate, F.col("kept"))).first()[0]
    lines.unpersist()
    return LicenseModel(PipelineModel([words, pairs, *fitted.stages]), max(0.5, doubt or 0.0))


def license_notices(docs: DataFrame, model: LicenseModel, least_share: float = 0.6) -> DataFrame:
    """``(doc_id, text)`` -> one row per paragraph that is a licence notice: ``(doc_id, paragraph, family, probability, template_share)``.

    Notices may be wrapped over several lines, with comment marks before each.  The classifier
    holds a paragraph for a notice by the calibrated least probability, and names the likeliest
    family.  Templates confirm it: the paragraph must hold ``least_share`` or more of the word pairs
    of one of that family's notices; ``template_share`` is the largest such share.  A notice
    whose family isn't confirmed is of family ``unknown``, as is any other paragraph that states
    a licence or reserves rights.  A paragraph that does neither and fits no template is no
    notice.  Null and empty texts have no paragraphs.
    """
    scored = model.pipeline.transform(passages(docs)).withColumn("scores", vector_to_array("probability"))
    stated = F.array_join("words", " ").rlike(STATEMENT) | F.col("body").rlike(FIELD)
    likely = scored.select("doc_id", "paragraph", "pairs", "scores", (1 - F.col("scores")[0]).alias("probability"), stated.alias("stated"))
    likely = likely.where((F.col("probability") >= model.least) | F.col("stated"))
    of_families = F.slice("scores", 2, len(NOTICES))
    named = likely.withColumn("named", F.element_at(F.array(*map(F.lit, NOTICES)), F.array_position(of_families, F.array_max(of_families)).cast("int")))
    named = named.withColumn("shares", _template_shares())
    of_named = F.filter("shares", lambda found: found["family"] == F.col("named"))
    fits = named.withColumn("template_share", F.array_max(of_named)["share"]).withColumn("any_share", F.array_max("shares")["share"])
    family = F.when(F.col("template_share") >= least_share, F.col("named")).otherwise(UNKNOWN)
    kept = fits.where((F.col("any_share") >= least_share) | F.col("stated"))
    return kept.select("doc_id", "paragraph", family.alias("family"), "probability", "template_share")
