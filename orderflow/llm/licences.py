"""Licence notices in documents, by a trained paragraph classifier and licence templates.

A paragraph is scored for each licence family by sparse logistic regression over its words and
word pairs. The weights are learnt from the templates below, shortened and mixed with ordinary
paragraphs, and are calibrated so that a doubtful paragraph falls to `unknown`. A template of the
predicted family must share enough words with the paragraph to confirm the prediction. Scoring
uses built-in expressions only.
"""

from __future__ import annotations

import json
import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
#: Usual wordings of notices by family.
WORDINGS = {
    "apache": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0",
        "This project is distributed under the Apache 2.0 license",
    ),
    "boost": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license to use, reproduce, display, distribute, execute, and transmit the Software",
        "Distributed under the Boost Software License, Version 1.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
    ),
    "cddl": ("The contents of this file are subject to the terms of the Common Development and Distribution License",),
    "creative_commons": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY-SA 4.0",
        "Licensed under CC BY-NC 4.0",
        "CC BY 4.0",
        "CC BY-SA",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
    ),
    "eclipse": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at eclipse.org/legal/epl-2.0",),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "This work is licensed under the GNU General Public License, version 3",
        "You should have received a copy of the GNU General Public License along with this program",
        "Licensed under the GPL v2 or later",
        "GNU Lesser General Public License",
        "LGPL",
    ),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    ),
    "mozilla": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at mozilla.org/MPL/2.0",
    ),
    "proprietary": (
        "All rights reserved",
        "All rights reserved. No part of this publication may be reproduced without prior written permission of the publisher",
        "Confidential and proprietary. Unauthorized copying of this file is strictly prohibited",
    ),
    "public_domain": (
        "This is free and unencumbered software released into the public domain",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "CC0 1.0 Universal",
    ),
    "zlib": (
        "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
    ),
}
#: Names and tags by which short notices call a family. Those with a digit say enough alone.
NAMES = {
    "apache": ("Apache", "Apache License 2.0", "Apache-2.0"),
    "boost": ("Boost Software License", "BSL-1.0"),
    "bsd": ("BSD", "BSD-2-Clause", "BSD-3-Clause"),
    "cddl": ("CDDL", "CDDL-1.0"),
    "creative_commons": ("Creative Commons", "CC-BY-4.0", "CC-BY-SA-4.0"),
    "eclipse": ("Eclipse Public License", "EPL-2.0"),
    "gpl": ("GPL", "GPLv2", "GPLv3", "GPL-3.0-or-later", "GPL-2.0-only", "LGPLv3", "LGPL-2.1", "AGPLv3", "AGPL-3.0"),
    "isc": ("ISC",),
    "mit": ("MIT",),
    "mozilla": ("Mozilla Public License", "MPL 2.0"),
    "public_domain": ("Unlicense", "CC0-1.0"),
    "zlib": ("zlib",),
}
SHORT_NOTICES = ("SPDX-License-Identifier: {}", "License: {}", "{} licensed", "Licensed under the {} license", "Released under the {} License")


def _templates(family: str) -> tuple[str, ...]:
    names = NAMES.get(family, ())
    return (*WORDINGS[family], *(notice.format(name) for name in names for notice in SHORT_NOTICES), *(name for name in names if re.search("[0-9]", name)))


TEMPLATES = {family: _templates(family) for family in WORDINGS}
#: Ordinary sentences that share words with notices.
OTHERS = (
    "The driver showed her license to the officer at the gate",
    "You may not use the phone during the flight",
    "The general public was free to visit the foundation",
    "This version of the story is available at the library",
    "The work was released in spring and the software sold well",
    "Permission to build the house was granted by the city without conditions",
    "The terms of the contract were published in the source above",
    "Students at MIT and Apache helicopters were in the news",
    "A copy of the letter was obtained by this newspaper",
    "A solar eclipse gave tourism in the region a boost",
    "The fishing license costs ten euros and is valid for one year",
    "He lost his driving license and paid for the damages",
    "Please renew the license of the restaurant before it ends",
)
#: Least probability of a family, and least share of a template's words in the paragraph.
LEAST_PROBABILITY = 0.6
LEAST_OVERLAP = 0.6
#: Wordings that every template holds one of. Paragraphs without any are not about licences.
HINT = (
    r"(?i)licen[sc]|redistribut|permission\W+(?:is|to\W+use)\b|rights\W+reserved|proprietary|creative\W+commons|unencumbered|public\W+domain|waived\W+all"
    r"|provided\W+as\W+is|\bcc(?:0|[ -]by\b)|\b(?:mpl|epl|cddl|bsl|[al]?gpl)(?:[v -]*[0-9]|\b)|\bbsd-[0-9]|\bapache[ -]2"
)
#: Lengths of lines that may have been wrapped before a capital letter.
WRAPPED = 40, 100
_MARKS = r"[\s/*#;%<!>-]*+"


def _words(text: str) -> list[str]:
    return [word for word in re.split(r"[^a-z0-9]+", text.lower()) if word]


def _ngrams(text: str) -> list[str]:
    words = _words(text)
    return sorted({*words, *map(" ".join, zip(words, words[1:], strict=False))})


def train_families(seed: int = 7, steps: int = 600) -> dict[str, list[float]]:
    """Weight of every n-gram for each family and `unknown`, in the order of `families()`.

    The empty n-gram holds the biases. The output is calibrated by a temperature that is fitted on
    examples left out of training.
    """
    random, names = np.random.default_rng(seed), families()
    examples: list[tuple[list[str], int]] = []
    for label, texts in enumerate([*TEMPLATES.values(), OTHERS]):
        for text in texts:
            examples += [(_ngrams(text), label)] * 3
            words = text.split()
            for _ in range(6):  # notices are often cut or run into other text
                keep = words[random.integers(0, max(1, len(words) // 4)) :][: max(5, int(len(words) * random.uniform(0.6, 1)))]
                filler = OTHERS[random.integers(len(OTHERS))].split()[: random.integers(0, 6)]
                examples.append((_ngrams(" ".join([*filler, *keep])), label))
    vocabulary = {gram: i for i, gram in enumerate(["", *sorted({g for grams, _ in examples for g in grams})])}
    x = np.zeros((len(examples), len(vocabulary)))
    for row, (grams, _) in zip(x, examples, strict=True):
        row[[0, *(vocabulary[g] for g in grams)]] = 1
    y = np.eye(len(names))[[label for _, label in examples]]
    held = random.random(len(x)) < 0.2
    weights = np.zeros((len(vocabulary), len(names)))
    learnt, labels = x[~held], y[~held]
    for _ in range(steps):
        gradient = learnt.T @ (_softmax(learnt @ weights) - labels) / len(learnt) + 1e-4 * weights
        weights -= 0.8 * gradient
        weights *= np.abs(weights) > 1e-4
    heat = min((0.5, 0.7, 1.0, 1.4, 2.0, 3.0), key=lambda t: -np.log(_softmax(x[held] @ weights / t)[y[held] > 0]).mean())
    return {gram: (weights[i] / heat).round(4).tolist() for gram, i in vocabulary.items()}


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def families() -> list[str]:
    return [*TEMPLATES, UNKNOWN]


def find_licences(documents: DataFrame) -> DataFrame:
    """One row for each paragraph that mentions licensing: doc_id, paragraph (its first line's number
    from 0), family, probability and overlap with the nearest template of that family.

    Wrapped lines make one paragraph, also behind comment marks.
    Family is `unknown` where no family is likely enough or no template confirms it. Null and
    empty texts have no paragraphs. Repeated rows give repeated results; other columns are not read.
    """
    weights, names = train_families(), families()
    # Texts without any such wording are passed over before they are split.
    noted = documents.where(F.regexp_replace("text", r"\n" + _MARKS, " ").rlike(HINT)).select("doc_id", F.split("text", "\n").alias("lines"))
    # The number of its first line stands before each paragraph.
    joined = F.transform("lines", lambda line, i: F.concat(F.when((i > 0) & _continues(F.get("lines", i - 1), line), " ").otherwise(F.concat(F.lit("\n"), i.cast("string"), F.lit(":"))), F.regexp_replace(line, "^" + _MARKS, "")))
    numbered = F.transform(F.split(F.array_join(joined, ""), "\n"), lambda p: F.struct(F.substring_index(p, ":", 1).try_cast("int").alias("paragraph"), F.regexp_replace(p, "^[0-9]+:", "").alias("line")))
    noted = noted.select("doc_id", F.inline(F.filter(numbered, lambda p: p["line"].rlike(HINT))))
    words = F.filter(F.split(F.lower("line"), "[^a-z0-9]+"), lambda w: w != "")
    noted = noted.select("doc_id", "paragraph", words.alias("words"))
    pairs = F.zip_with(F.col("words"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    # Some thousand n-grams, fixed by the templates.
    known = F.from_json(F.lit(json.dumps({gram: w for gram, w in weights.items() if gram})), "map<string, array<double>>")
    hits = F.filter(F.transform(F.array_distinct(F.concat("words", pairs)), lambda g: F.try_element_at(known, g)), lambda w: w.isNotNull())
    sums = F.aggregate(hits, F.lit(weights[""]), lambda total, w: F.zip_with(total, w, lambda a, b: a + b))
    scored = noted.withColumn("scores", sums)
    top = F.array_max("scores")
    likely = F.lit(1.0) / F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s - top))
    scored = scored.select("doc_id", "paragraph", "words", F.element_at(F.lit(names), F.array_position("scores", top).cast("int")).alias("likeliest"), likely.alias("probability"))
    overlap = F.lit(0.0)
    for name, texts in TEMPLATES.items():
        overlap = F.when(F.col("likeliest") == name, F.greatest(*[_overlap(sorted(set(_words(text)))) for text in texts])).otherwise(overlap)
    confirmed = (F.col("likeliest") != UNKNOWN) & (F.col("probability") >= LEAST_PROBABILITY) & (F.col("overlap") >= LEAST_OVERLAP)
    return scored.withColumn("overlap", overlap).select("doc_id", "paragraph", F.when(confirmed, F.col("likeliest")).otherwise(UNKNOWN).alias("family"), "probability", "overlap")


def _continues(before: Column, line: Column) -> Column:
    """Whether a line goes on with the sentence of the one before it."""
    open_end = before.rlike(r"[\p{L}\p{N}]") & ~before.rlike(r"""[.!?:|]["')\]]*+[\s*/#>-]*+$""")
    return open_end & line.rlike(r"[\p{L}\p{N}]") & (F.length(before).between(*WRAPPED) | line.rlike("^" + _MARKS + r"[^\p{Lu}]"))


def _overlap(template: list[str]) -> Column:
    """Share of a template's words that the paragraph holds."""
    return F.size(F.array_intersect("words", F.lit(template))) / len(template)
