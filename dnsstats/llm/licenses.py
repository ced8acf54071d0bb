"""Finding licence notices with a trained paragraph classifier.

Neighbouring lines are read as one paragraph, without comment marks.  A
logistic regression over hashed words and word pairs reads every paragraph in
overlapping windows; it gives each the probability of being a licence notice,
and of being one of each family.  A predicted family is reported if the
paragraph also agrees with the family's own wording.  A notice for which no family is
confirmed is reported as unknown.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsstats.llm.blocks import FACTOR, WordHashes

# How notices name each family.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache-2.0", "Apache License 2.0", "Apache License, v2.0", "Apache Software License"],
    "MIT": ["MIT License", "MIT"],
    "BSD": ["BSD License", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD", "BSD-style license"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL-2.0", "GPL-3.0", "GPLv2", "GPLv3"],
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"],
    "AGPL": ["GNU Affero General Public License", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License", "MPL-2.0", "MPL 2.0"],
    "CC-BY": ["CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA": ["CC BY-SA 4.0", "CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-NC": ["CC BY-NC 4.0", "CC BY-NC 3.0", "CC BY-NC-SA", "CC BY-NC-ND", "Creative Commons Attribution-NonCommercial"],
    "CC0": ["CC0 1.0", "Creative Commons Zero"],
}
# Sentences by which a family is known without its name.
WORDINGS = {
    "Apache-2.0": ["may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC0": ["dedicated to the public domain"],
}
# Names of other licences, which teach what notices of unknown families look like.
OTHER_NAMES = [
    "Artistic License 2.0",
    "zlib License",
    "European Union Public Licence",
    "PostgreSQL License",
    "Common Development and Distribution License",
    "Python Software Foundation License",
    "SIL Open Font License, Version 1.1",
    "Academic Free License v3.0",
]
NOTICES = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}, version 3.",
    "Distributed under the {}. See the accompanying file for a copy.",
    "You may redistribute and modify this program under the terms of the {} as published by its authors.",
    "This library is made available under the terms of the {}, or any later version.",
    "The source code is subject to the terms of the {}.",
    "Copyright 2004 by its contributors. All rights reserved. {}; see LICENSE for details.",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "All files are under the {}, or any later version.",
    "The package is under the {} or later.",
    "You can use this text under {} International License.",
    "Dual-licensed under {} or a commercial licence, at your option.",
]
# Sentences that name a licence without granting it.
MENTIONS = [
    "Our project does not use the {}.",
    "This program is not licensed under the {}.",
    "The {} is a licence that was written at an institute.",
    "The {} was created many years ago and is popular among programmers.",
    "The history of the {} began with a quarrel.",
    "How does the {} differ from other licences?",
    "She explained the {} to her students.",
    "Many companies avoid code under the {}.",
    "They decided against the {} after a long discussion.",
    "An article about the {} appeared in the paper.",
    "He studied {} and moved to another town.",
]
# Sentences with words of notices that have nothing to do with licences of works.
OTHERS = [
    "The driver had to show a licence and the registration.",
    "She got her fishing license on Monday.",
    "Which license should I choose for my project?",
    "The general public was invited to the opening.",
    "The committee discussed the license fees of public television.",
    "Version 2.0 of the program was released in May.",
    "He studied at MIT and moved to Berkeley.",
    "My licence to drive expired, but the campus is nice.",
]
UNKNOWN = "unknown"
# A notice of an unknown family holds at least one of these words.
TERMS = ["copyright", "distributed", "licence", "license", "licensed", "permission", "permitted", "redistribute", "redistribution", "terms"]
FAMILIES = list(NAMES)
COLUMNS = 1 + len(FAMILIES)  # a notice of any kind, then one of each family
FEATURES = 2**16
STEP = 8  # words from one window to the next; a window has twice as many
AGREEMENT = 0.8  # least share of a wording's word pairs that a paragraph must hold
SEPARATOR = np.uint64(0x5BF03635D1C2A9E7)  # stands before a paragraph's first word
# Letters lower-cased, punctuation as white space; bytes of other scripts stay.
PLAIN = bytes(ord(chr(i).lower()) if chr(i).isalnum() or i == 10 else 32 for i in range(128)) + bytes(range(128, 256))
LETTER_MARKS = re.compile(rb"^ *(?:dnl|rem) ", re.MULTILINE)  # comment marks that are words


def paragraphs(text: bytes, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's hashed words, the line of each, and where paragraphs start among them."""
    lines = [hashes.of(line) for line in LETTER_MARKS.sub(b" ", text.translate(PLAIN)).split(b"\n")]
    line = np.repeat(np.arange(len(lines)), [len(words) for words in lines])
    return np.concatenate(lines), line, np.flatnonzero(np.diff(line, prepend=-2) > 1)


def pairs(words: np.ndarray) -> np.ndarray:
    return words[:-1] * FACTOR + words[1:]


def features(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Two features per word: itself, and it with the word before."""
    both = pairs(np.concatenate(([SEPARATOR], words)))
    both[starts] = np.full(len(starts), SEPARATOR) * FACTOR + words[starts]
    return (np.stack((words, both * FACTOR >> np.uint64(20)), axis=1) % np.uint64(FEATURES)).astype(np.int32)


def windows(n: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the overlapping windows of all paragraphs among ``n`` words start and end."""
    ends = np.append(starts[1:], n)
    each = np.maximum(1, -(-(ends - starts) // STEP) - 1)
    first = np.repeat(starts, each) + STEP * (np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each))
    return first, np.minimum(first + 2 * STEP, np.repeat(ends, each))


@dataclass
class Classifier:
    """Weights of each feature, and a constant, per column."""

    weights: np.ndarray
    constant: np.ndarray

    def chances(self, found: np.ndarray, first: np.ndarray, end: np.ndarray, column: int) -> np.ndarray:
        """The probability of ``column`` for each window of words with the features ``found``."""
        total = np.concatenate(([0.0], np.cumsum(self.weights[column][found].sum(axis=1, dtype=np.float64))))
        return sigmoid((total[end] - total[first]) / np.sqrt(end - first) + self.constant[column])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def wording_start(words: np.ndarray, wording: np.ndarray) -> int | None:
    """Where ``words`` agree with a family's ``wording``, if they do."""
    if len(wording) > 1:
        words, wording = pairs(words), np.unique(pairs(wording))
    at = np.flatnonzero(np.isin(words, wording))
    return int(at[0]) if len(at) and len(np.unique(words[at])) >= AGREEMENT * len(wording) else None


def wordings(hashes: WordHashes) -> dict[str, list[np.ndarray]]:
    """What confirms each family, its names and sentences, and an unknown one, as hashed words."""
    texts = {f: NAMES[f] + WORDINGS.get(f, []) for f in FAMILIES} | {UNKNOWN: TERMS}
    return {family: [hashes.of(t.encode().translate(PLAIN)) for t in own] for family, own in texts.items()}


def notices(text: bytes, model: Classifier, known: dict[str, list[np.ndarray]], hashes: WordHashes, least: float) -> list[tuple]:
    """Line number, family and probability of each notice in ``text``."""
    words, line, starts = paragraphs(text, hashes)
    if not len(words):
        return []
    found = features(words, starts)
    first, end = windows(len(words), starts)
    chance = model.chances(found, first, end, 0)
    hits = np.flatnonzero(chance >= least)
    best: dict[tuple[int, str], float] = {}
    # Overlapping windows are one notice.
    for own in np.split(hits, np.flatnonzero(first[hits[1:]] >= end[hits[:-1]]) + 1) if len(hits) else ():
        paragraph = np.searchsorted(starts, first[own[0]], "right")
        low = max(starts[paragraph - 1], first[own[0]] - 2 * STEP)
        high = min(starts[paragraph] if paragraph < len(starts) else len(words), end[own[-1]] + 2 * STEP)
        confirmed = {}
        for column, family in enumerate(FAMILIES, 1):
            places = [p for w in known[family] if (p := wording_start(words[low:high], w)) is not None]
            if places:
                likely = model.chances(found[low:high], first[own] - low, end[own] - low, column).max()
                if likely >= least:
                    confirmed[int(line[low + min(places)]), family] = float(likely)
        top = own[chance[own].argmax()]
        if not confirmed and np.isin(words[first[top] : end[top]], np.concatenate(known[UNKNOWN])).any():
            confirmed[int(line[first[top]]), UNKNOWN] = float(chance[top])
        for at, value in confirmed.items():
            best[at] = max(best.get(at, 0.0), value)
    return [(*at, value) for at, value in sorted(best.items())]


def examples(others: list[str]) -> list[tuple[str, set[str]]]:
    """Texts to learn from, each with its families; ``unknown`` alone marks a notice of another licence."""
    named = [(name, f) for f in FAMILIES for name in NAMES[f]] + [(name, UNKNOWN) for name in OTHER_NAMES]
    found = [(frame.format(name), {family}) for name, family in named for frame in NOTICES]
    found += [(text, {f}) for f in WORDINGS for text in WORDINGS[f] for _ in range(5)]
    found += [
        (f"Licensed under {a} or {b}, at your option.", {f, g}) for a, f in named for b, g in named[:: len(NOTICES)] if f != g
    ]
    found += [(frame.format(name), set()) for name, _ in named for frame in MENTIONS]
    found += [(text, set()) for text in OTHERS * 5]
    # In a window, other words of the paragraph stand around a short notice.
    random = np.random.default_rng(5)
    around = [text.split() for text in others] or [[]]
    padded = []
    for text, families in found:
        free = max(0, 2 * STEP - len(text.split()))
        before = int(random.integers(free + 1))
        left, right = (around[i] for i in random.integers(len(around), size=2))
        padded.append((" ".join([*left[:before], text, *right[: free - before]]), families))
    return found + padded + [(text, set()) for text in others]


def train(others: list[str], steps: int = 150, rate: float = 20.0, penalty: float = 1e-5) -> Classifier:
    """A classifier whose probabilities are calibrated on a fifth of the examples, kept from training.

    ``others`` are paragraphs of the corpus; those that agree with a family's wording are left out.
    """
    hashes = WordHashes()
    known = [w for family, own in wordings(hashes).items() if family != UNKNOWN for w in own]
    plain = [t for t in others if all(wording_start(hashes.of(t.encode().translate(PLAIN)), w) is None for w in known)]
    texts = examples(plain)
    words, line, starts = paragraphs("\n\n".join(" ".join(t.split()) for t, _ in texts).encode(), hashes)
    first, end = windows(len(words), starts)
    owner = line[first] // 2
    target = np.array([[bool(own), *(f in own for f in FAMILIES)] for _, own in texts], float)[owner]
    test = owner % 5 == 4
    # Each answer of a column weighs the same in total, however many examples have it.
    share = np.where(target > 0, 0.5 / target.sum(axis=0).clip(1), 0.5 / (1 - target).sum(axis=0).clip(1))
    sizes = end - first
    place = np.concatenate([np.arange(i, j) for i, j in zip(first, end, strict=True)])
    used, place = np.unique(features(words, starts)[place], return_inverse=True)  # only these weights can change
    place, window = place.reshape(-1, 2), np.repeat(np.arange(len(first)), sizes)
    begin, root = np.cumsum(sizes) - sizes, np.sqrt(sizes)
    weights, constant = np.zeros((COLUMNS, len(used))), np.zeros(COLUMNS)

    def scores(column: int) -> np.ndarray:
        return np.add.reduceat(weights[column][place].sum(axis=1), begin) / root + constant[column]

    for column in range(COLUMNS):
        for _ in range(steps):
            error = (target[:, column] - sigmoid(scores(column))) * share[:, column] * ~test
            step = np.bincount(place.ravel(), np.repeat((error / root)[window], 2), len(used))
            weights[column] += rate * (step - penalty * weights[column])
            constant[column] += rate * error.sum() / 10
        held, right, weight = scores(column)[test], target[test, column], share[test, column]

        def surprise(scale: float, held=held, right=right, weight=weight) -> float:
            return -float((weight * np.log(np.where(right > 0, sigmoid(held * scale), sigmoid(-held * scale)))).sum())

        scale = min(np.geomspace(0.25, 16, 25), key=surprise)
        weights[column] *= scale
        constant[column] *= scale
    full = np.zeros((COLUMNS, FEATURES), np.float32)
    full[:, used] = weights
    return Classifier(full, constant)


def sampled_paragraphs(docs: DataFrame, n: int) -> list[str]:
    """The beginning of one paragraph of each of at most ``n`` documents, chosen by a hash of id and text."""
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**40)).alias("draw")
    # The limit lets about twice as many rows pass as are wanted, however many there are.
    limit = int(2**40 * min(1.0, 2 * n / max(1, docs.count())))

    def one_line(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            rows = []
            for draw, text in zip(batch["draw"].to_pylist(), batch["text"], strict=True):
                lines = [line for line in text.as_py().split("\n") if line.strip()]
                if lines:
                    rows.append({"draw": draw, "line": lines[draw % len(lines)][:2000]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("draw", pa.int64()), ("line", pa.string())]))

    chosen = docs.select(draw, "text").where((F.col("draw") < limit) & F.col("text").isNotNull())
    rows = chosen.mapInArrow(one_line, "draw long, line string").orderBy("draw", "line").limit(n).collect()
    return [row["line"] for row in rows]


def license_notices(docs: DataFrame, sample: int = 2000, least: float = 0.5) -> DataFrame:
    """One row per line and family of a licence notice in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``paragraph`` (number from 0 of the line where the family's
    wording starts), ``family`` and its ``probability``, at least ``least``.  A
    notice that names several families has a row for each; one of no known
    family has the family ``unknown``.  The classifier learns what ordinary text looks like from
    at most ``sample`` documents; all documents are searched whole.
    Null and empty texts have none; each row of a repeated document is reported.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(sampled_paragraphs(docs, sample)))

    def batches(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        known = wordings(hashes)
        for batch in source:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                rows += [(doc_id, *notice) for notice in notices(text.as_py() or b"", model.value, known, hashes, least)]
            yield pa.RecordBatch.from_pylist([dict(zip(NOTICE.names, row, strict=True)) for row in rows], NOTICE)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(batches, "doc_id long, paragraph long, family string, probability double")


NOTICE = pa.schema(
    [("doc_id", pa.int64()), ("paragraph", pa.int64()), ("family", pa.string()), ("probability", pa.float64())]
)
