"""Licence statements in texts, found by template windows and a trained classifier.

Lines are joined into paragraphs, which end at lines without words, so a wrapped
licence header is read as running text. Punctuation, comment signs included, is
ignored. A window as long as a template counts if it holds most of the
template's word pairs and a logistic regression over hashed word n-grams gives it
the same licence family. The regression's training rows are made from the
families' own template sentences, varied by dropping and inserting words, with
lines of the corpus as examples of other text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.wordscan import Words, scan_words, window_hashes

#: Families and sentences by which texts usually declare them.
TEMPLATES = {
    "apache": ("Licensed under the Apache License, Version 2.0.",
               "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "bsd": ("Released under the BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    "cc": ("Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.",
           "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    "lgpl": ("This work is licensed under the GNU Lesser General Public License, version 3.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    "agpl": ("This work is licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    "isc": ("Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "boost": ("Distributed under the Boost Software License, Version 1.0.",),
    "eclipse": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License",),
    "unlicense": ("This is free and unencumbered software released into the public domain.",),
    "mit": ("Released under the MIT License.", "Available under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
}
#: How each family's SPDX identifiers begin.
SPDX = {"apache": "Apache", "bsd": "BSD", "cc": "CC", "gpl": "GPL", "lgpl": "LGPL", "agpl": "AGPL", "isc": "ISC",
        "boost": "BSL", "eclipse": "EPL", "unlicense": "Unlicense", "mit": "MIT", "mpl": "MPL"}
TEMPLATES = {family: (*sentences, f"SPDX-License-Identifier: {SPDX[family]}") for family, sentences in TEMPLATES.items()}
FAMILIES = tuple(TEMPLATES)
UNKNOWN = len(FAMILIES)

#: Weights per class; n-grams are hashed into so many cells.
CELLS = 1 << 16
#: Corpus paragraphs used as examples of other text.
OTHER_SAMPLE = 4000

_PUNCTUATION = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
#: U+2000-U+203F in UTF-8: typographic quotes, dashes and spaces.
_TYPOGRAPHIC = re.compile(rb"\xe2\x80[\x80-\xbf]")


def without_punctuation(text: str) -> bytes:
    """The text's UTF-8 bytes with spaces for punctuation, and with "license" for "licence"."""
    return _TYPOGRAPHIC.sub(b" ", text.encode().translate(_PUNCTUATION)).replace(b"icence", b"icense")


def plain_words(texts: list[str]) -> Words:
    """The hashed words of each text, punctuation ignored."""
    return scan_words(pa.array([without_punctuation(text) for text in texts], pa.large_binary()))


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all words and of all neighbouring pairs, each with its paragraph's number."""
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    pairs = window_hashes(words.hashes, 2)
    inner = owner[1:] == owner[:-1] if len(owner) else np.zeros(0, dtype=bool)
    cells = np.concatenate([words.hashes, pairs[inner]]) & np.uint64(CELLS - 1)
    return cells.astype(np.int64), np.concatenate([owner, owner[1:][inner]])


@dataclass
class LicenceModel:
    """Weights per cell and class, a bias per class, and the temperature that calibrates them."""

    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def scores(self, words: Words) -> np.ndarray:
        """Uncalibrated score of each class for each paragraph: the mean weight of its n-grams plus the bias."""
        cells, owner = features(words)
        count = len(words.counts)
        size = np.maximum(np.bincount(owner, minlength=count), 1)
        sums = np.stack([np.bincount(owner, weights=w[cells], minlength=count) for w in self.weights], axis=1)
        return sums / np.sqrt(size)[:, None] + self.bias

    def probabilities(self, words: Words) -> np.ndarray:
        """Calibrated probability of each family, with unknown last."""
        return _softmax(self.scores(words) / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def training_rows(others: list[str], variants: int = 60, seed: int = 7) -> tuple[list[str], np.ndarray]:
    """Labelled paragraphs: varied templates of each family, and other text and statements of other licences labelled unknown."""
    rng = np.random.default_rng(seed)
    filler = [w for text in others[:200] for w in text.split()[:20]] or ["text"]
    texts = list(others)
    for form in ("SPDX-License-Identifier: {}", "Released under the {} License.", "Licensed under the {} License, Version 2.0."):
        texts += [form.format(word) for word in rng.choice(filler, variants)]
    labels = [UNKNOWN] * len(texts)
    for label, sentences in enumerate(TEMPLATES.values()):
        for sentence in sentences:
            for _ in range(variants):
                words = [w for w in sentence.split() if rng.random() > 0.05]
                for _ in range(rng.integers(0, 4)):
                    words.insert(int(rng.choice([0, len(words)])), str(rng.choice(filler)))
                texts.append(" ".join(words))
                labels.append(label)
    return texts, np.array(labels)


def _mostly_template(text: str) -> bool:
    pairs = window_hashes(plain_words([text]).hashes, 2)
    return 2 * len(template_pairs(pairs)) > len(pairs)


def train_licence_model(others: list[str], steps: int = 200, rate: float = 0.5) -> LicenceModel:
    """Fit the regression on four fifths of the training rows and calibrate it on the rest.

    Lines that consist mostly of template pairs are parts of licences and no examples of other text.
    """
    texts, labels = training_rows([text for text in others if not _mostly_template(text)])
    held = np.arange(len(texts)) % 5 == 0
    model = LicenceModel(np.zeros((UNKNOWN + 1, CELLS)), np.zeros(UNKNOWN + 1), 1.0)
    words, target = plain_words([t for t, h in zip(texts, held, strict=True) if not h]), labels[~held]
    cells, owner = features(words)
    scale = 1 / np.sqrt(np.maximum(np.bincount(owner, minlength=len(target)), 1))
    balance = 1 / np.bincount(target, minlength=UNKNOWN + 1).clip(1)[target]
    balance /= balance.sum()
    squares, bias_square = np.full_like(model.weights, 1e-8), np.full_like(model.bias, 1e-8)
    for _ in range(steps):
        error = -_softmax(model.scores(words))
        error[np.arange(len(target)), target] += 1
        error *= balance[:, None]
        for k in range(UNKNOWN + 1):
            step = np.bincount(cells, weights=(error[:, k] * scale)[owner], minlength=CELLS)
            squares[k] += step ** 2
            model.weights[k] += rate * step / np.sqrt(squares[k])
        step = error.sum(axis=0)
        bias_square += step ** 2
        model.bias += rate * step / np.sqrt(bias_square)
    words, target = plain_words([t for t, h in zip(texts, held, strict=True) if h]), labels[held]
    scores = model.scores(words)

    def loss(temperature: float) -> float:
        return -np.log(_softmax(scores / temperature)[np.arange(len(target)), target] + 1e-12).mean()

    model.temperature = float(min(np.geomspace(0.25, 8, 31), key=loss))
    return model


@dataclass
class Template:
    """A template's family and its distinct neighbouring word pairs, sorted; there are at most 64."""

    family: int
    pairs: np.ndarray
    length: int


def _templates() -> list[Template]:
    found = []
    for family, sentences in enumerate(TEMPLATES.values()):
        for sentence in sentences:
            pairs = window_hashes(plain_words([sentence]).hashes, 2)
            found.append(Template(family, np.unique(pairs), len(pairs)))
    return found


_TEMPLATES = _templates()
_PAIRS = np.unique(np.concatenate([t.pairs for t in _TEMPLATES]))
#: Whether any template pair ends in these 16 bits; rules out nearly all pairs of other text.
_MAYBE = np.zeros(1 << 16, dtype=bool)
_MAYBE[_PAIRS & np.uint64(0xFFFF)] = True


def template_pairs(pairs: np.ndarray) -> np.ndarray:
    """Places of the pairs that are in any template."""
    places = np.flatnonzero(_MAYBE[pairs & np.uint64(0xFFFF)])
    return places[np.isin(pairs[places], _PAIRS)]


@dataclass
class Windows:
    """Runs of words that hold most of a template: first word, end, family and share of the template's pairs."""

    starts: np.ndarray
    ends: np.ndarray
    families: np.ndarray
    shares: np.ndarray


def template_windows(hashes: np.ndarray, paragraph: np.ndarray, min_template: float) -> Windows:
    """Every window of a template's length, within one paragraph, that holds ``min_template`` of its distinct pairs.

    ``paragraph`` numbers each word's paragraph. Windows begin at a template pair.
    """
    pairs = window_hashes(hashes, 2)
    places = template_pairs(pairs)
    places = places[paragraph[places] == paragraph[places + 1]]
    found = []
    for template in _TEMPLATES:
        own = places[np.isin(pairs[places], template.pairs)]
        bits = np.uint64(1) << np.searchsorted(template.pairs, pairs[own]).astype(np.uint64)
        least = min_template * len(template.pairs)
        firsts = np.flatnonzero(np.searchsorted(own, own + template.length) - np.arange(len(own)) >= least)
        held = np.zeros(len(firsts), dtype=np.uint64)
        for step in range(template.length):
            at = np.minimum(firsts + step, len(own) - 1)
            inside = (own[at] < own[firsts] + template.length) & (paragraph[own[at]] == paragraph[own[firsts]])
            held |= np.where(inside, bits[at], np.uint64(0))
        count = np.bitwise_count(held)
        starts = own[firsts[count >= least]]
        ends = np.minimum(starts + template.length + 1, np.searchsorted(paragraph, paragraph[starts], side="right"))
        found.append((starts, ends, np.full(len(starts), template.family), count[count >= least] / len(template.pairs)))
    return Windows(*(np.concatenate(column) for column in zip(*found, strict=True)))


#: A statement right after one of these words says the opposite.
_DENIALS = plain_words(["not never isn aren without"]).hashes


def find_statements(lines: Words, model: LicenceModel, threshold: float, min_template: float,
                    text_starts: np.ndarray) -> list[tuple[int, int, float, float]]:
    """First line, family, probability and template share of each licence statement, in order.

    A paragraph ends at a line without words and at each of ``text_starts``, the
    texts' first lines. Of windows that overlap, the one with the largest share counts.
    A statement that is denied, up to three words before, is none.
    """
    breaks = lines.counts == 0
    breaks[text_starts] = True
    line = np.repeat(np.arange(len(breaks)), lines.counts)
    paragraph = np.cumsum(breaks)[line]
    windows = template_windows(lines.hashes, paragraph, min_template)
    if not len(windows.starts):
        return []
    cut = [lines.hashes[a:b] for a, b in zip(windows.starts, windows.ends, strict=True)]
    chance = model.probabilities(Words(np.concatenate(cut), np.cumsum([0, *map(len, cut)])))
    own = chance[np.arange(len(cut)), windows.families]
    sure = np.flatnonzero((own >= threshold) & (own == chance.max(axis=1)))
    taken = np.zeros(len(line), dtype=bool)
    found = []
    for k in sure[np.lexsort((windows.starts[sure], -windows.shares[sure]))]:
        start, end = windows.starts[k], windows.ends[k]
        if not taken[start:end].any():
            taken[start:end] = True
            before = slice(max(0, start - 3), start)
            if np.isin(lines.hashes[before][paragraph[before] == paragraph[start]], _DENIALS).any():
                continue
            found.append((int(start), int(line[start]), int(windows.families[k]), float(own[k]), float(windows.shares[k])))
    return [statement[1:] for statement in sorted(found)]


def sample_paragraphs(df: DataFrame, text: str, count: int = OTHER_SAMPLE) -> list[str]:
    """One paragraph from each of ``count`` hash cells of the texts; those that speak of a licence are left out."""
    lines = df.select(F.explode(F.split(text, "\n")).alias("line")).where("length(trim(line)) > 0 and not lower(line) like '%licen%'")
    cell = F.pmod(F.xxhash64("line"), F.lit(count))
    return [row.line for row in lines.groupBy(cell).agg(F.min(F.substring("line", 1, 300)).alias("line")).collect()]


def find_licences(df: DataFrame, text: str, model: LicenceModel, threshold: float = 0.5, min_template: float = 0.6) -> DataFrame:
    """Find the licence statements in every whole text, wrapped ones included.

    Returns one row per statement: ``row`` (a struct of the input's columns),
    ``paragraph`` (the number of the line on which it begins, from 0), ``family``,
    ``probability`` and ``template_share``. Null and empty texts have none. A header
    that holds two of the template sentences gives a row for each.
    """
    schema = df.select(F.struct("*").alias("row")).schema
    schema = schema.add("paragraph", "integer").add("family", "string").add("probability", "double").add("template_share", "double")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, text_starts = [], []
            for value in batch.column(1):
                text_starts.append(len(lines))
                lines += without_punctuation(value.as_py() or "").split(b"\n")
            firsts = np.array(text_starts, dtype=np.int64)
            found = []
            words = scan_words(pa.array(lines, pa.large_binary()))
            for line, family, chance, share in find_statements(words, model, threshold, min_template, firsts):
                row = int(np.searchsorted(firsts, line, side="right")) - 1
                found.append((row, line - text_starts[row], FAMILIES[family], chance, share))
            taken, *columns = zip(*found, strict=True) if found else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(taken, pa.int64())), pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.float64())], names=schema.names)

    return df.select(F.struct("*").alias("row"), F.col(text).alias("text")).mapInArrow(scan, schema)
