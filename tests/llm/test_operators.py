"""Operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm import (decontamination, jaccard_join, language_id, language_model, licences, mixing, personal_data,
                          quality, repeats, sharding)
from lodestar.llm.wordscan import mixed

PROSE = "the river ran over its banks and took the old wooden bridge with it before anyone in the village woke up that day"
# Made-up rows: nulls in every column, repeated rows and ids, empty, blank and very long texts.
ROWS = [
    (1, PROSE, "en", 5), (2, PROSE, "en", 6), (2, PROSE, "en", 6), (3, PROSE + " again", "en", 7),
    (4, None, None, None), (None, "short one", "de", 0), (None, None, None, None), (5, "", "fr", 1), (6, " \n\t ", "fr", 2),
    (7, "word " * 60_000, "en", 3), (8, "ein ganz anderer Satz ohne jede Wiederholung darin und mit vielen Worten", "de", 4),
]


@pytest.fixture(scope="module")
def rows(spark):
    # The last column's name is one that the operators add themselves.
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string, shard int")


@pytest.fixture(scope="module")
def none(rows):
    return rows.limit(0)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_similar_texts_share_a_component(rows, none):
    found = jaccard_join.link_similar(rows, "doc_id", "text").collect()
    assert len(found) == len(ROWS)
    ids = {(r.row.doc_id, r.row.text): r for r in found}
    assert {ids[k, ROWS[k - 1 if k < 3 else 3][1]].component_id for k in (1, 2, 3)} == {1}
    assert all(r.n_shingles == len(shingles(r.row.text)) for r in found)
    assert sum(r.first for r in found if r.component_id == 1) == 1
    assert jaccard_join.link_similar(none, "doc_id", "text").count() == 0


def test_chains_and_near_misses_match_brute_force(spark):
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(words[k:k + 40]) for k in range(0, 20, 2)] + [" ".join(reversed(words))]
    # Copies of one text, each cut short and with words of its own, on both sides of the threshold.
    draw = random.Random(5)
    for k in range(50):
        copy = [f"v{n}" for n in range(draw.randint(70, 100))]
        for n in range(draw.randint(0, 5)):
            copy[draw.randrange(len(copy))] = f"own-{k}-{n}"
        texts.append(" ".join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    label = list(range(len(texts)))
    sets = [shingles(t) for t in texts]
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.row.doc_id: r.component_id for r in jaccard_join.link_similar(df, "doc_id", "text").collect()}
    assert got == dict(enumerate(label))


def test_sketches_never_rule_out_a_link(spark):
    draw = random.Random(8)
    # Sizes on both sides of 64, 128 and 256, where sketches change their length.
    sets = [np.array(sorted(draw.sample(range(1 << 40), size)), np.uint64) for size in (60, 64, 66, 120, 129, 250, 260)]
    sets += [np.unique(np.append(s[draw.randint(0, 20):], mixed(np.arange(draw.randint(0, 20), dtype=np.uint64)))) for s in sets * 6]
    members = spark.createDataFrame([(k, len(s), jaccard_join.odd_bits(s).tolist()) for k, s in enumerate(sets)], "node long, size long, odd array<long>")
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if 0.7 < len(sets[a]) / len(sets[b]) < 1.4]
    found = jaccard_join.bounded(spark.createDataFrame(pairs, "a long, b long"), members).collect()
    assert len(found) == len(pairs)
    ruled_out = 0
    for r in found:
        shared = len(np.intersect1d(sets[r.a], sets[r.b]))
        joint = len(sets[r.a]) + len(sets[r.b]) - shared
        assert r.distance <= 1 - shared / joint + 1e-9
        assert r.possible or 100 * shared < 75 * joint
        ruled_out += not r.possible
    assert ruled_out > len(pairs) / 2


def test_repeated_strings_are_removed(rows, none):
    length = 320
    block = "".join(chr(97 + k * k % 23) for k in range(500))
    extra = [(20, "x" + block + "yy", None, None), (21, "zz" + block[:450], None, None), (22, block[:300], None, None)]
    df = rows.union(rows.sparkSession.createDataFrame(extra, rows.schema))
    texts = [(r[1] or "").encode() for r in ROWS + extra]
    seen = Counter(t[k:k + length] for t in texts if len(t) < 10_000 for k in range(len(t) - length + 1))
    want = Counter()
    for text in texts:
        mask = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if len(text) >= 10_000 or seen[text[k:k + length]] > 1:
                mask[k:k + length] = b"\1" * length
        want[hashlib.sha256(bytes(c for c, m in zip(text, mask) if not m)).hexdigest(), sum(mask)] += 1
    got = Counter((hashlib.sha256(r.kept).hexdigest(), r.n_removed) for r in repeats.remove_repeats(df, "text", length).collect())
    assert got == want
    assert repeats.remove_repeats(none, "text").count() == 0


def test_benchmark_items_are_found(rows, none):
    items = rows.sparkSession.createDataFrame([(1, PROSE), (2, "nothing like it is in any of the texts here"), (3, None), (4, "two words")], "item_id long, text string")
    found = decontamination.find_items(rows, "text", items, "item_id", "text").collect()
    assert {(r.item_id, r.start, r.similarity) for r in found} == {(1, 0, 1.0)} and len(found) == 2
    assert decontamination.find_items(none, "text", items, "item_id", "text").count() == 0


def test_quality_figures_and_verdicts(rows, none):
    judged = {r.row.doc_id: r for r in quality.judge_quality(rows, "text").collect()}
    assert (judged[7].n_words, judged[7].n_repeat_words, judged[7].kept) == (60_000, 60_000, False)
    assert (judged[4].n_words, judged[4].word_chars, judged[4].base_failed) == (0, 0, True)
    text = "a b c d a b c\n#x\n\n#x"
    row = quality.with_figures(rows.limit(1).select(F.lit(text).alias("text")), "text").first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (9, 11, 2, 1, 6)
    assert quality.judge_quality(none, "text").count() == 0


def test_learned_votes_trust_rules_that_agree():
    patterns = [((1, 1, 1), 80), ((-1, -1, 1), 10), ((-1, -1, -1), 10)]
    model = quality.fit_votes(patterns, 3)
    assert model.odds[0][-1] < model.odds[2][-1] < 0 or model.odds[0][1] > model.odds[2][1]


def test_shards_are_gapless_and_grow_by_moving_little(spark, rows, none):
    df = spark.range(2000).union(spark.range(3)).repartition(5)
    dealt = sharding.with_shards(df, "id", 8).collect()
    for shard in range(8):
        slots = sorted(r.slot for r in dealt if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 150
    moved = [r for r in dealt if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {8} and 120 < len(moved) < 330
    assert sharding.with_shards(rows, "doc_id", 100).count() == len(ROWS)
    assert sharding.with_shards(none, "doc_id", 8).count() == 0


def test_mixing_repeats_small_sources(spark, rows, none):
    df = spark.range(1000).select("id", F.when(F.col("id") < 900, "big").otherwise("small").alias("source"), F.lit(10).alias("n"))
    count = Counter(r.row.source for r in mixing.mix_sources(df, "source", "n", max_repeats=2.5, block_tokens=300).collect())
    assert count == {"big": 900, "small": 250}
    assert mixing.mix_sources(rows, "lang", "shard").select("row").distinct().count() == len(set(ROWS))
    assert mixing.mix_sources(none, "lang", "shard").count() == 0


def test_the_source_read_once_keeps_its_last_rows(spark):
    # By rounding, these counts give the largest source a little less than one pass.
    tokens = {"a": 42, "b": 25, "c": 51}
    assert mixing.mixing_passes(tokens)["c"] == 1.0
    df = spark.createDataFrame([(s, 1) for s, n in tokens.items() for _ in range(n)] + [("c", 0)] * 5, "source string, n long")
    mixed = mixing.mix_sources(df, "source", "n").where("row.source = 'c'")
    assert mixed.count() == 56


def test_personal_data_in_plain_and_disguised_form(rows, none):
    # Invented addresses and numbers.
    plain = "jo@mail.com 1.2.3.4 1.2.3.999, 4111 1111 1111 1111 +49 (30) 1234567"
    assert personal_data.spans_text(personal_data.find_plain(plain)) == "email:0:11,ip:12:19,card:31:50,phone:51:67"
    # Digits that run on into the card make it another number, which fails its check sum.
    assert personal_data.find_plain("999 4111 1111 1111 1111") == []
    for text, want in (("to jo [at] mail (dot) com now", "jo [at] mail (dot) com"), ("plus four nine one two three four five six seven", "plus four nine one two three four five six seven")):
        (_, start, end), = personal_data.find_disguised(text, [])
        assert text[start:end] == want
    assert {r.spans for r in personal_data.find_personal_data(rows, "text").collect()} == {""}
    assert personal_data.find_personal_data(none, "text").count() == 0


@pytest.mark.parametrize(("text", "fragment"), [
    # Invented addresses; the first has a Cyrillic o, the last an invisible space.
    ("j\u043ehn@mail.com", "hn@mail.com"), ("john (dot) doe@example.com", "doe@example.com"),
    ("jo@mail.co (dot) uk", "jo@mail.co"), ("jo\u200bhn@mail.com", "hn@mail.com"),
])
def test_partly_disguised_addresses_are_found_whole(spark, text, fragment):
    row = personal_data.find_personal_data(spark.createDataFrame([(f"to {text} now",)], "text string"), "text").first()
    whole, part = (f"email:{3 + text.index(x)}:{3 + text.index(x) + len(x)}" for x in (text, fragment))
    assert row.plain == part and sorted(row.spans.split(",")) == sorted([whole, part])


# Every Latin letter with the Cyrillic and Greek ones that look like it.
LOOK_ALIKE_LETTERS = {
    "A": "\u0410\u0391", "B": "\u0412\u0392", "C": "\u0421\u03f9", "E": "\u0415\u0395", "G": "\u050c", "H": "\u041d\u0397",
    "I": "\u0406\u04c0\u0399", "J": "\u0408\u037f", "K": "\u041a\u039a", "M": "\u041c\u039c", "N": "\u039d", "O": "\u041e\u039f",
    "P": "\u0420\u03a1", "Q": "\u051a", "S": "\u0405", "T": "\u0422\u03a4", "V": "\u0474", "W": "\u051c", "X": "\u0425\u03a7",
    "Y": "\u0423\u04ae\u03a5", "Z": "\u0396",
    "a": "\u0430\u03b1", "b": "\u0432", "c": "\u0441\u03f2", "d": "\u0501", "e": "\u0435", "h": "\u043d\u04bb", "i": "\u0456\u03b9",
    "j": "\u0458\u03f3", "k": "\u043a\u03ba", "l": "\u04cf", "m": "\u043c", "n": "\u043f\u03b7", "o": "\u043e\u03bf", "p": "\u0440\u03c1",
    "q": "\u051b", "r": "\u0433", "s": "\u0455", "t": "\u0442\u03c4", "u": "\u03c5", "v": "\u0475\u03bd", "w": "\u051d\u03c9",
    "x": "\u0445\u03c7", "y": "\u0443\u04af\u03b3",
}


@pytest.mark.parametrize(("latin", "other"), [(latin, other) for latin, others in LOOK_ALIKE_LETTERS.items() for other in others])
def test_look_alike_letters(latin, other):
    text = f"alice@{other}xample.com"  # an invented address
    assert personal_data.normalise(text).text == f"alice@{latin}xample.com"
    assert personal_data.find_disguised(text, personal_data.find_plain(text)) == [("email", 0, len(text))]


def test_disguises_within_a_plain_span_add_nothing():
    text = "jo@mail.com \u043e"
    assert personal_data.find_disguised(text, personal_data.find_plain(text)) == []


def test_language_by_compression(spark, rows, none, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held = F.col("doc_id") % 5 == 0
    samples = language_id.sample_texts(docs.where(~held), "text", "lang")
    coded = {lang: language_id.dictionary_text(texts) for lang, texts in samples.items()}
    found = language_id.identify_language(docs.where(held), "text", coded)
    assert found.select(F.avg((F.col("row.lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    blank = {r.row.doc_id: r.lang_pred for r in language_id.identify_language(rows, "text", coded).collect()}
    assert blank[4] == blank[5] == blank[6] == "und"
    assert language_id.identify_language(none, "text", coded).count() == 0


def test_language_model_beats_word_counts(spark, rows, none, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language_model.fit_language_model(docs.where("doc_id % 7 != 2"), "text")
    base, score = language_model.score_texts(docs.where("doc_id % 7 = 2"), "text", model).select(F.sum("base_score"), F.sum("score")).first()
    assert base < score < 0
    assert language_model.score_texts(rows, "text", model).where("n_tokens >= 1 and score < 0").count() == len(ROWS)
    empty = language_model.fit_language_model(none, "text")
    assert language_model.score_texts(none, "text", empty).count() == 0


def test_licence_statements(rows, none):
    model = licences.train_licence_model([PROSE, "ein anderer Satz", "nothing to see here"] * 20)
    text = PROSE + "\nReleased under the MIT License.\n" + PROSE
    found = licences.find_licences(rows.limit(1).select(F.lit(text).alias("text")), "text", model).collect()
    assert [(r.paragraph, r.family) for r in found] == [(1, "mit")]
    assert licences.find_licences(rows, "text", model).count() == 0
    assert licences.find_licences(none, "text", model).count() == 0


# The opening sentences of the standard licence headers, wrapped as in source files.
HEADERS = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "gpl": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
}


@pytest.mark.parametrize("prefix", ["", " * ", "# "])
def test_wrapped_licence_headers(spark, prefix):
    parts = [line for header in HEADERS.values() for line in header.split("\n")]
    model = licences.train_licence_model([PROSE, "ein anderer Satz", "nothing to see here"] * 20 + parts)
    texts = [(family, "\n".join(prefix + line for line in f"{PROSE}\n\n{header}\n\n{PROSE}".split("\n")))
             for family, header in HEADERS.items()]
    found = licences.find_licences(spark.createDataFrame(texts, "name string, text string"), "text", model).collect()
    assert sorted((r.row.name, r.family, r.paragraph) for r in found) == [(family, family, 2) for family in sorted(HEADERS)]


def test_licence_statements_end_with_their_paragraph_and_text(spark):
    model = licences.train_licence_model([PROSE, "ein anderer Satz", "nothing to see here"] * 20)
    texts = ["Released under\n\nthe MIT License.", "Released under", "the MIT License.",
             "Released under the MIT License.\nReleased under the MIT License.\nReleased under the BSD License."]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    found = licences.find_licences(df, "text", model).collect()
    assert [(r.row.id, r.paragraph, r.family) for r in found] == [(3, 0, "mit"), (3, 1, "mit"), (3, 2, "bsd")]


STATEMENTS = {
    "lgpl": "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.",
    "agpl": "it under the terms of the GNU Affero General Public License as\npublished by the Free Software Foundation, and you can redistribute it and/or modify",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that",
    "boost": "Distributed under the Boost Software License, Version 1.0.",
    "eclipse": "This program and the accompanying materials are made available\nunder the terms of the Eclipse Public License 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "mit": "// SPDX-License-Identifier: MIT", "apache": "SPDX-License-Identifier: Apache-2.0", "gpl": "# SPDX-License-Identifier: GPL-2.0-only",
    "mit again": "It is available under the MIT licence.",
    "none": "This is not released under the MIT License.", "none again": "SPDX-License-Identifier: Zlib",
    "none at all": "Released under the Hydrangea License.",
}


def test_licence_families_denials_and_other_licences(spark):
    model = licences.train_licence_model([PROSE, "ein anderer Satz", "nothing to see here"] * 20)
    df = spark.createDataFrame(list(STATEMENTS.items()), "name string, text string")
    found = {r.row.name: r.family for r in licences.find_licences(df, "text", model).collect()}
    assert found == {name: name.split()[0] for name in STATEMENTS if not name.startswith("none")}
