"""Whole jobs against plain Python versions of what they return, over a small table of made-up documents."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from lodestar.llm import jobs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    """Invented texts: words, symbols, numbers that look like personal data, repeated lines, and odd characters."""
    draw = random.Random(7)
    pieces = ["river", "Bank", "the", "the", "of", "über", "漢字", "#", "<b>", "$5|%", " ", "\x0b", "\t", "\n", "\r\n", "😀",
              "a.b+c@mail.example.org", "x@y", "10.0.0.255", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+44 (20) 7946.0018", "+1 2", "+12345678901234567", "same line again\n", "same line again\n"]
    texts = ["".join(draw.choice(pieces) + draw.choice([" ", " ", "", "\n"]) for _ in range(draw.randint(1, 250))) for _ in range(150)]
    return [*texts, None, None, "", " \n ", texts[0], texts[0], "word " * 50_000, "x" * 100_000]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(), 1))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("documents")
    rows = [(doc_id, text, "en", "made-up") for doc_id, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    return str(path)


def by_id(df, texts):
    rows = df.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    return {r.doc_id: r for r in rows}


def test_quality_figures(spark, folder, texts):
    for doc_id, row in by_id(jobs.quality_rules_job(spark, folder), texts).items():
        text = texts[doc_id] or ""
        words = WORDS.findall(text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row.kept)


def digits(text):
    return [int(d) for d in re.findall("[0-9]", text)]


def passes_luhn(text):
    doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits(text)))]
    return 12 <= len(doubled) <= 19 and sum(doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(part) <= 255 for part in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
}


def test_plain_personal_data(spark, folder, texts):
    for doc_id, row in by_id(jobs.personal_data_job(spark, folder), texts).items():
        found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, valid)) in enumerate(PLAIN.items())
                 for m in re.finditer(pattern, texts[doc_id] or "") if valid(m.group())]
        plain = [name for _, _, name in sorted(found)]
        assert row.base_sha256 == hashlib.sha256(",".join(plain).encode()).hexdigest()
        assert set(plain) <= set(row.spans.split(",")) | {""}


def test_shards_and_slots(spark, folder, texts):
    rows = by_id(jobs.sharding_job(spark, folder), texts)
    slots = {}
    for doc_id, row in rows.items():
        data = (texts[doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert 0 <= row.shard < 8 and row.grown_shard in (row.shard, 8)
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_language_model_counts(spark, folder, texts):
    tokens = {k: [re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in WORDS.findall(t or "")] + [None] for k, t in texts.items()}
    held_out = {k for k in texts if zlib.crc32(str(k).encode()) % 7 == 2}
    counts = Counter(t for k, own in tokens.items() if k not in held_out for t in own)
    total = sum(counts.values())
    for doc_id, row in by_id(jobs.language_model_scores_job(spark, folder), texts).items():
        own = tokens[doc_id]
        base = sum(math.log10((counts[t] + 1) / (total * 1.0 + len(counts) + 1)) for t in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            doc_id in held_out, len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(base, rel=1e-9) and row.score < 0
