"""Token alignment and word encoding against the tokenizer libraries and plain loops."""

import hashlib
import os
from collections import Counter
from functools import cache

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestar.llm import alignment, jobs, word_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts: blank, unspaced, very long, with special tokens, and with characters that a normaliser changes.
TEXTS = [
    None, "", " ", "\n\t ", "plain words and more words", "It's 2024, isn't it?", "A<|endoftext|>b <|startoftext|>", "İSTANBUL ΣΊΣΥΦΟΣ ßtraße",
    "é ̸x ≯ Å", "日本語のテキスト 漢字", "🙂🙂 👩‍👩‍👧 \x00\x01", "▁low ▁▁ <0x41> <s> </s>", "x" * 5000, "naïve     end ",
    "plain words and more words", "word " * 20_000, "!!!!!!!!!!!!!!!!!!!!!! ........", "line\r\nbreak\x85next",
]


@pytest.fixture(scope="module")
def rows(spark):
    # The last column has a name that the operators add themselves.
    return spark.createDataFrame([(k, t, None) for k, t in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(3)


@pytest.fixture(scope="module")
def folder(rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    rows.write.parquet(str(path / "documents.parquet"))
    return str(path)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_encoding_equals_the_library(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    for row in jobs.word_tokens_job(spark, folder).collect():
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        want = (len(ids), digest(" ".join(map(str, ids))), digest(tokenizer.decode(ids, skip_special_tokens=False)))
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == want, TEXTS[row.doc_id]


def test_documents_are_encoded_as_by_the_library(spark, sf001):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    encoded = word_tokens.encode_texts(spark.read.parquet(f"{sf001}/documents.parquet"), "text", tokenizer.to_str())
    for row in encoded.select("row.text", "ids").collect():
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids


@cache
def encoder():
    with open(os.path.join(FOLDER, "word_bpe_49k.json")) as file:
        return word_tokens.StringEncoder(file.read())


# Few letters make many words with common prefixes and many merges that compete.
@settings(deadline=None)
@given(st.lists(st.text("abcdehinorst", min_size=1, max_size=12), max_size=20))
def test_words_with_common_prefixes(words):
    tokenizer = encoder()._tokenizer
    assert [list(ids) for ids in encoder()(words)] == [tokenizer.encode(word, add_special_tokens=False).ids for word in words]


@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)), st.integers(1, 9))
def test_common_ends_in_pieces_of_any_size(a, b, piece):
    x, y = (np.array(sorted(s), dtype=np.int64) for s in (a, b))
    in_a, in_b = alignment.common_ends(x, y, piece)
    assert x[in_a].tolist() == y[in_b].tolist() == sorted(a & b)


def aligned_by_loop(text, first, second):
    """Ids of the groups of one text, found token by token."""
    if not text:
        return []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    tables = alignment.byte_level_tokens(first), alignment.piece_tokens(second)
    if any(b"".join(table[i] for i in ids) != (" " + text).encode() for table, ids in zip(tables, (a, b))):
        return []
    groups, i, j, end_a, end_b = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if end_a <= end_b:
            groups[-1][0].append(a[i])
            end_a, i = end_a + len(tables[0][a[i]]), i + 1
        else:
            groups[-1][1].append(b[j])
            end_b, j = end_b + len(tables[1][b[j]]), j + 1
        if end_a == end_b:
            groups.append(([], []))
    return groups[:-1]


def test_alignment_equals_a_plain_loop(spark, folder):
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    groups = [aligned_by_loop(text, first, second) for text in TEXTS]
    counts = Counter((a[-1], b[-1]) for found in groups for a, b in found)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    rows = jobs.token_alignment_job(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(TEXTS)))
    assert sum(row.n_groups > 0 for row in rows) > 10
    for row in rows:
        found = groups[row.doc_id]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        links = [counts[a[-1], b[-1]] for a, b in found]
        best = sum(counts[a[-1], b[-1]] == highest[b[-1]] for a, b in found)
        assert tuple(row) == (row.doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found),
                              best, sum(links), digest(text) if text else "")


def test_link_counts_are_the_same_with_and_without_a_broadcast(spark):
    df = spark.createDataFrame([(1, [5, 5, 9]), (2, [5, alignment.ID_RANGE + 5]), (3, []), (4, None)], "id int, links array<long>")
    want = {(1, 3, 7), (2, 1, 4), (3, 0, 0), (4, 0, 0)}
    for limit in (0, 100):
        assert {tuple(row) for row in alignment.with_link_counts(df, "links", limit).collect()} == want


def test_empty_tables(rows):
    none = rows.limit(0)
    with open(os.path.join(FOLDER, "word_bpe_49k.json")) as file:
        tokenizer = file.read()
    assert word_tokens.encode_texts(none, "text", tokenizer).count() == 0
    assert word_tokens.decode_ids(none.select(F.array().cast("array<int>").alias("ids")), "ids", tokenizer).count() == 0
    assert alignment.with_link_counts(none.select("doc_id", F.array().cast("array<long>").alias("links")), "links").count() == 0
