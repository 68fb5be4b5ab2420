"""The corpus pipeline from end to end, on rows made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, shard string"


def prose(seed, words=120):
    """Made-up text that reads like sentences."""
    draw = random.Random(seed)
    names = ["".join(draw.choice("aeiou" if k % 2 else "bdklmnrst") for k in range(draw.randint(2, 8))) for _ in range(words)]
    return " ".join(" ".join(names[k:k + 12]).capitalize() + "." for k in range(0, words, 12))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    item = prose(500, 40)
    rows = [(k, prose(k), "en", "web" if k % 3 else "books", k, "own") for k in range(60)]
    rows += [(100, prose(1), "en", "web", 1, "own"), (101, prose(1) + " And more.", "en", "web", 1, None), (7, prose(7), "en", "web", 7, "own")]
    rows += [(200, prose(200) + " " + item + " " + prose(201), "en", "web", 1, "own"), (201, "too short", "en", "web", 1, "own")]
    rows += [(202, None, None, None, None, None), (None, None, None, None, None, None), (203, "", "en", "web", 0, "own"), (204, prose(204), None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_pipeline_keeps_one_clean_copy_of_each_document(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    rows = out.collect()
    found = {row.doc_id for row in rows}
    assert found == {*range(60), 204}
    # The smaller source is repeated, and no document more than once more.
    times = [sum(row.doc_id == k for row in rows) for k in found]
    assert set(times) <= {1, 2} and sum(times) > len(found)
    for shard in {row.shard for row in rows}:
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_each_stage_takes_an_empty_table(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
