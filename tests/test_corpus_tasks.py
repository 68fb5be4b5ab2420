"""How a corpus is dealt over tasks and how often each of its lines is read there."""

import datetime as dt

from lodestar.sources.corpus import corpus_line_scan, unique_rows
from lodestar.sources.tables import SCHEMAS

NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def corpus(spark, lines):
    return spark.createDataFrame([(k, "a.txt", k, text, NOON) for k, text in enumerate(lines)], SCHEMAS["corpus_lines"])


def test_a_large_corpus_gets_more_tasks_not_larger_ones(spark):
    rows = corpus(spark, [f"line {k}" for k in range(400)])
    unique = unique_rows(rows.union(rows), rows_per_task=20)
    assert unique.rdd.getNumPartitions() == 40
    assert sorted(unique.collect()) == sorted(rows.collect())


def test_a_value_is_split_into_lines_once(spark):
    lines = corpus_line_scan(corpus(spark, ["one", "", "two\r\nthree\n", "four\r", "\n", None]))
    assert "size(" not in lines._jdf.queryExecution().executedPlan().toString()
    found = [(r.line_id, r.piece_no, r.text) for r in lines.orderBy("line_id", "piece_no").collect()]
    assert found == [(0, 1, "one"), (1, 1, ""), (2, 1, "two"), (2, 2, "three"), (3, 1, "four"), (4, 1, "")]
