"""Work that grows with the tables is dealt over tasks and never collected on the driver."""

import re

from lodestar.operators import ngrams as ng
from lodestar.operators.nearest import knn_join
from lodestar.operators.polygon import points_in_ordered_rings


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_of_one_ring_are_not_dealt_by_ring(spark):
    corners = spark.createDataFrame([(1, 0.0, 0.0), (2, 4.0, 0.0), (3, 4.0, 4.0), (4, 0.0, 4.0)], "seq long, lon double, lat double")
    points = spark.createDataFrame([(1, 1.0, 1.0), (2, 5.0, 1.0), (3, 3.0, 2.0)], "id long, lon double, lat double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As if the tables were too large for Spark to broadcast them by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        inside = points_in_ordered_rings(points, corners)
        assert not re.search(r"hashpartitioning\(__ring#\d+, \d+", plan(inside))
        assert {row.id for row in inside.collect()} == {1, 3}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_neighbours_are_found_without_broadcasts(spark):
    points = spark.createDataFrame([(i, i * 1.5, i * 0.5) for i in range(40)], "rid long, lon double, lat double")
    found = knn_join(points.withColumnRenamed("rid", "id"), "id", points, k=1)
    assert "Broadcast" not in plan(found)
    assert {(row.id, row.rid) for row in found.collect()} == {(i, i) for i in range(40)}


def test_lines_are_cleaned_once_and_cut_by_generated_code(spark):
    lines = spark.createDataFrame([("Don't co-op caf\u00e9_1\x0bx",), ("",), (None,)], "text string")
    counts = ng.ngram_counts(ng.ngram_occurrences(ng.tokenized_lines(lines), keep=()))
    assert "lambda" not in plan(counts)
    assert plan(counts).count("regexp_replace(") == 1
    assert {(row.n, row.ngram, row.cnt) for row in counts.collect()} == {
        (1, "dont", 1), (1, "coop", 1), (1, "caf1x", 1), (2, "dont coop", 1), (2, "coop caf1x", 1), (3, "dont coop caf1x", 1)}


def test_months_of_an_ngram_are_sorted_by_its_text_first(spark):
    counts = spark.createDataFrame([("2024-01", 1, "a", 2), ("2024-02", 1, "a", 1), ("2024-02", 2, "a b", 1)], "month string, n int, ngram string, cnt long")
    trends = ng.monthly_trends(counts)
    assert re.search(r"Sort \[ngram#", plan(trends))
    assert {(row.month, row.ngram, row.earlier_share) for row in trends.collect()} == {("2024-01", "a", None), ("2024-02", "a", 1.0), ("2024-02", "a b", None)}


def test_models_are_joined_by_text_first(spark):
    model = "n int, ngram string, cnt long, vocab_size long"
    stored = spark.createDataFrame([(1, "a", 2, 2), (1, "b", 1, 2), (2, "a b", 1, 1)], model)
    fresh = spark.createDataFrame([(1, "a", 2, 2), (1, "b", 2, 2), (3, "a b c", 1, 1)], model)
    found = ng.compare_models(stored, fresh)
    assert re.search(r"Sort \[ngram#", plan(found))
    assert {(row.n, row.ngram, row.status) for row in found.collect()} == {(1, "b", "changed"), (2, "a b", "only_stored"), (3, "a b c", "only_fresh")}
