"""Jobs over the restaurant collection (tables ``restaurants`` and ``restaurant_updates``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import documents as d
from lodestar.operators.changes import apply_changes, change_effects, document_history
from lodestar.operators.spelling import similar_names
from lodestar.session import job_dir
from lodestar.sources.tables import SCHEMAS, read_table


def restaurants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collection read with its declared nested schema."""
    return read_table(spark, base_dir, "restaurants")


def docs_count_job(spark, base_dir):
    """Number of documents."""
    return d.docs_count(restaurants(spark, base_dir))


def docs_scan_job(spark, base_dir):
    """Every document as stored."""
    return d.docs_scan(restaurants(spark, base_dir))


def docs_project_with_id_job(spark, base_dir):
    return d.docs_project_with_id(restaurants(spark, base_dir))


def docs_project_without_id_job(spark, base_dir):
    return d.docs_project_without_id(restaurants(spark, base_dir))


def docs_project_nested_job(spark, base_dir):
    return d.docs_project_nested(restaurants(spark, base_dir))


def docs_filter_eq_job(spark, base_dir):
    return d.docs_filter_eq(restaurants(spark, base_dir))


def docs_first_page_job(spark, base_dir):
    return d.docs_first_page(restaurants(spark, base_dir))


def docs_next_page_job(spark, base_dir):
    return d.docs_next_page(restaurants(spark, base_dir))


def docs_any_score_above_job(spark, base_dir):
    return d.docs_any_score_above(restaurants(spark, base_dir))


def docs_score_sum_above_job(spark, base_dir):
    return d.docs_score_sum_above(restaurants(spark, base_dir))


def docs_score_between_job(spark, base_dir):
    return d.docs_score_between(restaurants(spark, base_dir))


def docs_score_sum_between_job(spark, base_dir):
    return d.docs_score_sum_between(restaurants(spark, base_dir))


def docs_coord_below_job(spark, base_dir):
    return d.docs_coord_below(restaurants(spark, base_dir))


def docs_and_explicit_job(spark, base_dir):
    return d.docs_and_explicit(restaurants(spark, base_dir))


def docs_and_implicit_job(spark, base_dir):
    return d.docs_and_implicit(restaurants(spark, base_dir))


def docs_filter_sort_desc_job(spark, base_dir):
    return d.docs_filter_sort_desc(restaurants(spark, base_dir))


def docs_name_prefix_job(spark, base_dir):
    return d.docs_name_prefix(restaurants(spark, base_dir))


def docs_name_suffix_job(spark, base_dir):
    return d.docs_name_suffix(restaurants(spark, base_dir))


def docs_name_contains_job(spark, base_dir):
    return d.docs_name_contains(restaurants(spark, base_dir))


def docs_eq_and_in_job(spark, base_dir):
    return d.docs_eq_and_in(restaurants(spark, base_dir))


def docs_in_job(spark, base_dir):
    return d.docs_in(restaurants(spark, base_dir))


def docs_not_in_job(spark, base_dir):
    return d.docs_not_in(restaurants(spark, base_dir))


def docs_any_score_below_job(spark, base_dir):
    return d.docs_any_score_below(restaurants(spark, base_dir))


def docs_or_job(spark, base_dir):
    return d.docs_or(restaurants(spark, base_dir))


def docs_elem_match_job(spark, base_dir):
    return d.docs_elem_match(restaurants(spark, base_dir))


def docs_positional_match_job(spark, base_dir):
    return d.docs_positional_match(restaurants(spark, base_dir))


def docs_coord_range_job(spark, base_dir):
    return d.docs_coord_range(restaurants(spark, base_dir))


def restaurant_grades_flat_job(spark, base_dir):
    """One row per inspection."""
    return d.restaurant_grades_flat(restaurants(spark, base_dir))


def docs_latest_grade_by_borough_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per borough, how many documents' most recent inspection has each grade."""
    return d.latest_grade_by_borough(restaurants(spark, base_dir))


def docs_json_export_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Documents as JSON text, one object per line, written as text files."""
    out_dir = out_dir or job_dir(spark, "docs_json_export")
    docs = d.docs_json(restaurants(spark, base_dir))
    path = os.path.join(out_dir, "json")
    docs.select("json").write.mode("errorifexists").text(path)
    return docs


def restaurants_apply_changes_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the change feed into the collection and store the merged table."""
    out_dir = out_dir or job_dir(spark, "restaurants_apply_changes")
    merged = apply_changes(restaurants(spark, base_dir), read_table(spark, base_dir, "restaurant_updates"))
    path = os.path.join(out_dir, "restaurants")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.schema(SCHEMAS["restaurants"]).parquet(path)


def restaurants_history_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every document, written as a table and read back."""
    out_dir = out_dir or job_dir(spark, "restaurants_history")
    history = document_history(restaurants(spark, base_dir), read_table(spark, base_dir, "restaurant_updates"))
    path = os.path.join(out_dir, "history")
    history.write.mode("errorifexists").parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def restaurants_change_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every change of the feed did: which fields it altered, or that it did nothing."""
    return change_effects(restaurants(spark, base_dir), read_table(spark, base_dir, "restaurant_updates"))


def docs_misspelt_names_job(spark: SparkSession, base_dir: str, max_edits: int = 2) -> DataFrame:
    """Restaurant names that differ by a slip of spelling, with the number of documents that bear each."""
    counts = read_table(spark, base_dir, "restaurants").where("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("n_docs"))
    path = os.path.join(job_dir(spark, "restaurant_names"), "names")
    counts.write.mode("errorifexists").parquet(path)
    names = spark.read.schema("name string, n_docs long").parquet(path)
    others = names.select(F.col("name").alias("other_name"), F.col("n_docs").alias("other_n_docs"))
    return similar_names(names.select("name"), max_edits).join(names, "name").join(others, "other_name").select(
        "name", "other_name", "edits", "n_docs", "other_n_docs")
