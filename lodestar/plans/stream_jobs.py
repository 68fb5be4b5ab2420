"""Streaming jobs run to completion over the tables of a folder.

Each call starts a fresh stream (new checkpoint and table folders under the
session's shared folder), processes every file available, and returns the
stored result. To resume an existing stream, call the functions in
:mod:`lodestar.streaming` with the same ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.session import job_dir
from lodestar.streaming.corpus_streams import hourly_counts_dropping_late, incremental_counts, windowed_counts
from lodestar.streaming.restaurant_stream import apply_changes_stream


def ngram_counts_incremental_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """N-gram counts kept up to date from the corpus stream."""
    return incremental_counts(spark, base_dir, job_dir(spark, "ngram_counts_incremental"))


def ngram_windowed_counts_streaming_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per publication day and order: lines, occurrences and distinct n-grams."""
    return windowed_counts(spark, base_dir, job_dir(spark, "ngram_windowed_counts"))


def ngram_counts_late_drop_streaming_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly counts that drop lines arriving too far behind the newest one."""
    return hourly_counts_dropping_late(spark, base_dir, job_dir(spark, "ngram_hourly_counts"))


def restaurants_changes_streaming_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collection with the change feed applied as a stream."""
    return apply_changes_stream(spark, base_dir, base_dir, job_dir(spark, "restaurants_changes"))
