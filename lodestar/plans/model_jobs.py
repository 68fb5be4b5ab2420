"""Jobs over exported model files (tables ``ngram_model_text`` and ``ngram_model_runs``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import ngrams as ng
from lodestar.operators.prediction import best_word
from lodestar.plans.corpus_jobs import shared_counts
from lodestar.session import job_dir
from lodestar.sources.model_text import load_model, parse_model_lines, quarantine
from lodestar.sources.tables import read_table

DEFAULT_CONTEXT = "united states"


def ngram_model_load_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed model table; malformed lines are written to a quarantine folder."""
    out_dir = out_dir or job_dir(spark, "ngram_model_load")
    parsed = parse_model_lines(read_table(spark, base_dir, "ngram_model_text"))
    quarantine(parsed).write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    return load_model(parsed)


def _bigrams_and_trigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_model(parse_model_lines(read_table(spark, base_dir, "ngram_model_text")), orders=(2, 3))


def next_word_from_model_text_job(spark: SparkSession, base_dir: str, context: str = DEFAULT_CONTEXT) -> DataFrame:
    """Per model run: the word with the highest score after ``context`` and the
    ratio ``(cnt/V3)/(context_cnt/V2)`` as text and value."""
    context = " ".join(context.split())
    model = _bigrams_and_trigrams(spark, base_dir)
    tri = model.where((F.col("n") == 3) & F.col("ngram").startswith(context + " "))
    best = tri.groupBy("run").agg(F.min(F.struct(
        (-F.col("score")).alias("neg"),
        F.substring_index("ngram", " ", -1).alias("word"),
        F.col("cnt"), F.col("vocab_size"))).alias("b"))
    bigram = model.where((F.col("n") == 2) & (F.col("ngram") == context)).select(
        "run", F.col("cnt").alias("context_cnt"), F.col("vocab_size").alias("vocab_size2"))
    joined = best.join(bigram, "run").select(
        "run", F.lit(context).alias("context"), F.col("b.word").alias("word"), F.col("b.cnt").alias("cnt"),
        F.col("b.vocab_size").alias("vocab_size3"), "context_cnt", "vocab_size2")
    return joined.select(
        "*",
        F.format_string("(%d/%d)/(%d/%d)", "cnt", "vocab_size3", "context_cnt", "vocab_size2").alias("expression"),
        ((F.col("cnt") / F.col("vocab_size3")) / (F.col("context_cnt") / F.col("vocab_size2"))).alias("score_ratio"),
        (F.col("cnt") / F.col("context_cnt")).alias("probability"),
    )


def next_word_from_model_all_contexts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and bigram context: the most frequent next word and cnt / context_cnt."""
    model = _bigrams_and_trigrams(spark, base_dir)
    tri = model.where(F.col("n") == 3).select(
        "run", F.substring_index("ngram", " ", 2).alias("context"),
        F.substring_index("ngram", " ", -1).alias("word"), "cnt")
    best = tri.groupBy("run", "context").agg(best_word(F.col("cnt"), F.col("word")).alias("b"))
    bigrams = model.where(F.col("n") == 2).select("run", F.col("ngram").alias("context"), F.col("cnt").alias("context_cnt"))
    return best.join(bigrams, ["run", "context"]).select(
        "run", "context", F.col("b.word").alias("word"), F.col("b.cnt").alias("cnt"), "context_cnt",
        (F.col("b.cnt") / F.col("context_cnt")).alias("probability"))


def ngram_model_drift_job(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """How one exported model run (by default the one whose folder name sorts
    last) differs from a model rebuilt from the current corpus: every n-gram
    whose count over vocabulary size is not the same in both, or that only
    one of them holds.

    Only the run's name, one value, is read on the driver; it then filters
    the stored model like any constant.
    """
    parsed = parse_model_lines(read_table(spark, base_dir, "ngram_model_text"))
    if run is None:
        run = parsed.where("valid").agg(F.max("run").alias("run")).first()["run"]
    stored = load_model(parsed.where(F.col("run") == F.lit(run)))
    fresh = ng.ngram_scores(shared_counts(spark, base_dir))
    return ng.compare_models(stored, fresh).select(F.lit(run).cast("string").alias("run"), "*")


def ngram_model_diff_job(spark: SparkSession, base_dir: str, old_run: str = "run-001", new_run: str = "run-002") -> DataFrame:
    """What changed between two exported runs of each corpus (files ``corpus/run/part``)."""
    parsed = parse_model_lines(read_table(spark, base_dir, "ngram_model_runs"))
    lines = parsed.withColumns({
        "corpus": F.regexp_replace("run", "/[^/]*$", ""), "run": F.substring_index("run", "/", -1)})
    return ng.compare_runs(lines, old_run, new_run)
