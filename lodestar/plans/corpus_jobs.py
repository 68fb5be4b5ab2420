"""Jobs over the text corpus (table ``corpus_lines``).

Every job takes a Spark session and the folder holding the tables, and
returns a DataFrame. Jobs that store results write under the session's
shared folder (see :mod:`lodestar.session`) and return what they read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import ngrams as ng
from lodestar.operators import prediction as pr
from lodestar.operators import scoring as sc
from lodestar.operators.ordering import with_global_position
from lodestar.operators.phrases import repeated_phrases
from lodestar.session import job_dir
from lodestar.sources.corpus import corpus_line_scan
from lodestar.sources.tables import read_table

DEFAULT_CONTEXT = "united states"
HOLDOUT_SPLIT = "2024-10-01T00:00:00Z"
MODEL_SEPARATOR = "\t => \t\t"


# ---------------------------------------------------------------- building blocks

def corpus_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus_line_scan(read_table(spark, base_dir, "corpus_lines"))


def tokenized(spark: SparkSession, base_dir: str) -> DataFrame:
    return ng.tokenized_lines(corpus_lines(spark, base_dir))


def occurrences(spark: SparkSession, base_dir: str, pad: bool = False,
                keep=("line_id", "piece_no"), orders: tuple[int, ...] = ng.ORDERS) -> DataFrame:
    return ng.ngram_occurrences(tokenized(spark, base_dir), orders=orders, pad_short_lines=pad, keep=keep)


def counts(spark: SparkSession, base_dir: str, pad: bool = False, orders: tuple[int, ...] = ng.ORDERS) -> DataFrame:
    return ng.ngram_counts(occurrences(spark, base_dir, pad=pad, keep=(), orders=orders))


def shared_counts(spark: SparkSession, base_dir: str, pad: bool = False, orders: tuple[int, ...] = ng.ORDERS) -> DataFrame:
    """The count table of the given orders, computed once and written as a table in the shared folder.

    Jobs that join the counts to their own per-order sizes read the table
    twice. Spark cannot reuse the count shuffle across such a self-join here
    (the n-gram expression's lambdas keep the two sides from matching), so
    without this the whole corpus would be tokenised and counted twice.
    """
    path = os.path.join(job_dir(spark, "ngram_counts_shared"), "counts")
    counts(spark, base_dir, pad=pad, orders=orders).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(F.col("n").cast("int").alias("n"), "ngram", "cnt")


def model_lines(scores: DataFrame, key_col: str = "ngram") -> DataFrame:
    """Exported model line per n-gram: ``<key>\\t => \\t\\t<cnt>/<V>``."""
    return F.concat(F.col(key_col), F.lit(MODEL_SEPARATOR), F.col("fraction"))


# ---------------------------------------------------------------- registered jobs

def corpus_line_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored corpus rows as physical text lines, blank lines included."""
    return corpus_lines(spark, base_dir).select("line_id", "piece_no", "source", "line_no", "text")


def corpus_tokenize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's lower-case alphanumeric tokens."""
    return tokenized(spark, base_dir).select("line_id", "piece_no", "tokens")


def ngram_generate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every 1-, 2- and 3-gram occurrence, one row per occurrence."""
    return occurrences(spark, base_dir).select("line_id", "piece_no", "n", "pos", "ngram")


def ngram_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every distinct 1-, 2- and 3-gram."""
    return counts(spark, base_dir)


def ngram_counts_padded_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts with lines of fewer than two tokens padded by empty tokens."""
    return counts(spark, base_dir, pad=True)


def ngram_counts_by_source_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per source file of the corpus."""
    occ = occurrences(spark, base_dir, keep=("source",))
    return ng.ngram_counts(occ, by=("source",)).select("source", "n", "ngram", "cnt")


def ngram_vocab_size_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct n-grams and occurrences per order."""
    return ng.ngram_vocab_size(counts(spark, base_dir)).select("n", "vocab_size", "total")


def ngram_vocab_size_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct n-grams per order estimated in one pass with a sketch."""
    return ng.ngram_vocab_size_approx(occurrences(spark, base_dir, keep=())).select("n", "vocab_size_est", "total")


def ngram_heavy_hitters_approx_job(spark: SparkSession, base_dir: str,
                                   phi: float = 0.001, eps: float = 0.0002) -> DataFrame:
    """N-grams holding at least ``phi`` of their order's occurrences."""
    return ng.ngram_heavy_hitters(occurrences(spark, base_dir, keep=()), phi=phi, eps=eps)


def ngram_lists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``ngram@cnt`` lists per order, sharded so no list holds a whole vocabulary."""
    return ng.ngram_lists(shared_counts(spark, base_dir))


def ngram_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count over distinct n-grams of the order, as text and as a number."""
    return ng.ngram_scores(shared_counts(spark, base_dir))


def ngram_probability_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative frequency within the order."""
    return ng.ngram_probability(shared_counts(spark, base_dir))


def ngram_top_k_job(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent n-grams of each order."""
    return ng.ngram_top_k(counts(spark, base_dir), k=k)


def store_counts(counts_df: DataFrame, path: str) -> DataFrame:
    """Write a count table partitioned by order and read it back."""
    counts_df.write.mode("errorifexists").partitionBy("n").parquet(path)
    stored = counts_df.sparkSession.read.parquet(path)
    return stored.select(F.col("n").cast("int").alias("n"), "ngram", "cnt")


def ngram_counts_store_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the count table (partitioned by n) so later jobs need not rescan the corpus."""
    out_dir = out_dir or job_dir(spark, "ngram_counts")
    return store_counts(counts(spark, base_dir), os.path.join(out_dir, "counts"))


def export_model(counts_df: DataFrame, path: str) -> DataFrame:
    """Write model lines sorted by n-gram (binary order); return (pos, value).

    Positions come from a range-partitioned sort, so neither the sort nor the
    numbering runs in a single task. The sort is materialised once (see
    :func:`with_global_position`), and the per-order sizes are counted from
    that materialised copy, so the corpus is counted only once. Joining the
    three-row size table by broadcast keeps the sorted partitions in order
    for the text files.
    """
    ranked = with_global_position(counts_df.select("n", "ngram", "cnt"), [F.col("ngram")])
    sizes = F.broadcast(ng.ngram_vocab_size(ranked).select("n", "vocab_size"))
    fraction = F.concat_ws("/", F.col("cnt").cast("string"), F.col("vocab_size").cast("string"))
    lines = ranked.join(sizes, "n").select(
        "pos", F.concat(F.col("ngram"), F.lit(MODEL_SEPARATOR), fraction).alias("value"))
    lines.select("value").write.mode("errorifexists").text(path)
    return lines


def ngram_model_export_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the scored model as text lines sorted by n-gram."""
    out_dir = out_dir or job_dir(spark, "ngram_model_export")
    return export_model(counts(spark, base_dir), os.path.join(out_dir, "model"))


def ngram_model_build_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count, size and score the corpus's n-grams; store the counts and export the model.

    The corpus is read once: the stored count table feeds both the scores
    and the exported text.
    """
    out_dir = out_dir or job_dir(spark, "ngram_model_build")
    stored = store_counts(counts(spark, base_dir), os.path.join(out_dir, "counts"))
    scores = ng.ngram_scores(stored)
    (scores.select(model_lines(scores).alias("value"), "ngram")
        .orderBy("ngram").select("value")
        .write.mode("errorifexists").text(os.path.join(out_dir, "model")))
    return scores


def ngram_model_build_padded_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model exactly as the classic mapper built it: short lines padded with
    empty tokens and keys trimmed on export."""
    out_dir = out_dir or job_dir(spark, "ngram_model_build_padded")
    scores = ng.ngram_scores(shared_counts(spark, base_dir, pad=True))
    model = scores.select(
        "n", "ngram", "cnt", "vocab_size", "fraction",
        F.concat(F.trim(F.col("ngram"), F.lit(" ")), F.lit(MODEL_SEPARATOR), F.col("fraction")).alias("value"),
    )
    model.select("value").orderBy("value").write.mode("errorifexists").text(os.path.join(out_dir, "model"))
    return model


def context_continuations_job(spark: SparkSession, base_dir: str, context: str = DEFAULT_CONTEXT) -> DataFrame:
    """Every word seen after a two-word context, with trigram counts."""
    return pr.context_continuations(shared_counts(spark, base_dir, orders=(3,)), context)


def context_lookup_job(spark: SparkSession, base_dir: str, context: str = DEFAULT_CONTEXT) -> DataFrame:
    """The context's own bigram count and the number of distinct bigrams."""
    return pr.context_lookup(counts(spark, base_dir), context)


def next_word_top1_job(spark: SparkSession, base_dir: str, context: str = DEFAULT_CONTEXT) -> DataFrame:
    """The most frequent word after a two-word context."""
    return pr.next_word_top1(pr.words_after(counts(spark, base_dir), context))


def next_word_probability_job(spark: SparkSession, base_dir: str, context: str = DEFAULT_CONTEXT) -> DataFrame:
    """Best next word after a context with the score ratio and the true probability."""
    return pr.next_word_probability(counts(spark, base_dir), context)


def next_word_all_contexts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best next word and its conditional probability for every context."""
    return pr.next_word_all_contexts(occurrences(spark, base_dir, keep=()))


def next_word_top_k_job(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent next words of every context, with conditional probabilities."""
    return pr.next_word_top_k(occurrences(spark, base_dir, keep=()), k)


def next_word_holdout_accuracy_job(spark: SparkSession, base_dir: str, split_at: str = HOLDOUT_SPLIT) -> DataFrame:
    """Train on lines published before ``split_at``; score on the rest."""
    toks = tokenized(spark, base_dir)
    split = F.lit(split_at).cast("timestamp")
    train = ng.ngram_occurrences(toks.where(F.col("published_at") < split), orders=(3,), keep=())
    test = ng.ngram_occurrences(toks.where(F.col("published_at") >= split), orders=(3,), keep=())
    return pr.holdout_accuracy(train, test)


def corpus_source_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, tokens and distinct tokens per source file."""
    return ng.source_stats(tokenized(spark, base_dir))


def ngram_collocations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bigram with its words' own counts and how far it exceeds chance."""
    return ng.collocations(shared_counts(spark, base_dir))


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ngram_score_new_lines_job(spark: SparkSession, base_dir: str, split_at: str = HOLDOUT_SPLIT) -> DataFrame:
    """How surprising each line published from ``split_at`` on is to the model of the earlier ones."""
    out_dir = job_dir(spark, "ngram_score_new_lines")
    toks = tokenized(spark, base_dir)
    older = F.col("published_at") < F.lit(split_at).cast("timestamp")
    known = _store(ng.ngram_counts(ng.ngram_occurrences(toks.where(older), keep=())), os.path.join(out_dir, "counts"))
    new = _store(ng.ngram_occurrences(toks.where(~older), orders=(3,)), os.path.join(out_dir, "new_trigrams"))
    return sc.line_surprisal(new, known)


def ngram_model_smoothed_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """A next-word model that also rates unseen words, written as a table and read back."""
    out_dir = out_dir or job_dir(spark, "ngram_model_smoothed")
    return _store(sc.smoothed_model(shared_counts(spark, base_dir)), os.path.join(out_dir, "model"))


def ngram_repeated_phrases_job(spark: SparkSession, base_dir: str, min_cnt: int = 3) -> DataFrame:
    """The corpus's set phrases, however long."""
    bigrams = ng.ngram_occurrences(tokenized(spark, base_dir), orders=(2,))
    return repeated_phrases(_store(bigrams, os.path.join(job_dir(spark, "ngram_repeated_phrases"), "bigrams")), min_cnt)


def ngram_trends_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The use of every word and phrase from month to month."""
    # Days are counted in UTC, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("published_at") / 86400).cast("int"))
    dated = tokenized(spark, base_dir).withColumn("month", F.trunc(day, "month"))
    monthly = ng.ngram_counts(ng.ngram_occurrences(dated, keep=("month",)), by=("month",))
    return ng.monthly_trends(_store(monthly, os.path.join(job_dir(spark, "ngram_trends"), "counts")))
