"""Plan checks over every job: the shapes that keep them distributed.

Every join must be an equi-join (no Cartesian product, no nested-loop join),
and the hot aggregations must combine in each task before they shuffle.
"""

import inspect

import pytest

from lodestar.plans import corpus_jobs, document_jobs, geo_jobs, model_jobs, stream_jobs

JOBS = [(name, fn) for module in (corpus_jobs, document_jobs, geo_jobs, model_jobs, stream_jobs)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if name.endswith("_job") and fn.__module__ == module.__name__]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_joins_are_equi_joins(spark, sf001, name, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_counts_combine_before_the_shuffle(spark, sf001):
    plan = _plan(corpus_jobs.ngram_counts_job(spark, sf001))
    assert "partial_count" in plan


def test_one_context_needs_no_window(spark, sf001):
    for job in (corpus_jobs.next_word_probability_job, corpus_jobs.context_continuations_job):
        assert "Window" not in _plan(job(spark, sf001))


def test_words_after_a_context_need_only_trigrams(spark, sf001, monkeypatch):
    given = []
    found = corpus_jobs.pr.context_continuations
    monkeypatch.setattr(corpus_jobs.pr, "context_continuations", lambda counts, context: given.append(counts) or found(counts, context))
    assert corpus_jobs.context_continuations_job(spark, sf001).count() > 0
    assert [r.n for r in given[0].select("n").distinct().collect()] == [3]


def test_heavy_hitters_read_the_corpus_once(spark, sf001):
    assert _plan(corpus_jobs.ngram_heavy_hitters_approx_job(spark, sf001)).count("FileScan") == 1


def test_ranked_lists_are_cut_in_each_task(spark, sf001):
    for job in (corpus_jobs.next_word_top_k_job, corpus_jobs.ngram_top_k_job):
        plan = _plan(job(spark, sf001))
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_ngrams_are_counted_in_one_table(spark, capsys):
    found = spark.range(10).selectExpr("cast(id % 3 + 1 as int) as n", "cast(id as string) as ngram")
    # An adaptive plan has no code to show before it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        corpus_jobs.ng.ngram_counts(found).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    code = capsys.readouterr().out
    assert "partial_count" in code
    assert "FastHashMap" not in code
