"""Corpus jobs against independently written DuckDB statements."""

import pytest

from lodestar.plans import corpus_jobs as cj
from lodestar.plans import corpus_sql as sql

from .helpers import assert_same_rows, duck

CASES = [
    (cj.corpus_line_scan_job, sql.CORPUS_LINE_SCAN_SQL),
    (cj.corpus_tokenize_job, sql.CORPUS_TOKENIZE_SQL),
    (cj.ngram_generate_job, sql.NGRAM_OCCURRENCES_SQL),
    (cj.ngram_counts_job, sql.NGRAM_COUNTS_SQL),
    (cj.ngram_counts_padded_job, sql.NGRAM_COUNTS_PADDED_SQL),
    (cj.ngram_counts_by_source_job, sql.NGRAM_COUNTS_BY_SOURCE_SQL),
    (cj.ngram_vocab_size_job, sql.NGRAM_VOCAB_SIZE_SQL),
    (cj.ngram_scores_job, sql.NGRAM_SCORES_SQL),
    (cj.ngram_probability_job, sql.NGRAM_PROBABILITY_SQL),
    (cj.ngram_top_k_job, sql.NGRAM_TOP_K_SQL),
    (cj.ngram_collocations_job, sql.NGRAM_COLLOCATIONS_SQL),
    (cj.context_continuations_job, sql.CONTEXT_CONTINUATIONS_SQL),
    (cj.context_lookup_job, sql.CONTEXT_LOOKUP_SQL),
    (cj.next_word_top1_job, sql.NEXT_WORD_TOP1_SQL),
    (cj.next_word_probability_job, sql.NEXT_WORD_PROBABILITY_SQL),
    (cj.next_word_all_contexts_job, sql.NEXT_WORD_ALL_CONTEXTS_SQL),
    (cj.next_word_top_k_job, sql.NEXT_WORD_TOP_K_SQL),
    (cj.next_word_holdout_accuracy_job, sql.NEXT_WORD_HOLDOUT_ACCURACY_SQL),
    (cj.corpus_source_stats_job, sql.CORPUS_SOURCE_STATS_SQL),
    (cj.ngram_model_build_padded_job, sql.NGRAM_MODEL_BUILD_PADDED_SQL),
    (cj.ngram_model_export_job, sql.NGRAM_MODEL_EXPORT_SQL),
    (cj.ngram_score_new_lines_job, sql.NGRAM_SCORE_NEW_LINES_SQL),
    (cj.ngram_model_smoothed_job, sql.NGRAM_MODEL_SMOOTHED_SQL),
    (cj.ngram_trends_job, sql.NGRAM_TRENDS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_corpus_job_matches_sql(spark, request, folder, job, statement):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base), statement)
