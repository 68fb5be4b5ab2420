"""Model-file jobs against independently written DuckDB statements."""

import pytest

from lodestar.plans import model_jobs as mj
from lodestar.plans import model_sql as sql

from .helpers import assert_same_rows, duck

CASES = [
    (mj.ngram_model_load_job, sql.NGRAM_MODEL_LOAD_SQL),
    (mj.next_word_from_model_text_job, sql.NEXT_WORD_FROM_MODEL_TEXT_SQL),
    (mj.next_word_from_model_all_contexts_job, sql.NEXT_WORD_FROM_MODEL_ALL_CONTEXTS_SQL),
    (mj.ngram_model_drift_job, sql.NGRAM_MODEL_DRIFT_SQL),
    (mj.ngram_model_diff_job, sql.NGRAM_MODEL_DIFF_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_model_job_matches_sql(spark, request, folder, job, statement):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base), statement)
