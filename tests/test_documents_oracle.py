"""Document queries against independently written DuckDB statements."""

import pytest

from lodestar.plans import document_jobs as dj
from lodestar.plans import document_sql as sql

from .helpers import assert_same_rows, duck

CASES = [
    (dj.docs_count_job, sql.DOCS_COUNT_SQL),
    (dj.docs_scan_job, sql.DOCS_SCAN_SQL),
    (dj.docs_project_with_id_job, sql.DOCS_PROJECT_WITH_ID_SQL),
    (dj.docs_project_without_id_job, sql.DOCS_PROJECT_WITHOUT_ID_SQL),
    (dj.docs_project_nested_job, sql.DOCS_PROJECT_NESTED_SQL),
    (dj.docs_filter_eq_job, sql.DOCS_FILTER_EQ_SQL),
    (dj.docs_first_page_job, sql.DOCS_FIRST_PAGE_SQL),
    (dj.docs_next_page_job, sql.DOCS_NEXT_PAGE_SQL),
    (dj.docs_any_score_above_job, sql.DOCS_ANY_SCORE_ABOVE_SQL),
    (dj.docs_score_sum_above_job, sql.DOCS_SCORE_SUM_ABOVE_SQL),
    (dj.docs_score_between_job, sql.DOCS_SCORE_BETWEEN_SQL),
    (dj.docs_score_sum_between_job, sql.DOCS_SCORE_SUM_BETWEEN_SQL),
    (dj.docs_coord_below_job, sql.DOCS_COORD_BELOW_SQL),
    (dj.docs_and_explicit_job, sql.DOCS_AND_EXPLICIT_SQL),
    (dj.docs_and_implicit_job, sql.DOCS_AND_IMPLICIT_SQL),
    (dj.docs_filter_sort_desc_job, sql.DOCS_FILTER_SORT_DESC_SQL),
    (dj.docs_name_prefix_job, sql.DOCS_NAME_PREFIX_SQL),
    (dj.docs_name_suffix_job, sql.DOCS_NAME_SUFFIX_SQL),
    (dj.docs_name_contains_job, sql.DOCS_NAME_CONTAINS_SQL),
    (dj.docs_eq_and_in_job, sql.DOCS_EQ_AND_IN_SQL),
    (dj.docs_in_job, sql.DOCS_IN_SQL),
    (dj.docs_not_in_job, sql.DOCS_NOT_IN_SQL),
    (dj.docs_any_score_below_job, sql.DOCS_ANY_SCORE_BELOW_SQL),
    (dj.docs_or_job, sql.DOCS_OR_SQL),
    (dj.docs_elem_match_job, sql.DOCS_ELEM_MATCH_SQL),
    (dj.docs_positional_match_job, sql.DOCS_POSITIONAL_MATCH_SQL),
    (dj.docs_coord_range_job, sql.DOCS_COORD_RANGE_SQL),
    (dj.restaurant_grades_flat_job, sql.RESTAURANT_GRADES_FLAT_SQL),
    (dj.docs_latest_grade_by_borough_job, sql.DOCS_LATEST_GRADE_BY_BOROUGH_SQL),
    (dj.restaurants_apply_changes_job, sql.RESTAURANTS_APPLY_CHANGES_SQL),
    (dj.restaurants_history_job, sql.RESTAURANTS_HISTORY_SQL),
    (dj.restaurants_change_audit_job, sql.RESTAURANTS_CHANGE_AUDIT_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_document_job_matches_sql(spark, request, folder, job, statement):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base), statement)
