"""Queries over the restaurant document collection.

Each function takes the collection as a DataFrame and returns the matching
documents or fields. Strings compare exactly (case, spaces and newlines
matter) and stored values are never trimmed. Filters are plain column
predicates, so equality on top-level fields reaches the Parquet scan and
array conditions read only the leaves they name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.docs import any_element, any_score, element, not_equal, not_in, score_total
from lodestar.operators.ordering import with_global_position

DOC_COLUMNS = ["_id", "restaurant_id", "name", "borough", "cuisine", "address", "grades", "seq"]
BRIEF = ["restaurant_id", "name", "borough", "cuisine"]
BOROUGHS = ["Staten Island", "Queens", "Bronx", "Brooklyn"]
CUISINES = ["American ", "Chinese"]
AMERICAN = "American "
INSPECTION_DAY = dt.datetime(2014, 8, 11, tzinfo=dt.timezone.utc)


def docs_count(docs: DataFrame) -> DataFrame:
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def docs_scan(docs: DataFrame) -> DataFrame:
    return docs.select(*DOC_COLUMNS)


def docs_project_with_id(docs: DataFrame) -> DataFrame:
    return docs.select("_id", *BRIEF)


def docs_project_without_id(docs: DataFrame) -> DataFrame:
    return docs.select(*BRIEF)


def docs_project_nested(docs: DataFrame) -> DataFrame:
    """``address`` keeps only ``zipcode``, still nested; a NULL address stays NULL."""
    address = F.when(F.col("address").isNotNull(), F.struct(F.col("address.zipcode").alias("zipcode")))
    return docs.select("restaurant_id", "name", "borough", address.alias("address"))


def docs_filter_eq(docs: DataFrame, borough: str = "Bronx") -> DataFrame:
    return docs.where(F.col("borough") == borough).select(*DOC_COLUMNS)


def _page(docs: DataFrame, borough: str, skip: int, size: int) -> DataFrame:
    # A top-(skip + size) by load order: each task keeps that many rows at most.
    first = docs.where(F.col("borough") == borough).orderBy("seq").limit(skip + size)
    pos = F.row_number().over(Window.orderBy("seq")).cast("int")
    return first.withColumn("pos", pos).where(F.col("pos") > skip).select(*DOC_COLUMNS, "pos")


def docs_first_page(docs: DataFrame, borough: str = "Bronx", size: int = 5) -> DataFrame:
    return _page(docs, borough, 0, size)


def docs_next_page(docs: DataFrame, borough: str = "Bronx", skip: int = 5, size: int = 5) -> DataFrame:
    return _page(docs, borough, skip, size)


def docs_any_score_above(docs: DataFrame, lo: int = 85) -> DataFrame:
    return docs.where(any_score(lambda s: s > lo)).select(*DOC_COLUMNS)


def docs_score_sum_above(docs: DataFrame, lo: int = 85) -> DataFrame:
    return docs.where(score_total() > lo).select(*DOC_COLUMNS)


def docs_score_between(docs: DataFrame, lo: int = 80, hi: int = 100) -> DataFrame:
    """One and the same score lies strictly between the bounds."""
    return docs.where(any_score(lambda s: (s > lo) & (s < hi))).select(*DOC_COLUMNS)


def docs_score_sum_between(docs: DataFrame, lo: int = 80, hi: int = 100) -> DataFrame:
    total = score_total()
    return docs.where((total > lo) & (total < hi)).select(*DOC_COLUMNS)


def _coord(index: int):
    return element(F.col("address.coord"), index)


def docs_coord_below(docs: DataFrame, index: int = 1, bound: float = -95.754168) -> DataFrame:
    return docs.where(F.coalesce(_coord(index) < bound, F.lit(False))).select(*DOC_COLUMNS)


def _not_american_scoring(index: int, score: int, bound: float):
    return (not_equal(F.col("cuisine"), AMERICAN)
            & any_score(lambda s: s > score)
            & F.coalesce(_coord(index) < bound, F.lit(False)))


def docs_and_explicit(docs: DataFrame, score: int = 70, bound: float = -65.754168) -> DataFrame:
    return docs.where(_not_american_scoring(1, score, bound)).select(*DOC_COLUMNS)


def docs_and_implicit(docs: DataFrame, score: int = 70, bound: float = -65.754168) -> DataFrame:
    return docs.where(_not_american_scoring(0, score, bound)).select(*DOC_COLUMNS)


def docs_filter_sort_desc(docs: DataFrame, grade: str = "A", borough: str = "Brooklyn") -> DataFrame:
    """Not American, some grade exactly ``grade``, not in ``borough``; by
    cuisine descending (NULL last), then load order, with 1-based ``pos``."""
    kept = docs.where(
        not_equal(F.col("cuisine"), AMERICAN)
        & any_element(F.col("grades"), lambda g: g["grade"] == grade)
        & not_equal(F.col("borough"), borough)
    ).select(*DOC_COLUMNS)
    return with_global_position(kept, [F.col("cuisine").desc_nulls_last(), F.col("seq").asc()]) \
        .select(*DOC_COLUMNS, "pos")


def docs_name_prefix(docs: DataFrame, text: str = "Wil") -> DataFrame:
    return docs.where(F.col("name").startswith(text)).select(*BRIEF)


def docs_name_suffix(docs: DataFrame, text: str = "ces") -> DataFrame:
    """Ends with ``text``, or with ``text`` and one final LF, as a regex ``$`` does."""
    name = F.col("name")
    return docs.where(name.endswith(text) | name.endswith(text + "\n")).select(*BRIEF)


def docs_name_contains(docs: DataFrame, text: str = "Reg") -> DataFrame:
    return docs.where(F.col("name").contains(text)).select(*BRIEF)


def docs_eq_and_in(docs: DataFrame, borough: str = "Bronx", cuisines=tuple(CUISINES)) -> DataFrame:
    return docs.where((F.col("borough") == borough) & F.col("cuisine").isin(*cuisines)).select(*DOC_COLUMNS)


def docs_in(docs: DataFrame, boroughs=tuple(BOROUGHS)) -> DataFrame:
    return docs.where(F.col("borough").isin(*boroughs)).select(*BRIEF)


def docs_not_in(docs: DataFrame, boroughs=tuple(BOROUGHS)) -> DataFrame:
    """Exact complement of :func:`docs_in`, documents without a borough included."""
    return docs.where(not_in(F.col("borough"), boroughs)).select(*BRIEF)


def docs_any_score_below(docs: DataFrame, hi: int = 10) -> DataFrame:
    return docs.where(any_score(lambda s: s < hi)).select(*BRIEF)


def docs_or(docs: DataFrame, cuisines=tuple(CUISINES), prefix: str = "Wil") -> DataFrame:
    return docs.where(
        not_in(F.col("cuisine"), cuisines) | F.coalesce(F.col("name").startswith(prefix), F.lit(False))
    ).select(*BRIEF)


def _inspection_is(g, day, grade, score):
    return (g["date"] == F.lit(day)) & (g["grade"] == grade) & (g["score"] == score)


def docs_elem_match(docs: DataFrame, day=INSPECTION_DAY, grade: str = "A", score: int = 11) -> DataFrame:
    """One inspection matches date, grade and score together."""
    return docs.where(any_element(F.col("grades"), lambda g: _inspection_is(g, day, grade, score))) \
        .select("restaurant_id", "name", "grades")


def docs_positional_match(docs: DataFrame, position: int = 1, day=INSPECTION_DAY,
                          grade: str = "A", score: int = 9) -> DataFrame:
    """The inspection at 0-based ``position`` matches; shorter arrays do not."""
    g = element(F.col("grades"), position)
    return docs.where(F.coalesce(_inspection_is(g, day, grade, score), F.lit(False))) \
        .select("restaurant_id", "name", "grades")


def docs_coord_range(docs: DataFrame, index: int = 1, lo: float = 42, hi: float = 52) -> DataFrame:
    c = _coord(index)
    return docs.where(F.coalesce((c > lo) & (c <= hi), F.lit(False))).select("restaurant_id", "name", "address")


def restaurant_grades_flat(docs: DataFrame) -> DataFrame:
    """One row per inspection with its 0-based position in the stored array."""
    return docs.select("_id", "restaurant_id", F.posexplode("grades").alias("pos", "g")).select(
        "_id", "restaurant_id", F.col("pos").cast("int").alias("pos"),
        F.col("g.date").alias("date"), F.col("g.grade").alias("grade"), F.col("g.score").alias("score"))


def latest_grade(grades: str = "grades") -> Column:
    """Grade of a document's most recent dated inspection, ties to the grade
    that sorts last; NULL when no inspection has a date.

    Reduced inside the row (``array_max`` over (date, grade) pairs), so the
    collection is never exploded to find it.
    """
    dated = F.filter(F.col(grades), lambda g: g["date"].isNotNull())
    return F.array_max(F.transform(dated, lambda g: F.struct(g["date"].alias("date"), g["grade"].alias("grade"))))


def latest_grade_by_borough(docs: DataFrame) -> DataFrame:
    """(borough, grade, n_documents): how many documents' latest inspection
    has each grade, per borough as stored.

    Documents without a dated inspection are left out. The count is a hash
    aggregation with a map-side partial step, so a borough holding a large
    share of the collection is combined in every task before the shuffle.
    """
    latest = docs.select("borough", latest_grade().alias("latest")).where(F.col("latest").isNotNull())
    return latest.groupBy("borough", F.col("latest.grade").alias("grade")).agg(
        F.count(F.lit(1)).alias("n_documents"))


JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def docs_json(docs: DataFrame) -> DataFrame:
    """(_id, json): each document as one JSON object, nesting intact, NULL fields omitted."""
    return docs.select("_id", F.to_json(F.struct(*DOC_COLUMNS), JSON_OPTIONS).alias("json"))
