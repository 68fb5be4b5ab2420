"""Column helpers for queries over nested documents.

Document stores match a negated condition (``$ne``, ``$nin``) on missing and
NULL values, treat a dotted path through an array as "any element", and
bind the conditions of one element match to the same element. These helpers
express those rules with built-in Spark expressions, so filters never
explode arrays and stay in the JVM.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_equal(col: Column, value) -> Column:
    """True when ``col`` is NULL or differs from ``value`` (null-safe negation)."""
    return ~col.eqNullSafe(F.lit(value))


def not_in(col: Column, values) -> Column:
    """True when ``col`` is NULL or equals none of ``values``."""
    return ~F.coalesce(col.isin(*values), F.lit(False))


def any_element(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Some element satisfies ``predicate``; NULL and empty arrays never match."""
    return F.coalesce(F.exists(array, lambda e: F.coalesce(predicate(e), F.lit(False))), F.lit(False))


def any_score(predicate: Callable[[Column], Column], grades: str = "grades") -> Column:
    """Some inspection has a non-NULL score satisfying ``predicate``."""
    return any_element(F.col(grades), lambda g: g["score"].isNotNull() & predicate(g["score"]))


def element(array: Column, index: int) -> Column:
    """Element at 0-based ``index``; NULL when the array is NULL or too short."""
    return F.get(array, F.lit(index))


def score_total(grades: str = "grades") -> Column:
    """Sum of the non-NULL scores; 0 for NULL or empty arrays."""
    total = F.aggregate(F.col(grades), F.lit(0).cast("long"),
                        lambda acc, g: acc + F.coalesce(g["score"].cast("long"), F.lit(0).cast("long")))
    return F.coalesce(total, F.lit(0).cast("long"))
