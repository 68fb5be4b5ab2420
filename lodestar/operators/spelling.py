"""Pairs of names that differ by a few edits, without comparing all names.

Names that differ by ``k`` edits share most of their letter groups (three letters in a row):
each edit spoils at most three. Groups are ranked by how rare they are, and of two such
names the ``3 k + 1`` rarest groups of one include one of the other's. An inverted
index of those groups, kept apart by the names' lengths, therefore meets every pair of
names that are long enough. Shorter names are listed under all that is left of them after up to
``k`` deletions, where two names within ``k`` edits always meet. The exact edit
distance then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_LETTERS = 3


def _without_letters(name: Column, edits: int) -> Column:
    """All texts that are left of ``name`` after up to ``edits`` deletions, each once."""
    left = F.array(name)
    for _ in range(edits):
        shorter = F.flatten(F.transform(left, lambda text: F.transform(
            F.filter(F.sequence(F.lit(0), F.length(text)), lambda at: at > 0),
            lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))))
        left = F.array_distinct(F.concat(left, shorter))
    return left


def similar_names(names: DataFrame, max_edits: int = 2) -> DataFrame:
    """(name, other_name, edits) for all pairs of different names within ``max_edits``.

    ``names`` has distinct, non-NULL values in ``name``. An edit inserts, deletes or replaces one character, and
    a letter A-Z equals its small form. ``name`` is the smaller of the two in binary order.
    """
    plain = F.translate("name", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    folded = names.select("name", plain.alias("plain")).withColumn("size", F.length("plain"))
    spoilt = GROUP_LETTERS * max_edits
    # Names with more groups than edits can spoil are long enough; a short name's partners are at most max_edits longer.
    enough = spoilt + GROUP_LETTERS

    places = F.sequence(F.lit(1), F.col("size") - GROUP_LETTERS + 1)
    group = folded.where(F.col("size") >= enough).select(
        "name", "plain", "size", F.explode(F.transform(places, lambda at: F.substring("plain", at, F.lit(GROUP_LETTERS)))).alias("letters"))
    # A group that a name repeats counts once for each time.
    numbered = group.withColumn("nth", F.row_number().over(Window.partitionBy("name", "letters").orderBy("size")))
    common = numbered.groupBy("letters", "nth").agg(F.count(F.lit(1)).alias("uses"))
    rarest = Window.partitionBy("name").orderBy("uses", "letters", "nth")
    long_keys = numbered.join(common, ["letters", "nth"]).withColumn("rank", F.row_number().over(rarest)).where(
        F.col("rank") <= spoilt + 1).select("name", "plain", "size", F.concat_ws(" ", F.col("nth").cast("string"), "letters").alias("key"))
    short_keys = folded.where(F.col("size") < enough + max_edits).select(
        "name", "plain", "size", F.explode(_without_letters(F.col("plain"), max_edits)).alias("key"))

    def met(keys: DataFrame) -> DataFrame:
        """Pairs under one key, the shorter name first."""
        x = keys.select("key", F.col("size").alias("at"), *[F.col(c).alias(f"x_{c}") for c in ("name", "plain", "size")])
        y = keys.select("key", F.explode(F.sequence(F.col("size") - max_edits, F.col("size"))).alias("at"), *[F.col(c).alias(f"y_{c}") for c in ("name", "plain", "size")])
        once = (F.col("x_size") < F.col("y_size")) | (F.col("x_name") < F.col("y_name"))
        return x.join(y, ["key", "at"]).where(once).select("x_name", "x_plain", "y_name", "y_plain")

    pairs = met(long_keys).union(met(short_keys)).distinct()
    edits = F.levenshtein("x_plain", "y_plain", max_edits)
    return pairs.select(F.least("x_name", "y_name").alias("name"), F.greatest("x_name", "y_name").alias("other_name"), edits.alias("edits")).where("edits >= 0")
