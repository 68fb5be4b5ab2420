"""Merging a change feed into the document collection.

For each document the deciding change is the one with the latest
``changed_at``, ties to the largest ``change_id``. Picking it is a max
aggregate keyed by ``_id``: re-delivered copies of a change are identical,
so they cannot change the maximum and need no separate de-duplication, and
the map-side partial step collapses a frequently changed document before
the shuffle. A deciding delete removes the document; an insert or update
replaces every field but ``seq``, which is kept from the collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.documents import DOC_COLUMNS

CHANGE_FIELDS = ["restaurant_id", "name", "borough", "cuisine", "address", "grades"]


def change_struct(updates: DataFrame) -> DataFrame:
    """(_id, c): each change as a struct ordered by (changed_at, change_id)."""
    return updates.select("_id", F.struct("changed_at", "change_id", "op", *CHANGE_FIELDS).alias("c"))


def deciding_changes(updates: DataFrame) -> DataFrame:
    """(_id, c): the deciding change per document."""
    return change_struct(updates).groupBy("_id").agg(F.max("c").alias("c"))


def apply_decided(docs: DataFrame, decided: DataFrame, base_seq: DataFrame | None = None) -> DataFrame:
    """Documents after applying ``decided`` (one change struct ``c`` per ``_id``).

    ``base_seq`` (``_id``, ``seq``) supplies the load order of documents that
    a change brings (back) in; by default it is taken from ``docs``.
    """
    docs = docs.select(*DOC_COLUMNS)
    joined = docs.alias("d").join(decided.alias("u"), "_id", "full_outer")
    if base_seq is not None:
        joined = joined.join(base_seq.select("_id", F.col("seq").alias("base_seq")), "_id", "left")
        seq = F.coalesce(F.col("d.seq"), F.col("base_seq"))
    else:
        seq = F.col("d.seq")
    changed = F.col("u.c").isNotNull()
    fields = [F.when(changed, F.col(f"u.c.{f}")).otherwise(F.col(f"d.{f}")).alias(f) for f in CHANGE_FIELDS]
    kept = joined.where(~changed | (F.col("u.c.op") != "delete"))
    return kept.select("_id", *fields, seq.alias("seq"))


def apply_changes(docs: DataFrame, updates: DataFrame) -> DataFrame:
    """The collection after the whole feed; applying it twice changes nothing."""
    return apply_decided(docs, deciding_changes(updates))


def document_history(docs: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every document, with the time from and to which it held.

    The stored document is the first version, valid from NULL. Each insert or
    update starts a version, and any next change ends it, deletes included. Of
    several changes at one instant the one with the largest ``change_id``
    counts. A document's changes are sorted together; they are read in order
    and may spill to disk, so a document that changes very often needs no memory.
    """
    counted = updates.groupBy("_id", "changed_at").agg(
        F.max(F.struct("change_id", "op", *CHANGE_FIELDS)).alias("c")).select("_id", "changed_at", "c.op", *[f"c.{f}" for f in CHANGE_FIELDS])
    stored = docs.select("_id", F.lit(None).cast("timestamp").alias("changed_at"), F.lit("insert").alias("op"), *CHANGE_FIELDS)
    in_time = Window.partitionBy("_id").orderBy("changed_at")
    starts = F.col("op") != "delete"
    return (
        stored.unionByName(counted)
        .withColumn("version", F.count_if(starts).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
        .withColumn("valid_to", F.lead("changed_at").over(in_time))
        .where(starts).select("_id", "version", F.col("changed_at").alias("valid_from"), "valid_to", *CHANGE_FIELDS))


def change_effects(docs: DataFrame, updates: DataFrame) -> DataFrame:
    """What each change did to its document: (change_id, _id, changed_at, effect, fields).

    ``effect`` is created, changed, unchanged, removed or absent (a delete of
    nothing); ``fields`` names the fields that a change altered. A change meets
    the document as the change before it left it, the first one as it is
    stored. As in :func:`document_history`, one change counts per instant.
    """
    counted = updates.groupBy("_id", "changed_at").agg(F.max(F.struct("change_id", "op", *CHANGE_FIELDS)).alias("c"))
    stored = docs.select("_id", F.lit(None).cast("timestamp").alias("changed_at"), F.struct(
        F.lit(None).cast("long").alias("change_id"), F.lit("insert").alias("op"), *CHANGE_FIELDS).alias("c"))
    events = stored.unionByName(counted).withColumn("before", F.lag("c").over(Window.partitionBy("_id").orderBy("changed_at")))
    existed = F.coalesce(F.col("before.op") != "delete", F.lit(False))
    altered = F.array_compact(F.array(*[
        F.when(~F.col(f"c.{name}").eqNullSafe(F.col(f"before.{name}")), F.lit(name)) for name in CHANGE_FIELDS]))
    effect = (F.when(F.col("c.op") == "delete", F.when(existed, "removed").otherwise("absent"))
               .when(~existed, "created").when(F.size("altered") > 0, "changed").otherwise("unchanged"))
    return (
        events.where(F.col("changed_at").isNotNull())
        .select("c.change_id", "_id", "changed_at", "c", existed.alias("existed"), "before", altered.alias("altered"))
        .withColumn("effect", effect)
        .select("change_id", "_id", "changed_at", "effect",
                F.when(F.col("effect") == "changed", F.col("altered")).otherwise(F.array().cast("array<string>")).alias("fields")))
