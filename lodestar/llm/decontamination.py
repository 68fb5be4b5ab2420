"""Finding benchmark items inside documents.

Where a document shares a shingle with an item, a window of the item's size is
laid over it. Windows and items get 64-bit SimHash fingerprints. A multi-index
over the fingerprints' blocks finds every item within a Hamming radius of a
window, and the exact similarity of their weighted shingles decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.tables import stored

SHINGLE_WORDS = 5
#: Fingerprints are cut into 4 blocks of 16 bits. Two that differ in at most
#: 4 * BLOCK_DISTANCE + 3 bits have a block that differs in at most BLOCK_DISTANCE.
BLOCKS = 4
BLOCK_DISTANCE = 4
RADIUS = BLOCKS * BLOCK_DISTANCE + BLOCKS - 1
#: Item shingles are broadcast up to this number, and joined by a shuffle beyond it.
BROADCAST_SHINGLES = 500_000


def with_shingles(df: DataFrame, text: str) -> DataFrame:
    """Add ``shingles``: hashes of all runs of five words, without case or punctuation; none for fewer words."""
    words = F.filter(F.split(F.lower(text), "[\\s\\p{Punct}]+"), lambda w: w != "")
    hashed = df.withColumn("shingles", F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.xxhash64(w)))

    def next_to(left: str, right: str, shift: int) -> Column:
        return F.expr(f"zip_with({left}, slice({right}, {shift + 1}, size({right})), (a, b) -> xxhash64(a, b))")

    return (
        hashed.withColumn("two", next_to("shingles", "shingles", 1))
        .withColumn("four", next_to("two", "two", 2))
        .withColumn("shingles", F.slice(next_to("four", "shingles", 4), F.lit(1), F.greatest(F.size("shingles") - SHINGLE_WORDS + 1, F.lit(0))))
        .drop("two", "four")
    )


def fingerprint(shingles: str) -> Column:
    """SimHash: each bit is set if it is set in most of the shingles."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (bits, k) -> bits | shiftleft(
        if(2 * aggregate({shingles}, 0, (n, s) -> n + cast(shiftrightunsigned(s, k) & 1 as int)) > size({shingles}), 1L, 0L), k))""")


def _blocks(bits: str) -> Column:
    return F.expr(f"transform(sequence(0, {BLOCKS - 1}), k -> struct(k as block, cast(shiftrightunsigned({bits}, 16 * k) & 65535 as int) as value))")


def find_items(df: DataFrame, text: str, items: DataFrame, item_id: str, item_text: str, min_similarity: float = 0.75) -> DataFrame:
    """Benchmark items that the texts contain.

    Returns ``key`` (``xxhash64`` of the text), ``item_id``, ``start`` (the
    first word of the best window, from 0) and ``similarity``: shared shingles over all shingles of
    window and item, each counted as often as it occurs. Copies of a text share
    a key. Null texts and items of fewer than five words match nothing. Of equally
    similar windows the first is reported. Empty tables give no rows.
    """
    targets = stored(
        with_shingles(items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")), "text")
        .where("size(shingles) > 0").select("item_id", "shingles", F.size("shingles").alias("length"))
        .withColumn("bits", fingerprint("shingles")), "benchmark-items")
    places = targets.select("length", F.posexplode("shingles").alias("offset", "shingle")).distinct()
    if places.count() <= BROADCAST_SHINGLES:
        places = F.broadcast(places)
    texts = df.select(F.xxhash64(text).alias("key"), F.col(text).alias("text")).where("text is not null")
    # The outer form keeps Spark from adding a filter on the list's size, which would build the shingles twice.
    windows = stored(
        with_shingles(texts, "text").select("key", F.posexplode_outer("shingles").alias("at", "shingle")).join(places, "shingle")
        .select("key", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "length").distinct(), "windows")
    touched = windows.groupBy("key").agg(F.collect_list(F.struct("start", "length")).alias("windows"))
    if touched.count() <= BROADCAST_SHINGLES // 10:
        touched = F.broadcast(touched)
    printed = stored(
        with_shingles(texts.join(touched, "key"), "text").select("key", "shingles", F.explode("windows").alias("w"))
        .select("key", "w.start", F.expr("slice(shingles, w.start + 1, w.length)").alias("shingles"))
        .dropDuplicates(["key", "start", "shingles"]).withColumn("bits", fingerprint("shingles")), "fingerprints")
    near = F.expr(f"filter(sequence(0, 65535), m -> bit_count(m) <= {BLOCK_DISTANCE})")
    index = (
        targets.select("item_id", "bits", F.explode(_blocks("bits")).alias("b"))
        .select("item_id", F.col("bits").alias("item_bits"), "b.block", F.explode(F.transform(near, lambda m: m.bitwiseXOR(F.col("b.value")))).alias("value"))
    )
    pairs = (
        printed.select("key", "start", "bits", F.size("shingles").alias("length"), F.explode(_blocks("bits")).alias("b"))
        .select("key", "start", "length", "bits", "b.block", "b.value").join(index.hint("merge"), ["block", "value"])
        .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
        .select("key", "start", "length", "item_id").distinct()
    )

    def weighted(frame: DataFrame, *names: str) -> DataFrame:
        return frame.select(*names, F.explode("shingles").alias("shingle")).groupBy(*names, "shingle").agg(F.count("*").alias("weight"))

    own = weighted(printed.withColumn("length", F.size("shingles")), "key", "start", "length")
    theirs = weighted(targets.withColumnRenamed("length", "item_length"), "item_id", "item_length").withColumnRenamed("weight", "item_weight")
    shared = (
        pairs.join(own, ["key", "start", "length"]).join(theirs, ["item_id", "shingle"])
        .groupBy("key", "item_id", "start", "length", "item_length").agg(F.sum(F.least("weight", "item_weight")).alias("shared"))
    )
    similarity = F.col("shared") / (F.col("length") + F.col("item_length") - F.col("shared"))
    return (
        shared.withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity)
        .groupBy("key", "item_id").agg(F.max_by(F.struct("start", "similarity"), F.struct("similarity", -F.col("start"))).alias("best"))
        .select("key", "item_id", "best.*")
    )
