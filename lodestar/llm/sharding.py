"""Stable assignment of rows to shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lodestar.llm.tables import stored

#: Jumps tried for every key before the rare keys that need more are followed to the end.
FIRST_JUMPS = 32


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a key.

    A key jumps forward through the shard numbers; each jump's length depends
    only on the key and the shard it leaves. The last landing place below
    ``shards`` is its shard. One more shard therefore takes over the keys that
    land on it and moves no other. Null is a key like any other.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        here = state["next"]
        chance = (F.shiftrightunsigned(F.xxhash64(key, here), 33) + 1) / F.lit(float(1 << 31))
        onward = F.floor((here + 1) / chance)
        return F.when(here < shards, F.struct(here.alias("shard"), onward.alias("next"))).otherwise(state)

    def follow(state: Column, jumps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), state, jump)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    state = follow(start, min(shards, FIRST_JUMPS))
    if shards > FIRST_JUMPS:
        state = F.transform(F.array(state), lambda s: F.when(s["next"] < shards, follow(s, shards)).otherwise(s))[0]
    return state["shard"].cast("int")


def with_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Deal rows into shards by ``key`` and number them within each shard.

    Returns ``row`` (a struct of the input's columns, so that none can clash),
    ``shard``, ``grown_shard`` (the shard if there were one more) and ``slot``,
    which runs from 0 without gaps in each shard. Rows with equal or null keys
    share a shard and get slots of their own. An empty input gives no rows.

    Slots come from counts per shard and input partition, so no task sorts a
    whole shard.
    """
    dealt = stored(
        df.select(
            F.struct("*").alias("row"),
            jump_shard(F.col(key), shards).alias("shard"),
            jump_shard(F.col(key), shards + 1).alias("grown_shard"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "shards",
    )
    before = W.partitionBy("shard").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("shard", "part").agg(F.count("*").alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    within = W.partitionBy("shard", "part").orderBy("place")
    return (
        dealt.withColumn("rank", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "part"])
        .select("row", "shard", "grown_shard", (F.col("offset") + F.col("rank")).alias("slot"))
    )
