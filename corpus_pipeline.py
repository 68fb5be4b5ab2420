"""The corpus pipeline: from raw documents to sharded training data.

``STAGES`` names the steps in order. Each takes ``(spark, docs, folder)`` and
returns the documents for the next one; the folder holds the tables that a step
may need besides, such as the benchmark. ``run`` applies them all. A stage's result
must be written before the next one begins, which removes the tables that earlier stages
stored on the way. Every stage keeps extra columns, and gives no rows for an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import decontamination, jaccard_join, mixing, quality, sharding
from lodestar.llm.tables import discard_all_but, read_documents, stored
from lodestar.sources.tables import table_path

SHARDS = 8


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep; null and blank texts go."""
    discard_all_but(docs)
    return quality.judge_quality(docs, "text").where("kept").select("row.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Of rows repeated under that id one stays. Null and blank texts are copies of nothing.
    """
    discard_all_but(docs)
    return jaccard_join.link_similar(docs, "doc_id", "text").where("first").select("row.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item; null and blank texts contain none."""
    discard_all_but(docs)
    items = spark.read.parquet(table_path(folder, "benchmark"))
    found = decontamination.find_items(docs, "text", items, "item_id", "text").select(F.col("key").alias("found_key")).distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["found_key"], "left_anti")


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents mixed by source: small sources are repeated, up to twice, and none is cut.

    Documents without a source are a source of their own.
    """
    discard_all_but(docs)
    words = F.regexp_count(docs["text"], F.lit("[^\\x20\\x09-\\x0D]+"))
    counted = docs.select(F.struct("*").alias("doc"), docs["source"].alias("source"), words.alias("n_tokens"))
    return mixing.mix_sources(counted, "source", "n_tokens").select("row.doc.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their ``shard`` and their ``slot`` in it; input columns of these names are replaced."""
    discard_all_but(docs)
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return sharding.with_shards(docs, "doc_id", SHARDS).select(*kept, "shard", "slot")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_first_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_by_source),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing each one's result."""
    docs = read_documents(spark, folder)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
