"""Applying the restaurant change feed continuously.

The stored table keeps each changed document's deciding change: the one with the
latest ``changed_at``, ties to the largest ``change_id``. A micro-batch rewrites only
the buckets of the documents that it changes, and a change that arrives after a newer one
cannot displace it. A deleted document keeps its row, so an older change cannot bring it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.changes import apply_decided, deciding_changes
from lodestar.sources.tables import SCHEMAS, read_table, read_table_stream
from lodestar.streaming.buckets import merge_batch, read_buckets


def apply_changes_stream(spark: SparkSession, base_dir: str, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the merge of the feed at ``source`` into the collection
    of ``base_dir``; return the merged collection."""
    updates = read_table_stream(spark, source, "restaurant_updates", max_files_per_trigger)
    table = os.path.join(out_dir, "restaurants")
    schema = deciding_changes(spark.createDataFrame([], SCHEMAS["restaurant_updates"])).schema

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(table, schema, ["_id"], deciding_changes(batch), batch_id,
                    lambda rows: rows.groupBy("_id").agg(F.max("c").alias("c")))

    handle = (updates.writeStream.foreachBatch(merge)
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
              .trigger(availableNow=True).start())
    handle.awaitTermination()
    return apply_decided(read_table(spark, base_dir, "restaurants"), read_buckets(spark, table, schema))
