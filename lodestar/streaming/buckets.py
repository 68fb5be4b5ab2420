"""Tables that a stream keeps up to date in hash buckets.

A row belongs to a bucket by the hash of its key. A micro-batch rewrites only the
buckets that it touches and leaves the others unread. Spark writes them to a folder
named by the batch, in place of what an earlier attempt of the same batch left
there, and the newest folder of a bucket holds its current rows. A batch reads only
what earlier batches wrote, so running it again gives the same table.

Rows can be changed but not removed. A stream that deletes keeps a row that says so.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Enough that a bucket is one task's work; a table keeps the number it began with.
BUCKETS = 32
#: A batch that gives each file at least this many rows is written by the tasks that made it, without another shuffle.
ROWS_PER_FILE = 10_000


def read_buckets(spark: SparkSession, path: str, schema: T.StructType, before: float = float("inf"),
                 only: set[int] | None = None) -> DataFrame:
    """The current rows; those ``before`` a batch and of ``only`` some buckets, if asked for."""
    placed = T.StructType([*schema, T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())])
    try:
        written = spark.read.schema(placed).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    newest: dict[int, int] = {}
    # The folders' names tell the newest batch of each bucket, so no file is read for it.
    for batch, bucket in re.findall(r"/batch=(\d+)/bucket=(\d+)/", "\n".join(written.inputFiles())):
        if int(batch) < before and (only is None or int(bucket) in only):
            newest[int(bucket)] = max(int(batch), newest.get(int(bucket), 0))
    chosen = F.lit(False)
    for batch in sorted(set(newest.values())):
        chosen |= (F.col("batch") == batch) & F.col("bucket").isin([bucket for bucket, last in newest.items() if last == batch])
    return written.where(chosen).select(*schema.names)


def merge_batch(path: str, schema: T.StructType, keys: list[str], changes: DataFrame, batch_id: int,
                combine: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Store a micro-batch's ``changes``, given in the table's ``schema`` with one row per key.

    ``combine`` makes one row per key of the current rows and the changes together. It is
    left out if there are no current rows. A small batch is gathered into one file per
    bucket; in a large one each task writes a file for each of its buckets.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    changes = changes.select(*schema.names).persist()
    sizes = {row.bucket: row.n for row in changes.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n")).collect()}
    current = read_buckets(changes.sparkSession, path, schema, batch_id, set(sizes))
    rows = combine(current.unionByName(changes)) if current.take(1) else changes
    rows = rows.select(*schema.names, bucket.alias("bucket"))
    files = len(sizes) * int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if sum(sizes.values()) <= rows_per_file * files:
        rows = rows.repartition("bucket")
    rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/batch={batch_id}")
    changes.unpersist()
