"""Global 1-based positions in a sort order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted, each partition's size is
counted, and a row's position is the number of rows in earlier partitions
plus its index within its own. The sorted rows are checkpointed to the
shared checkpoint folder first, so the counts and the rows come from the
same materialised sort even if an executor is lost and tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits.


def with_global_position(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """``df`` sorted by ``order`` with a BIGINT column ``pos`` counting from 1.

    The result is range-partitioned and sorted within partitions in ``pos``
    order, so writing it produces files in ``pos`` order as well.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__mid"),
    ).checkpoint(eager=True)
    sizes = sorted_rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    # One row per partition, so this window and the broadcast are bounded by the partition count.
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__before"),
    )
    local_idx = F.col("__mid") - F.shiftleft(F.col("__part").cast("long"), _ROW_BITS)
    return (sorted_rows.join(F.broadcast(offsets), "__part")
            .withColumn(pos_col, (F.coalesce(F.col("__before"), F.lit(0)) + local_idx + 1).cast("long"))
            .drop("__part", "__mid", "__before"))
