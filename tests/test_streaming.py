"""Streaming jobs: restarts, re-deliveries and arrival order."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from lodestar.operators.changes import apply_changes
from lodestar.sources.tables import read_table
from lodestar.streaming.restaurant_stream import apply_changes_stream


def _write_parts(df, folder, n_parts, order_col):
    """Write ``df`` as ``n_parts`` files in ``order_col`` order, one file per part."""
    ranked = df.withColumn("__part", F.ntile(n_parts).over(Window.orderBy(order_col)))
    for p in range(1, n_parts + 1):
        ranked.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{p:03d}"))


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_changes_stream_ignores_arrival_order_and_restarts(spark, odd):
    feed = tempfile.mkdtemp(prefix="run-")
    out = tempfile.mkdtemp(prefix="run-")
    updates = read_table(spark, odd, "restaurant_updates")
    # Newest changes arrive first, so older changes come in after newer ones.
    _write_parts(updates, os.path.join(feed, "a"), 3, F.col("changed_at").desc())
    apply_changes_stream(spark, odd, os.path.join(feed, "a", "part001"), out)
    got = apply_changes_stream(spark, odd, os.path.join(feed, "a", "*"), out, max_files_per_trigger=1)
    want = apply_changes(read_table(spark, odd, "restaurants"), updates)
    _same(got, want)
