"""The corpus as physical text lines.

A stored corpus row may hold several physical lines (embedded CR, LF or
CRLF) and the same row may be delivered more than once. Every corpus job
starts from :func:`corpus_line_scan`, which removes re-delivered rows and
splits values into lines, so all jobs agree on what a line is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.text import split_lines


CORPUS_COLUMNS = ["line_id", "source", "line_no", "line", "published_at"]
#: Rows of a large corpus that one task gets. Counting their n-grams takes a few hundred MB.
ROWS_PER_TASK = 250_000


def unique_rows(corpus: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One row per ``line_id``.

    Rows sharing a line_id are identical copies, so removing repeated whole
    rows removes exactly the re-deliveries. Grouping on the row itself runs as
    a hash aggregation (``dropDuplicates`` on the id alone would keep the
    first text through a sort-based one), and its shuffle also spreads a
    corpus stored in few large files evenly over the shuffle partitions
    before the expensive tokenising starts. A large corpus gets more tasks
    instead of larger ones: Spark would merge shuffle partitions up to a size
    that suits text, but not the many n-grams that are made of it.
    """
    rows = corpus.where(F.col("line").isNotNull()).select(*CORPUS_COLUMNS)
    tasks = math.ceil(corpus.count() / rows_per_task)
    if tasks > corpus.sparkSession.sparkContext.defaultParallelism:
        rows = rows.repartition(tasks, *CORPUS_COLUMNS)
    return rows.distinct()


def corpus_line_scan(corpus: DataFrame, dedupe: bool = True) -> DataFrame:
    """Text lines of a corpus: (line_id, piece_no, source, line_no, published_at, text).

    ``piece_no`` counts the physical lines of one stored value from 1; blank
    and white-space-only lines are kept as records. NULL values give nothing.
    """
    rows = unique_rows(corpus) if dedupe else corpus.where(F.col("line").isNotNull())
    return rows.select(
        "line_id", "source", "line_no", "published_at",
        # No list is empty here, and the outer form keeps Spark from splitting each value once more to test that.
        F.posexplode_outer(split_lines(F.col("line"))).alias("piece_idx", "text"),
    ).select(
        "line_id",
        (F.col("piece_idx") + 1).cast("int").alias("piece_no"),
        "source", "line_no", "published_at", "text",
    )
