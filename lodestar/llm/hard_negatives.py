"""Mining hard negatives: rows of another label that score a little below a positive.

Every anchor is searched for among all rows. Anchors are joined to a spanning tree in
which neighbours are close. A row's inner product with a child anchor differs from
that with its parent by at most the length of the edge times the row's norm. The
parent's scores thus bound the child's, and only rows whose bounds reach into a range
that the child asks for are scored again.

Rows are packed into blocks and anchors into groups of bounded size, and every block
meets every group. Neither side is gathered anywhere, and each pair of a block and a
group can be computed again on its own.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lodestar.llm.tables import stored
from lodestar.operators.ordering import with_global_position

#: Bytes of packed anchors that are broadcast; more are joined by a shuffle.
BROADCAST_BYTES = 64 << 20


@dataclass
class AnchorTree:
    """A group of anchors; each one's parent comes before it, and the first has none.

    An anchor asks for rows that score from ``low`` to ``high``, in one or more
    ranges named by ``tags``. An empty range has ``low`` above ``high``.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    lengths: np.ndarray
    tags: np.ndarray
    low: np.ndarray
    high: np.ndarray


def matrix(lists: pa.Array, width: int, scale: float) -> np.ndarray:
    """Whole numbers ``floor(scale * x)`` as rows of ``width``; shorter lists end in zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    rows = np.zeros((len(lists), width))
    filled = np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]
    rows[filled] = np.floor(lists.flatten().to_numpy(zero_copy_only=False) * scale)
    return rows


def grow_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, ranges: list[list[tuple[int, int, int]]], same: bool, count: int) -> AnchorTree:
    """Join anchors to a tree, and narrow their ranges ``(tag, low, high)`` by the scores among themselves.

    An anchor wants the ``count`` highest rows of a range. If that many anchors lie
    in it, no lower row is wanted.
    """
    products = vectors @ vectors.T
    squares = np.diagonal(products)
    apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * products, 0))
    parents = np.array([-1] + [int(np.argmin(apart[k, :k])) for k in range(1, len(ids))])
    wanted = (labels[:, None] == labels) == same
    np.fill_diagonal(wanted, False)
    most = max(map(len, ranges))
    tags, low, high = (np.array([[r[k] for r in own] + [empty] * (most - len(own)) for own in ranges]).reshape(len(ids), most)
                       for k, empty in enumerate((0, 1, 0)))
    if len(ids) >= count:
        for k in range(most):
            inside = wanted & (products >= low[:, k, None]) & (products <= high[:, k, None])
            last = np.partition(np.where(inside, products, -np.inf), -count, axis=1)[:, -count]
            low[:, k] = np.maximum(low[:, k], np.where(np.isfinite(last), last, low[:, k]))
    return AnchorTree(ids, labels, vectors, parents, apart[np.arange(len(ids)), parents], tags, low, high)


def search_block(tree: AnchorTree, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, same: bool, count: int) -> Iterator[tuple]:
    """For each anchor and range, the ``count`` best rows of a block: ``(anchor, tag, ids, scores)``."""
    norms = np.sqrt((rows * rows).sum(axis=1))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    children = np.bincount(tree.parents[1:], minlength=len(tree.ids))
    for k, parent in enumerate(tree.parents.tolist()):
        if parent < 0:
            low = high = rows @ tree.vectors[k]
            open_ = np.arange(len(rows))
        else:
            slack = norms * (tree.lengths[k] * (1 + 1e-9)) + 1e-3
            low, high = bounds[parent][0] - slack, bounds[parent][1] + slack
            children[parent] -= 1
            if not children[parent]:
                del bounds[parent]
            asked = tree.low[k] <= tree.high[k]
            reach = np.zeros(len(rows), dtype=bool)
            if asked.any():
                reach = (high >= tree.low[k][asked].min()) & (low <= tree.high[k][asked].max())
            open_ = np.flatnonzero(reach)
            low[open_] = high[open_] = rows[open_] @ tree.vectors[k]
        if children[k]:
            bounds[k] = (low, high)
        fit = open_[((labels[open_] == tree.labels[k]) == same) & (ids[open_] != tree.ids[k])]
        for tag, least, most in zip(tree.tags[k].tolist(), tree.low[k], tree.high[k], strict=True):
            found = fit[(low[fit] >= least) & (low[fit] <= most)]
            if len(found) > count:
                # Everything up to the last place that could count, should some rows be copies.
                found = found[np.lexsort((ids[found], -low[found]))]
                new = np.concatenate(([True], ids[found][1:] != ids[found][:-1]))
                found = found[new][:count]
            if len(found):
                yield int(tree.ids[k]), tag, ids[found], low[found].astype(np.int64)


def mine_negatives(df: DataFrame, row_id: str, vector: str, label: str, is_anchor: Column, scale: float = 256.0,
                   positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
                   group_rows: int = 1024, block_rows: int = 4096, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    A vector's components are taken as ``floor(scale * x)``, and a score is the inner
    product of two vectors. It must stay below 2 ** 53. Higher scores come first, and of equal ones the
    smaller id. Positives are an anchor's first other rows of the same label. Their
    negatives are the first rows of other labels that score between
    ``least_percent`` and ``most_percent`` of the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (of the negative, from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Ids and labels are
    whole numbers. Rows with a null id, label or vector, or with a null or
    non-finite component, take no part. Rows repeated under one id count once, shorter vectors end
    in zeros, and an empty table gives no rows.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    rows = df.select(
        F.col(row_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    anchors = stored(
        with_global_position(rows.where("is_anchor").dropDuplicates(["id"]).select("id", "label", "vector"), [F.col("label"), F.col("id")])
        .withColumn("group", F.floor((F.col("pos") - 1) / group_rows).cast("int")), "anchors")
    groups = (anchors.agg(F.max("group")).first()[0] or 0) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, block_rows) for whole in batches for at in range(0, len(whole), block_rows)):
            block = [batch.column(k).to_numpy() for k in (0, 1)] + [matrix(batch.column(2), width, scale)]
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], names=["block"])

    blocks = rows.select("id", "label", "vector").mapInArrow(pack, "block binary")

    def search(asking: DataFrame, same: bool, count: int) -> DataFrame:
        """The ``count`` best rows for each range of the anchors in ``asking``: ``anchor_id, tag, id, score, rank``."""

        def grow(table: pa.Table) -> pa.Table:
            ranges = [[(r["tag"], r["low"], r["high"]) for r in own] for own in table["ranges"].to_pylist()]
            tree = grow_tree(table["id"].to_numpy(), table["label"].to_numpy(), matrix(table["vector"], width, scale), ranges, same, count)
            return pa.table({"group": table["group"][:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())})

        def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, tree in (pair for batch in batches for pair in zip(*batch.columns, strict=True)):
                found = list(search_block(pickle.loads(tree.as_py()), *pickle.loads(block.as_py()), same, count))
                sizes = [len(ids) for *_, ids, _ in found]
                columns = [np.repeat(np.array([f[k] for f in found], dtype=np.int64), sizes) for k in (0, 1)]
                columns += [np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (2, 3)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "tag", "id", "score"])

        trees = stored(asking.groupBy("group").applyInArrow(grow, "group int, tree binary"), "anchor-trees")
        if (trees.agg(F.sum(F.octet_length("tree"))).first()[0] or 0) <= broadcast_bytes:
            trees = F.broadcast(trees)
        met = blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).join(trees, "group").select("block", "tree")
        best = W.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "id")
        found = met.mapInArrow(meet, "anchor_id long, tag long, id long, score long").distinct()
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)

    def asked(tag: Column, low: Column, high: Column) -> Column:
        return F.struct(tag.cast("long").alias("tag"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    everything = asked(F.lit(0), F.lit(-(1 << 53)), F.lit(1 << 53))
    near = stored(
        search(anchors.withColumn("ranges", F.array(everything)), True, positives)
        .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    window = asked(F.col("positive_id"), F.ceil(score * least_percent / 100), F.floor(score * most_percent / 100))
    ranges = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("ranges"))
    far = search(anchors.join(ranges, "id").select(*anchors.columns, "ranges"), False, negatives)
    return far.withColumnRenamed("tag", "positive_id").join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
