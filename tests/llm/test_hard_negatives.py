"""Hard negatives against a comparison of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm import hard_negatives, jobs

SCHEMA = "vec_id long, embedding array<float>, label int"


def all_pairs(rows, is_anchor):
    """The same result by scoring every anchor with every row."""
    kept = {i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows
            if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    found = set()
    for anchor in filter(is_anchor, kept):
        label, own = kept[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, vector)), i, other) for i, (other, vector) in kept.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(i, -s) for s, i, other in scored if other != label and 50 * -score <= 100 * -s <= 95 * -score][:3]
            found |= {(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(near, 1)}
    return found


def made_up_rows(seed):
    """Clustered vectors with ties, copies, nulls and odd components, in a few labels of which one is rare."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(300):
        centre = draw.choice(centres)
        rows.append((i, [round(c + draw.gauss(0, 0.5), 1) for c in centre], 9 if i % 97 == 0 else draw.randrange(3)))
    rows += draw.sample(rows, 30)
    rows += [(400, None, 1), (410, [1.0] * 6, None), (None, [1.0] * 6, 1), (420, [1.0, None] * 3, 1), (430, [float("nan")] * 6, 1),
             (440, [float("inf")] * 6, 1), (450, [0.0] * 6, 1), (460, [1.0, 2.0], 1), (470, [], 2)]
    return rows


# Small groups and blocks, so that their borders matter, and both ways to join them.
@pytest.mark.parametrize(("group_rows", "block_rows", "broadcast_bytes"), [(1024, 4096, 1 << 20), (7, 40, 0), (1, 3, 1 << 20)])
def test_equals_all_pairs(spark, group_rows, block_rows, broadcast_bytes):
    rows = made_up_rows(group_rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives.mine_negatives(df, "vec_id", "embedding", "label", F.col("vec_id") % 10 == 0,
                                        group_rows=group_rows, block_rows=block_rows, broadcast_bytes=broadcast_bytes).collect()
    want = all_pairs(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 100 and {tuple(row) for row in got} == want


def test_embeddings_equal_all_pairs(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    rows = [(r.vec_id, r.embedding, r.label if r.label is None or r.vec_id % 7 else (r.label + 1) % 10) for r in table]
    assert {tuple(row) for row in jobs.hard_negatives_job(spark, sf001).collect()} == all_pairs(rows, lambda i: i % 50 == 0)


def test_bounds_spare_most_scores():
    """Far from the anchors' ranges, rows are ruled out by their bounds alone."""
    draw = np.random.default_rng(3)
    centres = np.eye(8) * 1000
    vectors = np.floor(np.repeat(centres, 50, axis=0) + draw.normal(0, 10, (400, 8)))
    labels = np.repeat(np.arange(8), 50)
    everything = [[(0, -(1 << 53), 1 << 53)]] * 400
    tree = hard_negatives.grow_tree(np.arange(400), labels, vectors, everything, True, 5)
    slack = np.linalg.norm(vectors, axis=1)[None, :] * tree.lengths[1:, None]
    parent_scores = vectors[tree.parents[1:]] @ vectors.T
    assert (parent_scores + slack >= tree.low[1:]).mean() < 0.3


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_negatives(none, "vec_id", "embedding", "label", F.col("vec_id") % 10 == 0).count() == 0
