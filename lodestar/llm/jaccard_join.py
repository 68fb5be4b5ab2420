"""Exact similarity join of texts on the Jaccard distance of their word shingles.

Jaccard distance is a metric, so distances to a pivot tell which documents can be
close to each other. The join works in three steps:

1. Every document enters the regions of some of its shingles. Unrelated documents
   are all at distance 1 from each other, so a document pivot would split
   nothing; the first pivots are single shingles instead. Documents within the
   radius share most shingles, so the first quarter of a document's shingles,
   rarest first, is certain to meet every partner in some region. The smaller of
   two partners is certain to do so with its first seventh: it leads there.
2. In each region the smallest leading document becomes the pivot, and its distance
   to every larger member is computed exactly. Members within the radius are linked.
3. Regions whose members are not all connected yet are joined again, among
   members in different components, the smaller of which leads. The triangle inequality
   leaves only pairs whose distances to the pivot differ by at most the radius.

Texts are fetched only for pairs that may be within the radius: each set has a sketch of
a bit or two per shingle, and two sketches differ in no more bits than their sets differ
in shingles. That bounds the distance of the other pairs from below.

Documents with the same shingle set are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from lodestar.llm.components import connected_components
from lodestar.llm.tables import discard, stored
from lodestar.llm.wordscan import mixed, scan_words, shingle_sets

SHINGLE_WORDS = 5
#: Documents link when their sets share at least this percentage of their union.
MIN_PERCENT = 75
#: How many common shingles are put last in every document's order. The order only saves
#: comparisons; any order finds all links.
COMMON_SHINGLES = 1 << 18
#: Members of one pivot that are compared in one task.
GROUP_ROWS = 4096
#: Names of sets, and pairs of them, are broadcast up to this number, and joined by a shuffle beyond it.
BROADCAST_NODES = 1_000_000


def set_name(shingles: np.ndarray) -> int:
    """A 63-bit name of a set of shingles."""
    total = np.add.reduce(mixed(shingles), dtype=np.uint64) + np.uint64(len(shingles))
    return int(mixed(np.array([total]))[0] >> np.uint64(1))


def odd_bits(shingles: np.ndarray) -> np.ndarray:
    """A sketch of a set: shingles are dealt over at least as many bits, and a bit is set if it gets an odd number."""
    count = max(64, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else 0
    odd = np.bincount((shingles & np.uint64(max(count - 1, 0))).view(np.int64), minlength=count) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def common_shingles(df: DataFrame, text: str) -> np.ndarray:
    """The shingles that most often recur among texts read together, the most common last."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(scan_words(batch.column(0)), SHINGLE_WORDS))
            names, counts = np.unique(np.concatenate(sets) if sets else np.zeros(0, np.uint64), return_counts=True)
            often = counts > 2
            yield pa.RecordBatch.from_arrays([pa.array(names[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"])

    counted = df.select(F.col(text).alias("text")).mapInArrow(count, "shingle long, n long")
    top = counted.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES)
    return top.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64)[::-1].copy()


def enter_regions(df: DataFrame, text: str, common: np.ndarray, carried: list[str]) -> DataFrame:
    """Name each row's shingle set and list the regions it enters.

    Returns ``row`` (the carried columns), ``place`` (a unique number), ``key``
    (a hash of the text), ``node`` (the set's name), ``size`` (its shingles), ``odd`` (its sketch) and ``regions``. Copies
    of a set that are read together have one sketch, and enter their regions once.
    """
    kept = df.select(F.struct(*carried).alias("row"), F.monotonically_increasing_id().alias("place"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    schema = kept.drop("text").schema
    schema = schema.add("node", "long").add("size", "long").add("odd", ArrayType(LongType())).add("regions", ArrayType(LongType()))
    shared = df.sparkSession.sparkContext.broadcast((np.sort(common), np.argsort(common)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, ranks = shared.value
        for batch in batches:
            nodes, sizes, sketches, regions, seen = [], [], [], [], set()
            for shingles in shingle_sets(scan_words(batch.column(3)), SHINGLE_WORDS):
                node, size = set_name(shingles), len(shingles)
                entered, sketch = shingles[:0], None
                if node not in seen:
                    seen.add(node)
                    sketch = odd_bits(shingles)
                    rank = np.zeros(size, dtype=np.int64)
                    if len(names):
                        at = np.minimum(np.searchsorted(names, shingles), len(names) - 1)
                        rank = np.where(names[at] == shingles, ranks[at] + 1, 0)
                    needed = -(-size * MIN_PERCENT // 100)
                    entered = shingles[np.argsort(rank, kind="stable")[:size - needed + 1]] if size else entered
                nodes.append(node)
                sizes.append(size)
                sketches.append(sketch)
                regions.append(entered)
            bounds = np.cumsum([0, *map(len, regions)]).astype(np.int32)
            values = np.concatenate(regions).view(np.int64) if regions else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.list_(pa.int64())),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))], names=schema.names)

    return stored(kept.mapInArrow(describe, schema), "regions")


def _small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it is small enough, so that a join leaves the other side where it is."""
    return F.broadcast(df) if df.count() <= BROADCAST_NODES else df


def _folded(odd: Column, length: Column) -> Column:
    """The sketch that the set would have with ``length`` numbers, which is all it has or half of them."""
    halves = F.slice(odd, F.lit(1), length), F.slice(odd, length + 1, length)
    return F.when(F.size(odd) > length, F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))).otherwise(odd)


def bounded(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add to pairs ``(a, b)`` the least ``distance`` that their sketches allow, and whether they are ``possible`` links."""
    nodes = _small(stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "paired-nodes"))
    sketches = stored(
        members.where("odd is not null").join(nodes, "node", "left_semi").groupBy("node").agg(F.first("size").alias("size"), F.first("odd").alias("odd")),
        "sketches")
    sides = [sketches.select(F.col("node").alias(side), F.struct("size", "odd").alias(f"of_{side}")) for side in ("a", "b")]
    odd_a, odd_b = F.col("of_a.odd"), F.col("of_b.odd")
    length = F.least(F.size(odd_a), F.size(odd_b))
    different = F.zip_with(_folded(odd_a, length), _folded(odd_b, length), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    compared = pairs.join(sides[0], "a").join(sides[1], "b").select(
        "a", "b", (F.col("of_a.size") + F.col("of_b.size")).alias("total"), F.aggregate(different, F.lit(0), lambda n, x: n + x).alias("apart"))
    possible = (100 + MIN_PERCENT) * F.col("apart") <= (100 - MIN_PERCENT) * F.col("total")
    return stored(compared.select("a", "b", (2 * F.col("apart") / (F.col("total") + F.col("apart"))).alias("distance"), possible.alias("possible")), "bounded-pairs")


def texts_of(df: DataFrame, text: str, members: DataFrame, nodes: DataFrame) -> DataFrame:
    """One ``text`` for each ``node`` listed in ``nodes``."""
    wanted = _small(stored(members.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("key").alias("key")), "wanted-texts"))
    texts = df.select(F.xxhash64(text).alias("key"), F.col(text).alias("text")).join(wanted, "key")
    return stored(texts.select("node", "text").dropDuplicates(["node"]), "node-texts")


def measure(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Exact ``shared`` and ``joint`` (union) sizes of the sets of each pair ``(a, b)``.

    ``texts`` holds one ``text`` for each ``node``. A task reads the set of ``a``
    once and then streams its partners; partners of a busy ``a`` are split over tasks.
    """
    groups = stored(pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("parts")), "pivot-parts")
    dealt = stored(pairs.join(groups, "a").select("a", F.pmod("b", "parts").cast("int").alias("part"), F.col("b").alias("node")), "dealt-pairs")
    partners = texts.join(_small(dealt), "node").select("a", "part", F.lit(1).alias("kind"), F.col("node").alias("b"), "text")
    pivots = texts.join(_small(groups.withColumnRenamed("a", "node")), "node").select(
        F.col("node").alias("a"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("kind"), F.col("node").alias("b"), "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot = np.zeros(0, dtype=np.uint64)
        for batch in batches:
            found = []
            rows = zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist(),
                       shingle_sets(scan_words(batch.column(4)), SHINGLE_WORDS), strict=True)
            for a, kind, b, shingles in rows:
                if kind == 0:
                    pivot = shingles
                else:
                    shared = len(np.intersect1d(pivot, shingles, assume_unique=True))
                    found.append((a, b, shared, len(pivot) + len(shingles) - shared))
            columns = zip(*found, strict=True) if found else ([],) * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b", "shared", "joint"])

    grouped = pivots.unionByName(partners).repartition("a", "part").sortWithinPartitions("a", "part", "kind")
    return stored(grouped.mapInArrow(compare, "a long, b long, shared long, joint long"), "distances")


def link_similar(df: DataFrame, doc_id: str, text: str, carried: list[str] | None = None) -> DataFrame:
    """Group the texts that are linked, directly or through others, by similar shingle sets.

    Returns ``row`` (a struct of the ``carried`` columns, which must include the
    id; all columns by default), ``n_shingles``, ``component_id`` (the smallest id in the group) and ``first``, true for
    exactly one row of each group: one with that id. A null id is
    larger than any other. Null texts and texts without words link with nothing.
    """
    entered = enter_regions(df, text, common_shingles(df, text), carried or df.columns)
    region, own = W.partitionBy("region"), F.struct("size", "node")
    # What the smaller of two linked sets shares with the larger one, at least.
    least_shared = F.ceil(2 * MIN_PERCENT * F.col("size") / (100 + MIN_PERCENT))
    regions = stored(
        entered.select(F.posexplode("regions").alias("at", "region"), "node", "size")
        .withColumn("leads", F.col("at") <= F.col("size") - least_shared)
        .withColumn("pivot", F.min(F.when(F.col("leads"), own)).over(region)).withColumn("other", F.max(own).over(region))
        .where((F.col("pivot") != F.col("other")) & (own >= F.col("pivot")))
        .select("region", "node", "size", "at", "leads", F.col("pivot.node").alias("pivot"), F.col("pivot.size").alias("pivot_size")),
        "shared-regions")
    members = stored(entered.drop("regions"), "members")
    discard(entered)
    close_sizes = 100 * F.col("pivot_size") >= MIN_PERCENT * F.col("size")
    stars = regions.where(close_sizes & (F.col("node") != F.col("pivot"))).select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    stars = bounded(stored(stars, "pivot-pairs"), members)
    close = stars.where("possible").select("a", "b")
    texts = texts_of(df, text, members, close.select(F.explode(F.array("a", "b")).alias("node")))
    distances = measure(close, texts)
    linked = 100 * F.col("shared") >= MIN_PERCENT * F.col("joint")
    edges = distances.where(linked).select("a", "b")
    labels = connected_components(edges)
    exact = 1 - F.col("shared") / F.col("joint")
    known = distances.select("a", "b", exact.alias("least"), exact.alias("most")).union(
        stars.where("not possible").select("a", "b", "distance", F.lit(1.0)))
    pairs = bounded(stored(_open_pairs(regions, known, labels), "open-pairs"), members).where("possible").select("a", "b")
    discard(regions)
    if pairs.take(1):
        # Texts that were fetched before are not fetched again.
        missing = pairs.select(F.explode(F.array("a", "b")).alias("node")).join(texts.select("node"), "node", "left_anti")
        more = texts_of(df, text, members, missing)
        labels = connected_components(edges.union(measure(pairs, texts.union(more)).where(linked).select("a", "b")))
        discard(more)
    discard(texts)
    grouped = members.join(labels, "node", "left").select(
        "row", "place", "size", F.when(F.col("size") > 0, F.coalesce("label", "node")).alias("label"))
    own = F.struct(F.col("row").getField(doc_id).isNull().alias("missing"), F.col("row").getField(doc_id).alias("id"), "place")
    leaders = grouped.where("label is not null").groupBy("label").agg(F.min(own).alias("leader"))
    return grouped.join(leaders, "label", "left").withColumn("leader", F.coalesce("leader", own)).select(
        "row", F.col("size").alias("n_shingles"), F.col("leader.id").alias("component_id"),
        (F.col("place") == F.col("leader.place")).alias("first"))


def _open_pairs(regions: DataFrame, known: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of a region that may be close although they are in different components so far.

    ``known`` has the ``least`` and the ``most`` that the distance from a pivot ``a`` to a member ``b`` can be.
    """
    known = _small(stored(known.withColumnsRenamed({"a": "pivot", "b": "node"}), "pivot-distances"))
    placed = stored(
        regions.join(_small(stored(labels, "labels")), "node", "left").withColumn("label", F.coalesce("label", "node"))
        .withColumn("low", F.min("label").over(W.partitionBy("region"))).withColumn("high", F.max("label").over(W.partitionBy("region")))
        .where("low != high").join(known, ["pivot", "node"], "left")
        .where(F.col("node") != F.col("pivot"))
        .select("region", "node", "size", "at", "leads", "label", "least", "most"),
        "open-regions")
    radius = 1 - MIN_PERCENT / 100 + 1e-9
    x, y = placed.where("leads").alias("x"), placed.alias("y")
    apart = F.coalesce(F.greatest(F.col("x.least") - F.col("y.most"), F.col("y.least") - F.col("x.most")), F.lit(0.0))
    # The first shingle that two sets share has all the others after it, in both.
    most_shared = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at"))
    enough = (100 + MIN_PERCENT) * most_shared >= MIN_PERCENT * (F.col("x.size") + F.col("y.size"))
    return (
        x.join(y, F.col("x.region") == F.col("y.region"))
        .where((F.struct("x.size", "x.node") < F.struct("y.size", "y.node")) & (F.col("x.label") != F.col("y.label")) & (apart <= radius) & enough
               & (100 * F.col("x.size") >= MIN_PERCENT * F.col("y.size")))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    )
