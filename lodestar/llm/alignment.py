"""Aligning the tokens that two tokenizers make of the same texts.

Each tokenizer's tokens end at increasing byte offsets. Merging both sequences of
ends finds the offsets where both have one; these cut the tokens into groups. The
merge is divided into pieces of equal work: the path that a merge takes through
both sequences crosses every diagonal once, and a binary search finds where. The
pieces are merged independently of each other. A group that lies across the border
of two pieces is stitched together from both.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lodestar.llm.arrays import concatenated, slices
from lodestar.llm.tables import stored

#: Bytes of text aligned at a time.
SLICE_BYTES = 1 << 21
#: Token ends merged in one piece.
PIECE_ENDS = 1 << 15
#: Counts of token pairs are broadcast up to this number, and joined by a shuffle beyond it.
BROADCAST_PAIRS = 1_000_000
#: Parts into which a pair's occurrences are dealt in that shuffle.
SALTS = 16
#: A link is the first tokenizer's id times this, plus the second one's id.
ID_RANGE = 1 << 32


def merge_path(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many elements of ``a`` are among the first ``diagonals`` of the merged sorted arrays, ``a`` first when equal."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        ahead = np.zeros(len(diagonals), dtype=bool)
        ahead[open_] = a[middle[open_]] <= b[(diagonals - 1 - middle)[open_]]
        low, high = np.where(open_ & ahead, middle + 1, low), np.where(open_ & ~ahead, middle, high)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b`` of the values that both hold; both increase strictly."""
    diagonals = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    from_a = merge_path(a, b, diagonals)
    from_b = diagonals - from_a
    # A value that both hold belongs to one piece, even if the diagonal runs between its two places.
    split = (from_a > 0) & (from_b < len(b))
    split[split] = a[from_a[split] - 1] == b[from_b[split]]
    from_b = from_b + split
    found = []
    for a0, a1, b0, b1 in zip(from_a, from_a[1:], from_b, from_b[1:], strict=False):
        _, in_a, in_b = np.intersect1d(a[a0:a1], b[b0:b1], assume_unique=True, return_indices=True)
        found.append((in_a + a0, in_b + b0))
    return tuple(np.concatenate([pair[k] for pair in found] or [np.zeros(0, np.int64)]) for k in (0, 1))


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary, which writes every byte as a printable character."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    written = {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}
    special = {number for number, token in tokenizer.get_added_tokens_decoder().items() if token.special}
    names = [tokenizer.id_to_token(number) or "" for number in range(tokenizer.get_vocab_size())]
    return [name.encode() if number in special else bytes(written[c] for c in name) for number, name in enumerate(names)]


def piece_tokens(processor: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece: U+2581 stands for a space, and <0xHH> for a single byte."""
    names = [processor.id_to_piece(number) for number in range(processor.get_piece_size())]
    single = re.compile("<0x([0-9A-F]{2})>")
    return [bytes.fromhex(byte[1]) if (byte := single.fullmatch(name)) else name.replace("▁", " ").encode() for name in names]


class Tokens:
    """The tokens of several texts in a row: text ``i`` has ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, lists: list[list[int]], table: pa.Array):
        self.bounds = np.concatenate(([0], np.cumsum([len(ids) for ids in lists], dtype=np.int64)))
        self.ids = np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=self.bounds[-1])
        self._table = table

    def texts(self) -> list[bytes]:
        """Each text as its tokens' bytes, joined."""
        return concatenated(self._table, self.ids, self.bounds).to_pylist()

    def ends(self) -> np.ndarray:
        lengths = np.diff(np.frombuffer(self._table.buffers()[1], dtype=np.int64)[:len(self._table) + 1])
        return np.cumsum(lengths[self.ids])


def align_texts(df: DataFrame, text: str, byte_level: str, pieces: bytes) -> DataFrame:
    """Align the tokens of two tokenizers over each whole text.

    ``byte_level`` is the content of a byte-level tokenizer's JSON file and
    ``pieces`` that of a SentencePiece model, which puts a space before a text. The
    first tokenizer therefore encodes the text after a space. Special tokens in a
    text are plain text.

    Returns ``row`` (a struct of the input's columns), ``n_a``, ``n_b``,
    ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``: the ids of each group) and
    ``links``: for each pair of tokens that end together, the first id times
    ``ID_RANGE`` plus the second. Null and empty texts have no tokens, and neither
    have texts that the tokens of either tokenizer do not spell. An empty table gives no rows.
    """
    schema = df.select(F.struct("*").alias("row")).schema
    for name, kind in (("n_a", "long"), ("n_b", "long"), ("n_groups", "long"), ("groups", "string"), ("links", ArrayType(LongType()))):
        schema = schema.add(name, kind)
    shared = df.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        first, second = Tokenizer.from_str(shared.value[0]), SentencePieceProcessor(model_proto=shared.value[1])
        first.encode_special_tokens = True
        tables = [pa.array(table, pa.large_binary()) for table in (byte_level_tokens(first), piece_tokens(second))]
        vocabulary = max(map(len, tables))
        numbers = pa.array([f"{number}{mark}" for mark in (",", "|", ";", "") for number in range(vocabulary)], pa.large_string())
        inner, last_a, last_b, last = (vocabulary * k for k in range(4))
        for batch in (part for whole in batches for part in slices(whole, 1, SLICE_BYTES)):
            texts = [value or "" for value in batch.column(1).to_pylist()]
            both = [
                [tokens.ids for tokens in first.encode_batch_fast([" " + t if t else "" for t in texts], add_special_tokens=False)],
                [ids if t else [] for t, ids in zip(texts, second.encode(texts, num_threads=1), strict=True)],
            ]
            a, b = (Tokens(*side) for side in zip(both, tables, strict=True))
            spelt = [x == y == ((" " + t).encode() if t else b"") for t, x, y in zip(texts, a.texts(), b.texts(), strict=True)]
            if not all(spelt):
                a, b = (Tokens([ids if good else [] for ids, good in zip(lists, spelt, strict=True)], table) for lists, table in zip(both, tables, strict=True))
            in_a, in_b = common_ends(a.ends(), b.ends())

            # A group's ids of the first tokenizer are written before those of the second.
            order = np.empty(len(a.ids) + len(b.ids), dtype=np.int64)
            group_a, group_b = np.searchsorted(in_a, np.arange(len(a.ids))), np.searchsorted(in_b, np.arange(len(b.ids)))
            mark_a, mark_b = np.full(len(a.ids), inner), np.full(len(b.ids), inner)
            mark_a[in_a], mark_b[in_b] = last_a, last_b
            mark_b[b.bounds[1:][np.diff(b.bounds) > 0] - 1] = last
            order[np.arange(len(a.ids)) + np.concatenate(([0], in_b + 1))[group_a]] = a.ids + mark_a
            order[np.arange(len(b.ids)) + in_a[group_b] + 1] = b.ids + mark_b
            bounds = np.searchsorted(in_a, a.bounds)
            links = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(a.ids[in_a] * ID_RANGE + b.ids[in_b]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(np.diff(x)) for x in (a.bounds, b.bounds, bounds)),
                 concatenated(numbers, order, a.bounds + b.bounds).cast(pa.string()), links], names=schema.names)

    return df.select(F.struct("*").alias("row"), F.col(text).alias("text")).mapInArrow(align, schema)


def with_link_counts(df: DataFrame, links: str, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Count how often each link occurs in the whole table, and add each row's share in it.

    Adds ``n_best``, the row's links whose count is the highest of any link with the
    same second id, and ``count_sum``, the sum of the counts over the row's links.
    Both are 0 for a row without links. ``links`` is dropped.
    """
    placed = stored(df.withColumn("place", F.monotonically_increasing_id()), "links")
    single = placed.select("place", F.explode(links).alias("link"))
    second = W.partitionBy(F.pmod("link", F.lit(ID_RANGE)))
    counts = stored(
        single.groupBy("link").agg(F.count("*").alias("n"))
        .withColumn("best", (F.col("n") == F.max("n").over(second)).cast("long")), "link-counts")
    if counts.count() <= broadcast_pairs:
        met = single.join(F.broadcast(counts), "link").select("place", "n", "best")
    else:
        salted = counts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        met = (
            single.groupBy("place", "link").agg(F.count("*").alias("times")).withColumn("salt", F.pmod("place", F.lit(SALTS)).cast("int"))
            .join(salted, ["link", "salt"]).select("place", (F.col("n") * F.col("times")).alias("n"), (F.col("best") * F.col("times")).alias("best"))
        )
    sums = met.groupBy("place").agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))
    return placed.drop(links).join(sums, "place", "left").drop("place").fillna(0, ["n_best", "count_sum"])
