"""Removing long byte strings that occur more than once in a corpus.

This follows the difference-cover construction of suffix arrays, for prefixes of
a fixed length only. Positions whose remainder lies in a difference cover are
sampled: for any two positions some common step leads both onto sampled ones. So
if two strings are equal, two equal sampled windows lie inside them.

1. The sampled windows are named by their content, and names that occur once are
   dropped. What is left bounds where repeated strings can start.
2. Only there every string of the full length is named, and equal names mark the
   repeated starts.

Names are 64-bit hashes of the bytes instead of ranks, which are equal in the
same cases, so nothing has to be sorted as a whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.arrays import slices
from lodestar.llm.tables import discard, release_shuffles, stored
from lodestar.llm.wordscan import mixed, utf8

PERIOD = 133
#: Bytes hashed at a time.
PIECE = 1 << 20
#: Names that are sent on together.
SENT_NAMES = 1 << 19
#: Names that one task compares, about.
GROUP_NAMES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def difference_cover(period: int) -> np.ndarray:
    """A small set of remainders whose differences give every remainder; built greedily."""
    chosen, covered = [0], np.zeros(period, dtype=bool)
    covered[0] = True
    while not covered.all():
        gains = [
            np.count_nonzero(~covered[np.unique([(c - x) % period for x in chosen] + [(x - c) % period for x in chosen])])
            for c in range(period)
        ]
        best = int(np.argmax(gains))
        for x in chosen:
            covered[[(best - x) % period, (x - best) % period]] = True
        chosen.append(best)
    return np.array(sorted(chosen))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Namer:
    """Names the strings of one length that start at given positions of a piece of text."""

    def __init__(self, length: int):
        self.length = length
        self._up = _powers(_BASE, PIECE + length)
        self._down = _powers(pow(_BASE, -1, 1 << 64), PIECE + length)

    def __call__(self, piece: np.ndarray, starts: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[piece] * self._up[:len(piece)], out=sums[1:])
        return mixed((sums[starts + self.length] - sums[starts]) * self._down[starts])


def runs(starts: np.ndarray, length: int) -> np.ndarray:
    """Sorted positions widened to ``length`` and merged: an array of ``(start, end)`` rows."""
    if not len(starts):
        return np.zeros((0, 2), dtype=np.int64)
    breaks = np.flatnonzero(np.diff(starts) > length) + 1
    return np.stack([starts[np.concatenate(([0], breaks))], starts[np.concatenate((breaks - 1, [len(starts) - 1]))] + length], axis=1)


def _packed(values: np.ndarray) -> bytes:
    """64-bit values by byte place, lowest first, so that neighbouring values with equal high bytes compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(blob: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(blob, dtype=np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _joined(blobs: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([_unpacked(blob.as_buffer()) for chunk in blobs.chunks for blob in chunk] or [np.zeros(0, np.int64)])


def _sampled_places(candidates: np.ndarray, start: int, end: int) -> np.ndarray:
    """The positions from ``start`` up to ``end`` whose remainder modulo the period is a candidate."""
    places = (np.arange(start - start % PERIOD, end, PERIOD)[:, None] + candidates).ravel()
    return places[(places >= start) & (places < end)]


def _places_before(hits: np.ndarray, start: int, end: int) -> np.ndarray:
    """The positions from ``start`` up to ``end`` that lie up to a period before a hit; hits are sorted."""
    hits = hits[np.searchsorted(hits, start):np.searchsorted(hits, end + PERIOD)]
    marks = np.zeros(end - start + 1, dtype=np.int64)
    np.add.at(marks, np.clip(hits - PERIOD + 1 - start, 0, end - start), 1)
    np.add.at(marks, np.clip(hits + 1 - start, 0, end - start), -1)
    return start + np.flatnonzero(np.cumsum(marks[:-1]))


def repeated_starts(texts: DataFrame, length: int, candidates: np.ndarray | None, groups: int) -> DataFrame:
    """Where strings of ``length`` bytes start that also start elsewhere.

    ``texts`` has ``key``, ``text`` and ``near``, a list of packed positions. With
    ``candidates`` (remainders modulo ``PERIOD``) all positions with such a
    remainder are looked at, and otherwise those up to a period before one in
    ``near``. Returns ``key`` and ``starts``, packed 64-bit positions.

    Texts are named piece by piece and sent on every ``SENT_NAMES`` names, so a
    worker's memory depends neither on a text's length nor on how many arrive
    together. A name that recurs among those is settled there and sent on once, so
    no group receives all occurrences of a common string.
    """
    settled, first = 2, 1

    def send(pieces: list[tuple]) -> pa.RecordBatch:
        name, start = (np.concatenate([piece[k] for piece in pieces]) for k in (2, 3))
        lengths = [len(piece[3]) for piece in pieces]
        key, copied = (np.repeat(np.array([piece[k] for piece in pieces]), lengths) for k in (0, 1))
        order = np.argsort(name, kind="stable")
        again = np.concatenate(([False], name[order][1:] == name[order][:-1]))
        recurs, leads = np.empty_like(again), np.empty_like(again)
        recurs[order], leads[order] = again, np.concatenate((again[1:], [False]))
        state = np.where(recurs, settled, np.where(leads | copied, first, 0))
        group = np.where(recurs, mixed(key.view(np.uint64)), name) % np.uint64(groups)
        # A group's names stay in text order, in which keys and positions compress well.
        order = np.argsort(group, kind="stable")
        numbers, firsts = np.unique(group[order], return_index=True)
        parts = np.split(order, firsts[1:])
        return pa.RecordBatch.from_arrays(
            [pa.array(numbers.astype(np.int32))] + [pa.array([_packed(x[at]) for at in parts], pa.binary()) for x in (name, key, start)]
            + [pa.array([state[at].astype(np.uint8).tobytes() for at in parts], pa.binary())],
            names=["group", "names", "keys", "starts", "states"])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        namer = Namer(length)
        pieces, waiting = [], 0
        for batch in batches:
            keys = batch.column(0).to_pylist()
            times, done = Counter(keys), set()
            data, bounds = utf8(batch.column(1))
            for row, key in enumerate(keys):
                text = data[bounds[row]:bounds[row + 1]]
                if key in done or len(text) < length:
                    continue
                done.add(key)
                if candidates is None:
                    hits = np.unique(np.concatenate([_unpacked(blob) for blob in batch.column(2)[row].as_py()]))
                for at in range(0, len(text) - length + 1, PIECE):
                    end = min(at + PIECE, len(text) - length + 1)
                    places = _places_before(hits, at, end) if candidates is None else _sampled_places(candidates, at, end)
                    if len(places):
                        pieces.append((key, times[key] > 1, namer(text[at:end + length - 1], places - at), places))
                        waiting += len(places)
                    if waiting >= SENT_NAMES:
                        yield send(pieces)
                        pieces, waiting = [], 0
        if pieces:
            yield send(pieces)

    def compare(table: pa.Table) -> pa.Table:
        name, key, start = (_joined(table[c]) for c in ("names", "keys", "starts"))
        state = np.frombuffer(b"".join(table["states"].to_pylist()), dtype=np.uint8)
        asked = np.flatnonzero(state != settled)
        order = asked[np.argsort(name[asked], kind="stable")]
        same = name[order][1:] == name[order][:-1]
        found = state != 0
        found[order[1:][same]] = True
        found[order[:-1][same]] = True
        key, start = key[found], start[found]
        order = np.argsort(key, kind="stable")
        owners, firsts = np.unique(key[order], return_index=True)
        return pa.table({"key": pa.array(owners, pa.int64()),
                         "starts": pa.array([_packed(np.sort(x)) for x in np.split(start[order], firsts[1:])][:len(owners)], pa.binary())})

    packed = texts.select("key", "text", "near").mapInArrow(
        emit, "group int, names binary, keys binary, starts binary, states binary")
    return packed.groupBy("group").applyInArrow(compare, "key long, starts binary")


def remove_repeats(df: DataFrame, text: str, length: int = 400) -> DataFrame:
    """Remove every byte of a text that lies in a ``length``-byte string which also starts elsewhere.

    Elsewhere is any other place in any text, the same text included. Strings
    never cross texts and are judged on the input. Returns ``row`` (a struct of
    the input's columns), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (the remaining bytes). A null text counts as empty,
    and an empty table gives no rows.
    """
    if length <= PERIOD:
        raise ValueError(f"length must be above {PERIOD}")
    total = df.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    groups = int(total // GROUP_NAMES) + 16
    texts = df.select(F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    none = F.array().cast("array<binary>")

    def near(found: DataFrame) -> DataFrame:
        return found.groupBy("key").agg(F.collect_list("starts").alias("near"))

    long_texts = texts.where(F.octet_length("text") >= length)
    sampled = stored(repeated_starts(long_texts.withColumn("near", none), length - PERIOD + 1, difference_cover(PERIOD), groups), "sampled-repeats")
    release_shuffles(df.sparkSession)
    exact = stored(repeated_starts(long_texts.join(near(sampled), "key"), length, None, groups), "repeats")
    discard(sampled)
    schema = df.select(F.struct("*").alias("row")).schema
    for name, kind in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept", "binary")):
        schema = schema.add(name, kind)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1, PIECE)):
            results = []
            for value, starts in zip(batch.column(1), batch.column(2), strict=True):
                data = (value.as_py() or "").encode()
                found = np.concatenate([_unpacked(blob) for blob in starts.as_py() or []] or [np.zeros(0, np.int64)])
                spans = runs(np.unique(found), length)
                edges = [0, *spans.ravel().tolist(), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                results.append((len(data), len(data) - len(kept), len(spans), kept))
            columns = list(zip(*results, strict=True)) if results else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)] + [pa.array(c, pa.int64()) for c in columns[:3]] + [pa.array(columns[3], pa.binary())], names=schema.names)

    return (
        df.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.xxhash64(text).alias("key"))
        .join(near(exact), "key", "left").select("row", "text", "near").mapInArrow(cut, schema)
    )
