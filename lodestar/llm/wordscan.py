"""Vectorised scanning of a column of texts: words, shingles and their hashes.

A text's words are its maximal runs of characters other than space and
U+0009-U+000D, with A-Z lower-cased. Words and shingles are named by 64-bit
hashes, computed with numpy over the column's UTF-8 bytes as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes scanned at a time; bounds the scratch memory, not the texts or words.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 0x20

_CODES = np.random.default_rng(20_240_501).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(int(_BASE), BLOCK_BYTES + 1)
_INVERSES = _powers(pow(int(_BASE), -1, 1 << 64), BLOCK_BYTES + 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """The values scrambled one to one, so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(30))
    values = values * _MIX[0]
    values ^= values >> np.uint64(27)
    values *= _MIX[1]
    values ^= values >> np.uint64(31)
    return values


@dataclass
class Words:
    """Hashes of all words of a column; row ``i`` has ``starts[i]:starts[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end and each row's first offset, with the end last; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def scan_words(column: pa.Array) -> Words:
    """The hashed words of each text of the column."""
    data, bounds = utf8(column)
    hashes, places = [], []
    at, rows = 0, np.unique(bounds)
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        if end < len(data):
            end = _cut(data, rows, at, end)
        if end - at > BLOCK_BYTES:
            first = int(_SPACE[data[at]])
            block_hashes, block_places = _long_word(data[at + first:end]), np.array([first])
        else:
            block_hashes, block_places = _scan_block(data[at:end], rows[np.searchsorted(rows, at):np.searchsorted(rows, end)] - at)
        hashes.append(block_hashes)
        places.append(block_places + at)
        at = end
    if not hashes:
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64))
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(places), bounds))


def _cut(data: np.ndarray, rows: np.ndarray, at: int, end: int) -> int:
    """The last place up to ``end`` where no word is cut, or the end of the word that fills the whole block."""
    later = np.searchsorted(rows, end, side="right")
    spaces = np.flatnonzero(_SPACE[data[at:end]])
    last = max(int(rows[later - 1]), at + int(spaces[-1]) if len(spaces) else at)
    if last > at:
        return last
    stop = int(rows[later])
    for start in range(end, stop, BLOCK_BYTES):
        spaces = np.flatnonzero(_SPACE[data[start:min(start + BLOCK_BYTES, stop)]])
        if len(spaces):
            return start + int(spaces[0])
    return stop


def _long_word(data: np.ndarray) -> np.ndarray:
    """The hash of one word of any length, summed up block by block."""
    total = 0
    for at in range(0, len(data), BLOCK_BYTES):
        part = data[at:at + BLOCK_BYTES]
        total += int((_CODES[part] * _POWERS[:len(part)]).sum()) * pow(int(_BASE), at, 1 << 64)
    return mixed(np.array([total % (1 << 64)], dtype=np.uint64))


def _scan_block(data: np.ndarray, row_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[row_starts] = inside[row_starts]
    starts = np.flatnonzero(first)
    last = inside
    last[:-1] &= ~inside[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * _POWERS[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _INVERSES[starts]), starts


def shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``length``-word shingles.

    A text with fewer words has its whole sequence as the only shingle, and a
    text without words has none.
    """
    runs = window_hashes(words.hashes, length)
    for start, end in zip(words.starts[:-1].tolist(), words.starts[1:].tolist(), strict=True):
        if end - start >= length:
            yield np.unique(runs[start:end - length + 1])
        elif end > start:
            yield window_hashes(words.hashes[start:end], end - start)
        else:
            yield runs[:0]


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` neighbouring hashes."""
    count = max(0, len(hashes) - length + 1)
    total = np.full(count, length, dtype=np.uint64)
    for k in range(length):
        total *= _BASE
        total += hashes[k:k + count]
    return mixed(total)
