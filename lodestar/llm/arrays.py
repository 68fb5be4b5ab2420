"""Helpers for Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batch: pa.RecordBatch, text: int, limit: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``limit`` bytes of column ``text``, and of one row at least.

    A worker that handles and yields one part at a time needs memory for the
    longest text, not for all texts that arrive together.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // limit
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, end in zip(bounds, bounds[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def concatenated(strings: pa.Array, picks: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One string per row: the picked ``strings`` from ``bounds[i]`` to ``bounds[i + 1]``, end to end."""
    picked = strings.take(pa.array(picks))
    _, offsets, data = picked.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[picked.offset:picked.offset + len(picked) + 1][bounds]
    return pa.Array.from_buffers(strings.type, len(bounds) - 1, [None, pa.py_buffer(np.ascontiguousarray(ends)), data or pa.py_buffer(b"")])
