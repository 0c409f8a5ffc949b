"""Splitting Arrow batches of texts so that a worker holds few megabytes at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes in a slice; a single longer text makes a slice of its own.
SLICE_BYTES = 4_000_000


def small_batches(batch: pa.RecordBatch, column: int = 1) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with about ``SLICE_BYTES`` of text in ``column`` each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)
