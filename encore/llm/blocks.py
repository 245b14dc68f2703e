"""Cutting batches of rows by the size of their texts, which bounds what a task holds at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 8 << 20


def text_blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Slices of a batch that hold about ``size`` bytes of the column, one row at least, and the column's values."""
    sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    ends = np.searchsorted(sizes, np.arange(size, sizes[-1] + size, size)) + 1 if len(sizes) else []
    start = 0
    for cut in np.unique(np.minimum([*ends, batch.num_rows], batch.num_rows)).tolist():
        if cut > start:
            part = batch.slice(start, cut - start)
            yield part, part.column(column).to_pylist()
            start = cut
