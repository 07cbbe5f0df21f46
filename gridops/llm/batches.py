"""Arrow batches in pieces of bounded text size, so that long texts never pile up in a worker."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], text: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut every batch so that column ``text`` holds about ``most`` bytes (always one whole row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // most
        starts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
        for start, end in zip(starts, starts[1:]):
            yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, text: int) -> list[str]:
    """The texts of a batch; null reads as empty."""
    return [x or "" for x in batch.column(text).to_pylist()]
