"""Rows that arrive in order, one group after the other, handled as a stream inside a task.

A group may be larger than a task's memory: Spark sorts its rows with spilling, and only a few of them are held at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BATCH_ROWS = 1000
BATCH_CHARS = 1 << 22


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The batches' rows as tuples, in order."""
    for batch in batches:
        for first in range(0, batch.num_rows, BATCH_ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(first, BATCH_ROWS).columns), strict=True)


def batches_of(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows gathered into batches of bounded size."""

    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)

    held: list[tuple] = []
    chars = 0
    for row in rows:
        held.append(row)
        chars += sum(len(value) for value in row if isinstance(value, (str, bytes, list, np.ndarray)))
        if len(held) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield batch(held)
            held, chars = [], 0
    if held:
        yield batch(held)
