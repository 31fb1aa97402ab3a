"""Helpers for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256, text_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut incoming batches into pieces of few rows, so long texts never pile up in a worker.

    A piece ends after ``rows`` rows or once it holds about ``text_bytes`` bytes,
    whichever comes first; a single longer row forms its own piece.
    """
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        step = max(1, min(rows, int(n * text_bytes / max(1, batch.nbytes))))
        for start in range(0, n, step):
            yield batch.slice(start, step)


def record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A batch from Python lists, numpy arrays or Arrow arrays in the order of ``schema``."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, type=f.type) for c, f in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
