"""Numpy columns as compressed values, so that few rows carry many small records through a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def pack(**arrays: np.ndarray) -> bytes:
    """Columns of equal meaning stay together, so the result compresses well."""
    table = pa.table({k: pa.array(v) for k, v in arrays.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(blobs: pa.ChunkedArray) -> dict[str, np.ndarray]:
    tables = [pa.ipc.open_stream(b.as_buffer()).read_all() for b in blobs]
    return {k: np.concatenate([t.column(k).to_numpy() for t in tables]) for k in tables[0].column_names}


def runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new run of equal keys starts."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = False
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(new)


def split(keys: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """Records dealt by key: one row for each key, with its records packed as ``records``."""
    order = np.argsort(keys, kind="stable")
    cuts = np.append(runs(keys[order]), len(order)) if len(order) else np.zeros(1, np.int64)
    blobs = [pack(**{k: v[order[a:b]] for k, v in arrays.items()}) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[order[cuts[:-1]]].astype(np.int64)), pa.array(blobs, pa.binary())], ["part", "records"]
    )


def slices(batch: pa.RecordBatch, most_bytes: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that texts of one slice have about ``most_bytes``; a longer text is a slice of its own."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All batches, cut by ``slices``, so that a worker's arrays stay small."""
    for batch in batches:
        yield from slices(batch)
