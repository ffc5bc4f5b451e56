"""Helpers for per-row work in Arrow batches, and for tables shared between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerhouse.session import new_work_dir

# Text handled at once inside a task; a longer single text is handled alone.
SLICE_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding at most ``limit`` bytes of text, or one longer row."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(size, dtype=np.int64), 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(df: DataFrame, column: str, fn: Callable[[pa.RecordBatch], dict], schema: str,
              setup: Callable[[], object] | None = None) -> DataFrame:
    """Apply ``fn`` to runs of rows of bounded text size; it returns the output columns by name.

    With ``setup``, its result, made once per task, is passed to ``fn`` as a
    second argument.
    """
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extra = () if setup is None else (setup(),)
        for batch in batches:
            for part in text_slices(batch, column):
                made = fn(part, *extra)
                yield pa.RecordBatch.from_arrays([_array(made[n]) for n in names], names=names)

    return df.mapInArrow(run, schema)


def _array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def store(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a new table in the cluster's shared folder and read it back.

    Later steps then see one fixed result, however often they read it and
    whichever executors are lost, and they may repartition it freely.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str], part: int | None = None) -> Iterator[pa.Table]:
    """Yield the rows of each run of equal ``keys`` from batches sorted by those columns.

    With ``part``, a run is given in parts as soon as that many of its rows
    have come, so a long run is never held whole.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, dtype=bool)
        for c in cols:
            change[1:] |= c[1:] != c[:-1]
        first = tuple(c[0] for c in cols)
        change[0] = last is not None and first != last
        cuts = np.flatnonzero(change)
        start = 0
        for cut in cuts:
            if cut > start:
                held.append(batch.slice(start, cut - start))
            if held:
                yield pa.Table.from_batches(held)
            held, start = [], int(cut)
        held.append(batch.slice(start))
        last = tuple(c[-1] for c in cols)
        if part and sum(b.num_rows for b in held) >= part:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def vectors(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """A column of equally long lists without nulls as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(-1, dim)


def hashed_sample(rows: DataFrame, limit: int, *keys: str) -> DataFrame:
    """At most ``limit`` rows, those with the smallest hashes of ``keys``.

    Rows are counted first, and each task passes on only those below a hash
    that about ``limit`` rows of the whole table stay under, so what leaves
    the tasks doesn't grow with their number.  With ``limit`` rows or fewer,
    all are taken.
    """
    share = (1.1 * limit + 1000) / max(rows.count(), 1)
    order = F.xxhash64(*keys)
    if share < 1:
        rows = rows.where(order < int((2 * share - 1) * (1 << 63)))
    return rows.orderBy(order, *keys).limit(limit)
