"""Intermediate tables and Arrow map helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.session import run_folder


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to the cluster's shared folder and read it back.

    Later plans start from the files, so a lost executor repeats only its own tasks.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Text handled at a time in a task, so that results of a batch of long texts fit in memory as well.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about SLICE_BYTES, of one row at least."""
    rows = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply a function of one Arrow batch to `df`; `make` builds it once in each task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = None
        for batch in batches:
            for part in slices(batch):
                each = each or make()
                yield each(part)

    return df.mapInArrow(run, schema)


def lists(rows: list, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from numpy arrays, one for each row."""
    import numpy as np

    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    flat = np.concatenate(rows) if rows else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(kind.to_pandas_dtype())))
