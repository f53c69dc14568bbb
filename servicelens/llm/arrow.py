"""Small helpers for Arrow batches that Spark hands to Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_columns(df: DataFrame, work: Callable[..., dict | None], schema: str) -> DataFrame:
    """Apply `work` to every Arrow batch of `df`.

    `work` takes the batch's columns in order, each as a pyarrow array, and
    returns a dict of output columns (lists, numpy or pyarrow arrays).
    """
    return map_batches(df, lambda batches: (work(*b.columns) for b in batches), schema)


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """Apply `work` to a task's iterator of Arrow batches; it yields dicts of output columns."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            arrays = [_array(columns[f.name], f.type) for f in target]
            yield pa.RecordBatch.from_arrays(arrays, schema=target)
        # Workers wait for later tasks, and should not hold this one's memory meanwhile.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def _array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if isinstance(values, pa.Array):
        return values.cast(kind)
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.array(values, kind)


def texts_of(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def ragged(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column from one numpy array per row."""
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64) if flat.dtype == np.uint64 else flat, kind))
