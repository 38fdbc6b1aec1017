"""Helpers for running small NumPy kernels on the Arrow batches of each partition."""

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

Kernel = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_batches(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Run `mapInArrow` with the kernel pickled by value, so executors do not need this package."""
    for module in (kernel.__module__, __name__):
        cloudpickle.register_pickle_by_value(sys.modules[module])
    return df.mapInArrow(kernel, schema)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Rechunk batches into tables of `chunk_size` rows to bound memory; the last may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while table.num_rows >= chunk_size:
            yield table.slice(0, chunk_size)
            table = table.slice(chunk_size)
        pending = [remainder for remainder in table.to_batches() if remainder.num_rows]
    if pending:
        yield pa.Table.from_batches(pending)
