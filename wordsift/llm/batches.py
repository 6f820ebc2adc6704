"""Arrow batches in and out of Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_rows(df: DataFrame, make: Callable[[], Callable[..., tuple]], schema: str) -> DataFrame:
    """One output row for each input row, made by the function that ``make`` returns in each task.

    The function gets a row's columns and returns the tuple of output columns.
    Rows are read and written in Arrow batches and never gathered.
    """
    to = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = make()
        for batch in batches:
            if batch.num_rows:
                yield record_batch((f(*row) for row in rows_of(batch)), to)

    return df.mapInArrow(run, schema)


def rows_of(batch: pa.RecordBatch, step: int = 256) -> Iterator[tuple]:
    """The batch's rows as tuples, few of them turned into Python objects at a time."""
    for at in range(0, batch.num_rows, step):
        yield from zip(*(c.to_pylist() for c in batch.slice(at, step).columns))


def record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def text_slices(batches: Iterable[pa.RecordBatch], most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows in slices with at most ``most`` bytes of ``text``, or one row with more."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        start = total = 0
        for k, size in enumerate(sizes.tolist()):
            if k > start and total + size > most:
                yield batch.slice(start, k - start)
                start, total = k, 0
            total += size
        yield batch.slice(start)
