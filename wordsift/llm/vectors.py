"""Embedding columns as matrices of whole numbers."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there and has no null, infinite or undefined part."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))), F.lit(False))


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """Each part times ``scale``, rounded down to a whole number, plus ``offset``.

    Sums of such parts are exact, so they do not depend on the order of tasks.
    """
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * scale).cast("bigint") + offset)


def by_size(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batch's rows apart by the size of their vectors, with the vectors as a matrix."""
    sizes = pc.list_value_length(batch.column(column)).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes).tolist():
        rows = batch.filter(pa.array(sizes == size))
        yield rows, rows.column(column).flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, size)
