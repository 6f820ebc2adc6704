"""Totals for tables without rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def when_empty(table: DataFrame, *columns: Column) -> DataFrame:
    """One row of constants if ``table`` has no rows, else none; it reads one row at most."""
    return table.limit(1).agg(F.count(F.lit(1)).alias("_rows")).where("_rows = 0").select(*columns)
