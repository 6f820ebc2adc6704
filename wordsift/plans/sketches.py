"""Small stored summaries that tell how many values any set of batches holds or shares.

A summary keeps the least ``KEPT`` hashes of a batch's values.  The least hashes of
several batches together are among those of each, so summaries can be merged in
any order and any number of times without changing an estimate, and the lines
are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordsift.functions.text import utc_month

# The relative standard error is one in the root of this, some 1.1 percent.
KEPT = 8192
SCHEMA = "batch_id bigint, first_seen_at timestamp, hashes array<bigint>"


def _least(hashes: DataFrame, *keys: str) -> DataFrame:
    """The least ``KEPT`` different hashes for each key; tasks drop the others before they are shuffled."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))
    return hashes.distinct().withColumn("place", place).where(F.col("place") <= KEPT).drop("place")


def add_batches(lines: DataFrame, folder: str) -> None:
    """Store the summaries of the batches in ``lines`` (``batch_id``, ``seen_at``, ``value``) beside those in ``folder``.

    Redelivered copies, null values and a batch added again change no estimate.
    """
    starts = lines.groupBy("batch_id").agg(F.min("seen_at").alias("first_seen_at"))
    # 63 bits, so that hashes compare as whole numbers from zero.
    hashes = lines.where(F.col("value").isNotNull()).select("batch_id", F.shiftrightunsigned(F.xxhash64("value"), 1).alias("hash"))
    kept = _least(hashes, "batch_id").groupBy("batch_id").agg(F.array_sort(F.collect_list("hash")).alias("hashes"))
    none = F.array().cast("array<bigint>")
    starts.join(kept, "batch_id", "left").select("batch_id", "first_seen_at", F.coalesce("hashes", none).alias("hashes")).write.mode("append").parquet(folder)


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(folder)


def _size(hashes: Column) -> Column:
    """Estimated number of values behind a sorted array of least hashes; exact while it is not full."""
    return F.when(F.size(hashes) < KEPT, F.size(hashes).cast("double")).otherwise((KEPT - 1) * 2.0 ** 63 / F.element_at(hashes, -1))


def merged(summaries: DataFrame, *keys: str) -> DataFrame:
    """(keys..., hashes): one summary for all batches with the same keys, or for all rows."""
    hashes = _least(summaries.select(*keys, F.explode("hashes").alias("hash")), *keys)
    return hashes.groupBy(*keys).agg(F.array_sort(F.collect_list("hash")).alias("hashes"))


def distinct_values(summaries: DataFrame, batch_ids: list[int]) -> int:
    """About how many different values the given batches hold."""
    chosen = merged(summaries.where(F.col("batch_id").isin(batch_ids)))
    return round(chosen.select(_size(F.col("hashes"))).first()[0])


def shared(a: Column, b: Column) -> Column:
    """About how many values two summaries share: their part of the least hashes of both together."""
    both = F.slice(F.array_sort(F.array_union(a, b)), 1, KEPT)
    return F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.greatest(F.size(both), F.lit(1)) * _size(both)


def sketches_by_month(summaries: DataFrame) -> DataFrame:
    """(month, n_batches, n_values_est, n_shared_est): batches by the month of their first line, each month beside the one before."""
    dated = summaries.groupBy("batch_id").agg(utc_month(F.min("first_seen_at")).alias("month"))
    months = dated.groupBy("month").agg(F.count("*").alias("n_batches"))
    hashes = merged(summaries.select("batch_id", "hashes").join(dated, "batch_id"), "month")
    full = months.join(hashes, "month", "left").withColumn("hashes", F.coalesce("hashes", F.array().cast("array<bigint>")))
    earlier = F.lag("hashes").over(Window.orderBy("month"))  # one row for each month
    both = full.withColumn("earlier", earlier)
    return both.select("month", "n_batches", F.round(_size(F.col("hashes"))).cast("long").alias("n_values_est"),
                       F.round(F.when(F.col("earlier").isNotNull(), shared(F.col("earlier"), F.col("hashes")))).cast("long").alias("n_shared_est"))
