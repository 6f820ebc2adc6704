"""Tables to hand out: value frequencies that expose no rare password, and monthly block lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordsift.functions.text import code_points, utc_month
from wordsift.operators.characters import value_mask


def shareable_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """(level, form, n) from (value, n): every line once, at the first level where at least ``k`` lines look the same.

    Levels are the value itself, its mask, its length, and for the rest ``other`` with an empty form.
    """
    enough = F.col("n") >= k
    masked = (counts.where(~enough).groupBy(value_mask(F.col("value")).alias("form"), code_points("value").alias("len"))
              .agg(F.sum("n").alias("n")).checkpoint())
    by_length = masked.where(~enough).groupBy("len").agg(F.sum("n").alias("n"))
    level = F.when(enough, "length").otherwise("other")
    form = F.when(enough, F.col("len").cast("string")).otherwise("")
    rest = by_length.select(level.alias("level"), form.alias("form"), "n").groupBy("level", "form").agg(F.sum("n").alias("n"))
    return (counts.where(enough).select(F.lit("value").alias("level"), F.col("value").alias("form"), "n")
            .unionByName(masked.where(enough).select(F.lit("mask").alias("level"), "form", "n")).unionByName(rest))


def monthly_counts(corpus: DataFrame) -> DataFrame:
    """(nth, month, value, n): lines of each UTC month with each non-null value; months that have lines are numbered from 1."""
    counts = corpus.where(F.col("value").isNotNull()).groupBy(utc_month("seen_at").alias("month"), "value").agg(F.count("*").alias("n")).checkpoint()
    months = counts.select("month").distinct().withColumn("nth", F.row_number().over(Window.orderBy("month")))
    return counts.join(F.broadcast(months), "month").select("nth", "month", "value", "n")  # one row for each month


def monthly_blocklists(monthly: DataFrame, size: int = 1000) -> DataFrame:
    """(nth, value, n) of the ``size`` commonest values up to each month, from ``monthly_counts``; ties by bytes.

    A value's counts up to each month are made where its monthly counts meet, and
    tasks keep only what can still be on a list, so few rows are shuffled after that.
    """
    last = monthly.agg(F.max("nth")).first()[0] or 0
    held = monthly.groupBy("value").agg(F.collect_list(F.struct("nth", "n")).alias("held"))
    first = F.array_min(F.transform("held", lambda h: h["nth"]))
    so_far = F.aggregate("held", F.lit(0).cast("bigint"), lambda total, h: total + F.when(h["nth"] <= F.col("nth"), h["n"]).otherwise(0))
    up_to = held.select("value", "held", F.explode(F.sequence(first, F.lit(last))).alias("nth")).select("nth", "value", so_far.alias("n"))
    place = F.row_number().over(Window.partitionBy("nth").orderBy(F.desc("n"), "value"))
    return up_to.withColumn("place", place).where(F.col("place") <= size).drop("place")


def blocklist_changes(monthly: DataFrame, lists: DataFrame) -> DataFrame:
    """(month, n_values, n_added, n_removed, next_lines, next_blocked, next_share) for each month's list."""
    months = monthly.groupBy("nth", "month").agg(F.sum("n").alias("lines"))
    listed = lists.select("nth", "value")
    stayed = listed.join(listed.withColumn("nth", F.col("nth") + 1), ["nth", "value"]).groupBy("nth").agg(F.count("*").alias("stayed"))
    stopped = listed.join(monthly.withColumn("nth", F.col("nth") - 1), ["nth", "value"]).groupBy("nth").agg(F.sum("n").alias("stopped"))
    rows = months.join(listed.groupBy("nth").agg(F.count("*").alias("n_values")), "nth").join(stayed, "nth", "left").join(stopped, "nth", "left")
    order = Window.orderBy("nth")
    stayed_, before, after = F.coalesce("stayed", F.lit(0)), F.coalesce(F.lag("n_values").over(order), F.lit(0)), F.lead("lines").over(order)
    blocked = F.when(after.isNotNull(), F.coalesce("stopped", F.lit(0)))
    return rows.select("month", "n_values", (F.col("n_values") - stayed_).alias("n_added"), (before - stayed_).alias("n_removed"),
                       after.alias("next_lines"), blocked.alias("next_blocked"), (blocked / after).alias("next_share"))
