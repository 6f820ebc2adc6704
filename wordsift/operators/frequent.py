"""Frequent items in bounded memory, from Spark's mergeable frequent-items sketch.

With ``t`` counters a sketch is off by at most 2.7 / ``t`` of all rows.  With
``t`` = 11 / ``support`` that is below ``support`` / 4, which gives:

* every item with true count >= ``support`` * N is reported,
* no item with true count < ``support`` / 2 * N is reported,
* each estimate is within ``support`` / 4 * N of the true count.

The row count N comes from the same aggregation, so the input is read once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsift.functions.text import words

DEFAULT_SUPPORT = 0.001
# The sketch takes at most a million counters.
LEAST_SUPPORT = 11 / 1_000_000


def frequent_items(items: DataFrame, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """(item, n_est) for the items of a one-column DataFrame ``item`` (nulls skipped).

    Reported: every item of share >= ``support``; never one of share < ``support`` / 2.
    """
    if not LEAST_SUPPORT <= support < 1:
        raise ValueError(f"support must lie in [{LEAST_SUPPORT}, 1)")
    top = F.expr(f"approx_top_k(item, {math.ceil(2 / support)}, {math.ceil(11 / support)})")
    found = items.where(F.col("item").isNotNull()).agg(top.alias("top"), F.count("item").alias("n_total"))
    return (found.select("n_total", F.inline("top")).where(F.col("count") >= F.col("n_total") * (0.75 * support))
            .select("item", F.col("count").alias("n_est")))


def approx_top_values(corpus: DataFrame, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """(value, n_est): whole values holding at least ``support`` of the non-null lines."""
    items = corpus.select(F.col("value").alias("item"))
    return frequent_items(items, support).withColumnRenamed("item", "value")


def approx_top_words(corpus: DataFrame, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """(word, n_est): words making up at least ``support`` of all word occurrences."""
    items = corpus.select(F.explode(words("value")).alias("item"))
    return frequent_items(items, support).withColumnRenamed("item", "word")
