"""Composition policies that no other policy beats on both user cost and safety."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordsift.functions.text import code_points
from wordsift.operators.characters import class_flags
from wordsift.operators.guessing import flag_public

LONGEST = 16
NEEDS = ["lower", "upper", "digit", "symbol"]


def policy_frontier(counts: DataFrame, breached: DataFrame, longest: int = LONGEST) -> DataFrame:
    """(min_len, need_lower, need_upper, need_digit, need_symbol, n_pass, n_public, public_share) of unbeaten policies.

    ``counts`` has (value, n).  A policy asks for a least length from 1 to ``longest`` and for any
    of four kinds of characters.  One beats another if as many lines or more
    pass, no greater share of those is public, and one of the two figures differs.

    Values fall into few cells of length and kinds present.  Each cell is then
    added to all policies that it passes.
    """
    length = F.least(code_points("value"), F.lit(longest)).alias("length")
    cells = (flag_public(counts, breached).select(length, *class_flags(F.col("value"))[:4], "n", F.when(F.col("public"), F.col("n")).otherwise(0).alias("known"))
             .groupBy("length", *[f"has_{c}" for c in NEEDS]).agg(F.sum("n").alias("n"), F.sum("known").alias("known")))
    passed = cells.where("length > 0").withColumn("min_len", F.explode(F.sequence(F.lit(1), "length")))
    for c in NEEDS:
        choices = F.when(F.col(f"has_{c}"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
        passed = passed.withColumn(f"need_{c}", F.explode(choices))
    keys = ["min_len", *[f"need_{c}" for c in NEEDS]]
    figures = passed.groupBy(*keys).agg(F.sum("n").alias("n_pass"), F.sum("known").alias("n_public")).withColumn("public_share", F.col("n_public") / F.col("n_pass"))
    # There are 16 times ``longest`` policies at most, so one task can compare them.
    easier = Window.orderBy(F.desc("n_pass")).rangeBetween(Window.unboundedPreceding, -1)
    safest = figures.withColumn("easier", F.min("public_share").over(easier)).withColumn("equal", F.min("public_share").over(Window.partitionBy("n_pass")))
    unbeaten = (F.col("public_share") == F.col("equal")) & (F.col("easier").isNull() | (F.col("easier") > F.col("public_share")))
    return safest.where(unbeaten).select(*keys, "n_pass", "n_public", "public_share")
