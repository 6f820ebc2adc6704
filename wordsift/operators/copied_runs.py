"""Lists that repeat another list's lines in the same order.

Runs of 1, 2, 4, 8... lines get a fingerprint each, made of those of their two
halves, and only runs that two sources share are extended.  A run of any length
between is told by the two runs of the next smaller power of two that cover
it.  So the longest run of a pair of sources is found by halving steps, for all pairs at once,
and the number of jobs grows with the logarithm of the longest run.

Two lengths are made each time the lines are dealt out by sequence, and only the longer
runs are reduced to shared ones: most short runs are shared anyway.

Fingerprints have 128 bits, so unequal runs do not meet in practice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordsift.operators.catalog import sized_broadcast
from wordsift.plans.storage import new_folder, write_table

PLACE = ["source_id", "batch_id", "pos", "line_id"]
# More lines than this are joined by a shuffle and not sent to every task.
MAX_BROADCAST_LINES = 100_000


def _print(*parts: Column | str) -> Column:
    return F.struct(F.xxhash64(*parts).alias("x"), F.xxhash64(F.lit("second half"), *parts).alias("y"))


def _pairs(runs: DataFrame, *keys: str) -> DataFrame:
    """(keys..., source_a, source_b) of sources that share a run; each set of sources is taken apart once."""
    sets = runs.groupBy(*keys, "run").agg(F.array_sort(F.collect_set("source_id")).alias("s")).where(F.size("s") > 1).select(*keys, "s").distinct()
    firsts = sets.select(*keys, "s", F.posexplode("s").alias("i", "source_a"))
    return firsts.select(*keys, "source_a", F.explode(F.slice("s", F.col("i") + 2, F.size("s"))).alias("source_b")).distinct()


def _shared(runs: DataFrame) -> DataFrame:
    """The runs that more than one source holds."""
    known = runs.groupBy("run").agg(F.min("source_id").alias("a"), F.max("source_id").alias("b")).where("a < b").select("run").checkpoint()
    return runs.join(known, "run", "left_semi").checkpoint()


def _doubled(runs: DataFrame, half: int) -> DataFrame:
    """From runs of ``half`` lines, those of twice (``run``) and of four times that length (``longer``), null where there is none."""
    ahead = Window.partitionBy("source_id", "batch_id").orderBy("pos")
    parts = [F.first("run").over(ahead.rangeBetween(k * half, k * half)).alias(f"part{k}") for k in (1, 2, 3)]
    whole = F.col("part1").isNotNull() & F.col("part2").isNotNull() & F.col("part3").isNotNull()
    return runs.select(*PLACE, "run", *parts).where("part1 IS NOT NULL").select(
        *PLACE, _print("run", "part1").alias("run"), F.when(whole, _print("run", "part1", "part2", "part3")).alias("longer"))


def _levels(runs: DataFrame) -> list[DataFrame]:
    """Runs of 1, 2, 4... lines by place, up to a length that no two sources share; ``runs`` has those of one and of two lines."""
    levels = []
    while True:
        # A written table takes less room than a checkpoint.
        stored = write_table(runs, new_folder(runs.sparkSession, "line-runs"))
        longer = _shared(stored.where("longer IS NOT NULL").select(*PLACE, F.col("longer").alias("run")))
        levels += [stored.select(*PLACE, "run"), longer]
        if longer.isEmpty():
            return levels
        runs = _doubled(longer, 1 << len(levels) - 1)


def _longer(runs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(length, source_id, batch_id, pos, line_id, run) for runs of the lengths that ``wanted`` names by ``source_id`` and ``level``."""
    wanted = sized_broadcast(wanted.distinct())
    starts = runs.join(wanted, ["source_id", "level"]).withColumn("end", F.col("pos") + F.col("length") - F.expr("shiftleft(1L, level)"))
    ends = runs.join(wanted, ["source_id", "level"], "left_semi").select("level", "source_id", "batch_id", F.col("pos").alias("end"), F.col("run").alias("last"))
    return starts.join(ends, ["level", "source_id", "batch_id", "end"]).select(
        "length", "source_id", "batch_id", "pos", "line_id", _print("run", "last").alias("run"))


def _both(pairs: DataFrame, length: Column) -> DataFrame:
    return pairs.select(F.explode(F.array("source_a", "source_b")).alias("source_id"), "level", length.alias("length"))


def copied_line_runs(corpus: DataFrame) -> DataFrame:
    """(source_a, source_b, run_len, line_a, line_b, n_values): the longest run of lines that two sources both hold.

    The lines of a source and batch stand in the order of ``line_no``, then ``line_id``.  A
    null value ends a run.  Among longest runs the one with the smallest first
    ``line_id`` in ``source_a`` counts, and its first place in ``source_b``.
    """
    order = Window.partitionBy("source_id", "batch_id").orderBy("line_no", "line_id")
    placed = corpus.select("source_id", "batch_id", F.row_number().over(order).cast("long").alias("pos"), "line_id", "value", F.lead("value").over(order).alias("next"))
    two = F.when(F.col("next").isNotNull(), _print("value", "next"))
    levels = _levels(placed.where(F.col("value").isNotNull()).select(*PLACE, _print("value").alias("run"), two.alias("longer")))
    every = reduce(DataFrame.unionByName, (runs.withColumn("level", F.lit(k)) for k, runs in enumerate(levels)))

    best = _pairs(every, "level").groupBy("source_a", "source_b").agg(F.max("level").alias("level"))
    best = best.withColumn("length", F.expr("shiftleft(1L, level)")).checkpoint()
    for step in reversed(range(best.agg(F.max("level")).first()[0] or 0)):
        more = F.col("length") + (1 << step)
        tried = best.where(F.col("level") > step)
        found = _pairs(_longer(every, _both(tried, more)), "length").withColumn("longer", F.lit(True))
        length = F.when(F.col("longer") & (F.col("level") > step), F.col("tried")).otherwise(F.col("length"))
        best = (best.withColumn("tried", more).join(found.withColumnRenamed("length", "tried"), ["source_a", "source_b", "tried"], "left")
                .select("source_a", "source_b", "level", length.alias("length")).checkpoint())

    # Where each source first holds each run of a wanted length.
    first = _longer(every, _both(best, F.col("length"))).groupBy("length", "run", "source_id").agg(F.min("line_id").alias("line_id")).checkpoint()
    sets = first.groupBy("length", "run").agg(F.array_sort(F.collect_set("source_id")).alias("s")).where(F.size("s") > 1)
    by_set = first.join(sets, ["length", "run"]).groupBy("length", "s", "source_id").agg(F.min(F.struct("line_id", "run")).alias("first"))
    pairs = by_set.select("length", F.col("source_id").alias("source_a"), "first", F.explode("s").alias("source_b")).where("source_a < source_b")
    chosen = pairs.join(best, ["source_a", "source_b", "length"]).groupBy("source_a", "source_b", "length").agg(F.min("first").alias("first"))
    other = first.select("length", "run", F.col("source_id").alias("source_b"), F.col("line_id").alias("line_b"))
    runs_of_pairs = (chosen.select("source_a", "source_b", "length", F.col("first.line_id").alias("line_a"), F.col("first.run").alias("run"))
                     .join(other, ["length", "run", "source_b"]).checkpoint())

    # Pairs that share one run share its number of values. Every line of it is on the first level.
    single = levels[0]
    places = runs_of_pairs.groupBy("length", "run").agg(F.min(F.struct(F.col("source_a").alias("source_id"), F.col("line_a").alias("line_id"))).alias("at"))
    starts = single.drop("run").join(sized_broadcast(places.select("length", F.col("run").alias("whole"), "at.*")), ["source_id", "line_id"]).checkpoint()
    lines = starts.select("length", "whole", "source_id", "batch_id", F.explode(F.sequence("pos", F.col("pos") + F.col("length") - 1)).alias("pos"))
    if (starts.agg(F.sum("length")).first()[0] or 0) <= MAX_BROADCAST_LINES:
        lines = F.broadcast(lines)
    counted = (single.drop("line_id").join(lines, ["source_id", "batch_id", "pos"])
               .groupBy("length", F.col("whole").alias("run")).agg(F.countDistinct("run").alias("n_values")))
    return runs_of_pairs.join(counted, ["length", "run"]).select("source_a", "source_b", F.col("length").alias("run_len"), "line_a", "line_b", "n_values")
