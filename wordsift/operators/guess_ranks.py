"""How many guesses an attacker who knows common shapes and words needs for each value.

The attacker builds guesses from a grammar: a shape, such as eight letters and
two digits, and for each of its runs a run of that kind and length seen in the
corpus.  Likelier guesses come first.  A value's rank is the number of strings at
least as likely as it, most of which stand in no corpus.

They are counted, not made.  Runs of one kind and length that are equally common
are one class, so a shape's strings are described by a short table of
probabilities and numbers of strings, made by multiplying the tables of its
runs.  Added up over all shapes, that gives the probability at which each eighth
of a bit of guesses is spent: a few hundred numbers, against which values are
looked up.

Probabilities are handled as costs, their negative binary logarithms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordsift.operators.guessing import SEGMENT

# Ranks are found to 1 / STEPS of a bit.
STEPS = 8
# Costs that differ by less are the same: the probabilities differ by less than one part in a billion.
SAME = 1.5e-9
# Rows in the table of one set of runs; nearby costs are put together beyond that.
TABLE_ROWS = 1 << 12
# The same for a single run of one kind and length.
RUN_ROWS = TABLE_ROWS // 4
# Sets of runs that a task gets, each with the tables of its runs.
TASK_SETS = 500


def thinned(costs: np.ndarray, strings: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The table sorted by cost, in at most ``most`` rows; rows put together take the least cost of them.

    A cost far from all others stays exact, so large sets of equally likely strings
    keep their place.
    """
    order = np.argsort(costs)
    costs, strings = costs[order], strings[order]
    first = np.flatnonzero(np.concatenate([[True], np.diff(costs) > SAME / 100])) if len(costs) else order
    if len(first) > most:
        bins = ((costs - costs[0]) * ((most - 1) / (costs[-1] - costs[0]))).astype(int)
        first = np.flatnonzero(np.concatenate([[True], np.diff(bins) > 0]))
    return (costs[first], np.add.reduceat(strings, first)) if len(first) else (costs, strings)


def combined(runs: list[tuple[np.ndarray, np.ndarray]], most_cost: float) -> tuple[np.ndarray, np.ndarray]:
    """The table of all ways to fill a shape's runs that cost at most ``most_cost``."""
    costs, strings = np.zeros(1), np.ones(1)
    rest = sum(c.min() for c, _ in runs)
    for own, counts in sorted(runs, key=lambda r: len(r[0])):
        if rest > most_cost:
            return np.zeros(0), np.zeros(0)
        rest -= own.min()
        own, counts = thinned(own, counts, RUN_ROWS)
        sums = np.add.outer(costs, own).ravel()
        fits = sums <= most_cost - rest + SAME
        costs, strings = thinned(sums[fits], np.multiply.outer(strings, counts).ravel()[fits], TABLE_ROWS)
    return costs, strings


def run_tables(classes: DataFrame) -> DataFrame:
    """(part, costs, counts): the table of each kind and length of run, thinned once for all shapes that have such runs."""
    to = pa.schema([("part", pa.string()), ("costs", pa.list_(pa.float64())), ("counts", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, costs, counts in zip(*batch.columns):
                table = thinned(costs.values.to_numpy(), counts.values.to_numpy().astype(float), RUN_ROWS)
                yield pa.RecordBatch.from_arrays([pa.array([part.as_py()]), *(pa.array([c], pa.list_(pa.float64())) for c in table)], schema=to)

    return classes.mapInArrow(run, "part string, costs array<double>, counts array<double>")


def string_costs(grammar: DataFrame, most_cost: float) -> DataFrame:
    """(cost, strings) over all shapes, for strings that cost at most ``most_cost``."""
    to = pa.schema([("cost", pa.float64()), ("strings", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One row at a time, as its tables are large.
            for shapes, runs in zip(batch.column("shapes"), batch.column("runs")):
                tables = [(r["costs"].values.to_numpy(), r["counts"].values.to_numpy()) for r in runs for _ in range(r["times"].as_py())]
                shapes = shapes.as_py()
                costs, strings = combined(tables, most_cost - min(shapes))
                for shape in shapes:
                    fits = costs + shape <= most_cost
                    yield pa.RecordBatch.from_arrays([pa.array(costs[fits] + shape), pa.array(strings[fits])], schema=to)

    return grammar.mapInArrow(run, "cost double, strings double").groupBy("cost").agg(F.sum("strings").alias("strings"))


def spending(strings: DataFrame, most_bits: int) -> list[float]:
    """The cost up to which the first 1, 2 ** (1 / STEPS), 2 ** (2 / STEPS)... likeliest strings reach.

    Strings are first added up per slice of cost, of which there are few, and then
    within each slice.
    """
    sliced = strings.withColumn("slice", F.floor(F.col("cost") * 64))
    slices = sliced.groupBy("slice").agg(F.sum("strings").alias("own"))
    before = F.sum("own").over(Window.orderBy("slice")) - F.col("own")
    so_far = F.col("before") + F.sum("strings").over(Window.partitionBy("slice").orderBy("cost"))
    # A sum of whole numbers may come out a little below a power of two.
    step = F.least(F.floor(F.log2(so_far * (1 + 1e-12)) * STEPS), F.lit(most_bits * STEPS))
    reached = sliced.join(slices.select("slice", before.alias("before")), "slice").select("cost", step.alias("step"))
    starts = {r["step"]: r["cost"] for r in reached.groupBy("step").agg(F.min("cost").alias("cost")).collect()}
    out: list[float] = []
    for step in range(max(starts, default=-1), -1, -1):
        out.append(min(starts.get(step, np.inf), out[-1] if out else np.inf))
    return out[::-1]


def guess_ranks(counts: DataFrame, most_bits: int = 40) -> DataFrame:
    """(value, n, bits, log2_guesses) for each value in (value, n).

    ``bits`` is the value's cost.  ``log2_guesses`` is the binary logarithm of the number of
    strings at least as likely, at most ``most_bits``: no one makes more guesses than
    that.  It errs by 1 / STEPS at most, besides strings whose probability
    is within about a hundredth of the value's.  A likelier value never has more.
    """
    runs = F.regexp_extract_all("value", F.lit(SEGMENT), F.lit(0))
    known = counts.select("value", "n", runs.alias("runs"), F.monotonically_increasing_id().alias("id")).checkpoint()

    def part(run: Column) -> Column:
        kind = F.when(run.rlike("^[A-Za-z]"), "l").when(run.rlike("^[0-9]"), "d").otherwise("o")
        return F.concat(kind, F.length(run))

    # The cost of each run among those of its kind and length, and of each shape.
    seen = known.select("n", F.explode("runs").alias("run")).groupBy("run").agg(F.sum("n").alias("n")).select("run", "n", part(F.col("run")).alias("part"))
    seen = seen.checkpoint()
    totals = seen.groupBy("part").agg(F.sum("n").alias("total"))
    costs = seen.join(totals, "part").select("run", "part", (F.log2("total") - F.log2("n")).alias("cost")).checkpoint()
    shaped = known.select("id", "value", "n", "runs", F.transform("runs", part).alias("shape"))
    lines = known.agg(F.sum("n")).first()[0]
    shapes = shaped.groupBy("shape").agg((F.log2(F.lit(lines)) - F.log2(F.sum("n"))).alias("shape_cost")).checkpoint()
    filled = shaped.select("id", F.explode("runs").alias("run")).join(costs, "run").groupBy("id").agg(F.sum("cost").alias("cost"))
    bits = (shaped.join(shapes, "shape").join(filled, "id", "left")
            .select("value", "n", (F.col("shape_cost") + F.coalesce("cost", F.lit(0.0))).alias("bits")).checkpoint())

    # Shapes with the same runs in any order share one table.
    classes = costs.groupBy("part", "cost").agg(F.count("*").alias("m")).groupBy("part").agg(F.collect_list(F.struct("cost", "m")).alias("classes"))
    classes = run_tables(classes.select("part", F.col("classes.cost").alias("costs"), F.col("classes.m").alias("counts"))).checkpoint()
    alike = shapes.groupBy(F.array_sort("shape").alias("parts")).agg(F.collect_list("shape_cost").alias("shapes")).checkpoint()
    used = alike.select("parts", F.explode("parts").alias("part")).groupBy("parts", "part").agg(F.count("*").cast("int").alias("times"))
    one = F.struct("times", "costs", "counts")
    tables = used.join(classes, "part").groupBy("parts").agg(F.collect_list(one).alias("runs"))
    none = F.array().cast(tables.schema["runs"].dataType)
    grammar = alike.join(tables, "parts", "left").select("shapes", F.coalesce("runs", none).alias("runs"))
    # Rows with much work each: spread them over all cores, and few to a task, whose memory holds their tables.
    grammar = grammar.repartition(max(4 * counts.sparkSession.sparkContext.defaultParallelism, alike.count() // TASK_SETS)).checkpoint()

    dearest, most_cost = bits.agg(F.max("bits")).first()[0] or 0.0, most_bits * 1.25
    while True:
        strings = string_costs(grammar, most_cost + SAME).checkpoint()
        if most_cost >= dearest or (strings.agg(F.sum("strings")).first()[0] or 0) >= 2.0 ** most_bits:
            break
        most_cost *= 1.25
    starts = F.array(*map(F.lit, spending(strings, most_bits))).cast("array<double>")
    step = F.size(F.filter(starts, lambda cost: cost <= F.col("bits") + SAME)) - 1
    return bits.select("value", "n", "bits", F.least("bits", F.greatest(step, F.lit(0)) / STEPS).alias("log2_guesses"))
