"""Length of values in code points: statistics, quantiles, histograms, box figures.

Statistics and extremes use every non-null line; the histogram, box and outliers
first drop values longer than a cap (16 by default).  All of them aggregate on
the executors: the quantiles of the box are taken over the small length
histogram (at most ``cap + 1`` rows), never over the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordsift.functions.rules import count_lines
from wordsift.functions.text import code_points

DEFAULT_CAP = 16
QUANTILE_POINTS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def with_length(corpus: DataFrame) -> DataFrame:
    """Each line with ``len``, its value's length in code points (null for a null value)."""
    return corpus.select("line_id", "value", code_points("value").alias("len"))


def filter_max_length(corpus: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Lines no longer than ``cap``; longer values are dropped, not cut, and nulls too."""
    return with_length(corpus).where(F.col("len") <= cap)


def filter_length_equals(corpus: DataFrame, n: int) -> DataFrame:
    """Lines whose value has exactly ``n`` code points."""
    return corpus.where(code_points("value") == n).select("line_id", "value")


def _length_aggs() -> list:
    ln = F.col("len")
    return [F.count(ln).alias("n_lines"), F.min(ln).alias("min_len"), F.max(ln).alias("max_len"),
            F.avg(ln).alias("avg_len"), F.stddev_samp(ln).alias("stddev_len")]


def length_stats(corpus: DataFrame) -> DataFrame:
    """One row: non-null lines, shortest and longest length, mean, sample deviation."""
    return corpus.select(code_points("value").alias("len")).agg(*_length_aggs())


def length_stats_by_source(corpus: DataFrame) -> DataFrame:
    """The same statistics per source; a source of only null values has zero lines."""
    return corpus.select("source_id", code_points("value").alias("len")).groupBy("source_id").agg(*_length_aggs())


def length_median(corpus: DataFrame, accuracy: int = 100) -> DataFrame:
    """Approximate median length, always an observed length.

    ``accuracy`` is the inverse of the allowed relative rank error (100 means one percent).
    """
    ln = code_points("value")
    return corpus.select(F.percentile_approx(ln, 0.5, accuracy).cast("int").alias("median_len"))


def approx_length_quantiles(corpus: DataFrame, points: list[float] | None = None,
                            accuracy: int = 100) -> DataFrame:
    """(p, len_at) for each quantile point; no rows for an empty corpus."""
    ps = points or QUANTILE_POINTS
    q = F.percentile_approx(code_points("value"), F.array(*[F.lit(p) for p in ps]), accuracy)
    zipped = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), q.alias("len_at"))
    return corpus.select(F.inline(zipped)).select(F.col("p").cast("double"), F.col("len_at").cast("int"))


def length_extremes(corpus: DataFrame) -> DataFrame:
    """One shortest and one longest value; ties go to the smallest ``line_id``."""
    rows = corpus.where(F.col("value").isNotNull()).select(
        "line_id", "value", code_points("value").alias("len"))
    item = F.struct("line_id", "value")
    out = rows.agg(F.min_by(item, F.struct("len", "line_id")).alias("s"),
                   F.min_by(item, F.struct((-F.col("len")).alias("neg"), "line_id")).alias("l"))
    return out.select(F.col("s.line_id").alias("shortest_line_id"), F.col("s.value").alias("shortest"),
                      F.col("l.line_id").alias("longest_line_id"), F.col("l.value").alias("longest"))


def length_counts(corpus: DataFrame, cap: int | None = DEFAULT_CAP, by: list[str] | None = None, n: str | None = None) -> DataFrame:
    """(len, n) for lengths that occur, after dropping values longer than ``cap``.

    The argument ``n`` names a column with the number of lines that a row stands for.
    """
    keys = by or []
    lens = corpus.select(*keys, *([n] if n else []), code_points("value").alias("len")).where(F.col("len").isNotNull())
    if cap is not None:
        lens = lens.where(F.col("len") <= cap)
    return lens.groupBy(*keys, "len").agg(count_lines(n).alias("n"))


def stats_of(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The figures of ``length_stats`` from (len, n), exact whatever the order of tasks."""
    ln, n = F.col("len").cast("decimal(12,0)"), F.col("n").cast("decimal(18,0)")
    total, first, second = (F.sum(x).cast("decimal(38,0)") for x in (n, n * ln, n * ln * ln))
    sums = counts.groupBy(*(by or [])).agg(F.min("len").alias("min_len"), F.max("len").alias("max_len"),
                                           total.alias("total"), first.alias("first"), second.alias("second"))
    total = F.col("total").cast("double")
    # total * second - first * first is a whole number, so nothing cancels out.
    spread = (F.col("total") * F.col("second") - F.col("first") * F.col("first")).cast("double")
    return sums.select(*(by or []), F.coalesce(F.col("total").cast("long"), F.lit(0)).alias("n_lines"), "min_len", "max_len",
                       (F.col("first").cast("double") / total).alias("avg_len"),
                       F.when(total > 1, F.sqrt(spread / total / (total - 1))).alias("stddev_len"))


def median_of(counts: DataFrame) -> DataFrame:
    """The length in the middle of all lines; of two, the shorter one."""
    so_far = F.sum("n").over(Window.orderBy("len")) * 2
    halves = counts.select("len", so_far.alias("so_far"), F.sum("n").over(Window.partitionBy()).alias("total"))
    return halves.where("so_far >= total").agg(F.min("len").alias("median_len"))


def length_histogram(corpus: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """(len, n) for every length from the shortest to the longest kept, zeros included."""
    return histogram_of(length_counts(corpus, cap))


def histogram_of(counts: DataFrame) -> DataFrame:
    """The gaps between the lengths of (len, n) filled with zeros.

    The counts hold at most ``cap + 1`` rows, so one row takes them all as a map
    with their range, and the corpus is read once.
    """
    row = counts.agg(
        F.min("len").alias("lo"), F.max("len").alias("hi"),
        F.map_from_entries(F.collect_list(F.struct("len", "n"))).alias("counts"))
    return (row.select(F.explode(F.sequence("lo", "hi")).alias("len"), "counts")
            .select(F.col("len").cast("int"), F.coalesce(F.col("counts")[F.col("len")], F.lit(0)).cast("long").alias("n")))


def _with_quartiles(counts: DataFrame) -> DataFrame:
    """The length counts with the quartiles of the lengths they describe.

    The counts hold at most ``cap + 1`` rows, so one window over all of them is small.
    """
    everything = Window.partitionBy()
    q = F.percentile(F.col("len"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n")).over(everything)
    return counts.withColumn("q", q).select(
        "len", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def length_box(corpus: DataFrame, cap: int = DEFAULT_CAP, whisker: float = 1.5) -> DataFrame:
    """Quartiles (linear interpolation) and whiskers of the capped lengths.

    A whisker is the farthest length on or inside its fence, clamped so that it
    never falls inside the box.  All figures are null when no line remains.
    """
    return box_of(length_counts(corpus, cap), whisker)


def box_of(counts: DataFrame, whisker: float = 1.5) -> DataFrame:
    """The box of the lengths in (len, n)."""
    rows = _with_quartiles(counts)
    iqr = F.col("q3") - F.col("q1")
    ln = F.col("len")
    out = rows.agg(
        F.max("q1").alias("q1"), F.max("median").alias("median"), F.max("q3").alias("q3"),
        F.min(F.when(ln >= F.col("q1") - whisker * iqr, ln)).alias("lo"),
        F.max(F.when(ln <= F.col("q3") + whisker * iqr, ln)).alias("hi"))
    return out.select(
        F.col("q1").cast("double"), F.col("median").cast("double"), F.col("q3").cast("double"),
        F.least(F.col("lo").cast("double"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.col("hi").cast("double"), F.col("q3")).alias("whisker_hi"))


def length_outliers(corpus: DataFrame, cap: int = DEFAULT_CAP, whisker: float = 1.5) -> DataFrame:
    """(len, n) for capped lengths beyond the box-plot fences."""
    return outliers_of(length_counts(corpus, cap), whisker)


def outliers_of(counts: DataFrame, whisker: float = 1.5) -> DataFrame:
    """The rows of (len, n) beyond the fences."""
    rows = _with_quartiles(counts)
    iqr = F.col("q3") - F.col("q1")
    ln = F.col("len")
    return (rows.where((ln < F.col("q1") - whisker * iqr) | (ln > F.col("q3") + whisker * iqr))
            .select(ln.cast("int"), F.col("n").cast("long")))


def length_histogram_by_source(corpus: DataFrame) -> DataFrame:
    """(source_id, len, n) for each length a source's lines hold; no zeros, no cap."""
    return (corpus.where(F.col("value").isNotNull())
            .select("source_id", code_points("value").alias("len"))
            .groupBy("source_id", "len").agg(F.count(F.lit(1)).alias("n")))
