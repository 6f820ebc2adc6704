"""Delivery health: redelivered copies, late loads, missing line numbers, daily volume,
and lines unfit for analysis.

These read the received lines directly.  Every figure is a keyed aggregation on
small keys (``line_id``, ``batch_id``, day and source) with map-side partial
aggregation, so a hot source or a hot value never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsift.functions.text import MICROS_PER_SECOND, code_points, delay_micros, is_late, utc_day
from wordsift.sources.corpus import distinct_lines

MAX_CLEAN_LENGTH = 256


def redelivered_rows(lines: DataFrame) -> DataFrame:
    """(line_id, copies) for every line received more than once."""
    return (lines.groupBy("line_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_rows(lines: DataFrame, max_delay_micros: int = 24 * 3600 * MICROS_PER_SECOND) -> DataFrame:
    """(line_id, source_id, batch_id, delay_s) for lines loaded more than a day after capture.

    The lateness filter runs before deduplication, so only late rows are shuffled.
    """
    late = lines.where(is_late("seen_at", "loaded_at", max_delay_micros))
    delay = F.floor(delay_micros("seen_at", "loaded_at") / MICROS_PER_SECOND).cast("long")
    return distinct_lines(late, "source_id", "batch_id", delay.alias("delay_s"))


def batch_line_gaps(lines: DataFrame) -> DataFrame:
    """Per batch: distinct line numbers received, the highest, and how many below it are missing.

    ``count_distinct`` of ``line_no`` within a batch is planned as a two-level
    aggregation on (batch_id, line_no), so copies collapse map-side.
    """
    per_batch = lines.groupBy("batch_id").agg(
        F.max("source_id").alias("source_id"),
        F.count_distinct("line_no").alias("n_received"),
        F.max("line_no").alias("max_line_no"))
    return per_batch.select("batch_id", "source_id", "n_received", "max_line_no",
                            (F.col("max_line_no") - F.col("n_received")).alias("n_missing"))


def daily_line_counts(lines: DataFrame) -> DataFrame:
    """(day, source_id, n_lines, n_late, n_null) per UTC capture day and source."""
    rows = distinct_lines(lines, "source_id", utc_day("seen_at").alias("day"),
                          is_late("seen_at", "loaded_at").alias("late"), F.col("value").isNull().alias("is_null"))
    return rows.groupBy("day", "source_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("late").cast("long").alias("n_late"),
        F.count_if("is_null").cast("long").alias("n_null"))


def line_issues(v) -> list:
    """(issue name, predicate) pairs for a value column; each holds only for a non-null value."""
    non_blank = v.rlike("[^ \\t\\n\\r\\x0B\\f]")
    return [
        ("empty", v == ""),
        ("blank", (v != "") & ~non_blank),
        ("edge_space", non_blank & v.rlike("^[ \\t]|[ \\t]\\z")),
        ("too_long", code_points(v) > MAX_CLEAN_LENGTH),
        ("terminator", v.rlike("[\\n\\r\\x{85}\\x{2028}\\x{2029}]")),
        ("replacement", v.contains("\ufffd")),
    ]


def validate_lines(corpus: DataFrame) -> DataFrame:
    """(line_id, source_id, issue) for each issue a corpus line has.

    Issues are computed as an array per line and exploded, one pass, no join.
    """
    v = F.col("value")
    found = F.array(*[F.when(pred, F.lit(name)) for name, pred in line_issues(v)])
    issues = F.when(v.isNull(), F.array(F.lit("null_value"))).otherwise(
        F.filter(found, lambda x: x.isNotNull()))
    return corpus.select("line_id", "source_id", F.explode(issues).alias("issue"))


def tag_issues(corpus: DataFrame) -> DataFrame:
    """The corpus with ``issues`` (array of issue names) and ``quarantined`` (any issue)."""
    v = F.col("value")
    found = F.array(*[F.when(pred, F.lit(name)) for name, pred in line_issues(v)])
    issues = F.when(v.isNull(), F.array(F.lit("null_value"))).otherwise(F.filter(found, lambda x: x.isNotNull()))
    return corpus.withColumn("issues", issues).withColumn("quarantined", F.size("issues") > 0)


def split_clean(corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): corpus lines without an issue, and flagged lines with their issues."""
    tagged = tag_issues(corpus)
    clean = tagged.where(~F.col("quarantined")).drop("issues", "quarantined")
    flagged = tagged.where(F.col("quarantined")).drop("quarantined")
    return clean, flagged
