"""Jobs that find patterns nobody listed: families of values, common fragments, copied runs, shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.operators import change_points, copied_runs, families, fragments, frontier, publishing
from wordsift.operators import guess_ranks as ranks
from wordsift.plans import sketches
from wordsift.plans.jobs import corpus_of, lines_of, values_of
from wordsift.plans.storage import new_folder, write_table
from wordsift.sources import tables
from wordsift.sources.corpus import distinct_lines


def value_counts_of(spark: SparkSession, root: str) -> DataFrame:
    """(value, n): lines holding each non-null value."""
    return values_of(spark, root).where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def value_families(spark: SparkSession, root: str) -> DataFrame:
    """All values that small edits connect, with the commonest of each family."""
    return families.value_families(value_counts_of(spark, root))


def guess_ranks(spark: SparkSession, root: str) -> DataFrame:
    """About how many guesses each value withstands."""
    return ranks.guess_ranks(value_counts_of(spark, root))


def frequent_substrings(spark: SparkSession, root: str) -> DataFrame:
    """Substrings of any length that one line in a thousand holds."""
    return fragments.frequent_substrings(value_counts_of(spark, root))


def smallest_blocklist(spark: SparkSession, root: str) -> DataFrame:
    """The substrings to ban, best first, until four fifths of all lines are blocked."""
    return fragments.smallest_blocklist(value_counts_of(spark, root))


def copied_line_runs(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of source lists, the longest run of lines that both hold in the same order."""
    # Dealt out by sequence, copies meet too, so one shuffle serves to drop them and to number the lines.
    lines = lines_of(spark, root).repartition("source_id", "batch_id")
    return copied_runs.copied_line_runs(distinct_lines(lines, "source_id", "batch_id", "line_no", "value"))


def policy_frontier(spark: SparkSession, root: str) -> DataFrame:
    """The policies of least length and required characters that no other beats."""
    return frontier.policy_frontier(value_counts_of(spark, root), tables.read_breached(spark, root))


def pattern_change_points(spark: SparkSession, root: str) -> DataFrame:
    """For each source and weak pattern, the stretches of batches with one share."""
    return change_points.pattern_change_points(corpus_of(spark, root, "source_id", "batch_id", "seen_at", "value"))


def stored_value_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary of each batch's values and compare months from the summaries alone."""
    folder = new_folder(spark, "sketches")
    sketches.add_batches(lines_of(spark, root), folder)
    return sketches.sketches_by_month(sketches.read_summaries(spark, folder))


def shareable_counts(spark: SparkSession, root: str) -> DataFrame:
    """Write the table of value frequencies that may be shared, and return it."""
    return write_table(publishing.shareable_counts(value_counts_of(spark, root)), new_folder(spark, "shareable"))


def publish_blocklist(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write each month's block list to the table ``lists`` in ``folder`` (nth, month, value, n); return what changed from month to month."""
    monthly = publishing.monthly_counts(corpus_of(spark, root, "seen_at", "value"))
    months = monthly.select("nth", "month").distinct()
    lists = publishing.monthly_blocklists(monthly).join(F.broadcast(months), "nth")
    return publishing.blocklist_changes(monthly, write_table(lists, f"{folder or new_folder(spark, 'blocklists')}/lists"))
