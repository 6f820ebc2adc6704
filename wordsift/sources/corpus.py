"""The audit corpus: one row per delivered line.

Received lines may be redelivered as exact copies sharing a ``line_id``.  Every
analysis counts a line once, so the corpus is the received rows deduplicated by
``line_id``.  Deduplication is one shuffle keyed by ``line_id`` (never skewed:
ids are unique apart from the copies); callers project the columns they need
first so that the shuffle carries only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORPUS_COLUMNS = ["line_id", "source_id", "batch_id", "line_no", "value"]


def distinct_lines(lines: DataFrame, *cols: str | Column) -> DataFrame:
    """``line_id`` plus the given columns, one row per ``line_id``.

    Rows sharing a ``line_id`` are identical copies, so the projected rows of
    copies are equal too and ``distinct`` removes them.  It plans as a hash
    aggregation with map-side partial deduplication; ``dropDuplicates`` on the
    id alone would need ``first()`` buffers over strings, which Spark runs as a
    sort-based aggregation of every row.
    """
    return lines.select("line_id", *cols).distinct()


def corpus(lines: DataFrame) -> DataFrame:
    """The corpus table: ids, position and the value as received."""
    return distinct_lines(lines, *CORPUS_COLUMNS[1:])


# Equal ranges that one pass of the search for the n-th id counts.
ID_RANGES = 4096


def nth_line_id(lines: DataFrame, n: int) -> int | None:
    """The ``n``-th smallest of the distinct ids (or one just below the next id), None when there are fewer.

    Each pass counts the ids in equal ranges and goes on within the range that
    holds the wanted one, so a pass returns at most ``ID_RANGES`` small rows and
    the range shrinks that many times.
    """
    ident = F.col("line_id")
    ids = lines.select("line_id").distinct().checkpoint()
    lo, hi, found = ids.agg(F.min(ident), F.max(ident), F.count(ident)).first()
    if found < n:
        return None
    while lo < hi:
        width = -(-(hi - lo + 1) // ID_RANGES)
        place = F.expr(f"(line_id - {lo}) div {width}")
        counts = ids.where(ident.between(lo, hi)).groupBy(place.alias("place")).count().orderBy("place")
        for place, count in counts.collect():
            if n <= count:
                break
            n -= count
        lo, hi = lo + place * width, min(hi, lo + (place + 1) * width - 1)
        if n == count:
            break
    return hi


def head_lines(lines: DataFrame, n: int = 1_000_000) -> DataFrame:
    """(line_id, value) of the ``n`` lines with the smallest ``line_id``; null values count.

    The cut-off id is found from the ids alone.  The rows are then a filtered
    scan, which no single task has to sort.
    """
    if n <= 0:
        return distinct_lines(lines, "value").limit(0)
    last = nth_line_id(lines, n)
    return distinct_lines(lines if last is None else lines.where(F.col("line_id") <= last), "value")


def filter_contains(corpus_df: DataFrame, word: str) -> DataFrame:
    """(line_id, value) for lines whose value holds ``word`` literally, case-sensitively."""
    return corpus_df.where(F.col("value").contains(word)).select("line_id", "value")


def filter_regex(corpus_df: DataFrame, pattern: str) -> DataFrame:
    """Corpus lines, all columns, where the Java regex ``pattern`` is found in the value."""
    return corpus_df.where(F.col("value").rlike(pattern))


def corpus_as_of(lines: DataFrame, cutoff: str) -> DataFrame:
    """The corpus as it stood at ``cutoff`` (UTC): lines loaded strictly before it.

    The filter runs before deduplication, so it is pushed into the scan.
    """
    cut = F.to_timestamp(F.lit(cutoff.replace("Z", "").replace("T", " ") + "+00:00"))
    return distinct_lines(lines.where(F.col("loaded_at") < cut), *CORPUS_COLUMNS[1:])


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each corpus line independently with probability ``fraction``.

    The choice is a hash of ``line_id`` and ``seed``, so both copies of a
    redelivered line get the same verdict and the sample is taken before the
    deduplicating shuffle: only the sampled rows move.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    buckets = 1 << 53
    u = F.pmod(F.xxhash64(F.col("line_id"), F.lit(seed)), F.lit(buckets)) / F.lit(float(buckets))
    return distinct_lines(lines.where(u < fraction), "source_id", "value")
