"""Whole values: frequencies, duplicates, first sightings, overlap between lists.

Values are compared exactly as stored.  One value may sit on a third of all
lines, so every per-value figure is built as a two-level aggregation: first by
(value, smaller key) with map-side partial aggregation, then by value, which
leaves one row per distinct value to shuffle instead of one per line.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordsift.operators.empty import when_empty
from wordsift.operators.words import top_per_group

DEFAULT_TOP = 20


def _non_null(corpus: DataFrame) -> DataFrame:
    return corpus.where(F.col("value").isNotNull())


def value_source_counts(corpus: DataFrame) -> DataFrame:
    """(value, n, n_sources): lines holding each non-null value and how many sources hold it."""
    per_source = _non_null(corpus).groupBy("value", "source_id").agg(F.count(F.lit(1)).alias("n"))
    return per_source.groupBy("value").agg(F.sum("n").cast("long").alias("n"),
                                            F.count(F.lit(1)).alias("n_sources"))


def top_values(corpus: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """(rank, value, n, n_sources): the ``k`` most common values; ties by value bytes."""
    return most_common(value_source_counts(corpus), k)


def most_common(counts: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` most common of the values that ``value_source_counts`` has counted, ranked from 1."""
    top = counts.orderBy(F.col("n").desc(), F.col("value").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("value").asc()))
    return top.select(rank.cast("int").alias("rank"), "value", "n", "n_sources")


def top_values_by_source(corpus: DataFrame, k: int = 10) -> DataFrame:
    """(source_id, rank, value, n): the ``k`` most common values within each source."""
    counts = _non_null(corpus).groupBy("source_id", "value").agg(F.count(F.lit(1)).alias("n"))
    return top_per_group(counts, "source_id", "value", k)


def duplicate_values(corpus: DataFrame) -> DataFrame:
    """(value, n_lines, n_sources) for values on two or more lines."""
    return (value_source_counts(corpus).where(F.col("n") >= 2)
            .select("value", F.col("n").alias("n_lines"), "n_sources"))


def distinct_value_count(corpus: DataFrame) -> DataFrame:
    """One row: lines (nulls included), null lines, distinct non-null values."""
    per_value = corpus.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    return per_value.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_lines"),
                         F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
                         F.count(v).alias("n_distinct"))


def approx_distinct_values(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(source_id, n_est): HyperLogLog++ distinct non-null values per source and overall.

    Copies and nulls do not change a distinct count, so no deduplication is
    needed; the sketch is merged map-side and the overall row (source_id null)
    comes from the same pass through ``rollup``, which has none for an empty table.
    """
    found = lines.rollup("source_id").agg(F.approx_count_distinct("value", rsd).cast("long").alias("n_est"))
    source = F.lit(None).cast(lines.schema["source_id"].dataType).alias("source_id")
    return found.unionByName(when_empty(lines, source, F.lit(0).cast("long").alias("n_est")))


def value_first_seen(corpus: DataFrame) -> DataFrame:
    """Per value: first capture time, its line and source, lines and sources holding it.

    Capture time and line id are compared as one whole number, which a hash
    aggregation can keep up to date in place; a struct would need sorted rows.
    """
    when = F.unix_micros("seen_at").cast("decimal(19,0)") * F.lit(Decimal(2 ** 64))
    per_source = (_non_null(corpus).select("value", "source_id", "line_id", "seen_at", (when + F.col("line_id")).alias("at"))
                  .groupBy("value", "source_id")
                  .agg(F.min("at").alias("at"), F.min("seen_at").alias("seen_at"), F.min_by("line_id", "at").alias("line_id"),
                       F.count(F.lit(1)).alias("n")))
    return per_source.groupBy("value").agg(
        F.min("seen_at").alias("first_seen_at"), F.min_by("line_id", "at").alias("first_line_id"),
        F.min_by("source_id", "at").alias("first_source_id"), F.sum("n").cast("long").alias("n_lines"),
        F.count(F.lit(1)).alias("n_sources"))


def new_values_per_batch(corpus: DataFrame) -> DataFrame:
    """Per batch in capture order: lines, distinct values, and values never seen earlier.

    A value is new in the first batch, by (batch_start, batch_id), holding it.
    All figures come from one stored table of counts per batch and value.
    """
    counts = corpus.groupBy("batch_id", "value").agg(
        F.max("source_id").alias("source_id"), F.min("seen_at").alias("seen_at"), F.count(F.lit(1)).alias("n")).checkpoint()
    batches = counts.groupBy("batch_id").agg(
        F.max("source_id").alias("source_id"), F.min("seen_at").alias("batch_start"),
        F.sum("n").alias("n_lines"), F.count("value").alias("n_distinct"))
    firsts = (_non_null(counts).select("batch_id", "value").join(batches.select("batch_id", "batch_start"), "batch_id")
              .groupBy("value").agg(F.min(F.struct("batch_start", "batch_id")).alias("f"))
              .groupBy(F.col("f.batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("n_new")))
    return (batches.join(firsts, "batch_id", "left")
            .select("batch_id", "source_id", "batch_start", "n_lines", "n_distinct",
                    F.coalesce("n_new", F.lit(0)).alias("n_new")))


def source_overlap(corpus: DataFrame) -> DataFrame:
    """(source_a, source_b, n_shared, n_a, n_b, jaccard) for pairs of sources sharing values.

    Values are first folded into their set of sources, and sets into counts, so
    source pairs are generated once per distinct source set rather than once
    per value: the work grows with the number of sources, not with the lines.
    A source paired with itself counts its own values.
    """
    sets = (_non_null(corpus).select("value", "source_id").distinct()
            .groupBy("value").agg(F.array_sort(F.collect_set("source_id")).alias("s"))
            .groupBy("s").agg(F.count(F.lit(1)).alias("w")))
    firsts = sets.select("w", "s", F.posexplode("s").alias("i", "source_a"))
    pairs = (firsts.select("w", "source_a", F.explode(F.slice("s", F.col("i") + 1, F.size("s"))).alias("source_b"))
             .groupBy("source_a", "source_b").agg(F.sum("w").alias("n_shared")))
    own = F.when(F.col("source_a") == F.col("source_b"), F.col("n_shared"))
    n_a, n_b, both = F.col("n_a"), F.col("n_b"), F.col("n_shared")
    return (pairs.withColumn("n_a", F.max(own).over(Window.partitionBy("source_a")))
            .withColumn("n_b", F.max(own).over(Window.partitionBy("source_b")))
            .where(F.col("source_a") < F.col("source_b"))
            .select("source_a", "source_b", "n_shared", "n_a", "n_b", (both / (n_a + n_b - both)).alias("jaccard")))


def top_value_variants(corpus: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """For each top value: distinct values one edit away and the lines holding them.

    One edit is one code point inserted, deleted or replaced.  The ``k`` top
    values are broadcast (bounded by ``k``) and each distinct value is tested
    against them, after a length pre-check, with a thresholded Levenshtein.
    """
    top = top_values(corpus, k)
    counts = value_source_counts(corpus).select(F.col("value").alias("other"), F.col("n").alias("other_n"))
    t, o = F.col("value"), F.col("other")
    near = (F.abs(F.length(o) - F.length(t)) <= 1) & (F.levenshtein(o, t, 1) == 1)
    hits = (counts.join(F.broadcast(top.select("rank", "value")), near)
            .groupBy("rank").agg(F.count(F.lit(1)).alias("n_variants"),
                                 F.sum("other_n").cast("long").alias("n_variant_lines")))
    return (top.join(hits, "rank", "left")
            .select("rank", "value", "n", F.coalesce("n_variants", F.lit(0)).alias("n_variants"),
                    F.coalesce("n_variant_lines", F.lit(0)).cast("long").alias("n_variant_lines")))


def trailing_digit_suffixes(corpus: DataFrame) -> DataFrame:
    """(suffix, n, n_stems): the ASCII digit runs ending values that have a non-digit stem."""
    v = F.col("value")
    suffix = F.regexp_extract(v, "[0-9]+\\z", 0)
    parts = (_non_null(corpus).select(suffix.alias("suffix"), v)
             .select("suffix", F.expr("substring(value, 1, length(value) - length(suffix))").alias("stem"))
             .where((F.col("suffix") != "") & (F.col("stem") != "")))
    per_stem = parts.groupBy("suffix", "stem").agg(F.count(F.lit(1)).alias("n"))
    return per_stem.groupBy("suffix").agg(F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("n_stems"))


# Common look-alike substitutions, each written character mapped to the letter it stands for.
LEET_FROM = "013457@$"
LEET_TO = "oleastas"
# Characters commonly appended after a base word: digits, symbols and spaces.
APPENDED_TAIL = "[0-9!@#$%^&*(),.?\":{}|<>_+=~ -]+\\z"
# A word that ends in look-alikes which are seldom appended: "hell0", "bo$$".
WORD_ENDING = "[A-Za-z][0@$]+\\z"


def leet_base(v) -> F.Column:
    """The base word of a value: appended tail removed, ASCII lower-cased, substitutions undone.

    Null when nothing but letters a-z would remain empty or when other characters remain.
    """
    stem = F.when(v.rlike(WORD_ENDING), v).otherwise(F.regexp_replace(v, APPENDED_TAIL, ""))
    lowered = F.translate(stem, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    base = F.translate(lowered, LEET_FROM, LEET_TO)
    return F.when(base.rlike("\\A[a-z]+\\z"), base)


def leet_base_words(corpus: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """(rank, base, n_lines, n_forms): the ``k`` base words behind the most lines.

    ``n_forms`` counts the distinct stored values that reduce to the base word.
    Aggregated by (base, value) first, so a hot value is one row per task.
    """
    per_value = (_non_null(corpus).select(leet_base(F.col("value")).alias("base"), "value")
                 .where(F.col("base").isNotNull())
                 .groupBy("base", "value").agg(F.count(F.lit(1)).alias("n")))
    per_base = per_value.groupBy("base").agg(F.sum("n").cast("long").alias("n_lines"),
                                             F.count(F.lit(1)).alias("n_forms"))
    order = [F.col("n_lines").desc(), F.col("base").asc()]
    top = per_base.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "base", "n_lines", "n_forms")


# Years users plausibly append: 1950 to 2029.
YEAR_SUFFIX = "(?:19[5-9][0-9]|20[0-2][0-9])\\z"


def year_suffixes(corpus: DataFrame) -> DataFrame:
    """(year, n, n_stems): lines ending in a year from 1950 to 2029 after at least one non-digit.

    The year is the value's last four characters; the stem before it must not
    end in a digit, so 12345 and 198765 are not years.
    """
    v = F.col("value")
    rows = (_non_null(corpus).where(v.rlike("[^0-9]" + YEAR_SUFFIX))
            .select(F.substring(v, -4, 4).cast("int").alias("year"),
                    F.expr("substring(value, 1, length(value) - 4)").alias("stem")))
    per_stem = rows.groupBy("year", "stem").agg(F.count(F.lit(1)).alias("n"))
    return per_stem.groupBy("year").agg(F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("n_stems"))


# Date layouts of all-digit values: (name, year start, year digits, month start, day start),
# positions counted from 1.  Four-digit years must lie in 1900-2029; a two-digit
# year yy means 20yy below 30 and 19yy otherwise.
DATE_LAYOUTS = (("ddmmyyyy", 5, 4, 3, 1), ("mmddyyyy", 5, 4, 1, 3), ("yyyymmdd", 1, 4, 5, 7),
                ("ddmmyy", 5, 2, 3, 1), ("mmddyy", 5, 2, 1, 3), ("yymmdd", 1, 2, 3, 5))


def _is_calendar_date(year: F.Column, month: F.Column, day: F.Column) -> F.Column:
    """True when (year, month, day) is a day of the Gregorian calendar."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    last = F.when(month == 2, F.when(leap, 29).otherwise(28)).otherwise(31 - (month - 1) % 7 % 2)
    return month.between(1, 12) & day.between(F.lit(1), last)


def _date_layout_year(v: F.Column, year_at: int, year_digits: int, month_at: int, day_at: int) -> F.Column:
    """The calendar year of a value that is a date in this layout, else null."""
    year = F.substring(v, year_at, year_digits).try_cast("int")
    month, day = F.substring(v, month_at, 2).try_cast("int"), F.substring(v, day_at, 2).try_cast("int")
    if year_digits == 2:
        year = F.when(year < 30, year + 2000).otherwise(year + 1900)
        plausible = F.length(v) == 6
    else:
        plausible = (F.length(v) == 8) & year.between(1900, 2029)
    return F.when(plausible & _is_calendar_date(year, month, day), year)


def _dates(corpus: DataFrame) -> DataFrame:
    """(n, dates): lines of each value of 6 or 8 ASCII digits, and the layouts and years it can be read in."""
    v = F.col("value")
    per_value = (_non_null(corpus).where(v.rlike("\\A[0-9]{6}(?:[0-9]{2})?\\z"))
                 .groupBy("value").agg(F.count(F.lit(1)).alias("n")))
    years = [F.struct(_date_layout_year(v, *where).alias("year"), F.lit(name).alias("layout")) for name, *where in DATE_LAYOUTS]
    return per_value.select("n", F.filter(F.array(*years), lambda d: d.year.isNotNull()).alias("dates"))


def date_like_values(corpus: DataFrame) -> DataFrame:
    """(layout, n, n_distinct): lines whose value is a calendar date written as 6 or 8 ASCII digits.

    A value counts under every layout it fits (``010203`` fits all three
    six-digit ones); the layout ``any`` counts each line once.  Only all-digit
    values of length 6 or 8 are kept before the values are counted, and each
    distinct value is then checked once.
    """
    fitting = _dates(corpus).where(F.size("dates") > 0)
    layouts = F.concat(F.col("dates.layout"), F.array(F.lit("any")))
    return (fitting.select("n", F.explode(layouts).alias("layout")).groupBy("layout")
            .agg(F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("n_distinct")))


def date_like_values_by_year(corpus: DataFrame) -> DataFrame:
    """(year, layout, n, n_distinct): the same lines per layout and the calendar year it gives them."""
    return (_dates(corpus).select("n", F.inline("dates")).groupBy("year", "layout")
            .agg(F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("n_distinct")))
