"""What an attacker gains from known values: common guesses, earlier breaches, predictable text.

Lines are first counted per distinct value, so a hot value is one row per task
before any shuffle, and every later step works on distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordsift.operators.catalog import sized_broadcast

# Numbers of guesses to report: every power of ten that a bigint holds.
GUESSES = [10 ** i for i in range(19)]
# A run of letters, of digits, or of anything else.
SEGMENT = "[A-Za-z]+|[0-9]+|[^A-Za-z0-9]+"


def _value_counts(corpus: DataFrame, *keys: str) -> DataFrame:
    """(keys..., value, n): lines holding each non-null value."""
    return corpus.where(F.col("value").isNotNull()).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))


def _total(n: Column) -> Column:
    return F.coalesce(F.sum(n), F.lit(0)).cast("long")


def guess_coverage(corpus: DataFrame) -> DataFrame:
    """(guesses, n_lines, share, min_count): lines opened by the likeliest 1, 10, 100... values.

    Values are folded into a histogram of their counts.  It has fewer rows than
    the square root of twice the number of lines, so one task can accumulate it.
    """
    histogram = _value_counts(corpus).groupBy("n").agg(F.count(F.lit(1)).alias("m"))
    likelier = Window.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    running = histogram.select(
        "n", "m", F.coalesce(F.sum("m").over(likelier), F.lit(0)).alias("before"),
        F.sum("m").over(everything).alias("n_values"), F.sum(F.col("n") * F.col("m")).over(everything).alias("total"))
    g = F.col("guesses")
    steps = (running.withColumn("guesses", F.explode(F.array(*[F.lit(x).cast("long") for x in GUESSES])))
             .where(((g == 1) | (g / 10 < F.col("n_values"))) & (F.col("before") < g)))
    opened = F.sum(F.col("n") * F.least("m", g - F.col("before")))
    return steps.groupBy("guesses").agg(opened.alias("n_lines"), (opened / F.max("total")).alias("share"),
                                        F.min("n").alias("min_count"))


def flag_public(values: DataFrame, breached: DataFrame) -> DataFrame:
    """``values`` with ``public``: whether the SHA-1 of ``value`` stands in ``breached.sha1``, in any letter case."""
    known = breached.select(F.lower("sha1").alias("_sha1")).distinct().withColumn("_known", F.lit(True))
    return (values.withColumn("_sha1", F.sha1("value")).join(known, "_sha1", "left")
            .withColumn("public", F.col("_known").isNotNull()).drop("_sha1", "_known"))


def breached_share_by_source(corpus: DataFrame, breached: DataFrame) -> DataFrame:
    """(source_id, n_lines, n_public, share, n_values, n_public_values), and a row with source_id null for all lines.

    The row for all lines is there even when the corpus has no values.
    """
    per_source = _value_counts(corpus, "source_id")
    # Each value once for its sources and once for the whole corpus.
    counted = per_source.groupingSets([["source_id", "value"], ["value"]], "source_id", "value").agg(
        F.sum("n").alias("n"), (F.grouping("source_id") == 1).alias("overall"))
    flagged = flag_public(counted, breached).select("source_id", "overall", "n", "public", F.lit(1).alias("values"))
    none = corpus.sparkSession.range(1).select(
        F.lit(None).cast(corpus.schema["source_id"].dataType).alias("source_id"), F.lit(True).alias("overall"),
        F.lit(0).cast("long").alias("n"), F.lit(False).alias("public"), F.lit(0).alias("values"))
    public = F.col("public")
    out = flagged.unionByName(none).groupBy("source_id", "overall").agg(
        _total("n").alias("n_lines"), _total(F.when(public, F.col("n"))).alias("n_public"),
        _total("values").alias("n_values"), _total(F.when(public, F.col("values"))).alias("n_public_values"))
    share = F.when(F.col("n_lines") > 0, F.col("n_public") / F.col("n_lines"))
    return out.select("source_id", "n_lines", "n_public", share.alias("share"), "n_values", "n_public_values")


def segment_dictionary(corpus: DataFrame) -> DataFrame:
    """(segment, kind, len, n, n_lines, share): the runs of letters, digits and other characters in the values.

    ``share`` is a run's part of all occurrences of runs of its kind and length.
    The runs of a value are sorted, so that repeats within it stand together.
    """
    runs = _value_counts(corpus).select("n", F.array_sort(F.regexp_extract_all("value", F.lit(SEGMENT), F.lit(0))).alias("runs"))
    marked = F.transform("runs", lambda run, i: F.struct(
        run.alias("segment"), F.when(run.eqNullSafe(F.get("runs", i - 1)), 0).otherwise(1).alias("first")))
    s = F.col("segment")
    kind = F.when(s.rlike("\\A[A-Za-z]"), "letter").when(s.rlike("\\A[0-9]"), "digit").otherwise("other")
    counts = (runs.select("n", F.inline(marked)).groupBy("segment")
              .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("first")).alias("n_lines"))
              .select("segment", kind.alias("kind"), F.length(s).alias("len"), "n", "n_lines").checkpoint())
    totals = counts.groupBy("kind", "len").agg(F.sum("n").alias("total"))
    return (counts.join(sized_broadcast(totals), ["kind", "len"])
            .select("segment", "kind", "len", "n", "n_lines", (F.col("n") / F.col("total")).alias("share")))


def value_predictability(corpus: DataFrame) -> DataFrame:
    """(value, n, len, bits): how surprising each value's characters are, each given the one before it.

    The empty string marks both ends of a value.  The chance of a character is
    its share of all that follows the same character anywhere in the corpus.
    """
    counts = _value_counts(corpus).checkpoint()
    chars = F.regexp_extract_all("value", F.lit("(?s)."), F.lit(0))
    end = F.array(F.lit(""))
    pairs = F.explode(F.arrays_zip(F.concat(end, chars).alias("a"), F.concat(chars, end).alias("b")))
    seen = counts.select("n", pairs.alias("p")).groupBy("p.a", "p.b").agg(F.sum("n").alias("c"))
    after = F.sum("c").over(Window.partitionBy("a"))
    surprise = seen.select("a", "b", F.log2(after / F.col("c")).alias("bits")).checkpoint()
    return (counts.select("value", "n", pairs.alias("p")).select("value", "n", "p.a", "p.b")
            .join(sized_broadcast(surprise), ["a", "b"])
            .groupBy("value", "n").agg(F.sum("bits").alias("bits"))
            .select("value", "n", F.length("value").alias("len"), "bits"))
