"""Reports and result tables: every analysis over one shared table of distinct values.

The lines are read once, to count how many hold each value.  That table is written
to the shared folder, and all analyses take their figures from it and its counts.
A value on a third of all lines is one row there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsift.operators import characters, lengths, patterns, values, words
from wordsift.plans import storage

REPORT_SCHEMA = "section string, item string, metric string, amount double"


def _long(df: DataFrame, section: str, item, metrics: list[str]) -> DataFrame:
    """Reshape ``df`` to one row per (row, metric)."""
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("amount")) for m in metrics])
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"), F.inline(rows))


def audit_sections(counted: DataFrame) -> dict[str, DataFrame]:
    """Each analysis of the report, keyed by section name, over ``counted``: (value, n), n lines with each value."""
    empty = F.lit("")
    every = lengths.length_counts(counted, None, n="n").checkpoint()
    capped = every.where(F.col("len") <= lengths.DEFAULT_CAP)
    return {
        "length_histogram": _long(lengths.histogram_of(capped), "length_histogram", F.col("len"), ["n"]),
        "length_stats": _long(lengths.stats_of(every), "length_stats", empty,
                              ["n_lines", "min_len", "max_len", "avg_len", "stddev_len"]),
        "length_median": _long(lengths.median_of(every), "length_median", empty, ["median_len"]),
        "length_box": _long(lengths.box_of(capped), "length_box", empty,
                            ["q1", "median", "q3", "whisker_lo", "whisker_hi"]),
        "length_outliers": _long(lengths.outliers_of(capped), "length_outliers", F.col("len"), ["n"]),
        "char_position_counts": _long(characters.char_position_counts(counted, n="n"), "char_position_counts",
                                      F.concat_ws(":", "ch", F.col("pos").cast("string")), ["n"]),
        "top_words": _long(words.top_word_containment(counted, n="n"), "top_words", F.col("word"),
                           ["n", "n_rows_containing"]),
        "pattern_census": _long(patterns.pattern_census(counted, n="n"), "pattern_census", F.col("rule"), ["n"]),
        "pattern_funnel": _long(patterns.pattern_funnel(counted, n="n"), "pattern_funnel", F.col("rule"), ["n"]),
    }


def audit_report(counted: DataFrame) -> DataFrame:
    """(section, item, metric, amount) for every figure of every analysis of (value, n).

    The report's size does not grow with the corpus (at most a few thousand
    figures: lengths up to the cap, 90 x 8 cells, the top words, the rules), so
    it is gathered into one partition -- by a shuffle of those rows, which
    leaves every section's own work parallel -- and written as one file rather
    than one per section partition.
    """
    return reduce(DataFrame.unionByName, audit_sections(counted).values()).repartition(1)


def result_tables(per_source: DataFrame, folder: str) -> dict[str, DataFrame]:
    """The analyses to publish, from (source_id, value, n): n lines of each source with each value, null values too.

    Values are added up over their sources once, into a table under ``folder``.
    """
    known = per_source.where(F.col("value").isNotNull())
    every = storage.write_table(known.groupBy("value").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_sources")), f"{folder}/values")
    by_source = lengths.length_counts(per_source, None, ["source_id"], "n").checkpoint()
    all_lengths = by_source.groupBy("len").agg(F.sum("n").alias("n")).checkpoint()
    capped = all_lengths.where(F.col("len") <= lengths.DEFAULT_CAP)
    # A source with null values only has statistics too: no lines.
    sources = per_source.select("source_id").distinct()
    return {
        "length_histogram": lengths.histogram_of(capped),
        "length_stats": lengths.stats_of(all_lengths),
        "length_box": lengths.box_of(capped),
        "char_position_matrix": characters.char_position_matrix(every, n="n"),
        "top_word_containment": words.top_word_containment(every, n="n"),
        "pattern_census": patterns.pattern_census(every, n="n"),
        "pattern_funnel": patterns.pattern_funnel(every, n="n"),
        "top_values": values.most_common(every),
        "length_stats_by_source": sources.join(lengths.stats_of(by_source, ["source_id"]), "source_id", "left").fillna(0, ["n_lines"]),
        "pattern_census_by_source": patterns.pattern_census_by_source(per_source, n="n"),
        "top_values_by_source": words.top_per_group(known, "source_id", "value", 10),
    }


def write_results(results: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each result as its own Parquet table under ``folder``, replacing earlier output.

    Returns (name, path, n_rows) for the tables written, counted from what was written.
    """
    spark = next(iter(results.values())).sparkSession
    written = []
    for name, df in results.items():
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        written.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "name string, path string, n_rows bigint")
