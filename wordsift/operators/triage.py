"""Received files: do they bring new values, or recycle what is known?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsift.operators.guessing import flag_public
from wordsift.sources.files import decoded_lines, first_copies


def triage_new_files(files: DataFrame, sources: DataFrame, lines: DataFrame, breached: DataFrame) -> DataFrame:
    """Per file that is no copy of an earlier one: its lines, its distinct values, and how many of those are new.

    A value is held when ``lines`` loaded it before the file came, and public
    when an earlier breach lists it.  ``n_new`` counts the values that are neither.
    """
    fresh = first_copies(files)
    counts = decoded_lines(fresh, sources).groupBy("file_id", "value").agg(F.count(F.lit(1)).alias("n"))
    loaded = lines.where(F.col("value").isNotNull()).groupBy("value").agg(F.min("loaded_at").alias("loaded_at"))
    checked = (flag_public(counts, breached).join(loaded, "value", "left")
               .join(files.select("file_id", "received_at"), "file_id"))
    valid, public = F.col("value").isNotNull(), F.col("public")
    held = F.coalesce(F.col("loaded_at") < F.col("received_at"), F.lit(False))
    figures = checked.groupBy("file_id").agg(
        F.sum(F.when(valid, F.col("n"))).alias("n_lines"), F.sum(F.when(~valid, F.col("n"))).alias("n_invalid"),
        F.count("value").alias("n_values"), F.count_if(held).alias("n_held"), F.count_if(public).alias("n_public"),
        F.count_if(valid & ~held & ~public).alias("n_new"))
    names = ["n_lines", "n_invalid", "n_values", "n_held", "n_public", "n_new"]
    return (fresh.select("file_id", "source_id").join(figures, "file_id", "left").fillna(0, names)
            .withColumn("share_new", F.when(F.col("n_values") > 0, F.col("n_new") / F.col("n_values"))))
