"""Lines whose value became public near the time of capture, as lines and breaches arrive.

Both streams are stored as they arrive, each micro-batch in a folder of its own that a
replay replaces.  New lines are compared with all entries so far, and new entries
with the lines so far that hold their value.  Whatever is found is logged.  Entries
are only ever added, so a line's latest figures are its greatest number of
entries and its earliest date, in whatever order the two tables arrive.

The entries of one hash travel as one row, their dates in order.  A line finds those near
its capture by halving steps, so a value on a third of all lines with thousands of
entries takes some dozen comparisons for each line, not one for each line and entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wordsift.functions.text import MICROS_PER_DAY, delay_micros
from wordsift.plans.storage import read_or_none
from wordsift.streaming.lines import run_until_caught_up, write_changed_rows

NEAR_DAYS = 730
LATE_DAYS = 30
LINES = "line_id bigint, source_id bigint, seen_at timestamp, sha1 string"
ENTRIES = "entry_id bigint, sha1 string, published_at timestamp"
MATCHES = "line_id bigint, source_id bigint, seen_at timestamp, n_entries bigint, first_published_at timestamp"


def _stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    found = read_or_none(spark, folder, schema)
    names = [column.split()[0] for column in schema.split(", ")]
    return spark.createDataFrame([], schema) if found is None else found.select(*names)


def _number_before(dates: str, limit: Column) -> Column:
    """How many of the ascending ``dates`` lie before ``limit``; ``steps`` has the powers of two up to their number, greatest first."""
    return F.aggregate("steps", F.lit(0), lambda n, step: F.when(F.get(dates, n + step - 1) < limit, n + step).otherwise(n))


def matched(lines: DataFrame, entries: DataFrame, near_days: int = NEAR_DAYS) -> DataFrame:
    """Each line with an entry of its hash that was published within ``near_days`` of its capture."""
    dates = entries.groupBy("sha1").agg(F.array_sort(F.collect_list(F.unix_micros("published_at"))).alias("dates"))
    powers = F.sequence(F.floor(F.log2(F.size("dates"))).cast("int"), F.lit(0), F.lit(-1))
    dates = dates.where(F.size("dates") > 0).withColumn("steps", F.transform(powers, lambda k: F.pow(F.lit(2), k).cast("int")))
    seen, span = F.unix_micros("seen_at"), near_days * MICROS_PER_DAY
    found = lines.join(dates, "sha1").select(
        "line_id", "source_id", "seen_at", "dates", _number_before("dates", seen - span).alias("before"), _number_before("dates", seen + span + 1).alias("upto"))
    return found.where("upto > before").select("line_id", "source_id", "seen_at", (F.col("upto") - F.col("before")).cast("bigint").alias("n_entries"),
                                               F.timestamp_micros(F.get("dates", F.col("before"))).alias("first_published_at"))


def match_breaches(lines: DataFrame, breached: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """(line_id, source_id, seen_at, n_entries, first_published_at) of all matches after what has arrived.

    Lines loaded more than ``LATE_DAYS`` after capture go to the table ``late`` in ``folder`` and
    match nothing.  Redelivered lines and null values change nothing.
    """
    spark = lines.sparkSession
    at = {name: f"{folder}/{name}" for name in ("lines", "entries", "late", "by_lines", "by_entries")}

    def store_lines(batch: DataFrame, number: int) -> None:
        late = delay_micros("seen_at", "loaded_at") > LATE_DAYS * MICROS_PER_DAY
        # Late lines are counted on the way, so that the batch is read again for them only if it has any.
        counted = Observation()
        # Copies of a line find the same figures, and the last step makes them one.
        kept = batch.observe(counted, F.count_if(late).alias("late")).where(~late & F.col("value").isNotNull())
        write_changed_rows(at["lines"])(kept.select("line_id", "source_id", "seen_at", F.sha1("value").alias("sha1")), number)
        left_out = batch.where(late).select("line_id", "source_id", "seen_at", "loaded_at").distinct()
        write_changed_rows(at["late"])(left_out if counted.get["late"] else left_out.limit(0), number)
        entries = _stored(spark, at["entries"], ENTRIES).distinct()
        found = spark.createDataFrame([], MATCHES) if entries.isEmpty() else matched(_stored(spark, f"{at['lines']}/batch={number}", LINES), entries)
        write_changed_rows(at["by_lines"])(found, number)

    def store_entries(batch: DataFrame, number: int) -> None:
        new = batch.select("entry_id", F.lower("sha1").alias("sha1"), "published_at").distinct()
        write_changed_rows(at["entries"])(new, number)
        touched = _stored(spark, at["entries"], ENTRIES).distinct()
        if number > 0:  # in the first batch, every entry is new
            touched = touched.join(new.select("sha1").distinct(), "sha1", "left_semi")
        write_changed_rows(at["by_entries"])(matched(_stored(spark, at["lines"], LINES), touched), number)

    # Chosen before the stream is cut into batches, so that other columns are not read from the files.
    needed = lines.select("line_id", "source_id", "seen_at", "loaded_at", "value")
    for stream, name, sink in ((needed, "lines", store_lines), (breached, "entries", store_entries)):
        run_until_caught_up(stream.writeStream.option("checkpointLocation", f"{checkpoint}/{name}").foreachBatch(sink))
    log = _stored(spark, at["by_lines"], MATCHES).unionByName(_stored(spark, at["by_entries"], MATCHES))
    return log.groupBy("line_id", "source_id", "seen_at").agg(F.max("n_entries").alias("n_entries"), F.min("first_published_at").alias("first_published_at"))
