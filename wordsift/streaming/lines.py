"""Streaming analyses of arriving lines.

Lines arrive as Parquet files in a landing folder.  Each job is a Structured
Streaming query with its own checkpoint, so a restart resumes from the last
committed micro-batch: nothing is lost and nothing is counted twice.

* Copies of a line are dropped with streaming ``dropDuplicates`` on ``line_id``;
  a copy may arrive at any later time, so that state keeps every ``line_id``
  (it is partitioned by ``line_id`` across the state store, and the RocksDB
  provider keeps it on local disk, checkpointed to the shared folder).
* Running counts are stateful aggregations in update mode.  Each micro-batch
  writes the rows it changed to its own folder, named by the batch id and
  replaced if the batch is replayed; the current figure of a key is the one
  from the highest batch (``latest_rows``).
* Per-hour counts use a watermark on capture time, so a window's state is
  dropped once no accepted line can still arrive for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordsift.functions.rules import RULES, count_true, rule_columns
from wordsift.functions.text import code_points, is_late, words
from wordsift.operators import screening

DEFAULT_TOP = 20


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the shared folder).

    The deduplication state grows with the distinct ``line_id`` values, so large
    corpora should use this provider.  Call it before the first run of a query:
    a checkpoint written with one provider cannot be resumed with another.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def arrivals(spark: SparkSession, path: str) -> tuple[str, str]:
    """Folder and file pattern from which to stream the table at ``path``: a folder of part files, or a single file."""
    files = spark.read.parquet(path).inputFiles()
    folder, _, name = path.rstrip("/").rpartition("/")
    return (folder, name) if len(files) == 1 and files[0].endswith(f"/{name}") else (path, "*.parquet")


def line_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines arriving as Parquet files in ``folder`` (files matching ``glob``), oldest first."""
    sample = spark.read.option("pathGlobFilter", glob).parquet(folder)
    reader = (spark.readStream.schema(sample.schema).option("pathGlobFilter", glob)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def unique_lines(stream: DataFrame) -> DataFrame:
    """The stream with each ``line_id`` once, however often and however late it is redelivered."""
    return stream.dropDuplicates(["line_id"])


def run_until_caught_up(writer) -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id}"


def write_changed_rows(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each micro-batch's changed rows to its own folder."""
    def sink(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(_batch_folder(path, batch_id))
    return sink


def write_snapshot(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink replacing the table at ``path`` with the micro-batch's full result."""
    def sink(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(path)
    return sink


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row per key from a folder written by ``write_changed_rows``."""
    log = spark.read.parquet(path)
    value_cols = [c for c in log.columns if c not in keys and c != "batch"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch")).alias("r"))
    return newest.select(*keys, *[F.col("r")[c].alias(c) for c in value_cols])


def ingest_lines(stream: DataFrame, corpus_path: str, checkpoint: str) -> None:
    """Append each new ``line_id`` to the corpus table at ``corpus_path`` (exactly once)."""
    rows = unique_lines(stream).select("line_id", "source_id", "batch_id", "line_no", "value")
    run_until_caught_up(rows.writeStream.format("parquet").option("path", corpus_path)
                        .option("checkpointLocation", checkpoint).outputMode("append"))


def pattern_census(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Running (rule_order, rule, n) over distinct lines, replaced after every micro-batch."""
    cols = rule_columns("value", RULES)
    agg = unique_lines(stream).agg(*[count_true(c).alias(f"r{i}") for i, (_, c) in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("rule_order"), F.lit(name).alias("rule"),
                              F.col(f"r{i}").alias("n")) for i, (name, _) in enumerate(cols)])
    result = agg.select(F.inline(rows))
    run_until_caught_up(result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                        .foreachBatch(write_snapshot(out_path)))


def word_counts(stream: DataFrame, log_path: str, checkpoint: str) -> None:
    """Running (word, n) over distinct lines; changed words are logged per micro-batch."""
    counted = (unique_lines(stream).select(F.explode(words("value")).alias("word"))
               .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    run_until_caught_up(counted.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                        .foreachBatch(write_changed_rows(log_path)))


def value_counts(stream: DataFrame, log_path: str, checkpoint: str) -> None:
    """Running (value, n) over distinct non-null lines; changed values are logged per micro-batch."""
    counted = (unique_lines(stream).where(F.col("value").isNotNull())
               .groupBy("value").agg(F.count(F.lit(1)).alias("n")))
    run_until_caught_up(counted.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                        .foreachBatch(write_changed_rows(log_path)))


def top_values(spark: SparkSession, log_path: str, k: int = DEFAULT_TOP) -> DataFrame:
    """(rank, value, n): the ``k`` most common values in the running value counts."""
    counts = latest_rows(spark, log_path, ["value"])
    order = [F.col("n").desc(), F.col("value").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "value",
                      F.col("n").cast("long"))


def screen_pattern_counts(stream: DataFrame, patterns: list[screening.ScreenPattern], log_path: str, checkpoint: str) -> DataFrame:
    """(pattern_id, label, kind, n) over all distinct lines that have arrived.

    The stream keeps counts per value, not per pattern.  So patterns can be added,
    changed or dropped between runs, and a new one counts earlier lines too.
    """
    value_counts(stream, log_path, checkpoint)
    return screening.screen_pattern_counts(latest_rows(stream.sparkSession, log_path, ["value"]), patterns, n="n")


def hourly_counts(stream: DataFrame, log_path: str, late_path: str, checkpoint: str,
                  allowed_delay: str = "24 hours") -> None:
    """Per UTC hour of capture: accepted lines, short values, nulls; late lines go to a side table.

    A line is late when it was loaded more than a day after capture.  Accepted
    lines arrive at most a day after capture, so a watermark of one day on
    capture time closes each hour once nothing accepted can still arrive for it.
    """
    late = is_late("seen_at", "loaded_at")
    run_until_caught_up(stream.where(late).select("line_id", "source_id", "batch_id", "seen_at", "loaded_at")
                        .dropDuplicates(["line_id"])
                        .writeStream.format("parquet").option("path", late_path)
                        .option("checkpointLocation", f"{checkpoint}/late").outputMode("append"))
    v = F.col("value")
    accepted = (stream.where(~late).withWatermark("seen_at", allowed_delay)
                .dropDuplicates(["line_id", "seen_at"]))
    hourly = accepted.groupBy(F.window("seen_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(v.isNotNull() & (code_points(v) <= 5)).cast("long").alias("n_short"),
        F.count_if(v.isNull()).cast("long").alias("n_null"))
    rows = hourly.select(F.col("w.start").alias("window_start"), "n_lines", "n_short", "n_null")
    run_until_caught_up(rows.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/hours")
                        .foreachBatch(write_changed_rows(log_path)))
