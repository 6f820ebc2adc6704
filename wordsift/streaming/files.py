"""Streaming ingestion of raw files: each newly received file becomes decoded lines.

Each micro-batch keeps the first copy of every (path, content) it carries, drops
those already seen in an earlier micro-batch (an anti join with the stored keys),
splits and decodes the rest, and writes three outputs into folders named by the
batch id: decoded lines, quarantined lines and the keys of the files it took.  A
replayed micro-batch replaces its own folders and ignores its own keys, so a
restart neither loses nor repeats a file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.plans.storage import read_or_none
from wordsift.sources import files as raw_files
from wordsift.streaming.lines import run_until_caught_up

SEEN_SCHEMA = "path string, digest string, batch int"


def file_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    sample = spark.read.option("pathGlobFilter", glob).parquet(folder)
    reader = spark.readStream.schema(sample.schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _split_batch(sources: DataFrame, out: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed = batch.withColumn("digest", raw_files.file_digest(F.col("body")))
        seen = read_or_none(spark, f"{out}/seen", SEEN_SCHEMA)
        if seen is not None:
            earlier = seen.where(F.col("batch") < batch_id).select("path", "digest")
            keyed = keyed.join(earlier, ["path", "digest"], "left_anti")
        firsts = keyed.groupBy("path", "digest").agg(
            F.min(F.struct("received_at", "file_id")).getField("file_id").alias("file_id"))
        kept = keyed.join(firsts.select("file_id"), "file_id", "left_semi").drop("digest").checkpoint()
        lines = raw_files.decoded_lines(kept, sources)
        folder = f"batch={batch_id}"
        (lines.where("valid").select("file_id", "line_no", "source_id", "value")
         .write.mode("overwrite").parquet(f"{out}/lines/{folder}"))
        (lines.where("NOT valid").select("file_id", "line_no", "source_id", "raw")
         .write.mode("overwrite").parquet(f"{out}/quarantine/{folder}"))
        firsts.select("path", "digest").write.mode("overwrite").parquet(f"{out}/seen/{folder}")
    return sink


def files_to_lines(stream: DataFrame, sources: DataFrame, out: str, checkpoint: str) -> None:
    """Turn each arriving raw file into decoded lines under ``out``/lines, quarantine under ``out``/quarantine."""
    run_until_caught_up(stream.writeStream.option("checkpointLocation", checkpoint)
                        .foreachBatch(_split_batch(sources, out)))
