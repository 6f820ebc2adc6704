"""Batch-by-batch merges into stored tables that stay right over reruns and restarts.

A stored table is a folder with two parts.  ``merges/merge=<name>`` holds what each
merge wrote; nothing there is ever changed.  ``log`` lists the finished merges and the
batches that each one wrote; a batch's rows are those of its latest entry.  A merge
appends to the log in one small file, after its rows are complete.  If it stops
earlier, the table stays as it was, and merging the same delivery again completes
the work.

The rows of a merge are dealt out by a hash of their batch to ``FOLDERS`` folders at most, so
the number of files grows with the rows and not with the batches.  A read opens only
the folders of the batches that it wants.  Lines are shuffled once for each merge: copies
of a line meet in the task that writes its folder, or a part of it if the folder is large.

A line belongs to exactly one delivery batch (copies are identical), so a merge
reads only the batches that its delivery carries, and writes those that it adds
lines to.  Merging the same lines again writes nothing.  One merge runs at a time for each table.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.functions.rules import RULES, count_true, rule_columns
from wordsift.plans.storage import read_or_none

LINE_SCHEMA = "line_id bigint, source_id bigint, line_no bigint, value string, seen_at timestamp"
LINE_COLUMNS = ["line_id", "source_id", "batch_id", "line_no", "value", "seen_at"]
PARTIAL_SCHEMA = "value string, n bigint, first_seen_at timestamp"
VALUE_SCHEMA = "value string, n_lines bigint, first_seen_at timestamp, n_batches bigint"
LOG_SCHEMA = "number bigint, merge string, batch_id bigint"
# The value dictionary is replaced as a whole: all of it is one batch.
WHOLE = 0
FOLDERS = 64
FOLDER = "hashed_batch_id"
# Lines that one task merges, about.
TASK_LINES = 1_000_000


def _with_folder(rows: DataFrame) -> DataFrame:
    return rows.withColumn(FOLDER, F.pmod(F.xxhash64("batch_id"), F.lit(FOLDERS)).cast("int"))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """(number, merge, batch_id) of all finished merges; empty for a new table."""
    log = read_or_none(spark, f"{path}/log", LOG_SCHEMA)
    return spark.createDataFrame([], LOG_SCHEMA) if log is None else log


def last_number(log: DataFrame) -> int:
    return log.agg(F.max("number")).first()[0] or 0


def read_entries(path: str, schema: str, log: DataFrame) -> DataFrame:
    """The rows, with ``batch_id``, that each batch in ``log`` had after the latest of these entries; other folders are not read."""
    spark = log.sparkSession
    latest = log.groupBy("batch_id").agg(F.max_by("merge", "number").alias("merge"))
    wanted = defaultdict(list)
    for row in _with_folder(latest).select("merge", FOLDER).distinct().collect():
        wanted[row.merge].append(row[FOLDER])
    if not wanted:
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    stored = spark.read.schema(f"{schema}, batch_id bigint, merge string, {FOLDER} int").option("basePath", f"{path}/merges")
    folders = [(F.col("merge") == merge) & F.col(FOLDER).isin(ids) for merge, ids in wanted.items()]
    rows = stored.parquet(*(f"{path}/merges/merge={merge}" for merge in wanted)).where(reduce(or_, folders))
    return rows.join(F.broadcast(latest), ["merge", "batch_id"], "left_semi").select(
        *(c for c in rows.columns if c not in ("merge", "batch_id", FOLDER)), "batch_id")


def of_batches(rows: DataFrame, batches: list[int]) -> DataFrame:
    """The rows of the given batches."""
    return rows.join(F.broadcast(rows.sparkSession.createDataFrame([(b,) for b in batches], "batch_id bigint")), "batch_id", "left_semi")


def read_batches(spark: SparkSession, path: str, schema: str, batches: list[int] | None = None) -> DataFrame:
    """The stored rows, with ``batch_id``, of the given batches or of all."""
    log = read_log(spark, path)
    return read_entries(path, schema, log if batches is None else of_batches(log, batches))


def replace_batches(rows: DataFrame, path: str, batches: list[int], number: int | None = None) -> None:
    """Make ``rows`` all that the table at ``path`` holds of ``batches``; ``number`` places the merge in the log, by default last.

    Rows that have their ``FOLDER`` already are written by the tasks that hold them.
    """
    spark = rows.sparkSession
    if number is None:
        number = 1 + last_number(read_log(spark, path))
    merge = f"m{uuid.uuid4().hex}"
    placed = rows
    if FOLDER not in rows.columns:
        placed = _with_folder(rows)
        if len(batches) > 1:
            # Tasks write one folder or a few, and a large folder is shared by several tasks.
            placed = placed.hint("rebalance", F.col(FOLDER))
    placed.write.partitionBy(FOLDER).parquet(f"{path}/merges/merge={merge}")
    entries = spark.createDataFrame([(number, merge, b) for b in batches], LOG_SCHEMA)
    entries.coalesce(1).write.mode("append").parquet(f"{path}/log")


def distinct_lines(lines: DataFrame, slices: int) -> DataFrame:
    """The lines without copies, with their ``FOLDER``; ``slices`` tasks share each folder."""
    placed = _with_folder(lines).withColumn("slice", F.pmod(F.xxhash64("line_id"), F.lit(slices)))
    # Copies of a line are identical, so distinct rows are distinct lines.
    return placed.repartition(FOLDER, "slice").distinct().drop("slice")


def _gaining(incoming: DataFrame, stored: DataFrame) -> set[int]:
    """The batches with a line that is not stored; only ids and a hash of each line are compared."""
    lines, known = (rows.select("batch_id", "line_id", F.xxhash64(*LINE_COLUMNS).alias("content")) for rows in (incoming, stored))
    return {r.batch_id for r in lines.join(known, ["batch_id", "line_id", "content"], "left_anti").select("batch_id").distinct().collect()}


def merge_lines(delivery: DataFrame, store_path: str) -> tuple[DataFrame, list[int]]:
    """Merge delivered lines into the line store; returns all stored lines of the touched batches, and their ids."""
    spark = delivery.sparkSession
    incoming = delivery.select(*LINE_COLUMNS)
    sizes = {r.batch_id: r.n for r in incoming.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    batches = list(sizes)
    known = {r.batch_id for r in of_batches(read_log(spark, store_path), batches).select("batch_id").distinct().collect()}
    if known:
        gaining = _gaining(of_batches(incoming, list(known)), read_batches(spark, store_path, LINE_SCHEMA, list(known)))
        sizes = {b: n for b, n in sizes.items() if b in gaining or b not in known}
        incoming = of_batches(incoming, list(sizes))
    if sizes:
        stored = read_batches(spark, store_path, LINE_SCHEMA, list(sizes))
        slices = 1 + max(*sizes.values(), sum(sizes.values()) // FOLDERS) // TASK_LINES
        replace_batches(distinct_lines(incoming.unionByName(stored), slices), store_path, list(sizes))
    return read_batches(spark, store_path, LINE_SCHEMA, batches), batches


def upsert_corpus(delivery: DataFrame, corpus_path: str) -> DataFrame:
    """Merge a delivery into the stored corpus; returns the whole stored corpus."""
    merge_lines(delivery, corpus_path)
    return read_batches(delivery.sparkSession, corpus_path, LINE_SCHEMA).select(
        "line_id", "source_id", "batch_id", "line_no", "value")


def upsert_census_totals(delivery: DataFrame, store_path: str, totals_path: str) -> DataFrame:
    """Merge a delivery, then replace the twelve-rule census of every batch it touched.

    ``totals_path`` holds (batch_id, rule, n); a batch's rows are recomputed from
    all of its stored lines, so a repeated batch replaces its counts.
    """
    lines, batches = merge_lines(delivery, store_path)
    cols = rule_columns("value", RULES)
    agg = lines.groupBy("batch_id").agg(*[count_true(c).alias(f"r{i}") for i, (_, c) in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("n"))
                     for i, (name, _) in enumerate(cols)])
    if batches:
        replace_batches(agg.select("batch_id", F.inline(rows)), totals_path, batches)
    return read_batches(delivery.sparkSession, totals_path, "rule string, n bigint").select("batch_id", "rule", "n")


def upsert_value_counts(delivery: DataFrame, store_path: str, partials_path: str, values_path: str) -> DataFrame:
    """Merge a delivery and refresh the stored value table (value, n_lines, first_seen_at, n_batches).

    Per-batch partial counts (value, n, first seen) are replaced for the batches that
    gained lines.  The place of partial counts in their log is that of the last lines in
    them, and the value table's place is that of the last partial counts in it.  So a
    refresh adds what batches have gained since then, also after a merge that
    stopped half-way, and reads no other batches.
    """
    spark = delivery.sparkSession
    merge_lines(delivery, store_path)
    merged = read_log(spark, store_path)
    new = merged.where(F.col("number") > last_number(read_log(spark, partials_path)))
    batches = [r.batch_id for r in new.select("batch_id").distinct().collect()]
    if batches:
        partial = (read_batches(spark, store_path, LINE_SCHEMA, batches).where(F.col("value").isNotNull())
                   .groupBy("batch_id", "value").agg(F.count(F.lit(1)).alias("n"),
                                                     F.min("seen_at").alias("first_seen_at")))
        replace_batches(partial, partials_path, batches, last_number(merged))
    log, done = read_log(spark, partials_path), last_number(read_log(spark, values_path))
    number = last_number(log)
    if number > done:
        new = log.where(F.col("number") > done)
        old = log.where(F.col("number") <= done).join(F.broadcast(new.select("batch_id").distinct()), "batch_id", "left_semi")
        # Batches never lose lines, so the earliest time of all is the current one.
        changes = [read_entries(partials_path, PARTIAL_SCHEMA, part).select(
            "value", (sign * F.col("n")).alias("n_lines"), "first_seen_at", F.lit(sign).cast("bigint").alias("n_batches"))
            for part, sign in ((new, 1), (old, -1))]
        values = (reduce(DataFrame.unionByName, changes, read_batches(spark, values_path, VALUE_SCHEMA).drop("batch_id"))
                  .groupBy("value").agg(F.sum("n_lines").alias("n_lines"), F.min("first_seen_at").alias("first_seen_at"),
                                        F.sum("n_batches").alias("n_batches")))
        replace_batches(values.withColumn("batch_id", F.lit(WHOLE).cast("bigint")), values_path, [WHOLE], number)
    return read_batches(spark, values_path, VALUE_SCHEMA).drop("batch_id")
