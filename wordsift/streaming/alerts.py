"""Alerts for sources that have brought no new value for a week, as lines arrive.

Lines arrive in the order they were loaded.  Each micro-batch stores the moments at which a
source brought something new, its marks, and raises the alerts that have come due
since the one before: marks that no other follows within the week.  Time is told by
the lines of all sources, so an alert is raised though its source sends nothing.
A replayed micro-batch sees only what earlier ones stored and replaces its own
folders, so that a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordsift.plans.storage import read_or_none
from wordsift.streaming.lines import run_until_caught_up, write_changed_rows

QUIET = "168 hours"
LOADS = "line_id bigint, source_id bigint, loaded_at timestamp"
FIRSTS = "value string, first_at timestamp"
MARKS = "source_id bigint, at timestamp"
ALERTS = "source_id bigint, quiet_from timestamp, alert_at timestamp, n_lines bigint"


def _stored(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """What micro-batches have stored, or only those before the given one."""
    found = read_or_none(spark, folder, f"{schema}, batch int")
    if found is None:
        return spark.createDataFrame([], schema)
    return (found if before is None else found.where(F.col("batch") < before)).drop("batch")


def new_marks(lines: DataFrame, firsts: DataFrame, known_sources: DataFrame) -> DataFrame:
    """(source_id, at) of lines with a value that none loaded earlier holds, and of the first lines of new sources."""
    new = lines.where(F.col("value").isNotNull()).join(firsts, "value").where(F.col("loaded_at") == F.col("first_at"))
    starts = lines.join(known_sources, "source_id", "left_anti").groupBy("source_id").agg(F.min("loaded_at").alias("at"))
    return new.select("source_id", F.col("loaded_at").alias("at")).unionByName(starts).distinct()


def due_alerts(marks: DataFrame, loads: DataFrame) -> DataFrame:
    """Every alert up to the latest line, with the lines that its source sent in the quiet week."""
    following = F.lead("at").over(Window.partitionBy("source_id").orderBy("at"))
    end = F.col("at") + F.expr(f"INTERVAL {QUIET}")
    latest = loads.agg(F.max("loaded_at").alias("latest"))
    quiet = (marks.distinct().select("source_id", F.col("at").alias("quiet_from"), end.alias("alert_at"), following.alias("following"))
             .where("following is null or following > alert_at").join(F.broadcast(latest), F.col("alert_at") <= F.col("latest")))
    # Alerts of one source are a week apart at least, so a moment meets few of them.
    sent = loads.distinct().groupBy("source_id", "loaded_at").agg(F.count("*").alias("n"))
    within = (F.col("loaded_at") > F.col("quiet_from")) & (F.col("loaded_at") <= F.col("alert_at"))
    lines = quiet.join(sent, "source_id").where(within).groupBy("source_id", "quiet_from").agg(F.sum("n").alias("n_lines"))
    return quiet.join(lines, ["source_id", "quiet_from"], "left").select("source_id", "quiet_from", "alert_at", F.coalesce("n_lines", F.lit(0)).alias("n_lines"))


def source_alerts(lines: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """(source_id, quiet_from, alert_at, kind, n_lines, resumed_at) of all alerts raised so far.

    ``kind`` is ``silent`` if the source sent nothing in that week, else ``recycling``.  ``resumed_at`` is its
    next mark, null while there is none.
    """
    spark = lines.sparkSession
    at = {name: f"{folder}/{name}" for name in ("loads", "firsts", "marks", "alerts")}

    def store(batch: DataFrame, number: int) -> None:
        loads, firsts, marks = (_stored(spark, at[n], s, number) for n, s in (("loads", LOADS), ("firsts", FIRSTS), ("marks", MARKS)))
        arrived = batch.where(F.col("value").isNotNull()).groupBy("value").agg(F.min("loaded_at").alias("first_at"))
        write_changed_rows(at["firsts"])(arrived.join(firsts, "value", "left_anti"), number)
        every = _stored(spark, at["firsts"], FIRSTS, number + 1)
        write_changed_rows(at["marks"])(new_marks(batch, every, marks.select("source_id").distinct()), number)
        write_changed_rows(at["loads"])(batch.select("line_id", "source_id", "loaded_at").distinct(), number)
        due = due_alerts(_stored(spark, at["marks"], MARKS, number + 1), _stored(spark, at["loads"], LOADS, number + 1))
        before = loads.agg(F.max("loaded_at")).first()[0]
        raised = due if before is None else due.where(F.col("alert_at") > F.lit(before))
        write_changed_rows(at["alerts"])(raised, number)

    run_until_caught_up(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store))
    marks = _stored(spark, at["marks"], MARKS).distinct()
    resumed = F.lead("at").over(Window.partitionBy("source_id").orderBy("at"))
    nexts = marks.select("source_id", F.col("at").alias("quiet_from"), resumed.alias("resumed_at"))
    kind = F.when(F.col("n_lines") == 0, "silent").otherwise("recycling")
    return _stored(spark, at["alerts"], ALERTS).join(nexts, ["source_id", "quiet_from"]).select(
        "source_id", "quiet_from", "alert_at", kind.alias("kind"), "n_lines", "resumed_at")
