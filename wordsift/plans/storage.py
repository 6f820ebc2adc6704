"""Where jobs write: a fresh folder under the cluster's shared checkpoint folder.

The shared folder is the one Spark is told about in ``spark.checkpoint.dir``
(or through ``SparkContext.setCheckpointDir``), so every executor can reach it
and a lost executor loses nothing written there.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path, not yet created, unique to this run, under the shared root."""
    return f"{shared_root(spark)}/wordsift/{name}-{uuid.uuid4().hex[:12]}"


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        df = reader.parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing what was there, and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
