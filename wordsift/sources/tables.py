"""Readers for the tables an audit team receives, by folder path."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LINES = "dump_lines"
FILES = "dump_files"
SOURCES = "dump_sources"
SCREEN_PATTERNS = "screen_patterns"
POLICIES = "policy_candidates"
BREACHED = "breached_values"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One received table, stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LINES)


def read_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FILES)


def read_sources(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SOURCES)


def read_screen_patterns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SCREEN_PATTERNS)


def read_policies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, POLICIES)


def read_breached(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BREACHED)
