"""Analyst-supplied screening patterns: validate them, then count or list matches.

Patterns are configuration, read once and applied in groups.  Each active pattern becomes a literal predicate -- ``rlike`` for a regex, ``contains``
for a substring -- so every line is tested against all of them in one
code-generated pass; there is no join between lines and patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.functions.rules import count_true
from wordsift.operators.groups import GROUP, in_groups

INVALID_REGEX = "INVALID_PARAMETER_VALUE.PATTERN"


@dataclass(frozen=True)
class ScreenPattern:
    pattern_id: int
    label: str
    kind: str
    pattern: str


def load_patterns(patterns: DataFrame) -> list[ScreenPattern]:
    """Active patterns in ``pattern_id`` order."""
    rows = patterns.where(F.col("active")).select("pattern_id", "label", "kind", "pattern").orderBy("pattern_id")
    return [ScreenPattern(**r.asDict()) for r in rows.toLocalIterator()]


def regex_errors(spark: SparkSession, patterns: list[str]) -> dict[str, str]:
    """Each pattern that is no valid Java regex, with the reason.

    The patterns are applied to a constant, which Spark compiles exactly as it
    will for the lines: all together, and in halves where one is invalid.  Any
    other error is raised.
    """
    if not patterns:
        return {}
    try:
        spark.range(1).select(*(F.lit("").rlike(p) for p in patterns)).collect()
    except PySparkException as err:
        if err.getCondition() != INVALID_REGEX:
            raise
        if len(patterns) == 1:
            return {patterns[0]: str(err)}
        half = len(patterns) // 2
        return regex_errors(spark, patterns[:half]) | regex_errors(spark, patterns[half:])
    return {}


def split_valid(spark: SparkSession, patterns: list[ScreenPattern]) -> tuple[list[ScreenPattern], list[tuple[int, str]]]:
    """(usable patterns, [(pattern_id, reason)] for regexes that do not compile or unknown kinds)."""
    regexes = sorted({p.pattern for p in patterns if p.kind == "regex"})
    errors = {}
    for k in range(0, len(regexes), GROUP):
        errors |= regex_errors(spark, regexes[k:k + GROUP])
    good, bad = [], []
    for p in patterns:
        if p.kind not in ("regex", "substring"):
            bad.append((p.pattern_id, f"unknown kind {p.kind!r}"))
        elif p.kind == "regex" and p.pattern in errors:
            bad.append((p.pattern_id, errors[p.pattern]))
        else:
            good.append(p)
    return good, bad


def invalid_patterns(spark: SparkSession, rejected: list[tuple[int, str]]) -> DataFrame:
    """(pattern_id, reason) for the rejected patterns."""
    return spark.createDataFrame(rejected, "pattern_id bigint, reason string")


def matches(v: Column, p: ScreenPattern) -> Column:
    return v.contains(p.pattern) if p.kind == "substring" else v.rlike(p.pattern)


@in_groups
def screen_pattern_counts(corpus: DataFrame, patterns: list[ScreenPattern], n: str | None = None) -> DataFrame:
    """(pattern_id, label, kind, n): lines matching each usable pattern, in one aggregation.

    The argument ``n`` names a column with the number of lines that a row stands for.
    """
    schema = "pattern_id bigint, label string, kind string, n bigint"
    if not patterns:
        return corpus.sparkSession.createDataFrame([], schema)
    v = F.col("value")
    agg = corpus.agg(*[count_true(matches(v, p), n).alias(f"m{i}") for i, p in enumerate(patterns)])
    rows = F.array(*[F.struct(F.lit(p.pattern_id).cast("long").alias("pattern_id"), F.lit(p.label).alias("label"),
                              F.lit(p.kind).alias("kind"), F.col(f"m{i}").alias("n"))
                     for i, p in enumerate(patterns)])
    return agg.select(F.inline(rows))


@in_groups
def screen_pattern_matches(corpus: DataFrame, patterns: list[ScreenPattern]) -> DataFrame:
    """(line_id, pattern_id) for every line and usable pattern it matches."""
    if not patterns:
        return corpus.sparkSession.createDataFrame([], "line_id bigint, pattern_id bigint")
    v = F.col("value")
    hits = F.array(*[F.when(matches(v, p), F.lit(p.pattern_id).cast("long")) for p in patterns])
    return corpus.select("line_id", F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("pattern_id"))
