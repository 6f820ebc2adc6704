"""When a source's share of weak values shifted, and from what to what."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsift.functions.rules import Rule, count_true, rule_columns

# Costs that differ by less are ties.
SAME = 1e-9


def _surprise(k: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Cost in nats of stretches with ``n`` lines, ``k`` of which match, under the stretch's own share."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return -np.where(k > 0, k * np.log(k / n), 0) - np.where(n > k, (n - k) * np.log((n - k) / n), 0)


def stretches(k: np.ndarray, n: np.ndarray) -> list[int]:
    """Where the cheapest stretches start, each costing its surprise and the logarithm of the number of batches.

    Of equally cheap ways the one with fewest stretches counts.  A start that is
    already dearer than stopping here can never lead to the best way and is
    dropped for good, so the work mostly grows with the number of batches.
    """
    size, fee = len(n), np.log(len(n))
    k, n = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (k, n))
    cost, pieces, start = np.zeros(size + 1), np.zeros(size + 1, int), np.zeros(size + 1, int)
    open_ = np.zeros(1, int)
    for end in range(1, size + 1):
        until = cost[open_] + _surprise(k[end] - k[open_], n[end] - n[open_])
        best = open_[until <= until.min() + SAME]
        start[end] = best[pieces[best].argmin()]
        cost[end], pieces[end] = until.min() + fee, pieces[start[end]] + 1
        open_ = np.append(open_[until <= cost[end] + SAME], end)
    found, end = [], size
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def pattern_change_points(corpus: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """(source_id, rule, stretch, start_at, n_batches, n_lines, n_match, share) for each stretch of a source's batches.

    ``corpus`` has ``source_id``, ``batch_id``, ``seen_at`` and ``value``; null values are left out.  Batches stand in the order
    of their first ``seen_at``, then ``batch_id``.  Lines are counted per batch first, so a
    task takes a few numbers for each batch of a source.
    """
    columns = rule_columns("value", rules)
    names = [name for name, _ in columns]
    batches = corpus.where(F.col("value").isNotNull()).groupBy("source_id", "batch_id").agg(
        F.min("seen_at").alias("seen_at"), F.count("*").alias("n"), *[count_true(c).alias(name) for name, c in columns])
    schema = "source_id bigint, rule string, stretch int, start_at timestamp, n_batches bigint, n_lines bigint, n_match bigint"

    def cut(table: pa.Table) -> pa.Table:
        table = table.sort_by([("seen_at", "ascending"), ("batch_id", "ascending")])
        n, source = table["n"].to_numpy(), table["source_id"][0].as_py()
        rows = []
        for name in names:
            k = table[name].to_numpy()
            starts = stretches(k, n)
            for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(n)]), 1):
                rows.append((source, name, i, table["seen_at"][a], b - a, int(n[a:b].sum()), int(k[a:b].sum())))
        types = [pa.int64(), pa.string(), pa.int32(), table.schema.field("seen_at").type, pa.int64(), pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                        names=["source_id", "rule", "stretch", "start_at", "n_batches", "n_lines", "n_match"])

    return batches.groupBy("source_id").applyInArrow(cut, schema).withColumn("share", F.col("n_match") / F.col("n_lines"))
