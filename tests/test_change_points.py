import math
import random
from datetime import datetime

import numpy as np
import pytest

from pyspark.sql import functions as F

from wordsift.operators.change_points import pattern_change_points, stretches


def cost(k, n):
    return -sum(x * math.log(x / n) for x in (k, n - k) if x)


def cheapest(k, n):
    """Least total cost and fewest stretches, by trying every last stretch."""
    best = [(0.0, 0)]
    for end in range(1, len(n) + 1):
        best.append(min((round(best[a][0] + cost(sum(k[a:end]), sum(n[a:end])) + math.log(len(n)), 7), best[a][1] + 1) for a in range(end)))
    return best[-1]


@pytest.mark.parametrize("seed", range(30))
def test_stretches_cost_least(seed):
    rng = random.Random(seed)
    n = [rng.choice([1, 5, 40]) for _ in range(rng.randint(1, 40))]
    k = [sum(rng.random() < (0.1 if i // 9 % 2 else rng.choice([0.5, 0.9])) for _ in range(m)) for i, m in enumerate(n)]
    starts = stretches(np.array(k), np.array(n))
    total = sum(cost(sum(k[a:b]), sum(n[a:b])) + math.log(len(n)) for a, b in zip(starts, [*starts[1:], len(n)]))
    assert starts[0] == 0 and (pytest.approx(total, abs=1e-5), len(starts)) == cheapest(k, n)


def test_a_shift_in_one_source(spark):
    """Made-up batches out of order: 30 with digits only, then 30 with letters, and a source of nulls."""
    rows = [(1, b, b * 7 % 60, "1234" if b * 7 % 60 < 30 else "word") for b in range(60) for _ in range(3)] + [(2, 99, 5, None), (3, 98, 5, "x")]
    lines = spark.createDataFrame(rows, "source_id bigint, batch_id bigint, day int, value string").withColumn(
        "seen_at", F.timestamp_seconds(F.col("day") * 86400))
    got = {(r.source_id, r.rule, r.stretch): r for r in pattern_change_points(lines).collect()}
    assert [tuple(got[1, "digits_only", i])[3:] for i in (1, 2)] == [
        (datetime(1970, 1, 1), 30, 90, 90, 1.0), (datetime(1970, 1, 31), 30, 90, 0, 0.0)]
    assert (1, "has_abc", 2) not in got and got[3, "length_1_5", 1].share == 1.0 and not any(s == 2 for s, _, _ in got)
