import math
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from wordsift.operators.guess_ranks import RUN_ROWS, guess_ranks, run_tables


def plain(counts):
    """Bits and exact rank of each value, by making every string of the grammar."""
    lines, shapes, runs = sum(counts.values()), Counter(), defaultdict(Counter)
    kind = {v: [(next(k for k, p in enumerate(("[A-Za-z]", "[0-9]", "")) if re.match(p, r)), len(r), r)
                for r in re.findall("[A-Za-z]+|[0-9]+|[^A-Za-z0-9]+", v)] for v in counts}
    for v, n in counts.items():
        shapes[tuple(r[:2] for r in kind[v])] += n
        for *part, run in kind[v]:
            runs[tuple(part)][run] += n
    chance = {"".join(run for run, _ in filled): n / lines * math.prod(c / sum(runs[p].values()) for p, (_, c) in zip(shape, filled))
              for shape, n in shapes.items() for filled in product(*(runs[p].items() for p in shape))}
    return {v: (-math.log2(chance[v]), math.log2(sum(c >= chance[v] * (1 - 1e-9) for c in chance.values()))) for v in counts}


def test_against_every_string_of_the_grammar(spark):
    """Made-up values whose runs recur in many combinations, with ties."""
    words = ["love", "blue", "cat", "dog", "sun", "x"]
    counts = {f"{w}{d}": 1 + (i * k) % 7 for i, w in enumerate(words) for k, d in enumerate(["", "1", "2", "12", "99", "2001"])}
    counts |= {"": 4, " ": 1, "a b": 2, "cat dog 1!": 1, "12": 9, "été": 2, "1\n": 1, "Sun-99": 3}
    got = {r.value: (r.n, r.bits, r.log2_guesses) for r in guess_ranks(spark.createDataFrame(list(counts.items()), "value string, n bigint")).collect()}
    want = plain(counts)
    assert set(got) == set(want)
    for v, (bits, guesses) in want.items():
        assert got[v][:2] == (counts[v], pytest.approx(bits)) and guesses - 0.2 < got[v][2] <= guesses + 0.05, v
    ranked = sorted(got.values(), key=lambda r: r[1])
    assert all(a[2] <= b[2] for a, b in zip(ranked, ranked[1:]))


def test_more_guesses_than_anyone_makes(spark):
    """Sixty runs with two choices each: far too many strings to make."""
    rows = [("".join(f"{c}-" for c in text * 30), 1) for text in ("ab", "ba")] + [("a", 100)]
    got = {r.value[:3]: r for r in guess_ranks(spark.createDataFrame(rows, "value string, n bigint")).collect()}
    assert got["a"].log2_guesses == 0 and got["a-b"].log2_guesses == 40 and got["a-b"].bits > 40


def test_no_values(spark):
    assert guess_ranks(spark.createDataFrame([], "value string, n bigint")).count() == 0


def test_tables_of_runs_stay_small(spark):
    """However many different counts the runs of one length have, a shape gets a short table of them."""
    classes = spark.range(20_000).selectExpr("'l8' AS part", "id / 1000 AS cost", "id % 7 + 1 AS m").groupBy("part").agg(
        F.collect_list("cost").alias("costs"), F.collect_list("m").alias("counts"))
    [table] = run_tables(classes).collect()
    assert len(table.costs) == len(table.counts) <= RUN_ROWS and table.costs[0] == 0
    assert sum(table.counts) == sum(i % 7 + 1 for i in range(20_000))
