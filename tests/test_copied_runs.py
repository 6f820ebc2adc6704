import random
from itertools import combinations

import pytest

from wordsift.operators import copied_runs
from wordsift.operators.copied_runs import copied_line_runs
from wordsift.plans import discovery_jobs
from wordsift.plans.jobs import corpus_of

SCHEMA = "line_id bigint, source_id bigint, batch_id bigint, line_no bigint, value string"


def plain(rows):
    """The same by trying every run of every source."""
    sequences = {}
    for line, source, batch, no, value in sorted(rows, key=lambda r: (r[3], r[0])):
        sequences.setdefault(source, {}).setdefault(batch, []).append((line, value))
    starts = {}
    for source, batches in sequences.items():
        own = starts[source] = {}
        for lines in batches.values():
            for i in range(len(lines)):
                for j in range(i, len(lines)):
                    if lines[j][1] is None:
                        break
                    run = tuple(v for _, v in lines[i:j + 1])
                    own[run] = min(own.get(run, lines[i][0]), lines[i][0])
    out = []
    for a, b in combinations(sorted(starts), 2):
        if both := starts[a].keys() & starts[b].keys():
            run = min(both, key=lambda r: (-len(r), starts[a][r]))
            out.append((a, b, len(run), starts[a][run], starts[b][run], len(set(run))))
    return out


@pytest.mark.parametrize("few_lines", [True, False])
def test_against_every_run(spark, monkeypatch, few_lines):
    """Made-up lists: copied parts of several lengths, a common value in long runs, nulls, gaps in the line numbers."""
    if not few_lines:
        monkeypatch.setattr(copied_runs, "MAX_BROADCAST_LINES", 0)
    rng = random.Random(4)
    values = {s: [rng.choice("aaaabcd") if rng.random() < 0.95 else None for _ in range(40)] for s in (1, 2, 3)}
    values[4] = ["new"] + values[1][5:36]
    values |= {5: values[4][:20] + ["x"] + values[2][:11], 6: [None], 7: ["only here"], 8: ["d"], 9: ["a"] * 21, 10: ["b"] + ["a"] * 30}
    places = [(s, i // 25, 2 * i + 3, v) for s, found in values.items() for i, v in enumerate(found)]
    ids = rng.sample(range(1000), len(places))
    rows = [(n, s, 100 * s + b, no, v) for n, (s, b, no, v) in zip(ids, places)]
    got = copied_line_runs(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in got.collect()) == plain(rows)


def test_nothing_in_common(spark):
    assert copied_line_runs(spark.createDataFrame([], SCHEMA)).count() == 0
    assert copied_line_runs(spark.createDataFrame([(1, 1, 1, 1, "a"), (2, 2, 2, 1, "b")], SCHEMA)).count() == 0


def test_lines_are_read_once(spark):
    """Made-up lists; all lengths of runs come from one pass over the lines."""
    rows = [(n, n // 50, 1, n, "abcde"[n % 50 % 5]) for n in range(150)]
    read = spark.sparkContext.accumulator(0)

    def noted(row):
        read.add(1)
        return row

    found = copied_line_runs(spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(noted), SCHEMA, verifySchema=False))
    assert sorted(tuple(r) for r in found.collect()) == plain(rows)
    assert read.value == len(rows)


def test_whole_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = [tuple(r) for r in corpus_of(spark, root, "source_id", "batch_id", "line_no", "value").collect()]
    assert sorted(tuple(r) for r in discovery_jobs.copied_line_runs(spark, root).collect()) == plain(rows)
