import numpy as np
import pytest

from pyspark.sql import functions as F

from wordsift.llm import hard_negatives, jobs

SCHEMA = "vec_id bigint, label int, x array<bigint>"


def plain(anchors, rows, positives=5, negatives=10, least=30, most=90):
    """The same, by scoring every row."""
    out = []
    for a, label, x in anchors:
        ranked = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, other, y in rows if i != a and len(x) == len(y))
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and -least * score <= -100 * r[0] <= -most * score]
            out += [(a, positive, rank + 1, r[1], -score, -r[0]) for rank, r in enumerate(fits[:negatives])]
    return sorted(out)


def found(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_matches_scoring_every_row(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 64)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 7)
    rng = np.random.default_rng(2)
    x = np.rint(rng.normal(size=(600, 24)) * 40 + rng.normal(size=(6, 24))[np.arange(600) % 6] * 30).astype(int)
    x[200:400] = x[200]  # one vector that a third of all rows share, so scores tie
    rows = [(i, int(i % 5), v.tolist()) for i, v in enumerate(x)] + [(900 + i, i % 2, [i, -3]) for i in range(9)]
    asked = rows[::13] + rows[-2:]
    frame = spark.createDataFrame(rows + rows[:50], SCHEMA).withColumn("band", F.lit("own")).repartition(5)
    assert found(hard_negatives.mine(spark.createDataFrame(asked, SCHEMA), frame)) == plain(asked, rows)


@pytest.mark.parametrize("size", [1, 5, 64, 100])
def test_bounds_always_hold_and_most_rows_are_ruled_out(size):
    rng = np.random.default_rng(size)
    x = np.concatenate([rng.integers(-300, 300, (500, size)), np.zeros((1, size), int), np.eye(size, dtype=int)[:1] * 10 ** 6])
    low, high = hard_negatives.Asked.of(hard_negatives.rotate(x[:1])[0]).interval(hard_negatives.Codes.of(x))
    scores = x @ x[0]
    assert (low <= scores).all() and (scores <= high).all()
    if size == 100:
        assert (high < scores[0] / 3).mean() > 0.8


def test_nulls_single_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 1, [5]), (2, 1, [4]), (3, 2, [2]), (None, 2, [2]), (4, None, [2]), (5, 2, None)], SCHEMA)
    assert found(hard_negatives.mine(rows.where("vec_id = 1"), rows)) == [(1, 2, 1, 3, 20, 10)]
    assert found(hard_negatives.mine(rows.where("vec_id = 3"), rows)) == []
    assert found(hard_negatives.mine(rows.limit(0), rows.limit(0))) == []
    with pytest.raises(Exception, match="do not fit"):
        hard_negatives.mine(rows, rows.withColumn("x", F.array(F.lit(2 ** 40)))).collect()


def test_job_over_a_table(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, np.floor(256 * np.array(r.embedding)).astype(int).tolist())
            for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()
            if r.label is not None and r.embedding is not None and all(v is not None and np.isfinite(v) for v in r.embedding)]
    assert found(jobs.mine_hard_negatives(spark, root)) == plain([r for r in rows if r[0] % 100 == 0], rows)
