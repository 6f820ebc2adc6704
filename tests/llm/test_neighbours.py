"""Recall and scores of the nearest vectors against brute force, and odd rows."""

import math

import numpy as np
import pytest

from wordsift.llm import neighbours
from wordsift.sources.tables import read_table


def brute_force(rows, wanted, k=5):
    """Query id to its nearest (id, score)."""
    ids = np.array([r[0] for r in rows])
    vectors = np.array([r[1] for r in rows], float)
    out = {}
    for q in np.flatnonzero([i in wanted for i in ids]):
        scores = neighbours.cosine(vectors[q], vectors)
        out[int(ids[q])] = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if i != ids[q])[:k]
    return {q: [(i, -s) for s, i in found] for q, found in out.items()}


def recall(got, want):
    found = {}
    for r in got:
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    for q, near in want.items():
        for i, score in near:
            assert i not in found[q] or found[q][i] == pytest.approx(score, abs=1e-12)
    return np.mean([i in found[q] for q, near in want.items() for i, _ in near])


def test_recall_on_table(spark, data_dir):
    rows = read_table(spark, f"{data_dir}/sf0.1", "embeddings")
    queries = rows.where("vec_id % 50 = 0")
    want = brute_force([(r.vec_id, r.embedding) for r in rows.collect()], {r.vec_id for r in queries.collect()})
    assert recall(neighbours.nearest(queries, rows).collect(), want) >= 0.97


def test_recall_over_several_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24))
    vectors = (centres[rng.integers(40, size=4000)] + 0.3 * rng.normal(size=(4000, 24))).tolist()
    rows = list(enumerate(vectors))
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(table.where("vec_id % 20 = 0"), table, query_rows=60)
    assert recall(got.collect(), brute_force(rows, set(range(0, 4000, 20)))) >= 0.97


@pytest.mark.parametrize("groups", [8192, 100, 27, 5])
def test_recall_in_a_full_shard_with_tight_groups(groups):
    rng = np.random.default_rng(groups)
    n, size = neighbours.SHARD_ROWS, 32
    centres = rng.normal(size=(groups, size))
    vectors = neighbours.unit(centres[np.arange(n) % groups] + 0.05 * rng.normal(size=(n, size)))
    queries = vectors[rng.choice(n, 400, replace=False)]
    found = neighbours.Graph.build(vectors).search(queries)[:, :6]
    want = np.argsort(-(queries @ vectors.T), axis=1)[:, :6]
    assert np.mean([len(set(a) & set(b)) / 6 for a, b in zip(found.tolist(), want.tolist())]) >= 0.97


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [math.nan, 1.0]), (4, [math.inf, 1.0]), (5, [None, 1.0]), (6, [1.0, 1.0]),
            (None, [1.0, 0.0]), (7, [1.0, 2.0, 3.0]), (8, []), *((k, [2.0, 0.0]) for k in range(30, 10, -1)), (50, [0.0, 1e30])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<double>, score string")
    got = sorted(map(tuple, neighbours.nearest(table.where("vec_id IN (0, 1, 7, 12, 50)"), table, k=3).collect()))
    assert [r[:3] for r in got] == [(0, 1, 11), (0, 2, 12), (0, 3, 13), (12, 1, 0), (12, 2, 11), (12, 3, 13), (50, 1, 6), (50, 2, 0), (50, 3, 11)]
    assert neighbours.nearest(table.limit(0), table).count() == 0
    assert neighbours.nearest(table, table.limit(0)).count() == 0
