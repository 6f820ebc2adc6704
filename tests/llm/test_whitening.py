import numpy as np
import pytest

from pyspark.sql import functions as F

from wordsift.llm import jobs, whitening
from wordsift.llm.vectors import finite, fixed_point


def vectors_frame(spark, rows):
    return spark.createDataFrame([(i, [int(x) for x in v]) for i, v in rows], "vec_id bigint, x array<bigint>")


def plain_whitening(x):
    """Eigenvalues and components by a library routine, over distinct vectors."""
    points = np.unique(x, axis=0)
    covariance = np.cov(points.T.astype(float), bias=True)
    values, axes = np.linalg.eigh(covariance)
    return values[::-1], axes[:, ::-1], points.mean(axis=0)


def test_matches_a_library_routine(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(400, 20)) * 2.0 ** np.arange(20)).astype(int) + 10 ** 9
    x[300:] = x[0]  # a vector that a quarter of all rows share
    rows = vectors_frame(spark, enumerate(x))
    out = {r.vec_id: r for r in whitening.whiten(rows, whitening.fit(rows)).collect()}
    values, axes, mean = plain_whitening(x)
    assert len(out) == 400 and out[0].n == 300 and out[0].identity_error < 1e-9
    np.testing.assert_allclose(out[0].explained, values[:16] / values.sum(), rtol=1e-6)  # the routine itself is less exact for small values
    got = np.array([out[i].whitened for i in range(400)])
    wanted = (x - mean) @ axes[:, :16] / np.sqrt(values[:16])
    np.testing.assert_allclose(np.abs(got), np.abs(wanted), atol=1e-6)
    sums = [sum(int(v) for v in column) for column in np.unique(x, axis=0).T]
    assert int(out[5].deviation) == sum((300 * int(v) - s) ** 2 for v, s in zip(x[5], sums))


def test_small_variances_are_as_exact_as_large_ones():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.normal(size=(6, 6)))[0]
    scale = 10.0 ** np.array([6, 4, 2, 0, -2, -4])
    matrix = scale[:, None] * (turn @ np.diag([1, 2, 3, 4, 5, 6]) @ turn.T) * scale
    values, axes = whitening.principal_axes(whitening.triangular_factor(matrix))
    assert np.prod(values) == pytest.approx(720 * np.prod(scale) ** 2, rel=1e-9)
    np.testing.assert_allclose(axes @ axes.T, np.eye(6), atol=1e-12)


def test_dependent_dimensions_have_fewer_components(spark):
    rows = vectors_frame(spark, [(i, [i, 2 * i, 7, -i]) for i in range(9)])
    out = whitening.whiten(rows, whitening.fit(rows)).collect()
    assert {len(r.whitened) for r in out} == {1} and out[0].explained == pytest.approx([1.0])


def test_odd_rows(spark):
    """One vector only, sizes that differ, nulls and further columns."""
    same = vectors_frame(spark, [(1, [3, 4]), (2, [3, 4])])
    assert [r.whitened for r in whitening.whiten(same, whitening.fit(same)).collect()] == [[], []]
    mixed = vectors_frame(spark, [(1, [0]), (2, [2]), (3, [0, 1]), (4, [0, 3]), (5, [])]).withColumn("n", F.lit("own"))
    mixed = mixed.unionByName(mixed.limit(1).withColumn("x", F.lit(None).cast("array<bigint>")))
    out = {r.vec_id: r.whitened for r in whitening.whiten(mixed, whitening.fit(mixed)).collect()}
    assert set(out) == {1, 2, 3, 4} and all(abs(abs(v[0]) - 1) < 1e-12 for v in out.values())
    empty = mixed.limit(0)
    assert whitening.fit(empty) == {} and whitening.whiten(empty, {}).count() == 0


def test_finite_and_fixed_point(spark):
    rows = spark.createDataFrame([([0.5, -0.1],), ([float("nan")],), ([None, 1.0],), ([float("inf")],), (None,)], "v array<float>")
    assert [r[0] for r in rows.select(finite(F.col("v"))).collect()] == [True, False, False, False, False]
    assert rows.limit(1).select(fixed_point(F.col("v"), 64, 100)).first()[0] == [132, 93]


def test_job_over_a_table(spark, data_dir):
    rows = jobs.whiten_embeddings(spark, f"{data_dir}/odd").collect()
    assert len({(r.vec_id, r.component) for r in rows}) == len(rows) == 16 * 492
    assert max(r.identity_error for r in rows) < 1e-9
