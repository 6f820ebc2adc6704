import math

import pytest
from conftest import values_frame

from wordsift.operators import lengths


def test_stats_on_edge_values(edge):
    r = lengths.length_stats(edge).collect()[0]
    assert (r.n_lines, r.min_len, r.max_len) == (20, 0, 17)
    assert r.avg_len == pytest.approx(7.2)
    assert r.stddev_len == pytest.approx(4.237676, abs=1e-6)


def test_median_and_extremes(edge):
    assert lengths.length_median(edge).collect()[0].median_len == 6
    r = lengths.length_extremes(edge).collect()[0]
    assert (r.shortest_line_id, r.shortest) == (11, "")
    assert (r.longest_line_id, r.longest) == (19, "abcdefghijklmnopq")


def test_histogram_fills_missing_lengths(edge):
    got = [(r.len, r.n) for r in lengths.length_histogram(edge).orderBy("len").collect()]
    assert [n for _, n in got] == [1, 0, 0, 2, 3, 1, 4, 1, 2, 0, 3, 1, 0, 0, 0, 0, 1]
    assert got[0][0] == 0 and got[-1][0] == 16


def test_box_on_edge_values(edge):
    r = lengths.length_box(edge).collect()[0]
    assert (r.q1, r.median, r.q3, r.whisker_lo, r.whisker_hi) == (4.0, 6.0, 9.0, 0.0, 16.0)
    assert lengths.length_outliers(edge).count() == 0


def test_whisker_clamped_to_box(spark):
    df = values_frame(spark, ["a", "b", "c", "x" * 16])
    r = lengths.length_box(df).collect()[0]
    assert r.q3 == pytest.approx(4.75) and r.whisker_hi == pytest.approx(4.75)
    assert [(o.len, o.n) for o in lengths.length_outliers(df).collect()] == [(16, 1)]


def test_two_kinds_of_median(spark):
    df = values_frame(spark, ["a", "bb", "ccc", "dddd"])
    assert lengths.length_median(df).collect()[0].median_len == 2
    assert lengths.length_box(df).collect()[0].median == pytest.approx(2.5)


def test_empty_and_single_row(spark):
    empty = values_frame(spark, [])
    r = lengths.length_stats(empty).collect()[0]
    assert r.n_lines == 0 and r.min_len is None and r.avg_len is None
    assert lengths.length_histogram(empty).count() == 0
    assert all(v is None for v in lengths.length_box(empty).collect()[0])
    assert lengths.length_median(empty).collect()[0].median_len is None
    one = values_frame(spark, ["abc"])
    assert lengths.length_stats(one).collect()[0].stddev_len is None


def test_all_values_over_cap(spark):
    df = values_frame(spark, ["x" * 17, "y" * 20])
    assert lengths.length_histogram(df).count() == 0
    assert lengths.length_outliers(df).count() == 0
    assert lengths.length_stats(df).collect()[0].max_len == 20


def test_emoji_counts_one(spark):
    df = values_frame(spark, ["a😀b", None])
    got = {r.line_id: r.len for r in lengths.with_length(df).collect()}
    assert got == {1: 3, 2: None}


def test_quantile_ranks_within_bound(spark):
    vals = ["x" * (1 + (i * 7919) % 40) for i in range(5000)]
    df = values_frame(spark, vals)
    lens = sorted(len(v) for v in vals)
    n = len(lens)
    for r in lengths.approx_length_quantiles(df, accuracy=100).collect():
        ranks = [i + 1 for i, x in enumerate(lens) if x == r.len_at]
        target = r.p * n
        assert min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)
