"""Guessing figures on small made-up corpora, and on corpora without values."""

import math

import pytest
from conftest import values_frame

from wordsift.operators import guessing


def test_guess_coverage_ends_with_every_value(spark):
    corpus = values_frame(spark, ["a"] * 5 + ["b"] * 3 + [f"v{i}" for i in range(10)] + [None])
    assert sorted(map(tuple, guessing.guess_coverage(corpus).collect())) == [
        (1, 5, pytest.approx(5 / 18), 5), (10, 16, pytest.approx(16 / 18), 1), (100, 18, 1.0, 1)]


def test_predictability_adds_up(spark):
    rows = guessing.value_predictability(values_frame(spark, ["ab", "ab", "aa", "", "a😀", None])).collect()
    bits = {r.value: r.bits for r in rows}
    assert bits[""] == pytest.approx(math.log2(5))
    assert bits["ab"] == pytest.approx(-math.log2(4 / 5 * 2 / 5 * 1))
    assert {r.value: r.len for r in rows}["a😀"] == 2
    assert sum(2 ** -b for b in bits.values()) <= 1 + 1e-9


def test_repeated_runs_count_once_per_line(spark):
    got = {r.segment: (r.kind, r.len, r.n, r.n_lines) for r in
           guessing.segment_dictionary(values_frame(spark, ["ab1ab", "ab1ab", "1é\n", ""])).collect()}
    assert got == {"ab": ("letter", 2, 4, 2), "1": ("digit", 1, 3, 3), "é\n": ("other", 2, 1, 1)}


def test_corpus_without_values(spark):
    corpus = values_frame(spark, [None])
    breached = spark.createDataFrame([], "sha1 string")
    assert [tuple(r) for r in guessing.breached_share_by_source(corpus, breached).collect()] == [(None, 0, 0, None, 0, 0)]
    for operator in (guessing.guess_coverage, guessing.segment_dictionary, guessing.value_predictability):
        assert operator(corpus).collect() == []
