"""Filters over lines whose results are plain to see."""

import pytest

from wordsift.operators import lengths
from wordsift.sources import corpus

# Made-up values: cases that differ in length, letter case, line ends and characters beyond one UTF-16 unit.
VALUES = ["love", "Love", "i love you", "", None, "lo.ve", "born1999", "born1999\n", "1999born", "😀" * 16, "é" * 17, "2024x2024", "glove2000"]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(list(enumerate(VALUES)), "line_id bigint, value string")


def kept(df):
    return sorted(r.line_id for r in df.collect())


def test_longest_length(lines):
    assert kept(lengths.filter_max_length(lines)) == [0, 1, 2, 3, 5, 6, 7, 8, 9, 11, 12]
    assert {r.value: r.len for r in lengths.filter_max_length(lines, 4).collect()} == {"love": 4, "Love": 4, "": 0}


def test_one_length(lines):
    assert kept(lengths.filter_length_equals(lines, 4)) == [0, 1]
    assert kept(lengths.filter_length_equals(lines, 0)) == [3]
    assert kept(lengths.filter_length_equals(lines, 16)) == [9]


def test_literal_text(lines):
    assert kept(corpus.filter_contains(lines, "love")) == [0, 2, 12]
    assert kept(corpus.filter_contains(lines, ".")) == [5]
    assert kept(corpus.filter_contains(lines, "")) == [i for i, v in enumerate(VALUES) if v is not None]


def test_regular_expression(lines):
    """A final line end does not keep ``$`` from matching."""
    assert kept(corpus.filter_regex(lines, "(19|20)[0-9]{2}$")) == [6, 7, 11, 12]
    assert kept(corpus.filter_regex(lines, "^$")) == [3]
