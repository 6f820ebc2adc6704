import random

import pytest

from wordsift.sources import corpus


@pytest.fixture(scope="module")
def scattered(spark):
    random.seed(11)
    ids = random.sample(range(10**12), 30000)
    rows = [(i, None if i % 17 == 0 else f"v{i % 89}") for i in ids]
    return sorted(ids), spark.createDataFrame(rows, "line_id bigint, value string").repartition(5)


@pytest.mark.parametrize("n", [0, 1, 7, 2500, 14999, 29999, 30000, 45000])
def test_head_lines_is_exact(scattered, n):
    ids, df = scattered
    got = [r.line_id for r in corpus.head_lines(df, n).collect()]
    assert sorted(got) == ids[:n]


def test_sample_is_repeatable_and_keeps_copies_together(spark):
    rows = [(i, 1, f"v{i}") for i in range(5000)] + [(i, 1, f"v{i}") for i in range(0, 5000, 7)]
    lines = spark.createDataFrame(rows, "line_id bigint, source_id bigint, value string")
    a = corpus.sample_lines(lines, 0.1, seed=5).collect()
    b = corpus.sample_lines(lines, 0.1, seed=5).collect()
    assert sorted(r.line_id for r in a) == sorted(r.line_id for r in b)
    assert len({r.line_id for r in a}) == len(a)
    assert 350 < len(a) < 650


def test_corpus_as_of_cuts_by_load_time(spark):
    from datetime import datetime
    rows = [(1, 1, 1, 1, "a", datetime(2024, 6, 30, 23, 59)), (2, 1, 1, 2, "b", datetime(2024, 7, 1)),
            (1, 1, 1, 1, "a", datetime(2024, 6, 30, 23, 59))]
    lines = spark.createDataFrame(rows, "line_id bigint, source_id bigint, batch_id bigint, line_no bigint, "
                                        "value string, loaded_at timestamp")
    assert [r.line_id for r in corpus.corpus_as_of(lines, "2024-07-01 00:00:00").collect()] == [1]
