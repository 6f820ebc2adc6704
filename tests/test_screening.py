from datetime import datetime

from conftest import values_frame

from wordsift.operators import screening
from wordsift.plans import jobs


def patterns_frame(spark):
    t = datetime(2024, 1, 1)
    rows = [(1, "year", "regex", "(19|20)[0-9]{2}$", True, t), (2, "broken", "regex", "([0-9]+", True, t),
            (3, "zxc", "substring", "zxc", True, t), (4, "zxc again", "substring", "zxc", True, t),
            (5, "off", "substring", "a", False, t), (6, "bad range", "regex", "[z-a]", True, t),
            (7, "triple", "regex", "(.)\\1\\1", True, t)]
    return spark.createDataFrame(rows, "pattern_id bigint, label string, kind string, pattern string, "
                                       "active boolean, added_at timestamp")


def test_invalid_patterns_rejected(spark):
    good, bad = screening.split_valid(spark, screening.load_patterns(patterns_frame(spark)))
    assert [p.pattern_id for p in good] == [1, 3, 4, 7]
    assert [pid for pid, _ in bad] == [2, 6]


def test_counts_and_matches(spark):
    good, _ = screening.split_valid(spark, screening.load_patterns(patterns_frame(spark)))
    # Made-up values.
    df = values_frame(spark, ["zxc1999", "aaa", "1984\n", None, "zx"])
    counts = {r.pattern_id: r.n for r in screening.screen_pattern_counts(df, good).collect()}
    assert counts == {1: 2, 3: 1, 4: 1, 7: 2}
    pairs = sorted(tuple(r) for r in screening.screen_pattern_matches(df, good).collect())
    assert pairs == [(1, 1), (1, 3), (1, 4), (1, 7), (2, 7), (3, 1)]


def test_rejected_patterns_are_reported_where_the_caller_says(spark, data_dir, tmp_path):
    jobs.screen_pattern_counts(spark, f"{data_dir}/sf0.001", str(tmp_path))
    rejected = spark.read.parquet(f"{tmp_path}/invalid").collect()
    assert rejected and all(r.reason for r in rejected)
