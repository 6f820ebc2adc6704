"""Clean, empty and all-null corpora, tables of several part files, restarts, and large configurations."""

import pytest
from pyspark.errors import PySparkException

from wordsift.operators import groups, lengths, patterns, policies, screening, values
from wordsift.plans import jobs
from wordsift.plans.storage import new_folder, read_or_none

from conftest import LINE_SCHEMA, values_frame


def received(spark, ids, value="plain"):
    """Made-up received lines."""
    rows = [(i, 1, 1, i, value, b"x", None, None) for i in ids]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_clean_corpus_has_no_issues(spark):
    root = new_folder(spark, "clean")
    received(spark, range(5)).write.parquet(f"{root}/dump_lines.parquet")
    assert jobs.validate_lines(spark, root).collect() == []


@pytest.mark.parametrize("given", [[], [None, None]])
def test_totals_of_corpora_without_values(spark, given):
    corpus = values_frame(spark, given)
    rows = patterns.pattern_census_by_length(corpus).collect()
    assert len(rows) == 12 and all(r.len is None and r.n == 0 for r in rows)
    totals = [r.n_est for r in values.approx_distinct_values(corpus).collect() if r.source_id is None]
    assert totals == [0]
    assert lengths.length_histogram(corpus).count() == 0


def test_streams_read_part_files_and_go_on_after_a_stop(spark):
    root, folder = new_folder(spark, "arriving"), new_folder(spark, "resumed")
    received(spark, range(6)).repartition(3).write.parquet(f"{root}/dump_lines.parquet")
    assert jobs.stream_ingest_lines(spark, root, folder).count() == 6
    received(spark, range(4, 9)).write.mode("append").parquet(f"{root}/dump_lines.parquet")
    assert sorted(r.line_id for r in jobs.stream_ingest_lines(spark, root, folder).collect()) == list(range(9))


def test_any_number_of_patterns_and_policies(spark, monkeypatch):
    monkeypatch.setattr(groups, "GROUP", 3)
    monkeypatch.setattr(screening, "GROUP", 3)
    corpus = values_frame(spark, ["a1", "b22", "c333", None])
    wanted = [screening.ScreenPattern(k, "p", "regex", pattern) for k, pattern in enumerate(["a", "(", "[0-9]{2}", "c", "x", "[", "3$"])]
    good, bad = screening.split_valid(spark, wanted)
    assert [p.pattern_id for p in good] == [0, 2, 3, 4, 6] and [i for i, _ in bad] == [1, 5]
    assert {r.pattern_id: r.n for r in screening.screen_pattern_counts(corpus, good).collect()} == {0: 1, 2: 2, 3: 1, 4: 0, 6: 1}
    rates = policies.policy_pass_rates(corpus, [policies.Policy(k, "p", k) for k in range(7)]).collect()
    assert {r.policy_id: r.n_pass for r in rates} == {0: 3, 1: 3, 2: 3, 3: 2, 4: 1, 5: 0, 6: 0}


def test_other_errors_are_raised(spark, monkeypatch):
    class Broken:
        def range(self, n):
            raise PySparkException("the cluster is gone")

    with pytest.raises(PySparkException, match="gone"):
        screening.split_valid(Broken(), [screening.ScreenPattern(1, "p", "regex", "a")])
    empty = new_folder(spark, "no-table")
    assert read_or_none(spark, empty) is None


def test_base_words(spark):
    rows = values_frame(spark, ["hell0", "bo$$", "hello\n", "P@ssw0rd123!", "love2024"]).select("value", values.leet_base(values.F.col("value")).alias("base"))
    assert dict(map(tuple, rows.collect())) == {"hell0": "hello", "bo$$": "boss", "hello\n": None, "P@ssw0rd123!": "password", "love2024": "love"}
