import pytest
from conftest import EDGE_VALUES

from pyspark.sql import functions as F

from wordsift.operators import characters, lengths, patterns, values, words
from wordsift.plans import report
from wordsift.plans.storage import new_folder


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.fixture(scope="module")
def lines(spark):
    """Two sources with every edge value, one of them often, and a source of nulls only."""
    found = [(s, v) for s in (1, 2) for v in EDGE_VALUES + [None]] + [(2, "123456")] * 30 + [(3, None)]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(found)], "line_id bigint, source_id bigint, value string").cache()


def test_result_tables_match_the_analyses_of_all_lines(spark, lines):
    """Counting each distinct value once gives what counting every line gives."""
    counted = lines.groupBy("source_id", "value").agg(F.count("*").alias("n"))
    got = report.result_tables(counted, new_folder(spark, "results"))
    want = {
        "length_histogram": lengths.length_histogram(lines), "length_box": lengths.length_box(lines),
        "char_position_matrix": characters.char_position_matrix(lines), "top_word_containment": words.top_word_containment(lines),
        "pattern_census": patterns.pattern_census(lines), "pattern_funnel": patterns.pattern_funnel(lines), "top_values": values.top_values(lines),
        "pattern_census_by_source": patterns.pattern_census_by_source(lines), "top_values_by_source": values.top_values_by_source(lines),
    }
    for name, df in want.items():
        assert rows(got[name]) == rows(df), name
    for name, df in (("length_stats", lengths.length_stats(lines)), ("length_stats_by_source", lengths.length_stats_by_source(lines))):
        for a, b in zip(*(sorted((r.asDict() for r in d.collect()), key=lambda r: r.get("source_id", 0)) for d in (got[name], df)), strict=True):
            assert a == pytest.approx(b), name


def test_report_counts_every_line(lines):
    counted = lines.where("value is not null").groupBy("value").agg(F.count("*").alias("n"))
    figures = {(r.section, r.metric): r.amount for r in report.audit_report(counted).collect() if r.item == ""}
    assert figures["length_median", "median_len"] == 6 and figures["length_stats", "n_lines"] == 70


def test_report_of_an_empty_corpus(spark):
    none = spark.createDataFrame([], "value string, n bigint")
    found = {(r.section, r.metric): r.amount for r in report.audit_report(none).collect()}
    assert found["length_stats", "n_lines"] == 0 and found["length_median", "median_len"] is None and found["pattern_census", "n"] == 0


def test_median_is_the_shorter_of_two(spark):
    counts = spark.createDataFrame([(3, 2), (9, 1), (12, 1)], "len int, n bigint")
    assert lengths.median_of(counts).first()[0] == 3
