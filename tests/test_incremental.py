"""Merges into stored tables: any order, any repeats, same result."""

import re
from datetime import datetime, timedelta

import pytest
from conftest import LINE_SCHEMA
from pyspark.sql import DataFrameWriter

from wordsift.plans import incremental

T0 = datetime(2024, 2, 1)


def delivery(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def row(line_id, batch, value, hours=0):
    t = T0 + timedelta(hours=hours)
    return (line_id, 1, batch, line_id, value, b"", t, t)


# Made-up values.
A = [row(1, 1, "abc"), row(2, 1, "123"), row(2, 1, "123")]
B = [row(3, 2, "abc", hours=-5), row(4, 2, None), row(5, 2, "Zq9!xxxx")]


def test_corpus_merge_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "corpus")
    for rows in (B, A, A, B):
        out = incremental.upsert_corpus(delivery(spark, rows), path)
    assert sorted((r.line_id, r.batch_id, r.value) for r in out.collect()) == [
        (1, 1, "abc"), (2, 1, "123"), (3, 2, "abc"), (4, 2, None), (5, 2, "Zq9!xxxx")]


def test_value_counts_do_not_double_count(spark, tmp_path):
    paths = [str(tmp_path / n) for n in ("lines", "partials", "values")]
    for rows in (A, B, A):
        out = incremental.upsert_value_counts(delivery(spark, rows), *paths)
    got = {r.value: (r.n_lines, r.first_seen_at, r.n_batches) for r in out.collect()}
    assert got["abc"] == (2, T0 - timedelta(hours=5), 2)
    assert got["123"][0] == 1 and "None" not in got and len(got) == 3


def test_census_totals_replace_batches(spark, tmp_path):
    lines, totals = str(tmp_path / "lines"), str(tmp_path / "totals")
    for rows in (A, B, B, A):
        out = incremental.upsert_census_totals(delivery(spark, rows), lines, totals)
    got = {(r.batch_id, r.rule): r.n for r in out.collect()}
    assert len(got) == 24
    assert got[(1, "digits_only")] == 1 and got[(1, "letters_only")] == 1
    assert got[(2, "meets_policy")] == 1 and got[(2, "has_abc")] == 1


def test_stopped_merge_loses_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "corpus")
    incremental.upsert_corpus(delivery(spark, A), path)
    late = [row(9, 1, "late"), row(3, 2, "abc")]
    with monkeypatch.context() as stop:
        # The rows are written, but the merge ends before it is entered in the log.
        stop.setattr(incremental.uuid, "uuid4", lambda: type("Id", (), {"hex": "stopped"}))
        stop.setattr(spark, "createDataFrame", lambda *a: 1 / 0)
        try:
            incremental.replace_batches(spark.range(2).selectExpr("id AS line_id", "1L AS batch_id"), path, [1])
        except ZeroDivisionError:
            pass
    assert (tmp_path / "corpus" / "merges" / "merge=mstopped").exists()
    out = incremental.upsert_corpus(delivery(spark, late), path)
    assert sorted(r.line_id for r in out.collect()) == [1, 2, 3, 9]


def test_delivery_reads_only_its_batches(spark, plan_of, tmp_path):
    path = str(tmp_path / "corpus")
    incremental.upsert_corpus(delivery(spark, A + B), path)
    stored = incremental.read_batches(spark, path, incremental.LINE_SCHEMA, [2])
    assert {r.batch_id for r in stored.collect()} == {2}
    assert re.search(r"PartitionFilters: \[[^\]]*batch_id#", plan_of(stored))


def test_files_do_not_grow_with_batches(spark, tmp_path):
    """Made-up lines of a thousand batches."""
    rows = spark.range(4000).selectExpr("id AS line_id", "1L AS source_id", "id % 1000 AS batch_id", "id AS line_no", "'abc' AS value",
                                        "timestamp'2024-02-01' AS seen_at")
    out = incremental.upsert_corpus(rows, str(tmp_path / "corpus"))
    assert out.count() == 4000 and out.select("batch_id").distinct().count() == 1000
    assert len(list(tmp_path.glob("corpus/merges/**/*.parquet"))) <= 2 * incremental.FOLDERS


def test_value_counts_add_only_changed_batches(spark, tmp_path, monkeypatch):
    """A merge reads the partial counts of its own batches, and makes up for one that stopped before the value table."""
    paths = [str(tmp_path / n) for n in ("lines", "partials", "values")]
    incremental.upsert_value_counts(delivery(spark, A), *paths)
    replace = incremental.replace_batches
    with monkeypatch.context() as stop:
        stop.setattr(incremental, "replace_batches", lambda rows, path, *more: 1 / 0 if path == paths[2] else replace(rows, path, *more))
        with pytest.raises(ZeroDivisionError):
            incremental.upsert_value_counts(delivery(spark, B), *paths)
    read, batches = incremental.read_entries, []

    def noted(path, schema, log):
        if path == paths[1]:
            batches.append({r.batch_id for r in log.collect()})
        return read(path, schema, log)

    monkeypatch.setattr(incremental, "read_entries", noted)
    more = [row(6, 3, "abc", hours=-9), row(7, 3, "abc")]
    out = incremental.upsert_value_counts(delivery(spark, more), *paths)
    assert batches == [{2, 3}, set()]
    assert sorted((r.value, r.n_lines, r.first_seen_at, r.n_batches) for r in out.collect()) == [
        ("123", 1, T0, 1), ("Zq9!xxxx", 1, T0, 1), ("abc", 4, T0 - timedelta(hours=9), 3)]


def test_census_of_many_batches_in_few_files(spark, tmp_path):
    """Made-up lines of a thousand batches, two in each."""
    rows = spark.range(2000).selectExpr("id AS line_id", "1L AS source_id", "id % 1000 AS batch_id", "id AS line_no", "'abc' AS value",
                                        "timestamp'2024-02-01' AS seen_at")
    out = incremental.upsert_census_totals(rows, str(tmp_path / "lines"), str(tmp_path / "totals"))
    assert out.count() == 12_000 and {r.n for r in out.where("rule = 'has_abc'").collect()} == {2}
    assert len(list(tmp_path.glob("totals/merges/**/*.parquet"))) <= 2 * incremental.FOLDERS


@pytest.mark.parametrize("task_lines", [1_000_000, 500])
def test_merge_shuffles_lines_once(spark, tmp_path, monkeypatch, task_lines):
    """Made-up lines, each delivered twice, most of them in one batch, which several tasks share if it is large."""
    monkeypatch.setattr(incremental, "TASK_LINES", task_lines)
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda writer, path: plans.append(writer._df._jdf.queryExecution().executedPlan().toString()) or write(writer, path))
    rows = spark.range(4000).selectExpr("id % 2000 AS line_id", "1L AS source_id", "IF(id % 2000 < 1900, 1L, id % 2000 % 7) AS batch_id", "id % 2000 AS line_no",
                                        "'abc' AS value", "timestamp'2024-02-01' AS seen_at")
    out, _ = incremental.merge_lines(rows, str(tmp_path / "lines"))
    assert plans[0].count("Exchange") == 1
    assert sorted(r.line_id for r in out.collect()) == list(range(2000))


def test_repeated_delivery_writes_nothing(spark, tmp_path):
    """Only batches that gain a line are written anew; made-up lines."""
    paths = [str(tmp_path / n) for n in ("lines", "partials", "values")]
    incremental.upsert_value_counts(delivery(spark, A + B), *paths)
    before = set(tmp_path.rglob("*.parquet"))
    incremental.upsert_value_counts(delivery(spark, B), *paths)
    assert set(tmp_path.rglob("*.parquet")) == before
    out = incremental.upsert_value_counts(delivery(spark, A + B + [row(8, 2, None), row(9, 2, "123")]), *paths)
    assert {r.batch_id for r in incremental.read_log(spark, paths[0]).where("number = 2").collect()} == {2}
    assert sorted((r.value, r.n_lines, r.n_batches) for r in out.collect()) == [("123", 2, 2), ("Zq9!xxxx", 1, 1), ("abc", 2, 2)]


def test_value_counts_after_a_stop_before_the_partial_counts(spark, tmp_path, monkeypatch):
    """Lines that are stored but not yet counted are counted when their delivery is merged again, or any other."""
    paths = [str(tmp_path / n) for n in ("lines", "partials", "values")]
    replace = incremental.replace_batches
    for rows in (A, B):
        with monkeypatch.context() as stop:
            stop.setattr(incremental, "replace_batches", lambda rows, path, *more: 1 / 0 if path == paths[1] else replace(rows, path, *more))
            with pytest.raises(ZeroDivisionError):
                incremental.upsert_value_counts(delivery(spark, rows), *paths)
    out = incremental.upsert_value_counts(delivery(spark, B), *paths)
    assert sorted((r.value, r.n_lines, r.n_batches) for r in out.collect()) == [("123", 1, 1), ("Zq9!xxxx", 1, 1), ("abc", 2, 2)]
