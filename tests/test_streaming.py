"""Streams over a landing folder: restarts keep counts, late copies add nothing."""

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from wordsift.operators import screening
from wordsift.streaming import lines as streams

T0 = datetime(2024, 5, 1, 8, 30)
SCHEMA = pa.schema([("line_id", pa.int64()), ("source_id", pa.int64()), ("batch_id", pa.int64()),
                    ("line_no", pa.int64()), ("value", pa.string()), ("raw", pa.binary()),
                    ("seen_at", pa.timestamp("us", tz="UTC")), ("loaded_at", pa.timestamp("us", tz="UTC"))])


def land(folder, name, rows):
    cols = list(zip(*rows))
    table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, SCHEMA)], schema=SCHEMA)
    pq.write_table(table, f"{folder}/{name}.parquet")


# Rows built below hold made-up password-like values.
def row(line_id, value, seen=T0, delay=timedelta(minutes=10)):
    return (line_id, 1, 1, line_id, value, (value or "").encode(), seen, seen + delay)


def test_ingest_and_census_survive_restart(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ck = str(tmp_path / "corpus"), str(tmp_path / "ck")
    cout, cck = str(tmp_path / "census"), str(tmp_path / "cck")
    land(landing, "a", [row(1, "123456"), row(2, "abc"), row(2, "abc"), row(3, None)])
    streams.ingest_lines(streams.line_stream(spark, str(landing)), out, ck)
    streams.pattern_census(streams.line_stream(spark, str(landing)), cout, cck)
    assert spark.read.parquet(out).count() == 3
    # A second delivery repeats line 2 and adds line 4; the restarted queries resume.
    land(landing, "b", [row(2, "abc"), row(4, "qwerty123")])
    streams.ingest_lines(streams.line_stream(spark, str(landing)), out, ck)
    streams.pattern_census(streams.line_stream(spark, str(landing)), cout, cck)
    assert sorted(r.line_id for r in spark.read.parquet(out).collect()) == [1, 2, 3, 4]
    census = {r.rule: r.n for r in spark.read.parquet(cout).collect()}
    assert census["digits_only"] == 1 and census["letters_only"] == 1 and census["has_123"] == 2
    assert census["has_abc"] == 1 and census["has_qwe"] == 1


def test_word_counts_and_top_values_over_batches(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    log, ck = str(tmp_path / "words"), str(tmp_path / "ck")
    vlog, vck = str(tmp_path / "values"), str(tmp_path / "vck")
    land(landing, "a", [row(1, "x y"), row(2, "x")])
    streams.word_counts(streams.line_stream(spark, str(landing), max_files_per_trigger=1), log, ck)
    streams.value_counts(streams.line_stream(spark, str(landing), max_files_per_trigger=1), vlog, vck)
    land(landing, "b", [row(1, "x y"), row(3, "y  z"), row(4, "x")])
    streams.word_counts(streams.line_stream(spark, str(landing), max_files_per_trigger=1), log, ck)
    streams.value_counts(streams.line_stream(spark, str(landing), max_files_per_trigger=1), vlog, vck)
    words = {r.word: r.n for r in streams.latest_rows(spark, log, ["word"]).collect()}
    assert words == {"x": 3, "y": 2, "": 1, "z": 1}
    top = [(r.rank, r.value, r.n) for r in streams.top_values(spark, vlog, 2).orderBy("rank").collect()]
    assert top == [(1, "x", 2), (2, "x y", 1)]


def test_hourly_counts_set_late_lines_aside(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    log, late, ck = str(tmp_path / "hours"), str(tmp_path / "late"), str(tmp_path / "ck")
    land(landing, "a", [row(1, "abc"), row(2, None, seen=T0 + timedelta(minutes=20)),
                        row(3, "longvalue", seen=T0 + timedelta(hours=1)),
                        row(4, "old", delay=timedelta(days=2)), row(1, "abc")])
    streams.hourly_counts(streams.line_stream(spark, str(landing)), log, late, ck)
    hours = {r.window_start.hour: (r.n_lines, r.n_short, r.n_null)
             for r in streams.latest_rows(spark, log, ["window_start"]).collect()}
    assert hours == {8: (2, 1, 1), 9: (1, 0, 0)}
    assert [r.line_id for r in spark.read.parquet(late).collect()] == [4]


def test_ingest_with_rocksdb_state(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ck = str(tmp_path / "corpus"), str(tmp_path / "ck")
    land(landing, "a", [row(1, "a"), row(2, "b"), row(1, "a")])
    old = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    try:
        streams.use_rocksdb_state(spark)
        streams.ingest_lines(streams.line_stream(spark, str(landing)), out, ck)
        land(landing, "b", [row(2, "b"), row(3, "c")])
        streams.ingest_lines(streams.line_stream(spark, str(landing)), out, ck)
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", old)
    assert sorted(r.line_id for r in spark.read.parquet(out).collect()) == [1, 2, 3]


def test_patterns_added_after_a_restart_count_earlier_lines(spark, tmp_path):
    landing, out, ck = tmp_path / "landing", str(tmp_path / "counts"), str(tmp_path / "ck")
    landing.mkdir()
    year = screening.ScreenPattern(1, "year", "regex", "(19|20)[0-9]{2}$")
    words = screening.ScreenPattern(2, "love", "substring", "love")
    land(landing, "a", [row(1, "love1999"), row(2, "love"), row(2, "love"), row(3, None)])
    counts = streams.screen_pattern_counts(streams.line_stream(spark, str(landing)), [year], out, ck)
    assert [(r.pattern_id, r.n) for r in counts.collect()] == [(1, 1)]
    land(landing, "b", [row(2, "love"), row(4, "born2001"), row(5, "glove")])
    counts = streams.screen_pattern_counts(streams.line_stream(spark, str(landing)), [year, words], out, ck)
    assert [(r.pattern_id, r.n) for r in counts.collect()] == [(1, 2), (2, 3)]
    counts = streams.screen_pattern_counts(streams.line_stream(spark, str(landing)), [], out, ck)
    assert counts.collect() == []
