import random
from datetime import datetime, timedelta
from hashlib import sha1

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from wordsift.plans import jobs
from wordsift.streaming import breaches
from wordsift.streaming.files import file_stream

LINES = "line_id bigint, source_id bigint, value string, seen_at timestamp, loaded_at timestamp"
ENTRIES = "entry_id bigint, sha1 string, published_at timestamp"


def plain(lines, entries):
    """Expected matches, by comparing every line with every entry."""
    out = set()
    for line, source, value, seen, loaded in lines:
        if value is not None and loaded - seen <= timedelta(days=30):
            digest = sha1(value.encode()).hexdigest()
            near = [at for _, code, at in entries if code.lower() == digest and abs(at - seen) <= timedelta(days=730)]
            if near:
                out.add((line, source, seen, len(near), min(near)))
    return sorted(out)


@pytest.mark.parametrize("order", ["lines first", "entries first", "in turns"])
def test_order_and_restarts_change_nothing(spark, tmp_path, order):
    """Made-up values and dates, in three deliveries each; some lines come again and some come late."""
    rng, start = random.Random(1), datetime(2024, 1, 1)
    values = ["123456", "love", "été", "", None]
    lines = [(i, i % 3, rng.choice(values), seen := start + timedelta(hours=rng.randrange(9000)), seen + timedelta(hours=rng.choice([1, 720, 721])))
             for i in range(60)]
    codes = [case(sha1(v.encode()).hexdigest()) for v in ["123456", "love", "été", "other"] for case in (str.upper, str.lower)]
    entries = [(i, rng.choice(codes), start + timedelta(hours=rng.randrange(-20000, 9000))) for i in range(90)]
    entries.append((91, codes[0], lines[0][3] + timedelta(days=730)))
    landed = {"lines": (lines + lines[:20], LINES), "entries": (entries, ENTRIES)}
    for name, (_, schema) in landed.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}")
    parts = [(name, k) for name in landed for k in range(3)]
    parts = {"lines first": parts, "entries first": parts[::-1], "in turns": sorted(parts, key=lambda p: p[1])}[order]
    for name, k in parts:
        rows, schema = landed[name]
        spark.createDataFrame(rows[k::3], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        found = breaches.match_breaches(*(file_stream(spark, f"{tmp_path}/{n}") for n in landed), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert sorted(tuple(r) for r in found.collect()) == plain(lines, entries)
    late = spark.read.parquet(f"{tmp_path}/out/late").select("line_id").distinct().count()
    assert late == sum(loaded - seen > timedelta(days=30) for *_, seen, loaded in lines)


@pytest.mark.parametrize("days", [1, 31])
def test_arrivals_are_read_again_only_for_late_lines(spark, tmp_path, monkeypatch, days):
    """Made-up lines and entries; the table of late lines is there even if it is empty."""
    start = datetime(2024, 1, 1)
    lines = [(1, 1, "love", start, start), (2, 1, "love", start, start + timedelta(days=days)), (3, 1, None, start, start)]
    entries = [(1, sha1(b"love").hexdigest(), start)]
    for name, rows, schema in (("lines", lines, LINES), ("entries", entries, ENTRIES)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}")
    plans, write = {}, DataFrameWriter.parquet

    def noted(writer, path):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        return write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    found = breaches.match_breaches(*(file_stream(spark, f"{tmp_path}/{n}") for n in ("lines", "entries")), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert sorted(tuple(r) for r in found.collect()) == plain(lines, entries)
    assert spark.read.parquet(f"{tmp_path}/out/late").count() == (days > 30)
    scans = [folder for folder in ("lines", "late") if "Scan ExistingRDD" in plans[f"{tmp_path}/out/{folder}/batch=0"]]
    assert scans == (["lines", "late"] if days > 30 else ["lines"])


def test_whole_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    bare = lambda t: t.replace(tzinfo=None)
    lines = [(r["line_id"], r["source_id"], r["value"], bare(r["seen_at"]), bare(r["loaded_at"])) for r in pq.read_table(f"{root}/dump_lines.parquet").to_pylist()]
    entries = [(r["entry_id"], r["sha1"], bare(r["published_at"])) for r in pq.read_table(f"{root}/breached_values.parquet").to_pylist()]
    assert sorted(tuple(r) for r in jobs.stream_breach_matches(spark, root).collect()) == plain(lines, entries)


def test_common_value_with_many_entries(spark, plan_of):
    """Dates are searched, not all compared with every line; made-up hashes, up to 70 entries each."""
    rng, start = random.Random(2), datetime(2020, 1, 1)
    entries = [(i, "abcd"[i % k], start + timedelta(days=rng.randrange(3000))) for k in (1, 2, 3, 4) for i in range(35)]
    entries = [(n, code, at) for n, (_, code, at) in enumerate(entries)]
    lines = [(i, 1, start + timedelta(days=rng.randrange(3000)), rng.choice("abcde")) for i in range(200)]
    found = breaches.matched(spark.createDataFrame(lines, breaches.LINES), spark.createDataFrame(entries, breaches.ENTRIES))
    expected = []
    for line, source, seen, code in lines:
        near = [at for _, c, at in entries if c == code and abs(at - seen) <= timedelta(days=730)]
        if near:
            expected.append((line, source, seen, len(near), min(near)))
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert "filter(dates" not in plan_of(found)
