import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from wordsift.plans import jobs
from wordsift.streaming.alerts import source_alerts
from wordsift.streaming.lines import line_stream

SCHEMA = "line_id bigint, source_id bigint, value string, loaded_at timestamp"
WEEK = timedelta(hours=168)


def plain(rows):
    """Expected alerts of distinct lines, from the whole table at once."""
    first, marks = {}, {}
    for _, source, value, at in sorted(rows, key=lambda r: r[3]):
        marks.setdefault(source, {at})
        if value is not None and first.setdefault(value, at) == at:
            marks[source].add(at)
    latest, out = max((r[3] for r in rows), default=None), []
    for source, found in marks.items():
        found = sorted(found)
        for at, following in zip(found, [*found[1:], None]):
            if (following is None or following > at + WEEK) and latest >= at + WEEK:
                n = sum(r[1] == source and at < r[3] <= at + WEEK for r in rows)
                out.append((source, at, at + WEEK, "recycling" if n else "silent", n, following))
    return sorted(out, key=str)


@pytest.mark.parametrize("deliveries", [1, 4])
def test_restarts_neither_lose_nor_repeat_alerts(spark, tmp_path, deliveries):
    """Made-up lines: one source falls silent, one repeats itself, one begins with a null, several load in the same second."""
    rng, start = random.Random(7), datetime(2024, 3, 1)
    rows = [(i, 1, f"v{i}", start + timedelta(hours=9 * i)) for i in range(100)]
    rows += [(200 + i, 2, f"w{i}" if i < 9 or i > 90 else "w1", start + timedelta(hours=9 * i)) for i in range(100)]
    rows += [(400, 3, None, start), (401, 3, "v50", start + timedelta(hours=450)), (402, 4, "x", start + timedelta(hours=2)), (403, 4, "y", start + timedelta(hours=170))]
    rows.sort(key=lambda r: r[3])
    size = -(-len(rows) // deliveries)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/lines")
    for k in range(deliveries):
        part = rows[k * size:(k + 1) * size]
        spark.createDataFrame(part + rng.sample(part, 9), SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/lines")
        found = source_alerts(line_stream(spark, f"{tmp_path}/lines"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain(rows)


def test_whole_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = {r["line_id"]: (r["line_id"], r["source_id"], r["value"], r["loaded_at"].replace(tzinfo=None)) for r in pq.read_table(f"{root}/dump_lines.parquet").to_pylist()}
    assert sorted((tuple(r) for r in jobs.stream_source_alerts(spark, root).collect()), key=str) == plain(list(rows.values()))
