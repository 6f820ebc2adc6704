from datetime import date, datetime

import pytest

from wordsift.plans import discovery_jobs, sketches
from wordsift.plans.jobs import lines_of
from wordsift.plans.storage import new_folder

SCHEMA = "batch_id bigint, seen_at timestamp, value string"


def test_estimates_do_not_depend_on_order_or_repeats(spark, monkeypatch):
    monkeypatch.setattr(sketches, "KEPT", 1024)
    held = {1: range(0, 3000), 2: range(2000, 6000), 3: range(5000, 5010), 4: ()}
    frame = {b: spark.createDataFrame([(b, datetime(2024, 1, 31), f"v{i}") for i in values] + [(b, datetime(2024, 2, 1), None)], SCHEMA) for b, values in held.items()}
    found = []
    for order in ([1, 2, 3, 4], [4, 3, 2, 2, 1, 3]):
        folder = new_folder(spark, "sketches")
        for b in order:
            sketches.add_batches(frame[b].repartition(3), folder)
        stored = sketches.read_summaries(spark, folder)
        assert max(len(r.hashes) for r in stored.collect()) == 1024
        found.append([sketches.distinct_values(stored, ids) for ids in ([1], [1, 2], [3], [2, 3], [4], [])])
    assert found[0] == found[1] and found[0][2] == 10 and found[0][4:] == [0, 0]
    assert found[0][:2] == pytest.approx([3000, 6000], rel=0.12)


def test_months(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    lines = [(r.batch_id, r.seen_at, r.value) for r in lines_of(spark, root).collect()]
    start = {}
    for batch, seen, _ in lines:
        start[batch] = min(seen, start.get(batch, seen))
    values, batches = {}, {}
    for batch, _, value in lines:
        month = date(start[batch].year, start[batch].month, 1)
        batches.setdefault(month, set()).add(batch)
        values.setdefault(month, set()).update({value} - {None})
    got = sorted(tuple(r) for r in discovery_jobs.stored_value_sketches(spark, root).collect())
    before = None
    for month, n_batches, n_values, n_shared in got:
        assert n_batches == len(batches[month]) and n_values == pytest.approx(len(values[month]), rel=0.05)
        if before is None:
            assert n_shared is None
        else:
            assert abs(n_shared - len(values[month] & values[before])) <= 0.05 * len(values[month] | values[before])
        before = month
    assert [r[0] for r in got] == sorted(batches)
