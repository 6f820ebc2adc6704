from collections import Counter
from datetime import date, datetime

import pytest

from wordsift.functions.rules import SYMBOLS
from wordsift.operators import publishing
from wordsift.plans import discovery_jobs
from wordsift.plans.jobs import corpus_of


def plain_shareable(counts, k):
    kind = lambda c: "l" if "a" <= c <= "z" else "u" if "A" <= c <= "Z" else "d" if "0" <= c <= "9" else "s" if c in SYMBOLS else "o"
    left, out = dict(counts), []
    for level, form in (("value", str), ("mask", lambda v: "".join(map(kind, v))), ("length", lambda v: str(len(v)))):
        sums = Counter()
        for v, n in left.items():
            sums[form(v)] += n
        out += [(level, f, n) for f, n in sums.items() if n >= k]
        left = {v: n for v, n in left.items() if sums[form(v)] < k}
    return sorted(out + ([("other", "", sum(left.values()))] if left else []))


def plain_changes(rows, size):
    months = sorted({m for m, _ in rows})
    lists, out = [], []
    for m in months:
        counts = Counter(v for at, v in rows if at <= m)
        lists.append(set(sorted(counts, key=lambda v: (-counts[v], v.encode()))[:size]))
    for i, m in enumerate(months):
        before, after = lists[i - 1] if i else set(), [v for at, v in rows if months[i + 1:i + 2] == [at]]
        blocked = sum(v in lists[i] for v in after)
        out.append((m, len(lists[i]), len(lists[i] - before), len(before - lists[i]), *((len(after), blocked, blocked / len(after)) if after else (None,) * 3)))
    return out


def test_shareable_counts(spark):
    """Made-up values that stop at each level, and some that are left over."""
    counts = {"123456": 12, "abc": 9, "xyz": 1, "Ab1!": 4, "Zz9?": 5, "q#é😀": 3, "\n": 2, "": 1, "a b c": 2, "longest of all": 9}
    for k in (1, 5, 10, 100):
        frame = spark.createDataFrame(list(counts.items()), "value string, n bigint")
        assert sorted(tuple(r) for r in publishing.shareable_counts(frame, k).collect()) == plain_shareable(counts, k)


@pytest.mark.parametrize("size", [2, 3, 50])
def test_changes_of_monthly_lists(spark, size):
    """Made-up values; a month without lines lies between others, and null values have no month."""
    months = {1: "aaabbc", 2: "ccccdd", 5: "eeeeeeb", 6: "f"}
    rows = [(date(2024, m, 1), v) for m, values in months.items() for v in values]
    corpus = spark.createDataFrame([(datetime(m.year, m.month, 9), v) for m, v in rows] + [(datetime(2024, 3, 1), None)], "seen_at timestamp, value string")
    monthly = publishing.monthly_counts(corpus)
    changes = publishing.blocklist_changes(monthly, publishing.monthly_blocklists(monthly, size))
    assert sorted(tuple(r) for r in changes.collect()) == plain_changes(rows, size)


def test_no_values(spark):
    monthly = publishing.monthly_counts(spark.createDataFrame([], "seen_at timestamp, value string"))
    assert publishing.blocklist_changes(monthly, publishing.monthly_blocklists(monthly)).count() == 0
    assert publishing.shareable_counts(spark.createDataFrame([], "value string, n bigint")).count() == 0


def test_whole_table(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    rows = [(date(r.seen_at.year, r.seen_at.month, 1), r.value) for r in corpus_of(spark, root, "seen_at", "value").collect() if r.value is not None]
    assert sorted(tuple(r) for r in discovery_jobs.publish_blocklist(spark, root, str(tmp_path)).collect()) == plain_changes(rows, 1000)
    assert set(spark.read.parquet(f"{tmp_path}/lists").columns) == {"nth", "month", "value", "n"}
    assert sorted(tuple(r) for r in discovery_jobs.shareable_counts(spark, root).collect()) == plain_shareable(Counter(v for _, v in rows), 10)
