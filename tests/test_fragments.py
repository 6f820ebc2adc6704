from collections import Counter

import pytest

from wordsift.operators import fragments
from wordsift.plans import discovery_jobs
from wordsift.plans.jobs import values_of

# Made-up values: a long one on many lines, repeats within a value, characters of several bytes, too short ones.
COUNTS = {"password and more of the same, over and over": 30, "password1": 20, "passpasspass": 9, "1234": 25, "12345": 25, "xyz": 8, "zyx": 8,
          "é😀é": 8, "ab": 40, "": 9, "123": 1}


def parts(value, *sizes):
    return {value[i:i + n] for n in sizes for i in range(len(value) - n + 1)}


def plain_frequent(counts, least):
    lines, values = Counter(), Counter()
    for v, n in counts.items():
        for s in parts(v, *range(3, len(v) + 1)):
            lines[s] += n
            values[s] += 1
    total = sum(counts.values())
    often = {s: n for s, n in lines.items() if n >= least * total}
    return sorted((s, len(s), n, values[s], n / total) for s, n in often.items()
                  if not any(m == n and len(t) > len(s) and s in t for t, m in often.items()))


def plain_blocklist(counts, share):
    total, left, out, blocked = sum(counts.values()), dict(counts), [], 0
    every = Counter()
    for v, n in counts.items():
        every.update(dict.fromkeys(parts(v, 3), n))
    while blocked < share * total:
        new = Counter()
        for v, n in left.items():
            new.update(dict.fromkeys(parts(v, 3), n))
        if not new:
            break
        best = min(new, key=lambda s: (-new[s], s.encode()))
        blocked += new[best]
        out.append((len(out) + 1, best, every[best], new[best], blocked, blocked / total))
        left = {v: n for v, n in left.items() if best not in v}
    return out


def frame(spark, counts):
    return spark.createDataFrame(list(counts.items()), "value string, n bigint")


@pytest.mark.parametrize("least", [0.001, 0.05, 0.2])
def test_frequent_substrings(spark, least):
    assert sorted(tuple(r) for r in fragments.frequent_substrings(frame(spark, COUNTS), least).collect()) == plain_frequent(COUNTS, least)


@pytest.mark.parametrize("candidates, combinations", [(256, 200_000), (3, 200_000), (8, 4)])
def test_smallest_blocklist(spark, monkeypatch, candidates, combinations):
    """The same list however few candidates a round takes."""
    monkeypatch.setattr(fragments, "CANDIDATES", candidates)
    monkeypatch.setattr(fragments, "COMBINATIONS", combinations)
    for share in (0.5, 1.0):
        got = [tuple(r) for r in fragments.smallest_blocklist(frame(spark, COUNTS), share).orderBy("rank").collect()]
        assert got == plain_blocklist(COUNTS, share)


def test_no_values(spark):
    for none in ({}, {"ab": 3}):
        counts = frame(spark, none) if none else frame(spark, COUNTS).limit(0)
        assert fragments.frequent_substrings(counts).count() == fragments.smallest_blocklist(counts).count() == 0


def test_whole_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    counts = Counter(r.value for r in values_of(spark, root).collect() if r.value is not None)
    assert [tuple(r) for r in discovery_jobs.smallest_blocklist(spark, root).orderBy("rank").collect()] == plain_blocklist(counts, 0.8)
    short = {v: n for v, n in counts.items() if len(v) < 60}  # the plain way takes too long for the others
    assert sorted(tuple(r) for r in fragments.frequent_substrings(frame(spark, short), 0.004).collect()) == plain_frequent(short, 0.004)
