from collections import Counter

from wordsift.operators.families import value_families
from wordsift.plans import discovery_jobs
from wordsift.plans.jobs import values_of


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(counts):
    """The same by comparing all pairs and following links."""
    near = {v: [w for w in counts if one_edit(v, w)] for v in counts}
    out, seen = [], set()
    for v in sorted(counts, key=lambda v: (-counts[v], v.encode())):
        if v in seen or not near[v]:
            continue
        family, todo = {v}, [v]
        while todo:
            new = set(near[todo.pop()]) - family
            family |= new
            todo += new
        seen |= family
        out += [(w, counts[w], len(near[w]), v, len(family)) for w in family]
    return sorted(out)


def test_against_all_pairs(spark):
    """Made-up values: repeats of a letter, characters of several bytes, long texts, one value's bytes like another's digest mark."""
    long = "ab" * 60
    counts = {"": 3, "a": 9, "b": 9, "aa": 2, "aaa": 1, "aba": 1, "ab": 5, "ba": 1, "1234": 7, "1243": 7, "124": 1, "12345": 8, "é": 1, "😀": 2,
              "éx": 1, "éx": 1, " q": 1, "q": 1, "q ": 1, "lonely value": 4, "#": 1, long: 1, long + "c": 2, "x" + long[1:]: 1, long[::-1]: 1}
    got = value_families(spark.createDataFrame(list(counts.items()), "value string, n bigint"))
    assert sorted(tuple(r) for r in got.collect()) == plain(counts)


def test_no_values(spark):
    assert value_families(spark.createDataFrame([], "value string, n bigint")).count() == 0
    assert value_families(spark.createDataFrame([("", 2), ("xyz", 1)], "value string, n bigint")).count() == 0


def test_whole_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    counts = Counter(r.value for r in values_of(spark, root).collect() if r.value is not None)
    assert sorted(tuple(r) for r in discovery_jobs.value_families(spark, root).collect()) == plain(counts)
