from hashlib import sha1
from itertools import product

import pytest

from wordsift.functions.rules import SYMBOLS
from wordsift.operators.frontier import policy_frontier

COUNTS = {"": 5, "abc": 50, "Abc": 9, "abc1": 40, "Abcdefg1!": 3, "123456": 90, "Zz9!": 4, "é" * 20: 2, "longerpassphrase": 7, "LONGER PASS 1.": 1, "x" * 15: 8}
PUBLIC = ["abc", "abc1", "123456", "Zz9!", "x" * 15, "never seen"]


def plain(counts, public):
    policies = []
    kinds = [str.islower, str.isupper, str.isdigit, lambda c: c in SYMBOLS]
    for policy in product(range(1, 17), *[(False, True)] * 4):
        passing = [v for v in counts if len(v) >= policy[0] and all(any(c.isascii() and kind(c) for c in v) for need, kind in zip(policy[1:], kinds) if need)]
        if n := sum(counts[v] for v in passing):
            known = sum(counts[v] for v in passing if v in public)
            policies.append((*policy, n, known, known / n))
    beats = lambda a, b: a[5] >= b[5] and a[7] <= b[7] and (a[5], a[7]) != (b[5], b[7])
    return sorted(p for p in policies if not any(beats(q, p) for q in policies))


@pytest.mark.parametrize("public", [PUBLIC, [], list(COUNTS)])
def test_against_all_pairs_of_policies(spark, public):
    """Made-up values, some of them public; published hashes differ in letter case and repeat."""
    hashes = [(case(sha1(v.encode()).hexdigest()),) for v in public for case in (str.lower, str.upper)] + [("0" * 32,)]
    got = policy_frontier(spark.createDataFrame(list(COUNTS.items()), "value string, n bigint"), spark.createDataFrame(hashes, "sha1 string"))
    assert sorted(tuple(r) for r in got.collect()) == plain(COUNTS, public)


def test_no_values(spark):
    assert policy_frontier(spark.createDataFrame([("", 3)], "value string, n bigint"), spark.createDataFrame([], "sha1 string")).count() == 0
