from conftest import EDGE_VALUES, values_frame

from wordsift.functions.rules import RULE_NAMES
from wordsift.operators import patterns


def counts(df, key="rule"):
    return [r.n for r in df.orderBy(key if key != "rule" else "rule_order").collect()]


def test_census_on_edge_values(edge):
    got = {r.rule: r.n for r in patterns.pattern_census(edge).collect()}
    assert [got[n] for n in RULE_NAMES] == [3, 7, 3, 2, 6, 7, 3, 4, 1, 1, 1, 1]


def test_funnel_is_cumulative(edge):
    got = [r.n for r in patterns.pattern_funnel(edge).orderBy("step").collect()]
    assert got == [3] + [0] * 11


def test_policy_path_funnel(edge):
    got = [(r.rule, r.n) for r in patterns.policy_path_funnel(edge).orderBy("step").collect()]
    assert got == [("has_symbol", 3), ("alnum_and_symbol", 2), ("length_6_8", 1), ("meets_policy", 0)]


def test_empty_input_gives_twelve_zeros(spark):
    empty = values_frame(spark, [])
    assert [r.n for r in patterns.pattern_census(empty).collect()] == [0] * 12
    assert [r.n for r in patterns.pattern_funnel(empty).collect()] == [0] * 12


def test_null_matches_nothing_and_flags_are_null(spark):
    df = values_frame(spark, EDGE_VALUES + [None])
    got = {r.rule: r.n for r in patterns.pattern_census(df).collect()}
    assert [got[n] for n in RULE_NAMES] == [3, 7, 3, 2, 6, 7, 3, 4, 1, 1, 1, 1]
    flags = patterns.rule_flags(df).where("line_id = 21").collect()[0]
    assert all(flags[n] is None for n in RULE_NAMES)


def test_java_line_terminators(spark):
    # "$" may sit before one final terminator; "." never matches one.
    df = values_frame(spark, ["12 ", "a\u0085b", "12\r\n", "12\n\n", "abcde "])
    flags = {r.line_id: r for r in patterns.rule_flags(df).collect()}
    assert flags[1].digits_only and flags[3].digits_only
    assert not flags[4].digits_only
    assert not flags[2].length_1_5
    assert flags[5].length_1_5


def test_overlap_has_78_pairs_and_diagonal_is_census(edge):
    pairs = {(r.rule_a, r.rule_b): r.n for r in patterns.pattern_overlap(edge).collect()}
    assert len(pairs) == 78
    census = {r.rule: r.n for r in patterns.pattern_census(edge).collect()}
    assert all(pairs[(n, n)] == census[n] for n in RULE_NAMES)
    assert pairs[("digits_only", "letters_only")] == 0


def test_census_by_length_totals_match_census(edge):
    by_len = patterns.pattern_census_by_length(edge).collect()
    totals = {r.rule: r.n for r in by_len if r.len is None}
    census = {r.rule: r.n for r in patterns.pattern_census(edge).collect()}
    assert totals == census
    for rule in RULE_NAMES:
        assert sum(r.n for r in by_len if r.len is not None and r.rule == rule) == census[rule]


def test_distinct_census_counts_values_once(edge):
    got = {r.rule: r.n for r in patterns.pattern_census_distinct(edge).collect()}
    assert got["digits_only"] == 2
