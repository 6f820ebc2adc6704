from collections import Counter

from conftest import values_frame

from wordsift.operators import frequent


def test_heavy_values_found_with_bounded_error(spark):
    # Made-up values: a hot value on a third of the lines, a few common ones and a long tail.
    vals = ["123456"] * 3000 + ["a"] * 40 + ["b"] * 12 + ["c"] * 3 + [f"t{i}" for i in range(5945)]
    vals = [v for pair in zip(vals[::2], vals[1::2]) for v in pair]
    df = values_frame(spark, vals + [None]).repartition(5)
    exact = Counter(vals)
    n = len(vals)
    got = {r.value: r.n_est for r in frequent.approx_top_values(df, support=0.002).collect()}
    for v, c in exact.items():
        if c >= 0.002 * n:
            assert v in got
        if c < 0.001 * n:
            assert v not in got
    for v, est in got.items():
        assert abs(est - exact[v]) <= 0.001 * n


def test_words_counted_over_all_occurrences(spark):
    vals = ["x y", "x", "y y", "x  z"] * 50
    got = {r.word: r.n_est for r in frequent.approx_top_words(values_frame(spark, vals), support=0.1).collect()}
    assert got == {"x": 150, "y": 150, "": 50, "z": 50}


def test_counts_stay_in_the_engine(spark, plan_of):
    assert "Python" not in plan_of(frequent.approx_top_values(values_frame(spark, ["a", "a"])))
