from conftest import values_frame

from wordsift.operators import characters


def test_alphabet_is_ninety_characters():
    assert len(characters.ALPHABET) == 90 == len(set(characters.ALPHABET))


def test_position_counts_on_edge_values(edge):
    cells = characters.char_position_counts(edge).collect()
    assert len(cells) == 75
    totals = [sum(r.n for r in cells if r.pos == p) for p in range(8)]
    assert totals == [19, 17, 18, 16, 13, 12, 7, 8]


def test_matrix_is_dense(edge):
    rows = {r.ch: r for r in characters.char_position_matrix(edge).collect()}
    assert len(rows) == 90
    assert [rows["a"][f"pos_{i}"] for i in range(8)] == [5, 3, 0, 0, 0, 0, 0, 0]
    assert [rows["b"][f"pos_{i}"] for i in range(8)] == [0, 3, 1, 0, 1, 0, 0, 0]
    assert rows["a"].ch_order == 1 and rows["/"].ch_order == 90


def test_outside_character_takes_a_position(spark):
    df = values_frame(spark, ["a😀b", "ñb"])
    got = {(r.ch, r.pos): r.n for r in characters.char_position_counts(df).collect()}
    assert got == {("a", 0): 1, ("b", 2): 1, ("b", 1): 1}


def test_empty_input_gives_zero_matrix(spark):
    rows = characters.char_position_matrix(values_frame(spark, [])).collect()
    assert len(rows) == 90 and all(r[f"pos_{i}"] == 0 for r in rows for i in range(8))


def test_masks_and_classes(spark):
    df = values_frame(spark, ["Ab1!", "a b", "", "ñ_"])
    masks = {r.mask: r.n for r in characters.value_masks(df).collect()}
    assert masks == {"ulds": 1, "lol": 1, "": 1, "oo": 1}
    classes = {tuple(r)[:5]: r.n for r in characters.composition_classes(df).collect()}
    assert classes[(False, False, False, False, False)] == 1
    assert classes[(True, True, True, True, False)] == 1


def test_keyboard_walks(spark):
    walks = characters.keyboard_walks_of()
    assert len(walks) == 56 and "qwe" in walks and "ewq" in walks and "890" in walks
    # Made-up values.
    df = values_frame(spark, ["QWErty", "123", "a1s2d3", "poi", None])
    got = {r.walk: r.n for r in characters.keyboard_walks(df).collect()}
    assert got["qwe"] == 1 and got["wer"] == 1 and got["123"] == 1 and got["poi"] == 1 and got["asd"] == 0
    assert sum(got.values()) == 6


def _strength_brute(value):
    import math
    pool = ((26 if any("a" <= c <= "z" for c in value) else 0) + (26 if any("A" <= c <= "Z" for c in value) else 0)
            + (10 if any("0" <= c <= "9" for c in value) else 0)
            + (33 if any(" " <= c <= "~" and not c.isalnum() for c in value) else 0)
            + (128 if any(not " " <= c <= "~" for c in value) else 0))
    return 0.0 if value == "" else round(len(value) * math.log2(pool), 9)


def test_strength_bits_against_brute_force(spark, edge):
    from collections import Counter

    from conftest import EDGE_VALUES
    # Made-up password-like values; ten "é" sit exactly on the 70-bit band edge.
    extra = ["é" * 10, "aaaa", "aaaa", "A1 b", "\t", None]
    df = values_frame(spark, EDGE_VALUES + extra)
    present = [v for v in EDGE_VALUES + extra if v is not None]
    lines = Counter(int(_strength_brute(v) // 10) * 10 for v in present)
    distinct = Counter(int(_strength_brute(v) // 10) * 10 for v in set(present))
    got = {r.bits_lo: (r.bits_hi, r.n, r.n_distinct) for r in characters.strength_bits(df).collect()}
    assert got == {lo: (lo + 10, lines[lo], distinct[lo]) for lo in lines}
    assert got[70][1] >= 1 and got[0] == (10, 2, 2)


def test_strength_bits_by_source_against_brute_force(spark):
    from collections import Counter
    # Made-up password-like values; "aaaa" is in both sources and twice in source 1.
    rows = [(1, 1, "aaaa"), (2, 1, "aaaa"), (3, 1, "Zz9!zz9!"), (4, 2, "aaaa"), (5, 2, "é" * 10), (6, 2, None)]
    df = spark.createDataFrame(rows, "line_id bigint, source_id bigint, value string")
    lines = Counter((s, int(_strength_brute(v) // 10) * 10) for _, s, v in rows if v is not None)
    distinct = Counter((s, int(_strength_brute(v) // 10) * 10) for s, v in {(s, v) for _, s, v in rows if v is not None})
    got = {(r.source_id, r.bits_lo): (r.n, r.n_distinct)
           for r in characters.strength_bits(df, by=["source_id"]).collect()}
    assert got == {k: (lines[k], distinct[k]) for k in lines}
    assert got[(1, 10)] == (2, 1) and got[(2, 70)] == (1, 1)
