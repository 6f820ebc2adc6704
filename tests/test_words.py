from conftest import values_frame

from wordsift.operators import words


def test_top_words_and_containment(edge):
    got = [(r.word, r.n, r.n_rows_containing) for r in words.top_word_containment(edge, 3).orderBy("rank").collect()]
    assert got == [("love", 4, 4), ("", 2, 20), ("123456", 2, 2)]


def test_distinct_words(edge):
    assert words.word_counts(edge).count() == 19


def test_word_counts_sum_to_lines_plus_spaces(edge):
    from conftest import EDGE_VALUES
    total = sum(r.n for r in words.word_counts(edge).collect())
    assert total == len(EDGE_VALUES) + sum(v.count(" ") for v in EDGE_VALUES)


def test_empty_word_dropped_on_request(edge):
    got = [r.word for r in words.top_words(edge, 20, drop_empty=True).collect()]
    assert "" not in got


def test_explode_keeps_positions(spark):
    df = values_frame(spark, [" a  b", None])
    got = [(r.pos, r.word) for r in words.explode_words(df).orderBy("pos").collect()]
    assert got == [(0, ""), (1, "a"), (2, ""), (3, "b")]


def test_ties_break_by_code_point(spark):
    df = values_frame(spark, ["b", "a", "é", "B"])
    assert [r.word for r in words.top_words(df, 4).orderBy("rank").collect()] == ["B", "a", "b", "é"]


def test_top_words_by_source(spark):
    rows = [(1, 1, "x y"), (2, 1, "x"), (3, 2, "z z z")]
    df = spark.createDataFrame(rows, "line_id bigint, source_id bigint, value string")
    got = [(r.source_id, r.rank, r.word, r.n) for r in words.top_words_by_source(df, 1).collect()]
    assert sorted(got) == [(1, 1, "x", 2), (2, 1, "z", 3)]


def test_leet_base_words(spark):
    from wordsift.operators import values
    # Made-up password-like values.
    df = values_frame(spark, ["P@ssw0rd!", "password123", "passw0rd", "123456", "Dragon", "dr4g0n99", None, "ñandu1"])
    got = [(r.base, r.n_lines, r.n_forms) for r in values.leet_base_words(df, 5).orderBy("rank").collect()]
    assert got == [("password", 3, 3), ("dragon", 2, 2)]


def test_year_suffixes(spark):
    from wordsift.operators import values
    # Made-up password-like values.
    df = values_frame(spark, ["anna1987", "bob1987", "x2031", "12345", "1987", "me2001", "anna1987", None, "a 1999"])
    got = {r.year: (r.n, r.n_stems) for r in values.year_suffixes(df).collect()}
    assert got == {1987: (3, 2), 2001: (1, 1), 1999: (1, 1)}


def _date_layouts_brute(value):
    import datetime
    if not (value.isascii() and value.isdigit() and len(value) in (6, 8)):
        return set()
    layouts = {"ddmmyyyy": (4, 8, 2, 0), "mmddyyyy": (4, 8, 0, 2), "yyyymmdd": (0, 4, 4, 6)} if len(value) == 8 \
        else {"ddmmyy": (4, 6, 2, 0), "mmddyy": (4, 6, 0, 2), "yymmdd": (0, 2, 2, 4)}
    fits = set()
    for name, (y0, y1, m0, d0) in layouts.items():
        year = int(value[y0:y1])
        if len(value) == 6:
            year += 2000 if year < 30 else 1900
        elif not 1900 <= year <= 2029:
            continue
        try:
            datetime.date(year, int(value[m0:m0 + 2]), int(value[d0:d0 + 2]))
        except ValueError:
            continue
        fits.add(name)
    return fits


def test_date_like_values_against_brute_force(spark):
    from collections import Counter

    from wordsift.operators import values
    # Made-up password-like values: leap days, impossible dates, near misses and repeats.
    vals = ["29022000", "29021900", "29021996", "31041990", "12251987", "19870412", "010203", "290200",
            "290201", "123456", "12345678", "1987041", "198704123", "anna1987", "010203", "٠١٠٢٠٣", None, ""]
    df = values_frame(spark, vals)
    lines, distinct = Counter(), Counter()
    for v in [x for x in vals if x is not None]:
        fits = _date_layouts_brute(v)
        lines.update(fits | ({"any"} if fits else set()))
    for v in {x for x in vals if x is not None}:
        fits = _date_layouts_brute(v)
        distinct.update(fits | ({"any"} if fits else set()))
    got = {r.layout: (r.n, r.n_distinct) for r in values.date_like_values(df).collect()}
    assert got == {k: (lines[k], distinct[k]) for k in lines}
    assert got["ddmmyy"] == (3, 2) and "ddmmyyyy" in got and got["any"][0] == 8
