from datetime import datetime, timedelta

from conftest import LINE_SCHEMA, values_frame

from wordsift.operators import catalog, deliveries

T0 = datetime(2024, 3, 1, 10, 0, 0)


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def line(line_id, value, batch=1, line_no=None, source=1, delay=timedelta(minutes=5), raw=None):
    raw = value.encode() if raw is None and value is not None else (raw or b"")
    return (line_id, source, batch, line_no or line_id, value, raw, T0, T0 + delay)


def test_redelivered_late_and_gaps(spark):
    rows = [line(1, "a"), line(1, "a"), line(2, "b", line_no=4), line(3, "c", batch=2, line_no=1,
                                                                           delay=timedelta(days=3, seconds=7))]
    df = lines_frame(spark, rows)
    assert [tuple(r) for r in deliveries.redelivered_rows(df).collect()] == [(1, 2)]
    late = deliveries.late_rows(df).collect()
    assert [(r.line_id, r.delay_s) for r in late] == [(3, 3 * 86400 + 7)]
    gaps = {r.batch_id: (r.n_received, r.max_line_no, r.n_missing) for r in deliveries.batch_line_gaps(df).collect()}
    assert gaps == {1: (2, 4, 2), 2: (1, 1, 0)}


def test_daily_counts(spark):
    rows = [line(1, "a"), line(1, "a"), line(2, None), line(3, "c", delay=timedelta(days=2))]
    got = [tuple(r)[1:] for r in deliveries.daily_line_counts(lines_frame(spark, rows)).collect()]
    assert got == [(1, 3, 1, 1)]


def test_validation_issues(spark):
    # Made-up values covering each issue.
    df = values_frame(spark, [None, "", "  \t", " x", "ok", "x" * 257, "a b", "bad�", "x\t"])
    issues = sorted((r.line_id, r.issue) for r in deliveries.validate_lines(df).collect())
    assert issues == [(1, "null_value"), (2, "empty"), (3, "blank"), (4, "edge_space"), (6, "too_long"),
                      (7, "terminator"), (8, "replacement"), (9, "edge_space")]
    clean, flagged = deliveries.split_clean(df)
    assert [r.line_id for r in clean.collect()] == [5]
    assert flagged.count() == 8


def test_label_conflicts(spark):
    rows = [(1, "alpha"), (2, "ALPHA"), (3, "beta  "), (4, "gamma"), (5, "Delta"), (6, "late \u0085")]
    df = spark.createDataFrame(rows, "source_id bigint, label string")
    got = sorted((r.source_id, r.norm_label, r.issue, r.n_same_norm)
                 for r in catalog.source_label_conflicts(df).collect())
    assert got == [(1, "alpha", "clash", 2), (2, "alpha", "case", 2), (3, "beta", "untrimmed", 1),
                   (5, "delta", "case", 1)]


def test_encoding_check_and_redecode(spark):
    rows = [line(1, "ni�o", raw=b"ni\xf1o"), line(2, "café", source=2, raw="café".encode()),
            line(3, "x", source=2, raw=b"\xc0\x80")]
    df = lines_frame(spark, rows)
    src = spark.createDataFrame([(1, "old", "iso-8859-1"), (2, "new", None), (3, "none", "utf-8")],
                                "source_id bigint, label string, encoding string")
    check = {r.source_id: (r.encoding, r.n_lines, r.n_non_ascii, r.n_invalid_utf8)
             for r in catalog.encoding_check(df, src).collect()}
    assert check == {1: ("iso-8859-1", 1, 1, 1), 2: (None, 2, 2, 1), 3: ("utf-8", 0, 0, 0)}
    fixed = {r.line_id: (r.value, r.changed) for r in catalog.redecode_values(df, src).collect()}
    assert fixed == {1: ("niño", True), 2: ("café", False), 3: (None, True)}


def test_source_profile(spark):
    rows = [line(1, "a"), line(2, "a"), line(3, ""), line(4, None), line(5, "bcd")]
    src = spark.createDataFrame([(1, "one"), (2, "two")], "source_id bigint, label string")
    got = {r.source_id: tuple(r)[2:] for r in catalog.source_profile(lines_frame(spark, rows), src).collect()}
    assert got[1] == (5, 1, 1, 3, 1.25, 0.4)
    assert got[2] == (0, 0, 0, 0, None, None)


def test_validated_tables_split_the_corpus(spark, data_dir):
    import glob
    import os

    from wordsift.plans import jobs, storage
    root = f"{data_dir}/odd"
    issues = jobs.validate_lines(spark, root)
    n_flagged = issues.select("line_id").distinct().count()
    written = sorted(glob.glob(storage.shared_root(spark).replace("file:", "") + "/wordsift/validated-*/lines"),
                     key=os.path.getmtime)[-1]
    clean = spark.read.parquet(f"{written}/quarantined=false")
    flagged = spark.read.parquet(f"{written}/quarantined=true")
    corpus_ids = spark.read.parquet(f"{root}/dump_lines.parquet").select("line_id").distinct()
    assert flagged.count() == n_flagged
    assert clean.where("size(issues) > 0").count() == 0
    assert clean.select("line_id").intersect(flagged.select("line_id")).count() == 0
    assert clean.select("line_id").union(flagged.select("line_id")).exceptAll(corpus_ids).count() == 0
    assert clean.count() + flagged.count() == corpus_ids.count()
