"""Jobs without a SQL statement, checked against brute-force Python over the same tables."""

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from wordsift.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def lines(root):
    """One dict per distinct line_id."""
    rows = pq.read_table(f"{root}/dump_lines.parquet").to_pylist()
    return list({r["line_id"]: r for r in rows}.values())


@pytest.fixture(scope="module")
def catalogue(root):
    return {r["source_id"]: r for r in pq.read_table(f"{root}/dump_sources.parquet").to_pylist()}


def test_approx_top_values_bounds(spark, root, lines):
    exact = Counter(r["value"] for r in lines if r["value"] is not None)
    n = sum(exact.values())
    got = {r.value: r.n_est for r in jobs.approx_top_values(spark, root).collect()}
    assert all(v in got for v, c in exact.items() if c >= 0.001 * n)
    assert all(exact[v] >= 0.0005 * n and abs(est - exact[v]) <= 0.0005 * n for v, est in got.items())


def test_approx_top_words_bounds(spark, root, lines):
    exact = Counter(w for r in lines if r["value"] is not None for w in r["value"].split(" "))
    t = sum(exact.values())
    got = {r.word: r.n_est for r in jobs.approx_top_words(spark, root).collect()}
    assert all(w in got for w, c in exact.items() if c >= 0.001 * t)
    assert all(exact[w] >= 0.0005 * t and abs(est - exact[w]) <= 0.0005 * t for w, est in got.items())


def test_approx_distinct_within_five_percent(spark, root):
    rows = pq.read_table(f"{root}/dump_lines.parquet").to_pylist()
    per = {}
    for r in rows:
        if r["value"] is not None:
            per.setdefault(r["source_id"], set()).add(r["value"])
            per.setdefault(None, set()).add(r["value"])
    got = {r.source_id: r.n_est for r in jobs.approx_distinct_values(spark, root).collect()}
    for key, vals in per.items():
        assert abs(got[key] - len(vals)) <= 0.05 * len(vals)


def _rank_ok(value, lens, target):
    ranks = [i + 1 for i, x in enumerate(lens) if x == value]
    return ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(lens)


def test_median_and_quantiles_rank_bounds(spark, root, lines):
    lens = sorted(len(r["value"]) for r in lines if r["value"] is not None)
    assert _rank_ok(jobs.length_median(spark, root).collect()[0].median_len, lens, len(lens) / 2)
    got = jobs.approx_length_quantiles(spark, root).collect()
    assert [r.p for r in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    assert all(_rank_ok(r.len_at, lens, r.p * len(lens)) for r in got)


def test_sample_size_and_rows(spark, root, lines):
    got = jobs.sample_lines(spark, root).collect()
    n, p = len(lines), 0.01
    assert abs(len(got) - p * n) <= 5 * math.sqrt(p * (1 - p) * n) + 1
    by_id = {r["line_id"]: r for r in lines}
    assert len({r.line_id for r in got}) == len(got)
    assert all(by_id[r.line_id]["value"] == r.value and by_id[r.line_id]["source_id"] == r.source_id for r in got)
    again = jobs.sample_lines(spark, root).collect()
    assert sorted(r.line_id for r in again) == sorted(r.line_id for r in got)


def _valid_utf8(b):
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def test_encoding_check_brute_force(spark, root, lines, catalogue):
    want = {sid: [0, 0, 0] for sid in catalogue}
    for r in lines:
        w = want.setdefault(r["source_id"], [0, 0, 0])
        w[0] += 1
        w[1] += any(b > 0x7F for b in r["raw"])
        w[2] += not _valid_utf8(r["raw"])
    got = {r.source_id: [r.n_lines, r.n_non_ascii, r.n_invalid_utf8] for r in jobs.encoding_check(spark, root).collect()}
    assert got == {k: v for k, v in want.items() if k in catalogue}


def test_redecode_brute_force(spark, root, lines, catalogue):
    got = {r.line_id: (r.value, r.changed) for r in jobs.redecode_values(spark, root).collect()}
    for r in lines:
        enc = (catalogue.get(r["source_id"]) or {}).get("encoding")
        if enc == "iso-8859-1":
            value = r["raw"].decode("latin-1")
        else:
            value = r["raw"].decode("utf-8") if _valid_utf8(r["raw"]) else None
        assert got[r["line_id"]] == (value, value != r["value"])


def _split(body):
    if body.startswith(b"\xef\xbb\xbf"):
        body = body[3:]
    if not body:
        return []
    parts = re.split(rb"\r\n|\r|\n", body)
    if body.endswith((b"\r", b"\n")):
        parts = parts[:-1]
    return parts


def test_raw_files_brute_force(spark, root, catalogue):
    files = pq.read_table(f"{root}/dump_files.parquet").to_pylist()
    read = {(r.file_id, r.line_no): (r.valid, r.value) for r in jobs.read_lines(spark, root).collect()}
    prof = {r.file_id: r for r in jobs.file_line_profile(spark, root).collect()}
    firsts = {}
    for f in sorted(files, key=lambda f: (f["received_at"], f["file_id"])):
        firsts.setdefault((f["path"], f["body"]), f["file_id"])
    ingested = {(r.file_id, r.line_no): r.value for r in jobs.ingest_files_to_lines(spark, root).collect()}
    want_ingested = {}
    for f in files:
        parts = _split(f["body"])
        latin1 = (catalogue.get(f["source_id"]) or {}).get("encoding") == "iso-8859-1"
        for i, p in enumerate(parts, 1):
            assert read[(f["file_id"], i)][0] == _valid_utf8(p)
            if _valid_utf8(p):
                assert read[(f["file_id"], i)][1] == p.decode("utf-8")
            if firsts[(f["path"], f["body"])] == f["file_id"] and (latin1 or _valid_utf8(p)):
                want_ingested[(f["file_id"], i)] = p.decode("latin-1") if latin1 else p.decode("utf-8")
        pr = prof[f["file_id"]]
        body = f["body"][3:] if f["body"].startswith(b"\xef\xbb\xbf") else f["body"]
        assert pr.n_lines == len(parts) and pr.n_empty == sum(1 for p in parts if p == b"")
        assert pr.n_crlf == body.count(b"\r\n")
        assert pr.n_cr == body.count(b"\r") - pr.n_crlf and pr.n_lf == body.count(b"\n") - pr.n_crlf
        assert pr.n_invalid == (0 if latin1 else sum(1 for p in parts if not _valid_utf8(p)))
    assert sum(len(_split(f["body"])) for f in files) == len(read)
    assert ingested == want_ingested
    streamed = {(r.file_id, r.line_no): r.value for r in jobs.stream_files_to_lines(spark, root).collect()}
    assert streamed == want_ingested


def test_screen_patterns_against_single_filters(spark, root):
    from pyspark.sql import functions as F
    from wordsift.operators import screening
    from wordsift.sources import tables
    good, bad = screening.split_valid(spark, screening.load_patterns(tables.read_screen_patterns(spark, root)))
    corpus = jobs.values_of(spark, root).cache()
    got = {r.pattern_id: r.n for r in jobs.screen_pattern_counts(spark, root).collect()}
    streamed = {r.pattern_id: r.n for r in jobs.stream_screen_pattern_counts(spark, root).collect()}
    assert set(got) == {p.pattern_id for p in good} and bad
    for p in good:
        assert got[p.pattern_id] == corpus.where(screening.matches(F.col("value"), p)).count() == streamed[p.pattern_id]
    pairs = Counter(r.pattern_id for r in jobs.screen_pattern_matches(spark, root).collect())
    assert all(pairs.get(pid, 0) == n for pid, n in got.items())
    corpus.unpersist()


def test_report_round_trip(spark, root):
    report = {(r.section, r.item, r.metric): r.amount for r in jobs.audit_report(spark, root).collect()}
    census = jobs.pattern_census(spark, root).collect()
    assert all(report[("pattern_census", r.rule, "n")] == r.n for r in census)
    hist = jobs.length_histogram(spark, root).collect()
    assert all(report[("length_histogram", str(r.len), "n")] == r.n for r in hist)
    top = jobs.top_word_containment(spark, root).collect()
    assert all(report[("top_words", r.word, "n_rows_containing")] == r.n_rows_containing for r in top)
    stats = jobs.length_stats(spark, root).collect()[0]
    assert report[("length_stats", "", "avg_len")] == pytest.approx(stats.avg_len)
    written = {r.name: r.n_rows for r in jobs.write_results(spark, root).collect()}
    assert written["pattern_census"] == 12 and written["char_position_matrix"] == 90
