"""Whole jobs compared with figures that plain Python works out from the same table."""

import re
from collections import Counter, defaultdict
from datetime import date
from hashlib import sha1
from itertools import combinations
from statistics import mean, stdev

import pyarrow.parquet as pq
import pytest

from wordsift.functions.rules import SYMBOLS
from wordsift.plans import guessing_jobs, jobs

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789!@#$%^&*()_+-=.,<>?;:[]{}|\\/"
KINDS = [("a", "z"), ("A", "Z"), ("0", "9")]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def lines(root):
    rows = pq.read_table(f"{root}/dump_lines.parquet").to_pylist()
    return list({r["line_id"]: r for r in rows}.values())


@pytest.fixture(scope="module")
def known(lines):
    return [r for r in lines if r["value"] is not None]


def check(df, want):
    """The rows of ``df`` are the given ones, whatever their order."""
    got = sorted((tuple(r) for r in df.collect()), key=str)
    assert len(got) == len(want)
    for a, b in zip(got, sorted(want, key=str)):
        assert a == tuple(pytest.approx(x) if isinstance(x, float) else x for x in b)


def month(r):
    return date(r["seen_at"].year, r["seen_at"].month, 1)


def local(moment):
    return moment.replace(tzinfo=None)


def by(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


def ranked(counts):
    return sorted(counts, key=lambda v: (-counts[v], v.encode()))


def rules(v):
    """The rules that a value matches; a pattern may end before one final line end."""
    if v is None:
        return set()
    symbol, other = any(c in SYMBOLS for c in v), {"has_" + part for part in ("abc", "123", "012", "qwe", "asd") if part in v}
    ends = {v, re.sub("(\r\n|[\n\r\x85\u2028\u2029])\\Z", "", v)}
    whole = [e for e in ends if e and not re.search("[\n\r\x85\u2028\u2029]", e)]
    found = {
        "digits_only": any(re.fullmatch("[0-9]+", e) for e in ends), "letters_only": any(re.fullmatch("[A-Za-z]+", e) for e in ends), "has_symbol": symbol,
        "alnum_and_symbol": bool(whole) and symbol and bool(re.search("[A-Za-z0-9]", v)),
        "length_1_5": any(len(e) <= 5 for e in whole), "length_6_8": any(6 <= len(e) <= 8 for e in whole),
        "meets_policy": any(len(e) >= 8 for e in whole) and symbol and all(re.search(p, v) for p in ("[a-z]", "[A-Z]", "[0-9]")),
    }
    return {name for name, holds in found.items() if holds} | other


RULES = ["digits_only", "letters_only", "has_symbol", "alnum_and_symbol", "length_1_5", "length_6_8", "has_abc", "has_123", "has_012", "has_qwe", "has_asd",
         "meets_policy"]


def passes(p, v):
    kinds = [any(a <= c <= b for c in v) for a, b in KINDS] + [any(c in (SYMBOLS if p["symbols"] is None else p["symbols"]) for c in v)]
    needs = [p["need_lower"], p["need_upper"], p["need_digit"], p["need_symbol"]]
    return (p["min_len"] <= len(v) and (p["max_len"] is None or len(v) <= p["max_len"]) and all(k for k, need in zip(kinds, needs) if need)
            and (p["min_classes"] is None or sum(kinds) >= p["min_classes"]))


def test_corpus(spark, root, lines):
    check(jobs.load_corpus(spark, root), [(r["line_id"], r["source_id"], r["batch_id"], r["line_no"], r["value"]) for r in lines])


def test_lengths_by_source(spark, root, lines, known):
    sizes = {s: [len(r["value"]) for r in rows if r["value"] is not None] for s, rows in by(lines, lambda r: r["source_id"]).items()}
    check(jobs.length_stats_by_source(spark, root), [
        (s, len(n), min(n, default=None), max(n, default=None), float(mean(n)) if n else None, float(stdev(n)) if len(n) > 1 else None) for s, n in sizes.items()])
    check(jobs.length_histogram_by_source(spark, root), [(*k, n) for k, n in Counter((r["source_id"], len(r["value"])) for r in known).items()])


def test_patterns_by_source_and_month(spark, root, lines):
    found = {r["line_id"]: rules(r["value"]) for r in lines}
    count = lambda rows, rule: sum(rule in found[r["line_id"]] for r in rows)
    check(jobs.pattern_census_by_source(spark, root), [(s, rule, count(rows, rule)) for s, rows in by(lines, lambda r: r["source_id"]).items() for rule in RULES])
    check(jobs.pattern_census_by_month(spark, root), [(m, rule, len(rows), count(rows, rule)) for m, rows in by(lines, month).items() for rule in RULES])


def test_characters_by_source(spark, root, lines, known):
    cells = Counter((r["source_id"], c, i) for r in known for i, c in enumerate(r["value"][:8]) if c in ALPHABET)
    check(jobs.char_position_counts_by_source(spark, root), [(*k, n) for k, n in cells.items()])
    values = {s: [r["value"] for r in rows if r["value"] is not None] for s, rows in by(lines, lambda r: r["source_id"]).items()}
    check(jobs.non_ascii_values(spark, root), [(s, len(vs), sum(not v.isascii() for v in vs), sum("\ufffd" in v for v in vs)) for s, vs in values.items()])


def test_policies(spark, root, lines, known):
    policies = pq.read_table(f"{root}/policy_candidates.parquet").to_pylist()
    public = {r["sha1"].lower() for r in pq.read_table(f"{root}/breached_values.parquet").to_pylist()}
    n_pass = lambda p, rows: sum(passes(p, r["value"]) for r in rows if r["value"] is not None)
    size = lambda rows: sum(r["value"] is not None for r in rows)
    check(jobs.policy_pass_by_source(spark, root).select("policy_id", "source_id", "n_lines", "n_pass"), [
        (p["policy_id"], s, size(rows), n_pass(p, rows)) for p in policies for s, rows in by(lines, lambda r: r["source_id"]).items()])
    check(jobs.policy_pass_by_month(spark, root).select("policy_id", "month", "n_lines", "n_pass", "share"), [
        (p["policy_id"], m, len(rows), n_pass(p, rows), n_pass(p, rows) / len(rows)) for p in policies for m, rows in by(known, month).items()])
    want = []
    for p in policies:
        counts = Counter(r["value"] for r in known if passes(p, r["value"]))
        n, leaked = counts.total(), sum(c for v, c in counts.items() if sha1(v.encode()).hexdigest() in public)
        guessed = sum(c for _, c in counts.most_common(1000))
        want.append((p["policy_id"], p["name"], n, leaked, leaked / n if n else None, guessed, guessed / n if n else None))
    check(guessing_jobs.policy_guess_resistance(spark, root), want)


def test_common_values(spark, root, lines, known):
    counts, sources = Counter(r["value"] for r in known), {v: {r["source_id"] for r in rows} for v, rows in by(known, lambda r: r["value"]).items()}
    top = ranked(counts)[:20]
    check(jobs.top_values(spark, root), [(i, v, counts[v], len(sources[v])) for i, v in enumerate(top, 1)])
    own = {s: Counter(r["value"] for r in rows) for s, rows in by(known, lambda r: r["source_id"]).items()}
    check(jobs.top_values_by_source(spark, root), [(s, i, v, c[v]) for s, c in own.items() for i, v in enumerate(ranked(c)[:10], 1)])
    check(jobs.duplicate_values(spark, root), [(v, n, len(sources[v])) for v, n in counts.items() if n > 1])
    check(jobs.distinct_value_count(spark, root), [(len(lines), len(lines) - len(known), len(counts))])
    pairs = [(a, b, len(own[a].keys() & own[b].keys()), len(own[a]), len(own[b])) for a, b in combinations(sorted(own), 2)]
    check(jobs.source_overlap(spark, root), [(*p, p[2] / (p[3] + p[4] - p[2])) for p in pairs if p[2]])

    def variant(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    near = {v: [w for w in counts if variant(v, w)] for v in top}
    check(jobs.top_value_variants(spark, root), [(i, v, counts[v], len(near[v]), sum(counts[w] for w in near[v])) for i, v in enumerate(top, 1)])


def test_first_sightings(spark, root, lines, known):
    want = []
    for v, rows in by(known, lambda r: r["value"]).items():
        first = min(rows, key=lambda r: (r["seen_at"], r["line_id"]))
        want.append((v, local(first["seen_at"]), first["line_id"], first["source_id"], len(rows), len({r["source_id"] for r in rows})))
    check(jobs.value_first_seen(spark, root), want)
    batches, seen, want = by(lines, lambda r: r["batch_id"]), set(), []
    for start, batch in sorted((min(r["seen_at"] for r in rows), b) for b, rows in batches.items()):
        values = {r["value"] for r in batches[batch]} - {None}
        want.append((batch, batches[batch][0]["source_id"], local(start), len(batches[batch]), len(values), len(values - seen)))
        seen |= values
    check(jobs.new_values_per_batch(spark, root), want)


def test_digits(spark, root, known):
    stems = defaultdict(list)
    for r in known:
        if found := re.fullmatch("(.*[^0-9])([0-9]+)", r["value"], re.DOTALL):
            stems[found[2]].append(found[1])
    check(jobs.trailing_digit_suffixes(spark, root), [(s, len(found), len(set(found))) for s, found in stems.items()])
    places = {"ddmmyyyy": (4, 8, 2, 0), "mmddyyyy": (4, 8, 0, 2), "yyyymmdd": (0, 4, 4, 6), "ddmmyy": (4, 6, 2, 0), "mmddyy": (4, 6, 0, 2), "yymmdd": (0, 2, 2, 4)}
    dates = defaultdict(list)
    for r in known:
        for layout, (a, b, m, d) in places.items():
            if re.fullmatch("[0-9]{%d}" % len(layout), v := r["value"]):
                year = int(v[a:b]) if b - a == 4 else int(v[a:b]) + (2000 if v[a:b] < "30" else 1900)
                try:
                    date(year, int(v[m:m + 2]), int(v[d:d + 2]))
                except ValueError:
                    continue
                if 1900 <= year <= 2029:
                    dates[year, layout].append(v)
    check(guessing_jobs.date_like_values_by_year(spark, root), [(*k, len(found), len(set(found))) for k, found in dates.items()])
