"""Fragments of values: the commonest substrings, and the fewest that block most lines."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsift.functions.text import code_points

SHORTEST = 3
# Substrings that a task counts before it passes them on.
HELD = 1_000_000
# Candidates that one round of the block list looks at, and combinations of them that the driver holds.
CANDIDATES = 256
COMBINATIONS = 200_000


def _count_substrings(counts: DataFrame, shortest: int, longest: int, known: set[str] | None) -> DataFrame:
    """(substring, n_lines, n_values) of all substrings from ``shortest`` to ``longest`` code points.

    With ``known``, the frequent substrings one shorter than ``shortest``, only those
    that consist of known ones: no other can be frequent.
    """
    to = pa.schema([("substring", pa.string()), ("n_lines", pa.int64()), ("n_values", pa.int64())])
    size = shortest - 1

    def candidates(value: str) -> set[str]:
        found, end = set(), 0
        for start in range(len(value) - size):
            # The end of the run of known substrings that the one at ``start`` is in.
            end = max(end, start)
            while end + size <= len(value) and (known is None or value[end:end + size] in known):
                end += 1
            last = min(end - 1 + size, start + longest)
            found.update(value[start:stop] for stop in range(start + shortest, last + 1))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: Counter[str] = Counter()
        values: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(lines.keys(), pa.string()), pa.array(lines.values(), pa.int64()),
                                              pa.array([values[s] for s in lines], pa.int64())], schema=to)
            lines.clear()
            values.clear()
            return out

        for batch in batches:
            for value, n in zip(*(c.to_pylist() for c in batch.columns)):
                for substring in candidates(value):
                    lines[substring] += n
                    values[substring] += 1
                if len(lines) > HELD:
                    yield passed_on()
        yield passed_on()

    found = counts.select("value", "n").mapInArrow(run, "substring string, n_lines bigint, n_values bigint")
    return found.groupBy("substring").agg(F.sum("n_lines").alias("n_lines"), F.sum("n_values").alias("n_values"))


def frequent_substrings(counts: DataFrame, least_share: float = 0.001) -> DataFrame:
    """(substring, len, n_lines, n_values, share) of substrings that at least ``least_share`` of all lines hold.

    ``counts`` has (value, n).  Substrings have three or more code points and no
    greatest length.  One is left out if a longer one that contains it is on as
    many lines.  Each round counts lengths up to twice those before, built from frequent
    substrings only.  The frequent ones pass through the driver; there are at most
    1 / ``least_share`` times the substrings of an average line.
    """
    counts = counts.checkpoint()
    lines = counts.agg(F.sum("n")).first()[0] or 0
    frequent: dict[str, tuple[int, int]] = {}
    shortest, longest, known = SHORTEST, SHORTEST, None
    while lines:
        found = _count_substrings(counts, shortest, longest, known).where(F.col("n_lines") >= F.lit(least_share) * lines)
        frequent |= {r["substring"]: (r["n_lines"], r["n_values"]) for r in found.collect()}
        known = {s for s in frequent if len(s) == longest}
        if not known:
            break
        shortest, longest = longest + 1, 2 * longest
    covered = {part for s, (n, _) in frequent.items() for part in (s[1:], s[:-1]) if part in frequent and frequent[part][0] == n}
    rows = [(s, len(s), n, values, n / lines) for s, (n, values) in frequent.items() if s not in covered]
    return counts.sparkSession.createDataFrame(rows, "substring string, len int, n_lines bigint, n_values bigint, share double")


def _cover(combinations: list[tuple[list[str], int]], enough: int, limit: tuple[int, bytes]) -> list[tuple[str, int]]:
    """Substrings and the lines each adds, best first, while the best comes before ``limit``."""
    held: Counter[str] = Counter()
    places: dict[str, list[int]] = {}
    for i, (substrings, n) in enumerate(combinations):
        for s in substrings:
            held[s] += n
            places.setdefault(s, []).append(i)
    chosen, open_, blocked = [], [True] * len(combinations), 0
    while held and blocked < enough:
        best = min(held, key=lambda s: (-held[s], s.encode()))
        if not held[best] or (-held[best], best.encode()) >= limit:
            break
        chosen.append((best, held[best]))
        blocked += held[best]
        for i in places[best]:
            if open_[i]:
                open_[i] = False
                for s in combinations[i][0]:
                    held[s] -= combinations[i][1]
    return chosen


def smallest_blocklist(counts: DataFrame, share: float = 0.8) -> DataFrame:
    """(rank, substring, n_lines, n_new, n_blocked, share): substrings of three code points that block ``share`` of all lines.

    ``counts`` has (value, n).  Each entry is the one on most lines that no earlier
    entry blocks, ties by bytes.  The list ends early when nothing more can be blocked.

    A round takes the best candidates and counts the lines for each combination of
    them.  That is all it takes to choose entries in turn, up to the
    first that a substring outside the candidates could beat.  Where
    combinations are too many for the driver, the round takes fewer candidates.
    """
    v = F.col("value")
    parts = F.array_distinct(F.transform(F.sequence(F.lit(1), code_points(v) - 2), lambda i: F.substr(v, i, F.lit(3))))
    held = counts.where(code_points(v) >= 3).select(parts.alias("parts"), "n").checkpoint()
    totals = held.select(F.explode("parts").alias("substring"), "n").groupBy("substring").agg(F.sum("n").alias("n")).checkpoint()
    lines = counts.agg(F.sum("n")).first()[0] or 0
    enough = math.ceil(share * lines)
    if lines and (enough - 1) / lines >= share:  # the product was rounded up
        enough -= 1
    entries: list[tuple[str, int]] = []
    left, ranked = held, totals
    while (missing := enough - sum(n for _, n in entries)) > 0:
        best = [(r["substring"], r["n"]) for r in ranked.orderBy(F.desc("n"), "substring").limit(CANDIDATES + 1).collect()]
        most = min(CANDIDATES, len(best))
        while most:
            inside = F.array_intersect("parts", F.array(*(F.lit(s) for s, _ in best[:most])))
            met = left.select(F.array_sort(inside).alias("met"), "n").where(F.size("met") > 0).groupBy("met").agg(F.sum("n").alias("n"))
            rows = met.limit(COMBINATIONS + 1).collect()
            if len(rows) <= COMBINATIONS:
                break
            most //= 2
        limit = (-best[most][1], best[most][0].encode()) if most < len(best) else (0, b"")
        chosen = _cover([(r["met"], r["n"]) for r in rows], missing, limit) if most else []
        if not chosen:
            break
        entries += chosen
        left = left.where(~F.arrays_overlap("parts", F.array(*(F.lit(s) for s, _ in chosen)))).checkpoint()
        ranked = left.select(F.explode("parts").alias("substring"), "n").groupBy("substring").agg(F.sum("n").alias("n"))
    rows, blocked = [], 0
    for rank, (substring, new) in enumerate(entries, 1):
        blocked += new
        rows.append((rank, substring, new, blocked, blocked / lines))
    listed = counts.sparkSession.createDataFrame(rows, "rank int, substring string, n_new bigint, n_blocked bigint, share double")
    return listed.join(totals.withColumnRenamed("n", "n_lines"), "substring").select("rank", "substring", "n_lines", "n_new", "n_blocked", "share")
