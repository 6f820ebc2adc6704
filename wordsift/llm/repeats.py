"""Passages that repeat across documents, found by every run of ``WINDOW`` words.

Each window has a minimiser: of its runs of ``SEED_WORDS`` words, the one with the
least hash.  Equal windows have equal minimisers, and consecutive windows mostly
share theirs, so they travel as one packed string to the bucket of their
minimiser.  There the strings arrive sorted by document and place, and each window
counts as repeated if it was seen at an earlier one.

Most minimisers occur once in a corpus, and their windows can't repeat.  A first pass
over the hashes alone finds these, and only the other strings travel.  Where a
minimiser is so common that its strings would crowd a task, equal strings become one
first, and the windows of those left are counted one by one under 128-bit digests,
however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wordsift.llm.batches import arrow_schema, record_batch, rows_of, text_slices
from wordsift.llm.words import WordHashes

WINDOW = 20
SEED_WORDS = 5
# Strings of one minimiser that a task takes together: some 300 MB if no two of their windows are equal.
CROWD = 100_000
LAST_ID = (1 << 63) - 1
PLACES = "bucket bigint, twin bigint, start int, n int, times int"
STRINGS = "bucket bigint, doc bigint, twin bigint, start int, n int, digest binary, words binary"
# Windows of one string, the first under its digest; those after it also stand at an earlier place.
WINDOWS = "digest binary, doc bigint, twin bigint, start int, n int"
# Digests of windows that a task remembers, some 300 MB.
REMEMBERED = 1_000_000
# Windows that stand at an earlier place too: n of them, the first at start.
REPEATED = "doc bigint, twin bigint, start int, n int"


def packed_runs(words: list[bytes], hashes: WordHashes, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """The runs of consecutive windows that share a minimiser.

    For each: the minimiser, the first window, the number of windows, and how
    often the minimiser occurs in the whole text (a run may repeat its own windows).
    """
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 4
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    seeds = np.zeros(len(words) - SEED_WORDS + 1, np.uint64)
    for k in range(SEED_WORDS):
        seeds = (seeds ^ h[k:k + len(seeds)]) * np.uint64(0x9E3779B97F4A7C15)
        seeds ^= seeds >> np.uint64(29)
    # The least of each window's seeds, by joining ever longer spans.
    least, span, whole = seeds.copy(), 1, window - SEED_WORDS + 1
    while span < whole:
        step = min(span, whole - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    seeds.sort()
    times = np.searchsorted(seeds, least[start], "right") - np.searchsorted(seeds, least[start])
    return least[start].view(np.int64), start, np.diff(start, append=len(least)), times


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with ``doc``, the id to order by, and ``twin``, which tells rows with one id apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)).alias("doc"),
                       F.xxhash64("doc_id", text).alias("twin"), text.cast("binary").alias("text"))


def places(texts: DataFrame) -> DataFrame:
    """The minimiser of each run of windows, and where it is."""
    to = arrow_schema(PLACES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in text_slices(batches):
            found = [packed_runs(text.split(), hashes) for text in batch.column("text").to_pylist()]
            twins = np.repeat(batch.column("twin").to_numpy(), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[0] for f in found])), pa.array(twins),
                                              *(pa.array(np.concatenate([f[k] for f in found]), pa.int32()) for k in (1, 2, 3))], schema=to)

    return texts.select("twin", "text").mapInArrow(run, PLACES)


def strings(chosen: DataFrame) -> DataFrame:
    """The packed strings of each text's ``runs``, each with its minimiser, first window and number of windows, and a digest."""
    to = arrow_schema(STRINGS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            out = []
            for _, doc, twin, text, runs in rows_of(batch):
                words = text.split()
                for r in runs:
                    packed = b" ".join(words[r["start"]:r["start"] + r["n"] + WINDOW - 1])
                    out.append((r["bucket"], doc, twin, r["start"], r["n"], xxh3_128_digest(packed), packed))
            yield record_batch(out, to)

    return chosen.mapInArrow(run, STRINGS)


def windows_of(text: bytes) -> list[bytes]:
    """Every run of ``WINDOW`` words of a packed string."""
    words = text.split(b" ")
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    return [text[a:b - 1] for a, b in zip(starts, ends[WINDOW - 1:])]


def repeated_in_buckets(packed: DataFrame) -> DataFrame:
    """The windows of packed strings that also stand at an earlier place."""
    to = arrow_schema(REPEATED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for _, rows in groupby((row for batch in batches for row in rows_of(batch)), key=itemgetter(0)):
            first: dict[bytes, tuple[int, int]] = {}
            for _, doc, twin, start, text in rows:
                n = 0
                for at, window in enumerate(windows_of(text), start):
                    if first.setdefault(window, (doc, at)) != (doc, at):
                        n += 1
                    elif n:
                        out.append((doc, twin, at - n, n))
                        n = 0
                if n:
                    out.append((doc, twin, at + 1 - n, n))
            if len(out) > 100_000:
                yield record_batch(out, to)
                out = []
        yield record_batch(out, to)

    return packed.select("bucket", "doc", "twin", "start", "words").repartition("bucket").sortWithinPartitions("bucket", "doc", "start").mapInArrow(run, REPEATED)


def windows(strings: DataFrame) -> DataFrame:
    """The windows of distinct strings (``first``, ``words``).

    Of each window a task gives the earliest place it has, and runs of later ones as one
    row, however many strings share them.
    """
    to = arrow_schema(WINDOWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, tuple[int, int]] = {}
        for batch in batches:
            out = []
            for place, text in rows_of(batch):
                doc, twin, later = place["doc"], place["twin"], None
                for at, window in enumerate(windows_of(text), place["start"]):
                    digest = xxh3_128_digest(window)
                    if seen.get(digest, (doc, at)) < (doc, at):
                        later = later or (digest, at)
                        continue
                    if later:
                        out.append((later[0], doc, twin, later[1], at - later[1]))
                        later = None
                    seen[digest] = doc, at
                    out.append((digest, doc, twin, at, 1))
                if later:
                    out.append((later[0], doc, twin, later[1], at + 1 - later[1]))
                if len(seen) > REMEMBERED:
                    seen.clear()
            yield record_batch(out, to)

    return strings.select("first", "words").sortWithinPartitions("first").mapInArrow(run, WINDOWS)


def repeated_in_crowds(packed: DataFrame) -> DataFrame:
    """The same for any number of strings with one minimiser, by joins on digests of strings and of windows.

    Tasks keep one of equal strings before any words are shuffled, and one row for
    windows that they know to be repeated.
    """
    place = F.struct("doc", "start", "twin")
    earlier = (F.col("first.doc") != F.col("doc")) | (F.col("first.start") != F.col("start"))
    first = packed.groupBy("digest").agg(F.min(place).alias("first"), F.any_value("words").alias("words"))
    # All windows of a string that stands earlier as a whole do so too.
    again = packed.select("digest", "doc", "twin", "start", "n").join(first.select("digest", "first"), "digest").where(earlier)
    # Dealt out once, for finding the earliest as well as for comparing with it.
    found = windows(first).repartition("digest")
    earliest = found.groupBy("digest").agg(F.min(place).alias("first"))
    # A run of later windows begins with one that its task has at an earlier place, so the join finds all of it.
    single = found.join(earliest, "digest").where(earlier)
    return again.select("doc", "twin", "start", "n").unionByName(single.select("doc", "twin", "start", "n"))


def without_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Each row's ``doc_id``, ``n_words``, ``n_removed`` and the ``text`` of the words left, joined by a space.

    A word goes if it lies in a window of ``WINDOW`` words that also starts
    earlier: in a document with a smaller doc_id, or before in the same one.
    Documents without an id come last.  Equal rows with one id are one document
    seen twice and lose nothing to each other.  Null texts have no words.
    """
    texts = keyed(docs)
    found = places(texts)
    common = found.groupBy("bucket").agg(F.sum("times").alias("count")) \
        .where("count > 1")
    run = F.struct("bucket", "start", F.col("n"), (F.col("count") > crowd).alias("crowded"))
    runs = found.join(common, "bucket").groupBy("twin").agg(F.collect_set(run).alias("runs")).checkpoint()

    def packed(crowded: bool) -> DataFrame:
        chosen = runs.select("twin", F.filter("runs", lambda r: r["crowded"] == crowded).alias("runs")).where(F.size("runs") > 0)
        # With the same columns as below, so that the texts are shuffled once for all joins.
        return strings(texts.join(chosen, "twin").select("doc_id", "doc", "twin", "text", "runs"))

    repeated = repeated_in_buckets(packed(False))
    if not runs.where(F.exists("runs", lambda r: r["crowded"])).isEmpty():
        repeated = repeated.unionByName(repeated_in_crowds(packed(True)))
    lost = repeated.groupBy("twin").agg(F.collect_set(F.struct("doc", "start", "n")).alias("lost"))
    kept = texts.join(lost, "twin", "left").select("doc_id", "text", F.filter("lost", lambda x: x["doc"] == F.col("doc")).alias("lost"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_removed bigint, text string"
    to = arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            out = []
            for doc_id, text, lost in rows_of(batch):
                words = text.split()
                stays = words
                if lost:
                    gone = np.zeros(len(words), bool)
                    for run in lost:
                        gone[run["start"]:run["start"] + run["n"] + WINDOW - 1] = True
                    stays = [w for w, g in zip(words, gone.tolist()) if not g]
                out.append((doc_id, len(words), len(words) - len(stays), b" ".join(stays).decode()))
            yield record_batch(out, to)

    return kept.mapInArrow(cut, schema)


def repeat_digests(kept: DataFrame) -> DataFrame:
    """Numbers of words and the digest of the words left, per document."""
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
