"""Training documents that hold benchmark items, exact, edited or paraphrased.

Short word sequences of each item are the seeds.  Where a document holds a seed,
however common, the words around it are aligned with the item (Smith-Waterman); an
alignment that scores enough of a perfect one is a match.  No alignment is made where
too few of the item's words stand around the seed to reach that score, so common
phrases cost little and hide nothing.  Each document is judged by itself: how often a
copy stands in the corpus makes no difference.

The benchmark is taken in blocks of bounded size: each is sent to all tasks, and
the documents are read and never shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsift.llm.batches import arrow_schema, record_batch, text_slices

WORDS = re.compile(r"\w+").findall
SEED_WORDS = 3
# Share of a perfect alignment's score from which an item counts as contained.
MIN_SCORE = 0.5
# Words that an alignment has to be worth besides; an item with no more words than this has to stand there whole.
MIN_WORDS = 6
MISMATCH, GAP = 0.5, 0.5
# Characters of benchmark text that are sent to the tasks at once.
BLOCK_CHARS = 2_000_000

Seed = tuple[str, ...]


def words_of(text: str | None) -> list[str]:
    return WORDS((text or "").lower())


def seeds_of(words: list[str], n: int = SEED_WORDS) -> Iterator[Seed]:
    """Every run of ``n`` words, in order."""
    return zip(*(words[k:] for k in range(n)))


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int]:
    """Score of the best local alignment as a share of a perfect one, and the index of its last word in ``words``."""
    slope = np.arange(len(words)) * GAP
    above = np.zeros(len(words) + 1)
    best, last = 0.0, 0
    for word in item:
        cell = np.maximum(above[:-1] + np.where(words == word, 1.0, -MISMATCH), above[1:] - GAP)
        above[1:] = np.maximum.accumulate(np.maximum(cell, 0) + slope) - slope
        k = int(above.argmax())
        if above[k] > best:
            best, last = float(above[k]), k - 1
    return best / len(item), last


class Items:
    """Benchmark items with the seeds that lead to them."""

    def __init__(self, items: list[tuple[int, list[str]]], n: int = SEED_WORDS):
        self.n, self.items = n, items
        self.number: dict[str, int] = {}
        self.words = [np.array([self.number.setdefault(w, len(self.number)) for w in words]) for _, words in items]
        self.places = defaultdict(list)
        for k, (_, words) in enumerate(items):
            for at, seed in enumerate(seeds_of(words, n)):
                self.places[seed].append((k, at))

    def find(self, words: list[str], least: float) -> list[tuple[int, float, int, int]]:
        """The items in a document: id, score, first word and the one after the last, of the best alignment of each."""
        places = self.places
        around = defaultdict(list)
        for at, seed in enumerate(seeds_of(words, self.n)):
            if seed in places:
                for k, offset in places[seed]:
                    size = len(self.words[k])
                    around[k].append((max(0, at - offset - size // 4 - 2), at - offset + size + size // 4 + 2))
        found = []
        for k, spans in around.items():
            item, own = self.items[k]
            enough = max(least, min(1.0, MIN_WORDS / len(own)))
            near = [(a, b) for a, b in joined(spans) if most_score(own, words[a:b]) >= enough]
            score, start, end = max((self._best(k, words, a, b) for a, b in near), default=(-1.0, 0, 0))
            if score >= enough:
                found.append((item, round(score, 6), start, end))
        return found

    def _best(self, k: int, words: list[str], start: int, end: int) -> tuple[float, int, int]:
        item, near = self.words[k], np.array([self.number.get(w, -1) for w in words[start:end]])
        score, last = align(item, near)
        first = last - align(item[::-1], near[last::-1])[1]
        return score, start + first, start + last + 1


def most_score(item: list[str], words: list[str]) -> float:
    """A score that no alignment of the item with these words exceeds: the share of its words that are among them."""
    return sum(map(set(words).__contains__, item)) / len(item)


def joined(spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Overlapping spans made one."""
    spans.sort()
    start, end = spans[0]
    for a, b in spans:
        if a > end:
            yield start, end
            start, end = a, b
        end = max(end, b)
    yield start, end


def item_blocks(benchmark: DataFrame, n: int = SEED_WORDS) -> Iterator[list[tuple[int, list[str]]]]:
    """The items in blocks of about ``BLOCK_CHARS``; items with the same words count once, under the smallest id.

    Items with fewer than ``n`` words, or without an id, are left out: too little to tell a copy.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("item_id"))
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    for block in range(blocks):
        least: dict[tuple[str, ...], int] = {}
        for row in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect():
            words = tuple(words_of(row.text))
            if len(words) >= n:
                least[words] = min(row.item_id, least.get(words, row.item_id))
        yield sorted((item, list(words)) for words, item in least.items())


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least: float = MIN_SCORE) -> DataFrame:
    """A row for each document and benchmark item in it: ``doc_id``, ``item_id``, ``score``, ``start`` and ``end``.

    ``start`` and ``end`` (exclusive) count the document's words, which are runs
    of letters, digits and underscores in lower case.  A null or empty text
    matches nothing; repeated rows give repeated matches.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id bigint, score double, start int, end int"
    to = arrow_schema(schema)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    out = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = Items(shared.value)
            for batch in text_slices(batches):
                ids, texts = (batch.column(c).to_pylist() for c in ("doc_id", "text"))
                yield record_batch([(doc_id, *match) for doc_id, text in zip(ids, texts)
                                    for match in known.find(words_of(text), least)], to)

        out = out.unionByName(texts.mapInArrow(run, schema))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least: float = MIN_SCORE) -> DataFrame:
    """The documents, all columns, that hold no benchmark item."""
    out = docs
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = Items(shared.value)
            for batch in text_slices(batches):
                clean = [not known.find(words_of(text), least) for text in batch.column("text").to_pylist()]
                yield batch.filter(pa.array(clean, pa.bool_()))

        out = out.mapInArrow(run, docs.schema)
    return out
