"""An n-gram language model of the corpus, and the probability that it gives to texts.

The distinct words are counted first and numbered.  The model then holds contexts,
which are runs of words shorter than its order, and the words that follow each.
A context's number is made of those of its words, and a follower's of its context's
place and its word, so the followers of a context are neighbours and a search looks
only among them.  All are kept as ``SortedNumbers``.  Probabilities and the weights
of shorter contexts are quantised to a byte each.

A context belongs to one shard with all its followers, so a shard is complete in
itself, and even a very common word or pair brings it no more than the vocabulary.
Tasks count the n-grams of their texts and send each shard its counts as a packed block.
Tasks build the shards side by side and write them to the shared folder; when scoring,
tasks map these files into memory and read only the parts that they need.

An n-gram's probability is its discounted share of its context, plus what the
context leaves over times the probability after the shorter context.  Every n-gram
counts, also those that occur once.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wordsift.llm.batches import arrow_schema, text_slices
from wordsift.llm.succinct import SortedNumbers
from wordsift.llm.words import WordHashes
from wordsift.plans.storage import new_folder

ORDER = 3
DISCOUNT = 0.75
# Characters of training text for each shard of the model.
SHARD_CHARS = 16_000_000
# Tokens that a task counts before it hands the counts on.
COUNT_TOKENS = 4_000_000
# A probability p is stored as the whole number next to -STEPS * log10(p).
STEPS = 20


def tokens(texts: list[bytes | None], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text followed by an end token, and where each text begins."""
    words, starts = [], []
    for text in texts:
        starts.append(len(words))
        words += (text or b"").lower().split()
        words.append(b" ")  # no word has a blank
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    return (h >> np.uint64(1)).astype(np.int64), np.array(starts, np.int64)


def contexts(words: np.ndarray, n: int, base: int) -> np.ndarray:
    """The number of each run of ``n`` words, different for all runs of any length until it needs more than 63 bits."""
    size = max(0, len(words) - n + 1)
    key = words[:size]
    for k in range(1, n):
        key = (key + 1) * base + words[k:k + size] & (1 << 63) - 1
    return key


def shard_of(key: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each context, in the smallest type, which sorts quickest."""
    return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(shards)).astype(np.min_scalar_type(shards))


def token_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of the tokens of many texts at a time, and the place of each one's text."""
    hashes, parts, size = WordHashes(), [], 0

    def joined() -> tuple[np.ndarray, np.ndarray]:
        sizes = np.concatenate([np.diff(starts, append=len(h)) for h, starts in parts])
        return np.concatenate([h for h, _ in parts]), np.repeat(np.arange(len(sizes)), sizes)

    for batch in text_slices(batches):
        parts.append(tokens(batch.column("text").to_pylist(), hashes))
        size += len(parts[-1][0])
        if size > COUNT_TOKENS:
            yield joined()
            parts, size = [], 0
    if parts:
        yield joined()


def count_words(texts: DataFrame) -> DataFrame:
    """How often each token occurs, by its hash; a row's ``n`` is a part of the count."""
    schema = "word bigint, n bigint"
    to = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for h, _ in token_runs(batches):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.unique(h, return_counts=True)], schema=to)

    return texts.mapInArrow(run, schema)


def summed(context: np.ndarray, after: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """The distinct contexts, and for each follower its context's place, its word and its count, all in order."""
    own, node = np.unique(context, return_inverse=True)
    pair = node << 32 | after
    if n is None:
        pair, n = np.unique(pair, return_counts=True)
    else:
        order = np.argsort(pair)
        pair = pair[order]
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        pair, n = pair[first], np.add.reduceat(n[order], first)
    return own, pair >> 32, pair & (1 << 32) - 1, n


def packed(columns: np.ndarray) -> bytes:
    """Rows of whole numbers, compressed with bytes of the same weight side by side."""
    return pa.compress(columns.view(np.uint8).reshape(*columns.shape, 8).transpose(0, 2, 1).tobytes(), codec="zstd", asbytes=True)


def unpacked(block: bytes, rows: int, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(block, 8 * rows * size, codec="zstd"), np.uint8).reshape(rows, 8, size)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def count_grams(texts: DataFrame, vocabulary: Vocabulary, order: int, shards: int) -> DataFrame:
    """Packed blocks for each shard: contexts of up to ``order`` - 1 tokens as steps from one to the next, followers, and parts of their counts."""
    schema = "shard bigint, size bigint, block binary"
    to = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for h, text in token_runs(batches):
            words, _ = vocabulary.look_up(h)
            for n in range(1, order):
                inside = np.flatnonzero(text[:-n] == text[n:])
                own, node, after, counts = summed(contexts(words, n, vocabulary.base)[inside], words[inside + n])
                shard = shard_of(own, shards)[node]
                by_shard = np.argsort(shard, kind="stable")
                found, first = np.unique(shard[by_shard], return_index=True)
                for k, a, b in zip(found.tolist(), first.tolist(), [*first[1:].tolist(), len(shard)]):
                    at = by_shard[a:b]
                    block = packed(np.stack([np.diff(own[node[at]], prepend=0), after[at], counts[at]]))
                    yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([b - a]), pa.array([block])], schema=to)

    return texts.mapInArrow(run, schema)


def quantised(p: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-STEPS * np.log10(np.maximum(p, 1e-30))), 0, 255).astype(np.uint8)


def restored(codes: np.ndarray) -> np.ndarray:
    return 10.0 ** (codes / -STEPS)


def word_levels(table: pa.Table) -> list[dict[str, np.ndarray]]:
    """The arrays of a shard's words, with their counts."""
    word, n = (table[c].to_numpy() for c in ("word", "n"))
    order = np.argsort(word)
    return [{"n": n[order]} | SortedNumbers.of(word[order]).arrays]


def gram_levels(table: pa.Table, base: int) -> list[dict[str, np.ndarray]]:
    """The arrays of a shard's contexts and of their followers."""
    parts = [unpacked(block.as_py(), 3, size.as_py()) for block, size in zip(table["block"], table["size"])]
    own, node, after, n = summed(np.concatenate([np.cumsum(p[0]) for p in parts]), *(np.concatenate([p[k] for p in parts]) for k in (1, 2)))
    share = (n - DISCOUNT) / np.bincount(node, n)[node]
    left = 1 - np.bincount(node, share)
    return [{"left": quantised(left)} | SortedNumbers.of(own).arrays,
            {"share": quantised(share)} | SortedNumbers.of(node * base + after).arrays]


@dataclass(frozen=True)
class Shard:
    """One shard's words, or its contexts (level 0) and their followers (level 1), as files in ``folder``."""

    folder: str

    def save(self, levels: list[dict[str, np.ndarray]]) -> None:
        os.makedirs(self.folder)
        for k, level in enumerate(levels):
            for name, array in level.items():
                np.save(os.path.join(self.folder, f"{k}-{name}.npy"), array)

    def array(self, level: int, name: str) -> np.ndarray:
        path = os.path.join(self.folder, f"{level}-{name}.npy")
        try:
            return np.asarray(np.load(path, mmap_mode="r"))
        except ValueError:  # an empty array can't be mapped
            return np.load(path)

    def keys(self, level: int) -> SortedNumbers:
        return SortedNumbers(*(self.array(level, name) for name in ("high", "zeros", "low")))


@dataclass(frozen=True)
class Vocabulary:
    """Where the shards of the distinct tokens are (None: empty), the number of the first one in each, and how many tokens there are in all."""

    folders: tuple[str | None, ...]
    firsts: tuple[int, ...]
    distinct: int
    tokens: int

    @property
    def base(self) -> int:
        return self.distinct | 1

    @cached_property
    def shards(self) -> list[Shard | None]:
        return [Shard(f) if f else None for f in self.folders]

    def look_up(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's number (-1: unknown) and count."""
        asked, back = np.unique(h, return_inverse=True)
        number, counts = np.full(len(asked), -1), np.zeros(len(asked), np.int64)
        for own, first, at in zip(self.shards, self.firsts, split((asked % len(self.shards)).astype(np.min_scalar_type(len(self.shards))), len(self.shards))):
            if own is not None and len(at):
                place = own.keys(0).find(asked[at])
                at, place = at[place >= 0], place[place >= 0]
                number[at], counts[at] = first + place, own.array(0, "n")[place]
        return number[back], counts[back]


@dataclass(frozen=True)
class LanguageModel:
    """The numbered words of the training corpus, and where the shards of the contexts are (None: no context fell to it)."""

    vocabulary: Vocabulary
    folders: tuple[str | None, ...]
    order: int

    @property
    def tokens(self) -> int:
        return self.vocabulary.tokens

    @property
    def distinct(self) -> int:
        return self.vocabulary.distinct

    @cached_property
    def shards(self) -> list[Shard | None]:
        return [Shard(f) if f else None for f in self.folders]

    def probabilities(self, h: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count in training, and its probability after the tokens before it in its text."""
        words, counts = self.vocabulary.look_up(h)
        p = (counts + 1) / (self.tokens + self.distinct + 1)
        if self.order == 1:
            return counts, p
        share, left = np.zeros((self.order, len(h))), np.ones((self.order, len(h)))
        ends = np.repeat(np.append(starts[1:], len(h)), np.diff(starts, append=len(h)))
        unknown = np.concatenate([[0], np.cumsum(words < 0)])
        # Contexts of known words that a token follows.
        begins = [np.flatnonzero((np.arange(len(h) - n) + n < ends[:-n]) & (unknown[n:-1] == unknown[:-n - 1])) if len(h) > n else np.zeros(0, np.int64)
                  for n in range(1, self.order)]
        key = np.concatenate([contexts(words, n, self.vocabulary.base)[at] for n, at in enumerate(begins, 1)])
        size = np.repeat(range(1, self.order), [len(at) for at in begins])
        after = np.concatenate(begins) + size
        for own, at in zip(self.shards, split(shard_of(key, len(self.shards)), len(self.shards))):
            if own is None or not len(at):
                continue
            node = search(own.keys(0), key[at])
            at, node = at[node >= 0], node[node >= 0]
            left[size[at], after[at]] = restored(own.array(0, "left")[node])
            known = words[after[at]] >= 0
            at, node = at[known], node[known]
            node = search(own.keys(1), node * self.vocabulary.base + words[after[at]])
            at, node = at[node >= 0], node[node >= 0]
            share[size[at], after[at]] = restored(own.array(1, "share")[node])
        for n in range(1, self.order):
            p = share[n] + left[n] * p
        return counts, p


def split(shard: np.ndarray, shards: int) -> list[np.ndarray]:
    """The places of each shard's entries."""
    order = np.argsort(shard, kind="stable")
    bounds = np.cumsum(np.bincount(shard, minlength=shards)).tolist()
    return [order[a:b] for a, b in pairwise([0, *bounds])]


def search(keys: SortedNumbers, values: np.ndarray) -> np.ndarray:
    distinct, back = np.unique(values, return_inverse=True)
    return keys.find(distinct)[back]


def shared_path(uri: str) -> str:
    """The path at which tasks open files of the shared folder; it has to be mounted on every machine."""
    scheme, colon, path = uri.partition(":")
    if not colon:
        return uri
    if scheme != "file":
        raise ValueError(f"the model's files are memory-mapped: spark.checkpoint.dir has to be a mounted folder, not {scheme}:")
    return "/" + path.lstrip("/")


def write_shards(rows: DataFrame, levels: Callable[[pa.Table], list[dict[str, np.ndarray]]], folder: str) -> dict[int, Row]:
    """Make each ``shard`` of the rows in one task; returns where it is, how many entries it has and the sum of their counts."""
    schema = "shard bigint, folder string, size bigint, total bigint"
    to = arrow_schema(schema)

    def build(table: pa.Table) -> pa.Table:
        made = levels(table)
        # A task that runs again writes a folder of its own.
        own = os.path.join(folder, uuid.uuid4().hex)
        Shard(own).save(made)
        return pa.table([[table["shard"][0].as_py()], [own], [len(made[0]["low"])], [int(made[0]["n"].sum()) if "n" in made[0] else None]], schema=to)

    return {row.shard: row for row in rows.groupBy("shard").applyInArrow(build, schema).collect()}


def train(docs: DataFrame, order: int = ORDER, shard_chars: int = SHARD_CHARS) -> LanguageModel:
    """The model of the ``text`` of all rows; null texts are empty."""
    folder = shared_path(new_folder(docs.sparkSession, "language-model"))
    shards = math.ceil((docs.agg(F.sum(F.length("text"))).first()[0] or 1) / shard_chars)
    texts = docs.select(F.col("text").cast("string").cast("binary").alias("text"))
    # Dealt out by shard once: the sums and the shards are made where the counts arrive.
    words = count_words(texts).withColumn("shard", F.col("word") % shards).repartition("shard")
    built = write_shards(words.groupBy("shard", "word").agg(F.sum("n").alias("n")), word_levels, folder)
    sizes = [built[k].size if k in built else 0 for k in range(shards)]
    vocabulary = Vocabulary(tuple(built[k].folder if k in built else None for k in range(shards)),
                            tuple(accumulate(sizes[:-1], initial=0)), sum(sizes), sum(row.total for row in built.values()))
    base = vocabulary.base
    grams = write_shards(count_grams(texts, vocabulary, order, shards), lambda table: gram_levels(table, base), folder) if order > 1 else {}
    return LanguageModel(vocabulary, tuple(grams[k].folder if k in grams else None for k in range(shards)), order)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each row's ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Scores are log10 probabilities of the whole text with its end: ``base_score``
    from counts of single tokens, ``score`` from the model.  An empty or null text
    has the end token alone.  Repeated rows stay.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, n_known bigint, base_score double, score double"
    to = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in text_slices(batches):
            h, starts = tokens(batch.column("text").to_pylist(), hashes)
            counts, p = model.probabilities(h, starts)
            base = np.log10((counts + 1) / (model.tokens + model.distinct + 1))
            ends = [*starts.tolist(), len(h)]
            sums = [[float(x[a:b].sum()) for a, b in pairwise(ends)] for x in (base, np.log10(p))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ends)), pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)), *map(pa.array, sums)], schema=to)

    return docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(run, schema)
