"""Byte-level BPE: texts to token ids and back, with the ranks of a published vocabulary.

A text is split by the vocabulary's pattern, and each piece is merged by
itself.  A segment tree over the piece's byte positions holds the rank of the
pair that begins at each live part; its root is the lowest rank, leftmost first.
A merge updates three leaves, so a piece of n bytes takes O(n log n) steps
however long it is.  The trees of all short pieces of a batch of texts are rows
of one array and take their next step together.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsift.llm.batches import arrow_schema, text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same split for texts in Latin letters, in a form that the quicker re module can run; other texts take SPLIT_PATTERN.
LATIN_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
NOT_LATIN = re.compile(r"[^\t\n\r -~\u00c0-\u024f]")
NO_PAIR = np.int64(1) << 62
# Longer pieces have a tree of their own and aren't remembered.
SHORT_BYTES = 64
# Distinct pieces whose ids a task remembers before it starts afresh.
KNOWN_PIECES = 500_000
# Trees that take their steps together; few enough for the processor's cache.
TREES = 1024
NOTHING = np.zeros(0, np.int64)


class BytePairEncoder:
    """Encodes and decodes with one rank per token; special tokens in a text are ordinary text."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split_any = regex.compile(pattern).findall
        self.split_latin = re.compile(LATIN_SPLIT).findall if pattern == SPLIT_PATTERN else self.split_any
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.span = max(ranks.values()) + 1
        # Every way to make a token of two others: left id * span + right id, sorted, and the token's rank.
        pairs = sorted((left * self.span + right, rank) for token, rank in ranks.items() for k in range(1, len(token))
                       if (left := ranks.get(token[:k])) is not None and (right := ranks.get(token[k:])) is not None)
        self.pairs, self.pair_ranks = np.array(pairs or [(-1, 0)], np.int64).T.copy()
        tokens = [b""] * self.span
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_ends = np.cumsum([len(t) for t in tokens])
        self.forget()

    @classmethod
    def from_file(cls, path: str) -> BytePairEncoder:
        """The encoder of a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def split(self, text: str) -> list[str]:
        return self.split_any(text) if NOT_LATIN.search(text) else self.split_latin(text)

    def forget(self) -> None:
        self.known = defaultdict()
        self.known.default_factory = self.known.__len__
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids end; null has none, like an empty text."""
        if len(self.known) > KNOWN_PIECES:
            self.forget()
        before = len(self.known)
        number = self.known.__getitem__
        numbers = [np.fromiter(map(number, self.split(text)), np.int64) if text else NOTHING for text in texts]
        at = np.concatenate([NOTHING, *numbers])
        self.learn([p.encode() for p in islice(self.known, before, None)])
        ids, ends = gather(self.ids, self.ends, at)
        ends = np.concatenate([[0], ends])[np.cumsum([len(x) for x in numbers], dtype=np.int64)]
        return ids, ends

    def learn(self, pieces: list[bytes]) -> None:
        """Append the ids of new pieces to the known ones."""
        if not pieces:
            return
        found: list[np.ndarray | list[int] | None] = [None] * len(pieces)
        by_size = defaultdict(list)
        for k, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                found[k] = (rank,)
            elif len(piece) > SHORT_BYTES:
                found[k] = merge(piece, self.ranks)
            else:
                by_size[1 << (len(piece) - 1).bit_length()].append(k)
        for size, group in by_size.items():
            for at in range(0, len(group), TREES):
                some = group[at:at + TREES]
                for k, ids in zip(some, self.merge_together([pieces[k] for k in some], size)):
                    found[k] = ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, lengths.sum())])
        self.ends = np.concatenate([self.ends, np.cumsum(lengths) + (self.ends[-1] if len(self.ends) else 0)])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of parts; NO_PAIR where they make no token. A negative part is none."""
        key = left * self.span + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_PAIR)

    def merge_together(self, pieces: list[bytes], size: int) -> Iterator[list[int]]:
        """Ids of pieces of up to ``size`` bytes, a power of two: one segment tree in each row, a merge in each per step."""
        n = len(pieces)
        raw = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(n, size)
        length = np.fromiter(map(len, pieces), np.int64, n)
        place = np.arange(size)
        # One column more on each side: the part before the first and the one after the last are none.
        part = np.full((n, size + 1), -1, np.int64)
        part[:, :size] = np.where(place < length[:, None], self.of_byte[raw], -1)
        after = np.tile(np.minimum(np.arange(1, size + 2), size), (n, 1))
        before = np.tile(np.arange(-1, size), (n, 1))
        tree = np.full((n, 2 * size), NO_PAIR)
        rank = self.rank(part[:, :size], part[:, 1:])
        tree[:, size:] = np.where(rank < NO_PAIR, rank * size + place, NO_PAIR)
        width = size
        while width > 1:
            tree[:, width // 2:width] = np.minimum(tree[:, width:2 * width:2], tree[:, width + 1:2 * width:2])
            width //= 2

        def put(rows: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
            k = at + size
            tree[rows, k] = value
            while k[0] > 1:
                value = np.minimum(value, tree[rows, k ^ 1])
                k = k >> 1
                tree[rows, k] = value

        rows = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(rows):
            top = tree[rows, 1]
            i = top % size
            gone = after[rows, i]
            end = after[rows, gone]
            part[rows, i] = top // size
            part[rows, gone] = -1
            after[rows, i] = end
            before[rows, end] = i
            put(rows, gone, np.full(len(rows), NO_PAIR))
            rank = self.rank(part[rows, i], part[rows, end])
            put(rows, i, np.where(rank < NO_PAIR, rank * size + i, NO_PAIR))
            j = before[rows, i]
            left, j = rows[j >= 0], j[j >= 0]
            if len(left):
                rank = self.rank(part[left, j], part[left, after[left, j]])
                put(left, j, np.where(rank < NO_PAIR, rank * size + j, NO_PAIR))
            rows = rows[tree[rows, 1] < NO_PAIR]
        live = part[:, :size] >= 0
        ids, ends = part[:, :size][live].tolist(), np.cumsum(live.sum(axis=1)).tolist()
        return (ids[a:b] for a, b in zip([0, *ends], ends))

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts in one array, and where each text's bytes end."""
        data, token_ends = gather(self.token_bytes, self.token_ends, ids)
        return data, np.concatenate([[0], token_ends])[ends]


def gather(values: np.ndarray, ends: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` numbered ``at``, one after the other, and where each ends; run k ends at ``ends[k]``."""
    lengths = np.diff(ends, prepend=0)[at]
    to = np.cumsum(lengths)
    return values[np.repeat(ends[at] - to, lengths) + np.arange(to[-1] if len(to) else 0)], to


def merge(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece of any length after merging the lowest-ranked pair, leftmost first, until none is left."""
    n, none = len(data), int(NO_PAIR)
    get = ranks.get
    size = 1 << (n - 1).bit_length()
    # A leaf holds rank * size + position, so that the least value is also the leftmost.
    tree = [none] * (2 * size)
    for i in range(n - 1):
        rank = get(data[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for k in range(size - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])
    after = list(range(1, n + 1))  # where the part that begins here ends
    before = list(range(-1, n))  # where the part before the one that begins here begins

    def put(at: int, rank: int | None) -> None:
        k = size + at
        value = none if rank is None else rank * size + at
        while k and tree[k] != value:
            tree[k] = value
            k >>= 1
            value = min(tree[2 * k], tree[2 * k + 1])

    while n > 1 and tree[1] != none:
        i = tree[1] % size
        gone = after[i]
        end = after[i] = after[gone]
        before[end] = i
        put(gone, None)
        put(i, get(data[i:after[end]]) if end < n else None)
        if before[i] >= 0:
            put(before[i], get(data[before[i]:end]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[data[i:after[i]]])
        i = after[i]
    return ids


@lru_cache(maxsize=4)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a rank file, read once in each Python process."""
    return BytePairEncoder.from_file(path)


def multilingual_ranks(folder: str | None = None) -> str:
    """Path of the multilingual rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Each row's ``doc_id``, the token ``ids`` of its whole text and the bytes ``decoded`` from those ids.

    ``ranks`` is the path of a rank file that every executor has.  A null text
    counts as empty; an empty one has no ids.  Repeated rows stay, and other
    columns are neither read nor returned.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary"
    to = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks)
        for batch in text_slices(batches):
            ids, ends = bpe.encode(batch.column("text").to_pylist())
            data, data_ends = bpe.decode(ids, ends)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int32()))
            decoded = pa.Array.from_buffers(pa.binary(), len(ends), [
                None, pa.py_buffer(np.append(0, data_ends).astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists.cast(to.field("ids").type), decoded], schema=to)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Number of ids, digest of the comma-joined decimal ids and digest of the decoded bytes, per document."""
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
