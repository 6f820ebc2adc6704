"""Text quality: logistic regression over hashed word n-grams, fitted by follow-the-regularised-leader.

Tokens are words and runs of punctuation as written.  A text's features are the
shares of its tokens and token pairs, hashed into ``BUCKETS``; a word that comes
again right after, or after one token between, counts as a repetition whatever
the word is.  The score is the logistic function of a sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsift.llm.batches import arrow_schema, text_slices
from wordsift.llm.words import WordHashes

TOKENS = re.compile(r"\w+|[^\w\s]+").findall
BUCKETS = 1 << 18
REPEAT = BUCKETS - 1
# Labelled texts that the classifier is fitted on, at most (in expectation); scores are for every text.
TRAINING_ROWS = 12_000
ALPHA, BETA, L1, L2, EPOCHS = 0.5, 0.01, 1e-6, 1e-6, 3


def features(text: str | None, hashes: WordHashes) -> np.ndarray:
    """A bucket for each token, pair and repetition of the text."""
    tokens = TOKENS(text or "")
    h = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    pairs = (h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]) >> np.uint64(20)
    repeats = np.count_nonzero(h[1:] == h[:-1]) + np.count_nonzero(h[2:] == h[:-2])
    return np.concatenate([h % np.uint64(REPEAT), pairs % np.uint64(REPEAT), np.full(repeats, REPEAT, np.uint64)]).astype(np.int32)


def held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text leaves ``fold``; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """``quality`` and ``text`` of labelled documents outside the held-out fold, about ``most`` of them at most.

    Ids with several labels count as good if one of them is.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")


def fit(rows: DataFrame, epochs: int = EPOCHS) -> np.ndarray:
    """Weights of all buckets, the intercept last; zeros without rows.

    The features are made in parallel; one task takes the bounded sample in a
    fixed order and makes one update for each text.
    """
    to = arrow_schema("at bigint, quality int, buckets array<int>, shares array<float>")

    def hashed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in text_slices(batches):
            out = []
            for text in batch.column("text").to_pylist():
                found = features(text, hashes)
                buckets, counts = np.unique(found, return_counts=True)
                out.append((buckets, (counts / max(1, len(found))).astype(np.float32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("at"), batch.column("quality"), pa.array([x[0] for x in out], to.field(2).type),
                 pa.array([x[1] for x in out], to.field(3).type)], schema=to)

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [row for frame in frames for row in zip(frame["quality"], frame["buckets"], frame["shares"])]
        yield pd.DataFrame({"weights": [follow_leader(rows, epochs).astype(np.float32).tobytes()]})

    hashed = rows.select(F.xxhash64("doc_id").alias("at"), F.col("quality").cast("int").alias("quality"), "text") \
        .mapInArrow(hashed_rows, "at bigint, quality int, buckets array<int>, shares array<float>")
    found = hashed.repartition(1).sortWithinPartitions("at").mapInPandas(train, "weights binary").first()
    return np.frombuffer(found.weights, np.float32) if found else np.zeros(BUCKETS + 1, np.float32)


def follow_leader(rows: list[tuple], epochs: int) -> np.ndarray:
    """FTRL-proximal: each weight follows its own sum of gradients, with a rate that falls as they add up."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(epochs):
        for quality, buckets, shares in rows:
            at, x = np.append(buckets, BUCKETS), np.append(shares, 1.0)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - quality
            g = error * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    return weights(slice(None))


def scores(texts: list[str | None], weights: np.ndarray, hashes: WordHashes) -> np.ndarray:
    """A score from 0 to 1 for each text, higher for better ones; an empty or null text gets the intercept's."""
    found = (features(text, hashes) for text in texts)
    dots = np.array([weights[f].sum(dtype=float) / max(1, len(f)) for f in found]) + weights[BUCKETS]
    return 1 / (1 + np.exp(-np.clip(dots, -35, 35)))


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Each row's ``doc_id`` and ``score``."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    to = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in text_slices(batches):
            found = scores(batch.column("text").to_pylist(), shared.value, hashes)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], schema=to)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents, all columns, that score ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(training_rows(docs, labels)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in text_slices(batches):
            yield batch.filter(pa.array(scores(batch.column("text").to_pylist(), shared.value, hashes) >= least))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, whether it was ``held_out`` of training, its ``score`` and the ``predicted`` label."""
    scored = score(docs, fit(training_rows(docs, labels)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
