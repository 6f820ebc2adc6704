"""Hard negatives: for an anchor, near rows with another label, but not as near as its positives.

The score is the inner product of whole-number vectors (``vectors.fixed_point``).
Most rows are ruled out without it.  Each vector is rotated by a Hadamard matrix
with random signs and stored as four one-bit codes, each of what the codes before
leave over, with the code's alignment to what it stands for.  Bit counts of an
anchor's binary digits against these codes estimate the score.  By Cauchy and
Schwarz, the norms of what both sides leave over bound the estimate's error.  The
bound always holds, so only rows whose interval reaches a wanted score are scored,
and the result is exact.

Anchors and rows are packed into blocks of bounded size in the shared checkpoint
folder, and one job compares all pairs of a block of anchors and a block of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordsift.llm.batches import arrow_schema, record_batch
from wordsift.llm.vectors import by_size

BLOCK_ROWS = 2048
ANCHOR_ROWS = 512
# Rows that one task holds besides the block at hand, once there are more blocks than cores.
TASK_ROWS = 1 << 17
CODES = 4
DIGITS = 6


def rotate(x: np.ndarray) -> np.ndarray:
    """Rows times a Hadamard matrix with random signs, padded with zeros; exact, and longer by the root of the new size."""
    size = 1 << (x.shape[1] - 1).bit_length() if x.shape[1] else 1
    u = np.zeros((len(x), size))
    u[:, :x.shape[1]] = x * np.random.default_rng(x.shape[1]).choice([-1, 1], x.shape[1])
    step = 1
    while step < size:
        pairs = u.reshape(len(x), -1, 2, step)
        u = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
        step *= 2
    return u


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """The last axis as 64-bit words, filled up with zeros."""
    room = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    room[..., :bits.shape[-1]] = bits
    return np.packbits(room, axis=-1).view(np.uint64)


@dataclass
class Codes:
    """One-bit codes of rotated vectors: ``bits`` by code and row, and the ``alignment`` of each.

    ``length`` is the norm of what the codes describe, ``rest`` of what they leave over.
    """

    bits: np.ndarray
    alignment: np.ndarray
    length: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> Codes:
        u = rotate(x)
        left, bits, alignment = u, [], []
        for _ in range(CODES):
            positive = left >= 0
            bits.append(positive)
            alignment.append(np.abs(left).mean(axis=1))
            left = left - np.where(positive, 1, -1) * alignment[-1][:, None]
        return cls(pack_bits(np.array(bits)), np.array(alignment), np.linalg.norm(u - left, axis=1), np.linalg.norm(left, axis=1))


@dataclass
class Asked:
    """A rotated anchor as binary digits: part ``i`` is near ``low + step * number[i]``."""

    digits: np.ndarray
    low: float
    step: float
    total: float
    size: int
    length: float
    rest: float

    @classmethod
    def of(cls, u: np.ndarray) -> Asked:
        low, top = float(u.min()), (1 << DIGITS) - 1
        step = (float(u.max()) - low) / top or 1.0
        number = np.rint((u - low) / step).astype(int)
        digits = pack_bits((number >> np.arange(DIGITS)[:, None] & 1).astype(bool))
        rest = np.linalg.norm(u - low - step * number)
        return cls(digits, low, step, float(number.sum()), len(u), float(np.linalg.norm(u)), float(rest))

    def interval(self, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the anchor's inner product with each coded vector."""
        common = np.bitwise_count(codes.bits & self.digits[:, None, None]).sum(axis=-1, dtype=np.int64)
        within = np.tensordot(1 << np.arange(DIGITS), common, 1)  # the numbers where the code's bit is set
        ones = np.bitwise_count(codes.bits).sum(axis=-1, dtype=np.int64)
        products = self.low * (2 * ones - self.size) + self.step * (2 * within - self.total)
        estimate = (codes.alignment * products).sum(axis=0)
        error = self.rest * codes.length + self.length * codes.rest
        error += 1e-9 * self.length * (codes.length + codes.rest) + 1e-9  # rounding
        return (estimate - error) / self.size, (estimate + error) / self.size


def first(k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids, ties by smaller id."""
    if len(scores) > 4 * k:
        near = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[near], ids[near]
    order = np.lexsort([ids, -scores])[:k]
    return scores[order], ids[order]


def pack(rows: DataFrame, most: int) -> DataFrame:
    """Rows in blocks of up to ``most`` vectors of one size, with their codes."""
    schema = "size int, ids binary, labels binary, x binary, bits binary, alignment binary, length binary, rest binary, bands array<array<array<bigint>>>"
    to = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                for part, x in by_size(batch.slice(at, most), "x"):
                    if x.size and float(np.abs(x.astype(float)).max()) ** 2 * x.shape[1] >= 2.0 ** 62:
                        raise ValueError("the inner products of these vectors do not fit a bigint")
                    codes = Codes.of(x)
                    arrays = [part.column(c).to_numpy() for c in ("vec_id", "label")] + [x, codes.bits, codes.alignment, codes.length, codes.rest]
                    yield record_batch([(x.shape[1], *(np.ascontiguousarray(a).tobytes() for a in arrays), part.column("bands").to_pylist())], to)

    return rows.mapInArrow(run, schema).checkpoint()


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, Codes]:
    ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
    n = len(ids)
    codes = Codes(np.frombuffer(row["bits"], np.uint64).reshape(CODES, n, -1), np.frombuffer(row["alignment"]).reshape(CODES, n),
                  np.frombuffer(row["length"]), np.frombuffer(row["rest"]))
    return ids, labels, np.frombuffer(row["x"], np.int64).reshape(n, row["size"]), codes


def nearest_in_bands(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each anchor and each of its bands, the ``k`` rows with the highest scores in the band.

    Both are tables made by ``pack``; ``band`` is the place in the anchor's ``bands``,
    which are pairs of a lowest and a highest score.  Other rows than the anchor
    take part, either those with its label or those with another one.
    """
    schema = "anchor_id bigint, band int, vec_id bigint, score bigint"
    to = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for asked, block in zip(*(batch.column(c).to_pylist() for c in ("asked", "block"))):
                if asked["size"] == block["size"]:
                    compare(asked, block, found)
        out = [(anchor, band, i, score) for (anchor, band), best in found.items() for score, i in zip(*(a.tolist() for a in best))]
        for at in range(0, len(out), 10_000):
            yield record_batch(out[at:at + 10_000], to)

    def compare(asked: dict, block: dict, found: dict) -> None:
        ids, labels, x, codes = unpack(block)
        anchor_ids, anchor_labels, anchor_x, _ = unpack(asked)
        for anchor, label, vector, u, bands in zip(anchor_ids.tolist(), anchor_labels.tolist(), anchor_x, rotate(anchor_x), asked["bands"]):
            fits = ((labels == label) == same_label) & (ids != anchor)
            at = np.flatnonzero(fits)
            if not len(at):
                continue
            low, high = (bound[at] for bound in Asked.of(u).interval(codes))
            wanted = np.zeros(len(at), bool)
            for band, (least, most) in enumerate(bands):
                best = found.get((anchor, band))
                floor = best[0][-1] if best and len(best[0]) == k else least
                sure = low[(low >= least) & (high <= most)]
                if len(sure) >= k:  # so many rows of the band score at least this much
                    floor = max(floor, np.partition(sure, -k)[-k])
                wanted |= (high >= max(floor, least)) & (low <= most)
            at = at[wanted]
            scores = x[at] @ vector
            for band, (least, most) in enumerate(bands):
                inside = (scores >= least) & (scores <= most)
                if inside.any():
                    own = scores[inside], ids[at[inside]]
                    if (anchor, band) in found:
                        own = tuple(np.concatenate(pair) for pair in zip(found[anchor, band], own))
                    found[anchor, band] = first(k, *own)

    def whole(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.struct(*table.columns).alias(name))

    pairs = whole(anchors, "asked").crossJoin(whole(rows, "block"))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id"))
    return pairs.mapInArrow(run, schema).withColumn("rank", rank).where(F.col("rank") <= k)


def mine(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """For each anchor and positive, its hard negatives, hardest first.

    Both tables have ``vec_id``, ``label`` and ``x`` (``array<bigint>``); further columns are
    left out.  An anchor's positives are the ``positives`` other rows of its label
    with the highest scores, its negatives the first ``negatives`` rows with other labels whose score is
    from ``least`` to ``most`` percent of the positive's.  Ties go to the smaller id.

    Rows with a null take no part, repeated rows count once, and vectors of
    different sizes are never compared.  An anchor without positives, or a
    positive without negatives, gives no row.
    """
    def clean(table: DataFrame, bands: Column) -> DataFrame:
        return table.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "x", bands.cast("array<array<bigint>>").alias("bands")).dropna(
            subset=["vec_id", "label", "x"])

    every = F.array(F.array(F.lit(-2 ** 62), F.lit(2 ** 62)))
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    partitions = max(1, math.ceil(n / TASK_ROWS), min(cores, math.ceil(n / BLOCK_ROWS)))
    packed = pack(clean(rows, F.array()).repartition(partitions, "vec_id").distinct(), BLOCK_ROWS)
    # Tasks compare partitions in pairs, so the anchors are kept in few.
    asked = clean(anchors, every).distinct()
    parts = max(1, math.ceil(asked.count() / TASK_ROWS))
    near = nearest_in_bands(pack(asked.coalesce(parts), ANCHOR_ROWS), packed, positives, True).select(
        "anchor_id", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    # Whole numbers throughout: a score s is in the band if least * p <= 100 * s <= most * p.
    def hundredths(score: Column) -> Column:
        return F.call_function("div", score - F.pmod(score, F.lit(100)), F.lit(100))

    p = F.col("positive_score")
    band = F.array(-hundredths(-p * least), hundredths(p * most))
    bands = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("band", band.alias("limits")))).alias("found"))
    ready = asked.drop("bands").join(bands, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "x", F.col("found.limits").alias("bands"))
    far = nearest_in_bands(pack(ready.coalesce(parts), ANCHOR_ROWS), packed, negatives, False)
    return near.join(far.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}), ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
