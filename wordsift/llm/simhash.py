"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits: bit b is set where more than half of the text's
shingles have bit b set in their hash.  Texts are near duplicates when their
fingerprints differ in few bits, and so are texts linked by a chain of such.

Close pairs are found by pigeonhole: a fingerprint is cut into blocks, two more
than the bits that may differ, so a close pair agrees in at least two of them.
Equal pairs of blocks are joined and the candidates' distance is checked.  A pair
of blocks that very many fingerprints share isn't expanded into all its pairs.
There, each fingerprint names all centres within half of the allowed distance:
two fingerprints share a centre exactly where they are close, so linking each to
the least one that names the same centre connects the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wordsift.llm.batches import arrow_schema, text_slices
from wordsift.operators.components import components

SEED = 42
# Fingerprints that may share a pair of blocks and still be joined pair by pair.
CROWD = 40


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Signed 64-bit fingerprint of the words between ASCII white space, in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        parts = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
        n = len(words) - shingle + 1
    else:
        parts, n = [b" ".join(words)], 1
    counts = np.zeros(64, np.int64)
    hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), np.uint64, n)
    for at in range(0, n, 1 << 16):
        counts += np.unpackbits(hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Each row's ``doc_id`` with its ``fingerprint``; a null text, like one without words, has 0."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint"
    to = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [fingerprint(text or b"", shingle) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], schema=to)

    return docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(run, schema)


def block_masks(max_bits: int) -> list[int]:
    """Signed masks of all pairs of blocks, ``max_bits`` + 2 blocks in all."""
    cuts = [64 * k // (max_bits + 2) for k in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def flips(max_bits: int) -> list[int]:
    """Signed masks of every set of up to half of ``max_bits`` bits."""
    masks = [sum(1 << b for b in bits) for r in range(max_bits // 2 + 1) for bits in combinations(range(64), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _longs(values: list[int]) -> Column:
    return F.array(*(F.lit(v).cast("bigint") for v in values))


def links(prints: DataFrame, max_bits: int = 2, crowd: int = CROWD) -> DataFrame:
    """Edges ``u``, ``v`` that connect the distinct ``fingerprint`` values up to ``max_bits`` apart.

    Both differ in at most ``max_bits`` bits, and any two such values are
    connected through others that are as close.  ``max_bits`` is even.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = block_masks(max_bits)
    keyed = prints.select("fingerprint", F.posexplode(_longs(masks)).alias("pair", "mask")).select(
        "fingerprint", "pair", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("block"))
    shared = keyed.groupBy("pair", "block").agg(F.count("*").alias("n")).where("n > 1")
    keyed = keyed.join(shared, ["pair", "block"])
    few = keyed.where(F.col("n") <= crowd).select("pair", "block", "fingerprint")
    other = few.select("pair", "block", F.col("fingerprint").alias("v"))
    close = F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits
    joined = few.withColumnRenamed("fingerprint", "u").join(other, ["pair", "block"]).where(F.col("u") < F.col("v"))
    named = keyed.where(F.col("n") > crowd).select("fingerprint").distinct().select(
        "fingerprint", F.explode(_longs(flips(max_bits))).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre"))
    least = named.groupBy("centre").agg(F.min("fingerprint").alias("u"), F.count("*").alias("n")).where("n > 1")
    crowded = named.join(least, "centre").select("u", F.col("fingerprint").alias("v")).where("u <> v")
    return joined.select("u", "v").unionByName(crowded).where(close).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Each row's ``doc_id``, ``fingerprint`` and ``component_id``: the smallest doc_id that links reach.

    Exact copies share a fingerprint and so a component.  Texts without words
    (null ones too) have fingerprint 0 and form a group like any other.
    Repeated rows stay; a component whose rows all lack a doc_id has a null id.
    The fingerprints are written once to the shared checkpoint folder.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents, all columns, with one row left of each group of near duplicates.

    It is the one with the smallest doc_id, rows without one last; among equal
    ids the smallest hash of the text decides, and of equal rows one stays.
    """
    free = "_" + max(docs.columns, key=len)  # longer than any of the documents' own columns
    names, nth = [free + "_id", free + "_text_hash"], free + "_nth"
    keyed = docs.withColumns(dict(zip(names, (F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)), F.xxhash64("text")))))
    groups = near_duplicates(keyed.select(F.struct(*names).alias("doc_id"), "text"), shingle, max_bits)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id.*").distinct()
    row = F.row_number().over(Window.partitionBy(*names).orderBy(*names))
    return keyed.join(kept, names, "left_semi").withColumn(nth, row).where(F.col(nth) == 1).select(*docs.columns)


def fingerprint_rows(found: DataFrame) -> DataFrame:
    """The same rows with the fingerprint as 16 lower-case hex digits."""
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
