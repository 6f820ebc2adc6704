"""A training corpus from raw documents: filter, deduplicate, decontaminate, mask and encode.

Each stage takes what the one before it kept, written as Parquet and read again,
so that a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.llm import byte_bpe, decontamination, pii, quality, simhash
from wordsift.plans.storage import new_folder, write_table
from wordsift.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return quality.good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put its kind in the place of each piece of personal data; ``n_chars`` counts the new text."""
    masked = pii.mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, their number, and the text that they decode to."""
    encoded = byte_bpe.encode_documents(docs, byte_bpe.multilingual_ranks())
    return encoded.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [("quality", keep_good_texts), ("near_duplicates", drop_near_duplicates), ("benchmark", drop_benchmark_copies),
          ("personal_data", mask_personal_data), ("tokens", encode_tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is a folder under the session's shared one."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
