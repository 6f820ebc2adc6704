"""Jobs over a folder of tables: each runs one operator on its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.llm import (byte_bpe, decontamination, hard_negatives, language_model, neighbours, pii, quality, repeats, simhash,
                          url_rules, warc, whitening)
from wordsift.llm.vectors import finite, fixed_point
from wordsift.plans.storage import new_folder
from wordsift.sources.tables import read_table


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and digests of the personal data in every document."""
    return pii.span_digests(pii.personal_data(read_table(spark, root, "documents")))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return simhash.fingerprint_rows(simhash.near_duplicates(read_table(spark, root, "documents")))


def find_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that stand earlier in the corpus."""
    return repeats.repeat_digests(repeats.without_repeats(read_table(spark, root, "documents")))


def find_benchmark_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return decontamination.benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of the corpus without a held-out seventh."""
    docs = read_table(spark, root, "documents")
    held_out = quality.held_out(F.col("doc_id"), 7, 2)
    model = language_model.train(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def encode_texts(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = byte_bpe.encode_documents(read_table(spark, root, "documents"), byte_bpe.multilingual_ranks())
    return byte_bpe.encoding_digests(encoded)


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return url_rules.judge_urls(read_table(spark, root, "pages"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside the held-out third."""
    return quality.quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the 16 components that explain most, one row for each."""
    vectors = read_table(spark, root, "embeddings").where(finite(F.col("embedding")))
    rows = vectors.select("vec_id", fixed_point(F.col("embedding"), 64, 1_000_000).alias("x"))
    whitened = whitening.whiten(rows, whitening.fit(rows))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return whitened.select("vec_id", "n", F.col("deviation").cast("bigint"), "identity_error", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """What deduplicated WARC archives of all pages hold for each page."""
    records = warc.archive_pages(read_table(spark, root, "pages"), new_folder(spark, "archives"))
    return records.select(
        warc.page_number("record_id").alias("page_id"), "payload_bytes", F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type", warc.page_number("refers_to").alias("refers_to"))


def mine_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Ten hard negatives for each of the five positives of every hundredth embedding; a seventh of the labels are wrong on purpose."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, root, "embeddings").where(finite(F.col("embedding")))
    rows = vectors.select("vec_id", label.alias("label"), fixed_point(F.col("embedding"), 256).alias("x"))
    return hard_negatives.mine(rows.where(F.col("vec_id") % 100 == 0), rows)
