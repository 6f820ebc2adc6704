"""The source catalogue: label hygiene, per-source profiles, and encodings.

The catalogue has one row per acquired list, so it is small; the per-line work
(encoding checks, re-decoding, profiles) is done on the lines and only then
joined to the catalogue, with the catalogue broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordsift.functions.text import code_points
from wordsift.sources.corpus import distinct_lines

# A catalogue larger than this is joined by shuffle instead of broadcast.
MAX_BROADCAST_SOURCES = 100_000
LATIN1 = "iso-8859-1"


def sized_broadcast(df: DataFrame, limit: int = MAX_BROADCAST_SOURCES) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows, else unchanged."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def normal_label(label) -> F.Column:
    """Label with surrounding space, tab, LF and CR removed and ASCII letters lower-cased."""
    trimmed = F.regexp_replace(label, "^[ \\t\\n\\r]+|[ \\t\\n\\r]+\\z", "")
    return F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def source_label_conflicts(sources: DataFrame) -> DataFrame:
    """Sources whose label is untrimmed, differs only in case, or clashes with another's."""
    norm = sources.select("source_id", "label", normal_label(F.col("label")).alias("norm_label"))
    counted = norm.withColumn("n_same_norm", F.count(F.lit(1)).over(Window.partitionBy("norm_label")))
    untrimmed = F.col("label").rlike("^[ \\t\\n\\r]|[ \\t\\n\\r]\\z")
    issue = (F.when(untrimmed, F.lit("untrimmed"))
             .when(F.col("label") != F.col("norm_label"), F.lit("case"))
             .otherwise(F.lit("clash")))
    flagged = counted.where((F.col("label") != F.col("norm_label")) | (F.col("n_same_norm") > 1))
    return flagged.select("source_id", "label", "norm_label", issue.alias("issue"),
                          F.col("n_same_norm").cast("long"))


def source_profile(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per catalogued source: lines, nulls, empties, distinct values, mean length, top share.

    Per-value counts are aggregated by (source_id, value) first; the hot value of
    a hot source is then one row, so the second level is small.
    """
    corpus = distinct_lines(lines, "source_id", "value")
    per_value = (corpus.groupBy("source_id", "value").agg(F.count(F.lit(1)).alias("n"))
                 .select("source_id", "value", "n", code_points("value").alias("len")))
    v = F.col("value")
    prof = per_value.groupBy("source_id").agg(
        F.sum("n").cast("long").alias("n_lines"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.coalesce(F.sum(F.when(v == "", F.col("n"))), F.lit(0)).cast("long").alias("n_empty"),
        F.count(v).alias("n_distinct"),
        (F.sum(F.col("len") * F.col("n")) / F.sum(F.when(v.isNotNull(), F.col("n")))).alias("avg_len"),
        F.max(F.when(v.isNotNull(), F.col("n"))).alias("top_n"))
    cat = sources.select("source_id", "label")
    out = cat.join(prof, "source_id", "left")
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("long")
    return out.select(
        "source_id", "label", n_lines.alias("n_lines"),
        F.coalesce("n_null", F.lit(0)).cast("long").alias("n_null"),
        F.coalesce("n_empty", F.lit(0)).cast("long").alias("n_empty"),
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
        F.col("avg_len").cast("double"),
        (F.col("top_n") / F.col("n_lines")).cast("double").alias("top_share"))


def is_valid_utf8(raw) -> F.Column:
    """True when the bytes are well-formed UTF-8 (overlong forms and surrogates are not)."""
    return F.is_valid_utf8(raw.cast("string"))


def decode_as(raw, encoding) -> F.Column:
    """The bytes decoded by the declared encoding: Latin-1 byte per character, else strict UTF-8.

    UTF-8 that is not well formed decodes to null rather than to guessed text.
    """
    as_utf8 = F.when(is_valid_utf8(raw), raw.cast("string"))
    return F.when(F.lower(encoding) == LATIN1, F.decode(raw, "ISO-8859-1")).otherwise(as_utf8)


def encoding_check(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Per catalogued source: its declared encoding, lines, lines with high bytes, invalid UTF-8 lines."""
    raw = F.col("raw")
    per_line = distinct_lines(lines, "source_id",
                              F.decode(raw, "ISO-8859-1").rlike("[^\\x00-\\x7F]").alias("high"),
                              (~is_valid_utf8(raw)).alias("invalid"))
    counts = per_line.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("high").cast("long").alias("n_non_ascii"),
        F.count_if("invalid").cast("long").alias("n_invalid_utf8"))
    out = sources.select("source_id", "encoding").join(counts, "source_id", "left")
    return out.select("source_id", "encoding", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                                  for c in ["n_lines", "n_non_ascii", "n_invalid_utf8"]])


def redecode_values(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """(line_id, source_id, value, changed): each line re-decoded by its source's declared encoding."""
    enc = sized_broadcast(sources.select("source_id", "encoding"))
    value = decode_as(F.col("raw"), F.col("encoding"))
    decoded = lines.join(enc, "source_id", "left").select("line_id", "source_id", value.alias("new"), "value")
    # Only the new text is shuffled to remove copies, not the bytes and the stored text.
    return distinct_lines(decoded, "source_id", F.col("new").alias("value"),
                          (~F.col("new").eqNullSafe(F.col("value"))).alias("changed"))
