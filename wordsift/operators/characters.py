"""Characters: which alphabet characters sit at which positions, and value shapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.functions.rules import SYMBOLS, count_lines
from wordsift.functions.text import char_class

# The profiled alphabet in its display order: letters, digits and 28 symbols.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789!@#$%^&*()_+-=.,<>?;:[]{}|\\/"
DEFAULT_POSITIONS = 8


def alphabet_table(spark: SparkSession, alphabet: str = ALPHABET) -> DataFrame:
    """(ch_order, ch) from 1, in alphabet order."""
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(alphabet)], "ch_order int, ch string")


def _positions(k: int) -> Column:
    """Array of (pos, ch) for the first ``k`` code points of the value."""
    v = F.col("value")
    return F.array(*[F.struct(F.lit(i).alias("pos"), F.substring(v, i + 1, 1).alias("ch")) for i in range(k)])


def char_position_counts(corpus: DataFrame, k: int = DEFAULT_POSITIONS, by: list[str] | None = None,
                         alphabet: str = ALPHABET, n: str | None = None) -> DataFrame:
    """(ch, pos, n): lines holding each alphabet character at each of the first ``k`` positions.

    Positions are numbered before the alphabet filter, so characters outside the
    alphabet still take their place.  At most ``k * len(alphabet)`` groups per key.
    The argument ``n`` names a column with the number of lines that a row stands for.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    keys = by or []
    cells = (corpus.where(F.col("value").isNotNull())
             .select(*keys, *([n] if n else []), F.inline(_positions(k)))
             .where(F.col("ch").isin(list(alphabet))))
    return cells.groupBy(*keys, "ch", "pos").agg(count_lines(n).alias("n"))


def char_position_matrix(corpus: DataFrame, k: int = DEFAULT_POSITIONS, alphabet: str = ALPHABET, n: str | None = None) -> DataFrame:
    """(ch_order, ch, pos_0 .. pos_{k-1}): every alphabet character by position, zeros filled."""
    counts = char_position_counts(corpus, k, alphabet=alphabet, n=n)
    wide = counts.groupBy("ch").pivot("pos", list(range(k))).agg(F.sum("n"))
    letters = alphabet_table(corpus.sparkSession, alphabet)
    return letters.join(wide, "ch", "left").select(
        "ch_order", "ch", *[F.coalesce(F.col(str(i)), F.lit(0)).cast("long").alias(f"pos_{i}") for i in range(k)])


def class_flags(v: Column, symbols: str = SYMBOLS) -> list[Column]:
    """has_lower, has_upper, has_digit, has_symbol, has_other for a value."""
    sym = char_class(symbols)
    other = "[^a-zA-Z0-9" + sym[1:]
    return [v.rlike("[a-z]").alias("has_lower"), v.rlike("[A-Z]").alias("has_upper"),
            v.rlike("[0-9]").alias("has_digit"), v.rlike(sym).alias("has_symbol"),
            v.rlike(other).alias("has_other")]


def composition_classes(corpus: DataFrame) -> DataFrame:
    """Lines per combination of character classes present in the value."""
    flags = corpus.where(F.col("value").isNotNull()).select(*class_flags(F.col("value")))
    return flags.groupBy(*flags.columns).agg(F.count(F.lit(1)).alias("n"))


def non_ascii_values(corpus: DataFrame) -> DataFrame:
    """Per source: non-null lines, lines with a non-ASCII character, lines with U+FFFD."""
    v = F.col("value")
    return corpus.groupBy("source_id").agg(
        F.count(v).alias("n_lines"),
        F.count_if(v.rlike("[^\\x00-\\x7F]")).cast("long").alias("n_non_ascii"),
        F.count_if(v.contains("\ufffd")).cast("long").alias("n_replacement"))


def value_mask(v: Column, symbols: str = SYMBOLS) -> Column:
    """Shape of a value: l lower, u upper, d digit, s symbol, o anything else, per code point."""
    lower = "abcdefghijklmnopqrstuvwxyz"
    src = lower + lower.upper() + "0123456789" + symbols
    dst = "l" * 26 + "u" * 26 + "d" * 10 + "s" * len(symbols)
    return F.regexp_replace(F.translate(v, src, dst), "[^luds]", "o")


def value_masks(corpus: DataFrame) -> DataFrame:
    """(mask, len, n, n_distinct): lines and distinct values per value shape.

    Two-level aggregation (by mask and value, then by mask) so that a frequent
    value collapses in the partial aggregation instead of crowding one task.
    """
    per_value = (corpus.where(F.col("value").isNotNull())
                 .select(value_mask(F.col("value")).alias("mask"), "value")
                 .groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n")))
    return per_value.groupBy("mask").agg(F.sum("n").cast("long").alias("n"),
                                         F.count(F.lit(1)).alias("n_distinct")).select(
        "mask", F.length("mask").alias("len"), "n", "n_distinct")


# Rows of a US keyboard, left to right; walks are runs of adjacent keys along a row.
KEYBOARD_ROWS = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm"]


def keyboard_walks_of(length: int = 3) -> list[str]:
    """Every run of ``length`` adjacent keys along a keyboard row, forwards then backwards."""
    forward = [row[i:i + length] for row in KEYBOARD_ROWS for i in range(len(row) - length + 1)]
    return forward + [w[::-1] for w in forward]


def keyboard_walks(corpus: DataFrame, length: int = 3) -> DataFrame:
    """(walk, n): lines holding each keyboard walk, letters compared case-insensitively (ASCII).

    All walks are counted in one aggregation over one scan.
    """
    lowered = F.translate(F.col("value"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    walks = keyboard_walks_of(length)
    agg = corpus.where(F.col("value").isNotNull()).select(lowered.alias("v")).agg(
        *[F.count_if(F.col("v").contains(w)).cast("long").alias(f"w{i}") for i, w in enumerate(walks)])
    rows = F.array(*[F.struct(F.lit(w).alias("walk"), F.col(f"w{i}").alias("n")) for i, w in enumerate(walks)])
    return agg.select(F.inline(rows))


# Character pools for the brute-force strength estimate: ASCII lower-case,
# ASCII upper-case, ASCII digits, the other 33 printable ASCII characters
# (space included), and any other code point.
STRENGTH_POOLS = (("[a-z]", 26), ("[A-Z]", 26), ("[0-9]", 10),
                  ("[\\x20-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7E]", 33), ("[^\\x20-\\x7E]", 128))
DEFAULT_BITS_WIDTH = 10


def strength_bits_of(v: Column) -> Column:
    """Estimated brute-force strength in bits: length in code points times log2 of the pool size.

    The pool is the sum of the sizes of the character pools the value draws
    from; the empty string has 0 bits.  Rounded to 9 decimals so that bin
    edges do not depend on the last bit of the logarithm.
    """
    pool = sum(F.when(v.rlike(pattern), F.lit(size)).otherwise(F.lit(0)) for pattern, size in STRENGTH_POOLS)
    bits = F.when(F.length(v) == 0, F.lit(0.0)).otherwise(F.length(v) * F.log2(pool))
    return F.round(bits, 9)


def strength_bits(corpus: DataFrame, width: int = DEFAULT_BITS_WIDTH, by: list[str] | None = None) -> DataFrame:
    """([by...], bits_lo, bits_hi, n, n_distinct): lines and distinct values per band of estimated strength.

    A band holds strengths in [bits_lo, bits_hi), ``width`` bits wide; only
    bands holding a value appear.  Lines are counted per value (within each
    ``by`` group) first, so a value repeated across much of the corpus
    collapses in the partial aggregation, and the strength is computed once
    per distinct value.
    """
    keys = list(by or [])
    per_value = (corpus.where(F.col("value").isNotNull())
                 .groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n")))
    band = (F.floor(strength_bits_of(F.col("value")) / width) * width).cast("int")
    return (per_value.select(*keys, band.alias("bits_lo"), "n")
            .groupBy(*keys, "bits_lo").agg(F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("n_distinct"))
            .select(*keys, "bits_lo", (F.col("bits_lo") + width).alias("bits_hi"), "n", "n_distinct"))
