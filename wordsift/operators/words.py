"""Words: the pieces of a value split at single spaces.

Word counting is a generate-then-aggregate plan: ``explode`` runs inside the
scan's code-generated stage and the partial aggregation absorbs frequent words
(even a word on a third of all lines) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordsift.functions.rules import count_lines
from wordsift.functions.text import words

DEFAULT_TOP = 20


def explode_words(corpus: DataFrame) -> DataFrame:
    """(line_id, pos, word): one row per piece of each non-null value, from pos 0."""
    return corpus.select("line_id", F.posexplode(words("value")).alias("pos", "word"))


def word_counts(corpus: DataFrame, by: list[str] | None = None, drop_empty: bool = False, n: str | None = None) -> DataFrame:
    """(word, n): occurrences of each word, repeats within a line included.

    Here and below, the argument ``n`` names a column with the number of lines that a row stands for.
    """
    keys = by or []
    w = corpus.select(*keys, *([n] if n else []), F.explode(words("value")).alias("word"))
    if drop_empty:
        w = w.where(F.col("word") != "")
    return w.groupBy(*keys, "word").agg(count_lines(n).alias("n"))


def _ranked_top(counts: DataFrame, item: str, k: int) -> DataFrame:
    """The first ``k`` rows by n descending then item ascending, numbered from 1.

    ``orderBy().limit()`` plans as a distributed top-k; the window then numbers
    at most ``k`` rows.
    """
    top = counts.orderBy(F.col("n").desc(), F.col(item).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(item).asc()))
    return top.select(rank.cast("int").alias("rank"), item, F.col("n").cast("long"))


def top_words(corpus: DataFrame, k: int = DEFAULT_TOP, drop_empty: bool = False, n: str | None = None) -> DataFrame:
    """(rank, word, n): the ``k`` most frequent words; ties by word in code-point order."""
    return _ranked_top(word_counts(corpus, drop_empty=drop_empty, n=n), "word", k)


def top_word_containment(corpus: DataFrame, k: int = DEFAULT_TOP, drop_empty: bool = False, n: str | None = None) -> DataFrame:
    """(rank, word, n, n_rows_containing): lines holding each top word as a substring.

    A theta join against a broadcast of the ``k`` top words (bounded by ``k``):
    each line is tested against each word once, ``k`` tests per line.  Both uses
    of the corpus drop null values first, so Spark deduplicates the lines once.
    """
    lines = corpus.where(F.col("value").isNotNull())
    top = top_words(lines, k, drop_empty, n)
    hits = (lines.join(F.broadcast(top.select("word")), F.col("value").contains(F.col("word")))
            .groupBy("word").agg(count_lines(n).alias("n_rows_containing")))
    return (top.join(hits, "word", "left")
            .select("rank", "word", "n", F.coalesce("n_rows_containing", F.lit(0)).cast("long")
                    .alias("n_rows_containing")))


def top_per_group(counts: DataFrame, group: str, item: str, k: int) -> DataFrame:
    """(group, rank, item, n): the first ``k`` items of each group by n desc, item asc.

    A ``row_number`` filter, which Spark plans with a per-task group limit before
    the shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col(item).asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(group, F.col("rank").cast("int"), item, F.col("n").cast("long")))


def top_words_by_source(corpus: DataFrame, k: int = 10) -> DataFrame:
    """(source_id, rank, word, n): the ``k`` most frequent words within each source."""
    return top_per_group(word_counts(corpus, by=["source_id"]), "source_id", "word", k)
