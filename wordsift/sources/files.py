"""Raw received files: split them into lines, profile them, find redelivered copies.

A file is one row holding its whole body as bytes.  The body is read as
ISO-8859-1 -- one character per byte, so nothing is lost -- and split at
``\\r\\n``, ``\\r`` or ``\\n`` with ``posexplode``; each piece is turned back into
its exact bytes with ``encode``.  The work is distributed by file: every task
splits the files it reads, and no step gathers lines of different files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsift.operators.catalog import LATIN1, is_valid_utf8, sized_broadcast

LINE_END = "\r\n|\r|\n"
BOM_HEX = "EFBBBF"


def _without_bom(body: Column) -> Column:
    return F.when(F.hex(F.substring(body, 1, 3)) == BOM_HEX, body.substr(F.lit(4), F.length(body))).otherwise(body)


def _pieces(text: Column) -> Column:
    """Lines of a text; a final line end opens no empty last line, and empty text has none."""
    parts = F.split(text, LINE_END, -1)
    ends_open = text.rlike("[\\r\\n]\\z")
    trimmed = F.when(ends_open, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(trimmed)


def file_lines(files: DataFrame) -> DataFrame:
    """(file_id, source_id, line_no, raw) for every line of every file, line numbers from 1."""
    text = F.decode(_without_bom(F.col("body")), "ISO-8859-1")
    exploded = files.select("file_id", "source_id", F.posexplode(_pieces(text)).alias("pos", "piece"))
    return exploded.select("file_id", "source_id", (F.col("pos") + 1).cast("long").alias("line_no"),
                           F.encode("piece", "ISO-8859-1").alias("raw"))


def read_text_lines(files: DataFrame) -> DataFrame:
    """(file_id, line_no, valid, value): every line read as UTF-8, as a plain text reader does.

    Bytes that are not UTF-8 become U+FFFD and ``valid`` is false.
    """
    lines = file_lines(files)
    return lines.select("file_id", "line_no", is_valid_utf8(F.col("raw")).alias("valid"),
                        F.make_valid_utf8(F.col("raw").cast("string")).alias("value"))


def file_digest(body: Column) -> Column:
    """Content key of a body: its SHA-256 and length (equal bodies have equal keys)."""
    return F.concat_ws(":", F.sha2(body, 256), F.length(body).cast("string"))


def duplicate_files(files: DataFrame) -> DataFrame:
    """(file_id, first_file_id, path) for files whose path and body came earlier.

    The first of a group has the smallest (received_at, file_id).  Bodies are read
    once, for their keys, which are stored.  The groups are
    found by aggregation on (path, content key), whose partial aggregation keeps
    a file sent many times to one row per task; the join back is left to
    adaptive execution, which splits a skewed key.
    """
    keyed = files.select("file_id", "path", "received_at", file_digest(F.col("body")).alias("digest")).checkpoint()
    firsts = keyed.groupBy("path", "digest").agg(
        F.min(F.struct("received_at", "file_id")).getField("file_id").alias("first_file_id"))
    return (keyed.join(firsts, ["path", "digest"]).where(F.col("file_id") != F.col("first_file_id"))
            .select("file_id", "first_file_id", "path"))


def first_copies(files: DataFrame) -> DataFrame:
    """The files that are not redelivered copies of an earlier file."""
    dups = duplicate_files(files).select("file_id")
    return files.join(dups, "file_id", "left_anti")


def decoded_lines(files: DataFrame, sources: DataFrame) -> DataFrame:
    """(file_id, line_no, source_id, raw, value, valid) decoded by each source's encoding.

    ISO-8859-1 accepts every byte; any other or unknown encoding means UTF-8,
    where a line that is not well formed gets ``valid`` false and a null value.
    """
    enc = sized_broadcast(sources.select("source_id", F.lower("encoding").alias("encoding")))
    lines = file_lines(files).join(enc, "source_id", "left")
    latin1 = F.col("encoding") == LATIN1
    raw = F.col("raw")
    valid = latin1 | is_valid_utf8(raw)
    value = F.when(latin1, F.decode(raw, "ISO-8859-1")).when(valid, raw.cast("string"))
    return lines.select("file_id", "line_no", "source_id", "raw", value.alias("value"),
                        F.coalesce(valid, F.lit(False)).alias("valid"))


def file_line_profile(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Per file: lines, empty lines, byte-order mark, final line end, line-end kinds, undecodable lines.

    Every figure is computed from the file's own row (array functions over its
    lines), so the only join is with the broadcast catalogue of encodings.
    """
    enc = sized_broadcast(sources.select("source_id", F.lower("encoding").alias("encoding")))
    body = F.col("body")
    text = F.decode(_without_bom(body), "ISO-8859-1")
    pieces = _pieces(text)
    undecodable = F.filter(pieces, lambda x: ~is_valid_utf8(F.encode(x, "ISO-8859-1")))
    n_invalid = F.when(F.col("encoding") == LATIN1, F.lit(0)).otherwise(F.size(undecodable))
    return files.join(enc, "source_id", "left").select(
        "file_id",
        F.size(pieces).cast("long").alias("n_lines"),
        F.size(F.filter(pieces, lambda x: x == "")).cast("long").alias("n_empty"),
        (F.hex(F.substring(body, 1, 3)) == BOM_HEX).alias("has_bom"),
        F.decode(body, "ISO-8859-1").rlike("[\\r\\n]\\z").alias("final_newline"),
        F.regexp_count(text, F.lit("(?<!\\r)\\n")).cast("long").alias("n_lf"),
        F.regexp_count(text, F.lit("\\r\\n")).cast("long").alias("n_crlf"),
        F.regexp_count(text, F.lit("\\r(?!\\n)")).cast("long").alias("n_cr"),
        n_invalid.cast("long").alias("n_invalid"))
