"""Plain text files as a corpus: one row per line, as a password list is usually shipped.

Spark's text source splits large files across tasks and accepts LF, CR and
CRLF line ends.  It keeps each line's bytes as they are, so a file in another
encoding is re-decoded exactly from them with ``decode(cast(value as binary))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text(spark: SparkSession, path: str, encoding: str | None = None) -> DataFrame:
    """(line_id, value) for every line of the text file(s) at ``path``.

    ``line_id`` increases with the position of the line within each file split
    (and so within a file read as one split); it is unique, not dense.
    ``encoding`` names a Java charset such as ``ISO-8859-1``; by default lines
    are read as UTF-8.
    """
    lines = spark.read.text(path)
    value = F.col("value") if encoding is None else F.decode(F.col("value").cast("binary"), encoding)
    return lines.select(F.monotonically_increasing_id().alias("line_id"), value.alias("value"))
