"""Received files against what is already known; all values are made up for the test."""

import hashlib
from datetime import datetime, timedelta

from conftest import LINE_SCHEMA

from wordsift.operators.triage import triage_new_files

T0 = datetime(2024, 3, 1)
DAY = timedelta(days=1)


def test_new_held_and_public_values(spark):
    files = spark.createDataFrame([
        (1, 1, "a.txt", b"\xef\xbb\xbfheld\r\nnew\nnew\n\npublic\xff\nlater\npublic", T0),
        (2, 1, "a.txt", b"same", T0 + DAY), (3, 1, "a.txt", b"same", T0 + 2 * DAY),  # 3 is a copy of 2
        (4, 2, "b.txt", b"ni\xf1o", T0), (5, 9, "empty.txt", b"", T0)],
        "file_id bigint, source_id bigint, path string, body binary, received_at timestamp")
    sources = spark.createDataFrame([(1, "utf-8"), (2, "ISO-8859-1")], "source_id bigint, encoding string")
    lines = spark.createDataFrame(
        [(1, 1, 1, 1, "held", b"", T0, T0 - DAY), (2, 1, 1, 2, "later", b"", T0, T0 + DAY), (3, 1, 1, 3, None, b"", T0, T0 - DAY)],
        LINE_SCHEMA)
    breached = spark.createDataFrame([(hashlib.sha1(v.encode()).hexdigest().upper(),) for v in ("public", "public", "niño")], "sha1 string")
    got = {r.file_id: tuple(r)[1:] for r in triage_new_files(files, sources, lines, breached).collect()}
    assert got == {1: (1, 6, 1, 5, 1, 1, 3, 0.6), 2: (1, 1, 0, 1, 0, 0, 1, 1.0),
                   4: (2, 1, 0, 1, 0, 1, 0, 0.0), 5: (9, 0, 0, 0, 0, 0, 0, None)}
