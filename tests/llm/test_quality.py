"""Held-out accuracy of the quality classifier and its defined results for odd rows."""

import zlib

from wordsift.llm import quality
from wordsift.sources.tables import read_table


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scored = quality.quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    rows = scored.join(read_table(spark, root, "labels"), "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert len(held) > 500
    assert sum(r.predicted == r.quality for r in held) / len(held) > 0.93


def test_odd_rows_get_a_score(spark):
    docs = spark.createDataFrame([(1, "good words here", "x"), (1, "good words here", "x"), (None, None, None), (2, "", "x"), (3, "w " * 30_000, "x")],
                                 "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1)], "doc_id bigint, quality int")
    rows = quality.quality_scores(docs, labels).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    nothing = quality.quality_scores(docs.limit(0), labels.limit(0))
    assert nothing.count() == 0
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_filter_keeps_what_scores_well(spark, data_dir):
    docs, labels = (read_table(spark, f"{data_dir}/sf0.01", t) for t in ("documents", "labels"))
    want = {r.doc_id for r in quality.quality_scores(docs, labels).where("predicted = 1").collect()}
    left = quality.good_documents(docs, labels)
    assert left.schema.simpleString() == docs.schema.simpleString()
    assert {r.doc_id for r in left.collect()} == want and 0 < len(want) < docs.count()
