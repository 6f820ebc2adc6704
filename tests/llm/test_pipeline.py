"""The corpus pipeline from end to end, and on odd rows."""

import corpus_pipeline

from wordsift.llm import pii
from wordsift.sources.tables import read_table


def test_stages_take_effect(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs, sizes = read_table(spark, root, "documents"), []
    schema = docs.schema.simpleString()
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema.simpleString() == schema
        docs = stage(spark, docs, root).checkpoint()
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] == sizes[4] > 500
    rows = docs.collect()
    assert all(len(r.ids) == r.n_tokens for r in rows)
    assert not any(s for r in rows for s in pii.find_spans(r.text) if s[0] in ("email", "ip", "card"))


def test_odd_rows_pass_every_stage(spark, data_dir):
    odd = [(None, None, None, None, None, 1), (1, "", "en", "s", 0, 1), (1, "", "en", "s", 0, 1), (2, "word " * 50_000, None, "s", None, 1)]
    table = spark.createDataFrame(odd, "doc_id bigint, text string, lang string, source string, n_chars bigint, score int")
    for rows in (table, table.limit(0)):
        docs = rows
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, rows, f"{data_dir}/sf0.01")
            assert docs.schema.simpleString() == table.schema.simpleString()
            assert docs.count() <= rows.count()
        assert corpus_pipeline.encode_tokens(spark, rows, "").count() == rows.count()
