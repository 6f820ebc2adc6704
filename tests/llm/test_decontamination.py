"""Planted benchmark items are found, clean documents stay, and the alignment equals a plain one."""

import random

import numpy as np

from wordsift.llm import decontamination as dec

RNG = random.Random(4)
COMMON = ["the", "of", "and", "to"]
RARE = [f"word{k}" for k in range(3000)]


def text(n):
    return [RNG.choice(COMMON) if RNG.random() < 0.4 else RNG.choice(RARE) for _ in range(n)]


def plain_align(item, words):
    table = [[0.0] * (len(words) + 1)]
    for a in item:
        row = [0.0]
        for j, b in enumerate(words):
            row.append(max(0, table[-1][j] + (1 if a == b else -dec.MISMATCH), table[-1][j + 1] - dec.GAP, row[-1] - dec.GAP))
        table.append(row)
    return max(map(max, table)) / len(item)


def test_alignment():
    for _ in range(100):
        item, words = (np.array([RNG.randrange(4) for _ in range(RNG.randrange(1, 15))]) for _ in range(2))
        assert abs(dec.align(item, words)[0] - plain_align(item, words)) < 1e-9


def test_planted_items(spark, monkeypatch):
    monkeypatch.setattr(dec, "BLOCK_CHARS", 2000)
    items = [text(30) for _ in range(30)]
    docs, want = [], {}
    for k in range(400):
        words = text(RNG.choice([50, 500]))
        if k % 4 == 0:
            item = RNG.randrange(len(items))
            copy = list(items[item])
            if k % 8 == 0:
                for at in RNG.sample(range(30), 5):
                    copy[at] = RNG.choice(["changed", "changed words", ""])
            at = RNG.randrange(len(words))
            words[at:at] = copy
            want[k] = item
        docs.append((k, " ".join(words).upper() if k % 3 else ", ".join(words), 0))
    table = spark.createDataFrame([*docs, (None, None, 0), (1000, "", 0), (1001, "the of", 0)], "doc_id bigint, text string, item_id int")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(99, " ".join(items[0])), (None, "a b c d"), (100, None), (101, "the of")],
                                  "item_id bigint, text string")
    found = dec.benchmark_matches(table, bench).collect()
    assert {r.doc_id: r.item_id for r in found} == want and len(found) == len(want)
    for r in found:
        words = dec.words_of(docs[r.doc_id][1])[r.start:r.end]
        assert words[0] in items[r.item_id] and 22 <= len(words) <= 40
    left = dec.without_benchmark(table, bench)
    assert left.columns == table.columns
    assert sorted(r.doc_id or -1 for r in left.collect()) == sorted({-1, 1000, 1001, *range(400)} - set(want))


def test_edited_copy_in_many_documents(spark):
    item = text(40)
    copy = ["changed" if at % 5 == 4 else word for at, word in enumerate(item)]
    docs = [(k, " ".join(text(30) + (copy if k < 50 else copy[:8]) + text(30))) for k in range(100)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    assert sorted((r.doc_id, r.item_id) for r in dec.benchmark_matches(table, bench).collect()) == [(k, 7) for k in range(50)]
    assert sorted(r.doc_id for r in dec.without_benchmark(table, bench).collect()) == list(range(50, 100))


def test_short_items_need_more_than_a_phrase():
    known = dec.Items([(1, "what is the capital of france".split()), (2, "name the largest planet".split()), (3, [f"w{k}" for k in range(10)])])
    for words, want in [("this is the capital of spain", []), ("so what is the capital of france then", [1]), ("name the largest city", []),
                        ("name the largest planet", [2]), ("x w0 w1 w2 w3 w4 x", []), ("x w0 w1 w2 w3 w4 w5 x", [3])]:
        assert [found[0] for found in known.find(words.split(), dec.MIN_SCORE)] == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    assert dec.benchmark_matches(docs, bench).count() == 0
    assert dec.without_benchmark(docs, bench).count() == 1
    full = spark.createDataFrame([(1, "a b c d")], "item_id bigint, text string")
    assert dec.benchmark_matches(docs.limit(0), full).count() == 0
