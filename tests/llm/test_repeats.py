"""Removed passages against a search of all windows in plain Python."""

import random

import pytest

from wordsift.llm import repeats


def plain(docs):
    """Words left of each (doc_id, text), documents without an id last."""
    first = {}
    split = [(d if d is not None else repeats.LAST_ID, (t or "").encode().split()) for d, t in docs]
    for d, words in split:
        for at in range(len(words) - repeats.WINDOW + 1):
            key = tuple(words[at:at + repeats.WINDOW])
            first[key] = min(first.get(key, (d, at)), (d, at))
    out = []
    for (doc_id, _), (d, words) in zip(docs, split):
        gone = set()
        for at in range(len(words) - repeats.WINDOW + 1):
            if first[tuple(words[at:at + repeats.WINDOW])] != (d, at):
                gone |= set(range(at, at + repeats.WINDOW))
        out.append((doc_id, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return out


def corpus():
    rng = random.Random(8)
    words = [f"w{k}" for k in range(300)] + ["é", "日本 語", "|"]
    shared = [rng.choices(words, k=rng.choice([19, 20, 25, 80])) for _ in range(6)]
    docs = [(None, None), (3, ""), (4, " \n\t"), (900, "x " * 500), (901, "y x " * 60), (902, " ".join(rng.choices("ab", k=3000)))]
    for k in range(5, 120):
        text = rng.choices(words, k=rng.choice([5, 60, 300]))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text) + 1)
            text[at:at] = rng.choice(shared)
        docs.append((k, rng.choice([" ", "\n", " \t"]).join(text)))
    docs += [docs[20], docs[20], (7, docs[30][1]), (None, docs[40][1]), (None, docs[41][1]), (None, docs[41][1]), (1000, docs[50][1])]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("crowd", [1, 5, repeats.CROWD])
def test_removed_words(spark, crowd):
    docs = corpus()
    table = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id bigint, text string, twin string")
    got = repeats.without_repeats(table, crowd).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain(docs), key=str)


def test_windows_shared_by_many_strings_are_shuffled_once(spark):
    """Made-up strings that differ in their first word only."""
    shared = " ".join(f"w{k}" for k in range(27))
    strings = spark.range(500, numPartitions=1).selectExpr(
        "struct(id AS doc, 0 AS start, id AS twin) AS first", f"CAST(concat('own', id, ' {shared}') AS binary) AS words")
    rows = repeats.windows(strings).collect()
    assert sum(r.n for r in rows) == 500 * 9
    assert len(rows) == 9 + 499 * 2


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id bigint, text string")
    assert repeats.repeat_digests(repeats.without_repeats(table)).count() == 0
