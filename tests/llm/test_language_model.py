"""Base scores against plain counting, the model against its definition, and the gain on held-out texts."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordsift.llm import jobs, language_model
from wordsift.llm.succinct import SortedNumbers


@pytest.mark.parametrize("top", [1, 300, 10**6, 2**40, 2**63 - 1])
def test_sorted_numbers(top):
    rng = random.Random(top)
    for size in (0, 1, 2, 500):
        values = np.array(sorted({rng.randrange(top) for _ in range(size)} | ({top - 1} if size else set())), np.int64)
        asked = np.array(sorted([*values.tolist(), 0, top - 1, *(rng.randrange(top) for _ in range(300)), 2**63 - 1]), np.int64)
        place = {v: k for k, v in enumerate(values.tolist())}
        assert SortedNumbers.of(values).find(asked).tolist() == [place.get(v, -1) for v in asked.tolist()]


def plain_scores(training, text, order):
    """Token count, known tokens, base score and score by dictionaries."""
    split = [[*(t or "").lower().split(), None] for t in training]
    counts = Counter(tuple(t[a:a + n]) for t in split for n in range(1, order + 1) for a in range(len(t) - n + 1))
    used = Counter()
    for g, c in counts.items():
        if len(g) > 1:
            used[g[:-1]] += (c - language_model.DISCOUNT) / counts[g[:-1]]
    total, distinct = sum(map(len, split)), len({g for g in counts if len(g) == 1})
    words = [*(text or "").lower().split(), None]
    base = [(counts[(w,)] + 1) / (total + distinct + 1) for w in words]
    score = 0.0
    for at, p in enumerate(base):
        for n in range(2, min(order, at + 1) + 1):
            gram = tuple(words[at - n + 1:at + 1])
            if gram[:-1] in counts:
                p = (counts.get(gram, language_model.DISCOUNT) - language_model.DISCOUNT) / counts[gram[:-1]] + (1 - used[gram[:-1]]) * p
        score += math.log10(p)
    return len(words), sum(counts[(w,)] > 0 for w in words), sum(map(math.log10, base)), score


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores(spark, order):
    rng = random.Random(order)
    words = ["The", "of", "é", *(f"w{k}" for k in range(40))]
    texts = [None, "", *(" ".join(rng.choices(words, weights=range(43, 0, -1), k=rng.choice([1, 30, 200]))) for _ in range(60))]
    training = spark.createDataFrame([(k, t, 0.0) for k, t in enumerate(texts[:40])], "doc_id bigint, text string, score double")
    docs = spark.createDataFrame([(k, t, 0.0) for k, t in enumerate(texts)] + [(None, "new words only", 0.0)], "doc_id bigint, text string, score double")
    model = language_model.train(training, order, shard_chars=3000)
    rows = language_model.score_texts(docs, model).collect()
    assert len(model.folders) > 1 and len(rows) == len(texts) + 1
    for r in rows:
        text = "new words only" if r.doc_id is None else texts[r.doc_id]
        n_tokens, n_known, base, score = plain_scores(texts[:40], text, order)
        assert (r.n_tokens, r.n_known) == (n_tokens, n_known)
        assert r.base_score == pytest.approx(base, abs=1e-9)
        # Each probability is off by half a quantisation step at most.
        assert abs(r.score - score) <= 1e-9 + n_tokens * (order > 1) / language_model.STEPS


def test_model_beats_single_words_on_held_out_texts(spark, data_dir):
    rows = jobs.score_language(spark, f"{data_dir}/sf0.1").where("held_out").collect()
    assert len(rows) > 1000
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows) * 0.98


def test_two_words_back_and_single_occurrences_count(spark):
    docs = spark.createDataFrame([(1, "a x b"), (2, "c x d"), (3, "a x d")], "doc_id bigint, text string")
    model = language_model.train(docs.where("doc_id < 3"))
    score = {r.doc_id: r.score for r in language_model.score_texts(docs, model).collect()}
    assert score[1] == pytest.approx(score[2]) and score[1] > score[3] + 0.3


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    model = language_model.train(docs.limit(0))
    assert [tuple(r) for r in language_model.score_texts(docs, model).collect()] == [(1, 3, 0, 0.0, 0.0)]
    assert language_model.score_texts(docs.limit(0), language_model.train(docs)).count() == 0


def test_little_space_for_each_ngram(spark):
    """Made-up texts with some 400,000 different pairs and triples: files and shuffled counts take a few bytes for each."""
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(10_000)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    model = language_model.train(docs)
    assert sum(f.stat().st_size for f in Path(model.folders[0]).parent.rglob("*.npy")) < 6 * 400_000
    blocks = language_model.count_grams(docs.select(F.encode("text", "utf-8").alias("text")), model.vocabulary, 3, 1)
    assert blocks.agg(F.sum(F.length("block"))).first()[0] < 6 * 400_000
