"""Byte-level BPE against an independent encoder of the same ranks, and round trips."""

import base64
import random

import tiktoken

from wordsift.llm import byte_bpe

TEXTS = ["", None, " ", "Hello  world's\n\n test", "naïve café 123456 ½ ² _a_b", "日本語のテキスト, 한국어", "😀🏽‍♀️ x\u200b\u00a0y", "\x00\x01\x7f",
         "a" * 5000, "ab" * 700 + " " * 3000, "don't WE'LL 'S", "<|endoftext|>", "\r\n\t \r", "e\u0301te", "ſ't", "٣٤٥ १२"]


def test_ids_equal_another_encoder_and_decode_back(spark):
    path = byte_bpe.multilingual_ranks()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    letters = "abcdeéüñ ÉABC123 \n\t.,'_-éßç²日😀"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.choice([3, 30, 300]))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id bigint, text string, ids int")
    rows = {r.doc_id: r for r in byte_bpe.encode_documents(docs, path).collect()}
    for k, text in enumerate(texts):
        assert rows[k].ids == other.encode_ordinary(text or ""), repr(text)[:80]
        assert bytes(rows[k].decoded) == (text or "").encode()


def test_leftmost_of_equal_ranks_merges_first():
    ranks = {bytes([b]): b for b in range(256)} | {b"aa": 256, b"aaa": 257}
    assert byte_bpe.merge(b"aaaaa", ranks) == [256, 257]
    encoder = byte_bpe.BytePairEncoder(ranks)
    assert encoder.encode(["aaaaa", "aa"])[0].tolist() == [256, 257, 256]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert byte_bpe.encoding_digests(byte_bpe.encode_documents(docs, byte_bpe.multilingual_ranks())).count() == 0
