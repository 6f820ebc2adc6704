"""SimHash groups against a brute-force comparison of all fingerprints."""

import random

import pytest
from xxhash import xxh64_intdigest

from wordsift.llm import simhash


def plain_fingerprint(text, shingle=3):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
             .replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\v", " ").replace("\f", " ").split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))]
    hashes = [xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits=2):
    """Smallest id reachable from each row, by comparing every pair."""
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprints_and_groups(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", " \n\t", "One", "two WORDS", "É é\u00a0x y z"]
    for _ in range(40):
        text = rng.choices(words, k=rng.choice([5, 60, 400]))
        texts.append(" ".join(text))
        for _ in range(rng.choice([0, 1, 3])):
            text[rng.randrange(len(text))] = "edit"
            texts.append(" ".join(text))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, fingerprint string")
    rows = {r.doc_id: r for r in simhash.fingerprint_rows(simhash.near_duplicates(docs)).collect()}
    prints = {k: plain_fingerprint(t) for k, t in enumerate(texts)}
    assert {k: r.fingerprint for k, r in rows.items()} == {k: f"{v:016x}" for k, v in prints.items()}
    assert {k: r.component_id for k, r in rows.items()} == plain_groups(prints)


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_links_connect_close_fingerprints_however_crowded_the_blocks(spark, crowd):
    rng = random.Random(crowd)
    base = [rng.getrandbits(64) for _ in range(6)]
    values = set(base)
    for _ in range(150):
        value = rng.choice(sorted(values))
        for _ in range(rng.choice([1, 2, 3])):
            value ^= 1 << rng.randrange(64)
        values.add(value)
    signed = {k: v - (1 << 64) if v >> 63 else v for k, v in enumerate(sorted(values))}
    frame = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint bigint")
    root = {v: v for v in signed.values()}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for r in simhash.links(frame, crowd=crowd).collect():
        assert ((r.u ^ r.v) & ((1 << 64) - 1)).bit_count() <= 2
        root[find(r.u)] = find(r.v)
    want = plain_groups(dict(enumerate(sorted(values))))
    for a in signed:
        for b in signed:
            assert (find(signed[a]) == find(signed[b])) == (want[a] == want[b])


def test_missing_ids_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (None, "q r s t u")], "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect())
    assert got == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [(7, "a b c d", "x"), (7, "a b c d", "x"), (3, "A b  c d", "y"), (None, "a b c d", None), (None, "q r s t u", None), (None, "q r s t u", None),
            (5, None, "n"), (6, "", "n"), (8, "other words here now", "o")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    left = simhash.one_of_each_group(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([rows[2], rows[4], rows[6], rows[8]], key=str)


def test_columns_with_any_name_come_back_unchanged(spark):
    rows = [(1, "one two three four", "a", "b", "c"), (2, "one two three four", "d", "e", "f"), (3, "other words here now", None, "h", "i")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _id string, _text_hash string, _nth string")
    assert sorted(tuple(r) for r in simhash.one_of_each_group(docs).collect()) == [rows[0], rows[2]]
