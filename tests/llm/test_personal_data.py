"""Personal data found by the operator against a plain search with the same patterns."""

import hashlib
import re

from wordsift.llm import pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Made-up contact details and numbers for the tests; none belongs to anyone.
TEXTS = [
    "write to ann.b+c@mail.example.org, or a@b, @x.y, a@b.c.d", "host 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "call +44 (0)20 7946 0018 now, +1 2", "+49 30 123456.7.8.9 +",
    "pay IBAN GB82 WEST 1234 5698 7654 32 today", "phone 020 7946 0018", "2079460018", "amex card 378282246310005",
    "", None, "é😀 a@b.co 127.0.0.1", "a@b.co@c.de.f", "0001.002.3.4", "x" * 50_000 + "@y.zz", "4" * 400, "1 " * 3000,
    "5500000000000004 5500000000000004", "+12345678 +123456789012345 +1234567890123456", "a@b.c-", "٣٤.1.2.3.4",
]


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    total = 0
    for k, d in enumerate(reversed(number)):
        d = int(d) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def base_spans(text):
    text = text or ""
    found = [("email", m) for m in EMAIL.finditer(text)]
    found += [("ip", m) for m in IP.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
    found += [("card", m) for m in CARD.finditer(text) if 16 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [("phone", m) for m in PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15]
    return [(kind, *m.span()) for kind, m in found]


def test_base_spans_match_a_plain_search(spark):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], "doc_id bigint, text string, spans string")
    rows = {r.doc_id: r for r in pii.span_digests(pii.personal_data(docs)).collect()}
    assert len(rows) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        want = base_spans(text)
        joined = ",".join(f"{kind}:{a}:{b}" for kind, a, b in want)
        assert rows[k].base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), (text or "")[:80]
        assert [rows[k].n_email, rows[k].n_ip, rows[k].n_card, rows[k].n_phone] == [
            sum(x[0] == kind for x in want) for kind in ("email", "ip", "card", "phone")]
        assert set(joined.split(",")) - {""} <= set(rows[k].spans.split(","))


def test_context_decides_on_plain_digits():
    kinds = [[s[0] for s in pii.find_spans(t)] for t in TEXTS[5:9]]
    assert kinds == [["iban"], ["local_phone"], [], ["short_card"]]


def test_numbers_beside_other_digits_are_masked():
    # Made-up numbers for the test; none belongs to anyone.
    for text, want in [("4111 1111 1111 1111 12/27", "[INNER_CARD] 12/27"), ("7 4111-1111-1111-1111 123", "7 [INNER_CARD] 123"),
                       ("5500000000000004 5500000000000004", "[INNER_CARD] [INNER_CARD]"), ("4111 1111 1111 1112 12/27", "4111 1111 1111 1112 12/27"),
                       ("call 020 7946 0018 020 7946 0019", "call [LOCAL_PHONE] [LOCAL_PHONE]"), ("call 555 1234 555 9876", "call [LOCAL_PHONE] [LOCAL_PHONE]"),
                       ("call 020 7946 0018 +44 20 7946 0018", "call [LOCAL_PHONE] [PHONE]")]:
        assert pii.mask_text(text, pii.find_spans(text)) == want


def test_masking_keeps_other_columns_and_nulls(spark):
    docs = spark.createDataFrame([(1, "to a@b.co now", "x"), (None, None, None), (1, "to a@b.co now", "x")],
                                 "doc_id bigint, text string, start string")
    out = pii.mask_personal_data(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=str) == [(1, "to [EMAIL] now", "x")] * 2 + [(None, None, None)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pii.span_digests(pii.personal_data(docs)).count() == 0
