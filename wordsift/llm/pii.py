"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts their score.

Four kinds are always reported where their pattern and check hold: ``email``,
``ip`` (parts up to 255), ``card`` (16 to 19 digits passing Luhn) and ``phone``
(``+`` and 8 to 15 digits).  Four more depend on a score: ``iban`` (mod-97),
``inner_card`` (a card in its usual groups of digits, with other digits beside it),
``short_card`` (13 to 15 digits passing Luhn) and ``local_phone`` (7 to 12
digits without ``+``).  The last two are digits like any others unless a word
such as "card" or "phone" stands near, so they need that word to reach
``MIN_SCORE``.

Spans count code points, end exclusive.  A null text is an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsift.llm.batches import map_rows

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "short_card", "local_phone", "inner_card")
MIN_SCORE = 0.5
CONTEXT_CHARS = 40

# Score of a confirmed match by itself, and the nearby words that add CONTEXT_BONUS.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "short_card": 0.3, "local_phone": 0.2, "inner_card": 0.6}
CONTEXT_BONUS = 0.3
CONTEXT_WORDS = {
    "email": r"e-?mail|contact|write",
    "ip": r"ip|address|server|host",
    "card": r"card|visa|mastercard|credit|debit",
    "phone": r"phone|tel|call|fax|mobile|cell",
    "iban": r"iban|account|bank",
    "short_card": r"card|amex|credit|debit",
    "local_phone": r"phone|tel|call|fax|mobile|cell",
    "inner_card": r"card|visa|mastercard|credit|debit",
}
CONTEXT = {kind: re.compile(rf"(?<![a-z])(?:{words})(?![a-z])") for kind, words in CONTEXT_WORDS.items()}

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Every match of a numeric kind lies within one such run.
NUMERIC_RUN = re.compile(r"[0-9+][0-9 ().+-]*+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?|[A-Z0-9]{11,30})(?![A-Za-z0-9])")
# Cards as they are written: in one piece, in fours, or 4-6-5 and 4-6-4.
INNER_CARD = re.compile(r"(?<![0-9])(?=([0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{1,3})?|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9]))")
FOURS = re.compile(r"(?<![0-9])(?=([0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9]))")
WORD = re.compile(r"[^ ]+")
NOT_DIGITS = re.compile(r"[^0-9]+")

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn checksum of payment cards."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(code: str) -> bool:
    """Whether an IBAN without blanks passes its mod-97 checksum."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their ``@`` so that long words cost one pass."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if found:
            yield start, (free := found.end())
        at = text.find("@", free)


def numbers(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed matches of the kinds made of digits."""
    for run in NUMERIC_RUN.finditer(text):
        part, at = run[0], run.start()
        if len(part) < 7:
            continue
        for m in IP.finditer(part):
            if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m[0].split(".")):
                yield "ip", at + m.start(), at + m.end()
        for m in CARD.finditer(part):
            digits = NOT_DIGITS.sub("", m[0]) if len(m[0]) >= 13 else ""
            if 13 <= len(digits) <= 19 and luhn(digits):
                yield "card" if len(digits) >= 16 else "short_card", at + m.start(), at + m.end()
            elif len(digits) > 13:
                for start, end in inner_cards(m[0]):
                    size = len(NOT_DIGITS.sub("", m[0][start:end]))
                    yield "inner_card" if size >= 16 else "short_card", at + m.start() + start, at + m.start() + end
        free = 0
        for m in PHONE.finditer(part) if "+" in part else ():
            if 8 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
                yield "phone", at + m.start(), at + m.end()
                yield from local_phones(part[free:m.start()], at + free)
                free = m.end()
        yield from local_phones(part[free:], at + free)


def inner_cards(part: str) -> Iterator[tuple[int, int]]:
    """Cards among further digits, from left to right."""
    free = 0
    for m in INNER_CARD.finditer(part):
        for found in (m, FOURS.match(part, m.start())):
            if found and found.start(1) >= free and luhn(NOT_DIGITS.sub("", found[1])):
                yield found.span(1)
                free = found.end(1)
                break


def local_phones(part: str, at: int) -> Iterator[tuple[str, int, int]]:
    """Numbers without ``+``; what is too long for one is parted at blanks so that most digits belong to a number."""
    for m in LOCAL_PHONE.finditer(part):
        size = len(NOT_DIGITS.sub("", m[0]))
        if 7 <= size <= 12:
            yield "local_phone", at + m.start(), at + m.end()
        elif size > 12 and " " in m[0]:
            words = [(w.start(), w.end(), n) for w in WORD.finditer(m[0]) if (n := len(NOT_DIGITS.sub("", w[0])))]
            most, after = [0] * (len(words) + 1), [0] * len(words)
            for k in range(len(words) - 1, -1, -1):
                most[k], total = most[k + 1], 0
                for end in range(k, len(words)):
                    total += words[end][2]
                    if total > 12:
                        break
                    if total >= 7 and total + most[end + 1] >= most[k]:
                        most[k], after[k] = total + most[end + 1], end + 1
            k = 0
            while k < len(words):
                if after[k]:
                    yield "local_phone", at + m.start() + words[k][0], at + m.start() + words[after[k] - 1][1]
                k = after[k] or k + 1


def ibans(text: str) -> Iterator[tuple[int, int]]:
    for m in IBAN.finditer(text):
        if not (m.start() and text[m.start() - 1].isalnum()) and mod97(m[0].replace(" ", "")):
            yield m.span()


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """Every reported span as (kind, start, end, score), by kind in the order of ``KINDS``, then start.

    A span of an additional kind is left out where it overlaps one of a base kind.
    """
    text = text or ""
    found = [("email", *span) for span in emails(text)]
    found += numbers(text)
    found += [("iban", *span) for span in ibans(text)]
    if not found:
        return []
    base = sorted((start, end) for kind, start, end in found if kind in BASE_KINDS)
    out, extra = [], []
    for kind, start, end in found:
        near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        score = SCORES[kind] + CONTEXT_BONUS * bool(CONTEXT[kind].search(near.lower()))
        (out if kind in BASE_KINDS else extra).append((kind, start, end, min(1.0, round(score, 3))))
    extra.sort(key=lambda x: x[1])
    k = reach = 0
    for span in extra:
        while k < len(base) and base[k][0] < span[2]:
            reach = max(reach, base[k][1])
            k += 1
        if span[3] >= MIN_SCORE and reach <= span[1]:
            out.append(span)
    return sorted(out, key=lambda x: (KINDS.index(x[0]), x[1]))


def mask_text(text: str | None, spans: list[tuple[str, int, int, float]]) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    if not spans:
        return text
    out, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row's ``doc_id`` with its ``spans``; a text without any, or a null one, has an empty list.

    Repeated rows stay; other columns are neither read nor returned.
    """
    return map_rows(docs.select("doc_id", F.col(text).cast("string").alias("text")),
                    lambda: lambda doc_id, text: (doc_id, [dict(zip(("kind", "start", "end", "score"), s))
                                                           for s in find_spans(text)]),
                    f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data in ``text`` replaced by its kind; null stays null."""
    others = [c for c in docs.columns if c != "text"]
    return map_rows(docs.select("text", *others),
                    lambda: lambda text, *rest: (mask_text(text, find_spans(text)), *rest),
                    docs.select("text", *others).schema.toDDL()).select(*docs.columns)


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digests(found: DataFrame) -> DataFrame:
    """Counts of each base kind, the digest of the base spans and all spans as text, per document."""
    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = of(*BASE_KINDS)
    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
