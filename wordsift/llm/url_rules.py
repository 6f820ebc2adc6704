"""URL filtering: all wildcard rules at once, as one bit-parallel automaton.

A canonical URL is the host in lower case followed by the path.  In a rule,
``*`` stands for any run of characters but ``/`` and ``**`` for any run.  Every
character of every rule is one bit of a state of several 64-bit words.  Reading
a character shifts the state by one bit and masks it (Shift-And); a bit before a
wildcard also stays set on the characters that the wildcard takes.  The states
of a block of URLs are rows of one array and read their next character together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsift.llm.batches import arrow_schema

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# State words of the URLs that are read together.
BLOCK_WORDS = 1 << 16


@dataclass(frozen=True)
class Rule:
    """A verdict for the URLs that any of its wildcard patterns matches as a whole; the greatest weight wins."""

    name: str
    verdict: str
    globs: tuple[str, ...]
    weight: int = 0


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for ``host/path``: the host and its subdomains, where the path starts so; longer ones win."""
    return Rule(site, verdict, (f"{site}**", f"*.{site}**"), len(site))


SITE_RULES = (site_rule("allow", "org/"), site_rule("block", "example.org/es/"), site_rule("block", "example.org/en/1"),
              site_rule("allow", "com/fr/"), site_rule("block", "com/de/"))
# For URLs without a site rule: hosts named as spam, sign-in and search pages, and files that hold no text.
JUNK_RULES = tuple(Rule(glob, "block", (glob,)) for glob in (
    "*spam*", "*spam*/**", "*casino*", "*casino*/**", "**/login**", "**/search/**", "**.exe", "**.zip", "**.jpg", "**.png"))


class GlobAutomaton:
    """Finds which of many wildcard patterns match whole strings of bytes."""

    def __init__(self, globs: list[str]):
        bits = sum(1 + len(g.replace("*", "").encode()) for g in globs)
        self.words = bits // 64 + 1
        self.take = np.zeros((256, self.words), np.uint64)  # the bits that each character may set
        self.stay = np.zeros((256, self.words), np.uint64)  # the bits that it may leave set
        self.start = np.zeros(self.words, np.uint64)
        self.last = np.zeros(len(globs), np.int64)
        bit = -1
        for k, glob in enumerate(globs):
            bit += 1
            self.start[bit // 64] |= self._mask(bit)
            data = glob.encode()
            for at, char in enumerate(data):
                if char != ord("*"):
                    bit += 1
                    self.take[char, bit // 64] |= self._mask(bit)
                    continue
                self.stay[:, bit // 64] |= self._mask(bit)
                if b"**" not in data[max(0, at - 1):at + 2]:
                    self.stay[ord("/"), bit // 64] &= ~self._mask(bit)
            self.last[k] = bit

    @staticmethod
    def _mask(bit: int) -> np.uint64:
        return np.uint64(1 << bit % 64)

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A row for each text, and in it whether each pattern matches."""
        out = np.zeros((len(texts), len(self.last)), bool)
        by_length = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
        step = max(1, BLOCK_WORDS // self.words)
        for at in range(0, len(texts), step):
            block = by_length[at:at + step]
            out[block] = self._block([texts[k] for k in block])
        return out

    def _block(self, texts: list[bytes]) -> np.ndarray:
        """The same for texts in falling order of length, which end from the last to the first."""
        lengths = np.array([len(t) for t in texts])
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(texts), np.uint8)
        state = np.tile(self.start, (len(texts), 1))
        live = len(texts)
        for at in range(lengths[0]):
            while lengths[live - 1] <= at:
                live -= 1
            char = data[starts[:live] + at]
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.take[char]) | (now & self.stay[char])
        return state[:, self.last // 64] >> (self.last % 64).astype(np.uint64) & np.uint64(1) > 0


def host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES, others: tuple[Rule, ...] = JUNK_RULES,
               default: str = "allow") -> DataFrame:
    """Each row's ``page_id``, ``host``, ``path``, the ``rule`` of greatest weight that fits, and the ``verdict``.

    Where none of ``rules`` fits, ``rule`` is null and the first of ``others``
    that matches decides, or else ``default``.  A URL that is null or has no
    ``://`` has an empty host and path.  Repeated rows stay.
    """
    ranked = sorted(rules, key=lambda r: -r.weight) + list(others)
    named = len(rules)
    globs = [g for r in ranked for g in r.globs]
    owner = np.repeat(np.arange(len(ranked)), [len(r.globs) for r in ranked])
    names = np.array([r.name if k < named else None for k, r in enumerate(ranked)] + [None], object)
    verdicts = np.array([r.verdict for r in ranked] + [default], object)
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    schema = f"{parts.schema.toDDL()}, rule string, verdict string"
    to = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton(globs)
        for batch in batches:
            if not batch.num_rows:
                continue
            urls = [(h + p).encode() for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            hits = automaton.matches(urls)
            best = owner[hits.argmax(axis=1)] if globs else np.zeros(len(urls), int)
            best[~hits.any(axis=1)] = len(ranked)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[best], pa.string()),
                                              pa.array(verdicts[best], pa.string())], schema=to)

    return parts.mapInArrow(run, schema)
