"""Hashes of words."""

from __future__ import annotations

from xxhash import xxh64_intdigest

REMEMBERED = 1_000_000


class WordHashes(dict):
    """Maps words to 64-bit hashes and remembers a bounded number of them."""

    def __missing__(self, word: bytes | str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        value = self[word] = xxh64_intdigest(word)
        return value
