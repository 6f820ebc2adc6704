"""The twelve weak-pattern rules, as named boolean Column expressions.

Regexes run through ``rlike``, so they keep Java's meaning: ``.`` is one code
point other than a line terminator, and ``$`` also matches before one final
terminator.  Literal runs use ``contains``, which Catalyst keeps as a plain
substring test instead of a regex.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordsift.functions.text import col

# The twenty characters the rules count as "special" symbols.
SYMBOLS = '!@#$%^&*(),.?":{}|<>'
SYMBOL_CLASS = '[!@#$%^&*(),.?":{}|<>]'

Rule = tuple[str, Callable[[Column], Column]]


def _all(*parts: Column) -> Column:
    out = parts[0]
    for p in parts[1:]:
        out = out & p
    return out


# Rule names and predicates, in the order the funnel applies them.
RULES: list[Rule] = [
    ("digits_only", lambda v: v.rlike("^[0-9]+$")),
    ("letters_only", lambda v: v.rlike("^[A-Za-z]+$")),
    ("has_symbol", lambda v: v.rlike(SYMBOL_CLASS)),
    ("alnum_and_symbol", lambda v: _all(v.rlike("[A-Za-z0-9]"), v.rlike(SYMBOL_CLASS), v.rlike("^.+$"))),
    ("length_1_5", lambda v: v.rlike("^.{1,5}$")),
    ("length_6_8", lambda v: v.rlike("^.{6,8}$")),
    ("has_abc", lambda v: v.contains("abc")),
    ("has_123", lambda v: v.contains("123")),
    ("has_012", lambda v: v.contains("012")),
    ("has_qwe", lambda v: v.contains("qwe")),
    ("has_asd", lambda v: v.contains("asd")),
    ("meets_policy", lambda v: _all(v.rlike("[a-z]"), v.rlike("[A-Z]"), v.rlike("[0-9]"),
                                    v.rlike(SYMBOL_CLASS), v.rlike("^.{8,}$"))),
]

RULE_NAMES = [name for name, _ in RULES]

# The funnel a composition policy walks through, from any symbol to the policy itself.
POLICY_PATH = ["has_symbol", "alnum_and_symbol", "length_6_8", "meets_policy"]


def rule_columns(v: str | Column = "value", rules: list[Rule] | None = None) -> list[tuple[str, Column]]:
    """(name, predicate) for each rule applied to the column; null in, null out."""
    c = col(v)
    return [(name, fn(c)) for name, fn in (rules or RULES)]


def rule_lookup(rules: list[Rule] | None = None) -> dict[str, Callable[[Column], Column]]:
    return dict(rules or RULES)


def count_lines(n: str | None = None) -> Column:
    """Number of lines, if each row is one, or stands for as many as its column ``n`` says."""
    return F.count(F.lit(1)) if n is None else F.sum(n)


def count_true(predicate: Column, n: str | None = None) -> Column:
    """Lines where the predicate is true, as a bigint; nulls do not count."""
    return F.count_if(predicate).cast("long") if n is None else F.coalesce(F.sum(F.when(predicate, F.col(n))), F.lit(0))
