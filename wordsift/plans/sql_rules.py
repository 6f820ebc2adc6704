"""The twelve weak-pattern rules written for DuckDB, for checking the Spark queries.

DuckDB's regex engine has neither lookahead nor Java's line-terminator rules,
so ``.`` and ``$`` are spelled out: ``.`` is any code point but LF, CR, U+0085,
U+2028 and U+2029, and ``$`` may be preceded by one final terminator (or CRLF).
"""

TERMINATOR = "[\\n\\r\\x{85}\\x{2028}\\x{2029}]"
DOT = "[^\\n\\r\\x{85}\\x{2028}\\x{2029}]"
END = "(?:\\r\\n|" + TERMINATOR + ")?$"
SYM = '[!@#$%^&*(),.?":{}|<>]'


def _re(pattern: str) -> str:
    return f"regexp_matches(value, '{pattern}')"


# Rule name and DuckDB predicate over a column named value, in rule order.
RULE_SQL = [
    ("digits_only", _re("^[0-9]+" + END)),
    ("letters_only", _re("^[A-Za-z]+" + END)),
    ("has_symbol", _re(SYM)),
    ("alnum_and_symbol", f"({_re('[A-Za-z0-9]')} AND {_re(SYM)} AND {_re('^' + DOT + '+' + END)})"),
    ("length_1_5", _re("^" + DOT + "{1,5}" + END)),
    ("length_6_8", _re("^" + DOT + "{6,8}" + END)),
    ("has_abc", "contains(value, 'abc')"),
    ("has_123", "contains(value, '123')"),
    ("has_012", "contains(value, '012')"),
    ("has_qwe", "contains(value, 'qwe')"),
    ("has_asd", "contains(value, 'asd')"),
    ("meets_policy", f"({_re('[a-z]')} AND {_re('[A-Z]')} AND {_re('[0-9]')} AND {_re(SYM)} "
                     f"AND {_re('^' + DOT + '{8,}' + END)})"),
]

# One row per distinct line_id of the received lines.
CORPUS_CTE = "corpus AS (SELECT DISTINCT ON (line_id) * FROM dump_lines)"


def rule_union(source: str, keys: str = "") -> str:
    """SQL with one row per (keys…, rule_order, rule, n) counting rows of ``source`` per rule."""
    select_keys = f"{keys}, " if keys else ""
    group = f" GROUP BY {keys}" if keys else ""
    parts = []
    for i, (name, pred) in enumerate(RULE_SQL):
        parts.append(f"SELECT {select_keys}{i + 1} AS rule_order, '{name}' AS rule, "
                     f"CAST(count_if(coalesce({pred}, FALSE)) AS BIGINT) AS n FROM {source}{group}")
    return "\nUNION ALL\n".join(parts)


def rule_funnel(source: str, names: list[str]) -> str:
    """SQL with one row per step: rows of ``source`` matching every rule up to that step."""
    lookup = dict(RULE_SQL)
    parts, acc = [], []
    for i, name in enumerate(names):
        acc.append(f"coalesce({lookup[name]}, FALSE)")
        parts.append(f"SELECT {i + 1} AS step, '{name}' AS rule, "
                     f"CAST(count_if({' AND '.join(acc)}) AS BIGINT) AS n FROM {source}")
    return "\nUNION ALL\n".join(parts)
