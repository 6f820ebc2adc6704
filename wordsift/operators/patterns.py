"""Counting lines that match the weak-pattern rules.

Every count here is one aggregation over one scan: the rules become
``count_if`` columns of a single ``agg`` (partial aggregation keeps the shuffle
to one row per task), and the result is reshaped into rows afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsift.functions.rules import POLICY_PATH, RULES, Rule, count_true, rule_columns, rule_lookup
from wordsift.functions.text import code_points, utc_month
from wordsift.operators.empty import when_empty


def _rows(items: list[tuple[list[Column], Column]], names: list[str]) -> Column:
    """An ``inline`` generator of one struct per item: constant keys plus a figure."""
    structs = [F.struct(*[k.alias(n) for k, n in zip(keys, names[:-1])], fig.alias(names[-1]))
               for keys, fig in items]
    return F.inline(F.array(*structs))


def pattern_census(corpus: DataFrame, rules: list[Rule] | None = None, n: str | None = None) -> DataFrame:
    """(rule_order, rule, n): lines matching each rule, each against the whole corpus.

    Here and below, the argument ``n`` names a column with the number of lines that a row stands for.
    """
    cols = rule_columns("value", rules)
    agg = corpus.agg(*[count_true(c, n).alias(f"r{i}") for i, (_, c) in enumerate(cols)])
    return agg.select(_rows([([F.lit(i + 1), F.lit(name)], F.col(f"r{i}"))
                             for i, (name, _) in enumerate(cols)], ["rule_order", "rule", "n"]))


def pattern_funnel(corpus: DataFrame, rules: list[Rule] | None = None,
                   path: list[str] | None = None, n: str | None = None) -> DataFrame:
    """(step, rule, n): lines matching every rule from the first through each step.

    ``path`` picks and orders the rules to apply; by default all rules in order.
    """
    lookup = rule_lookup(rules)
    names = path or [name for name, _ in (rules or RULES)]
    flags = corpus.select(*([n] if n else []), *[lookup[name](F.col("value")).alias(f"f{i}") for i, name in enumerate(names)])
    preds, acc = [], None
    for i in range(len(names)):
        acc = F.col(f"f{i}") if acc is None else acc & F.col(f"f{i}")
        preds.append(acc)
    agg = flags.agg(*[count_true(p, n).alias(f"s{i}") for i, p in enumerate(preds)])
    return agg.select(_rows([([F.lit(i + 1), F.lit(name)], F.col(f"s{i}"))
                             for i, name in enumerate(names)], ["step", "rule", "n"]))


def policy_path_funnel(corpus: DataFrame) -> DataFrame:
    """The funnel from any symbol, through letters or digits and length, to the policy."""
    return pattern_funnel(corpus, path=POLICY_PATH)


def rule_flags(corpus: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Each line with one boolean column per rule; null flags for a null value."""
    return corpus.select("line_id", *[c.alias(name) for name, c in rule_columns("value", rules)])


def pattern_census_distinct(lines: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """(rule_order, rule, n): distinct non-null values matching each rule."""
    values = lines.select("value").where(F.col("value").isNotNull()).distinct()
    return pattern_census(values, rules)


def pattern_census_by(corpus: DataFrame, key: str, rules: list[Rule] | None = None, n: str | None = None) -> DataFrame:
    """(key, rule, n) for every key present and every rule, zeros included."""
    cols = rule_columns("value", rules)
    agg = corpus.groupBy(key).agg(*[count_true(c, n).alias(f"r{i}") for i, (_, c) in enumerate(cols)])
    return agg.select(key, _rows([([F.lit(name)], F.col(f"r{i}")) for i, (name, _) in enumerate(cols)],
                                 ["rule", "n"]))


def pattern_census_by_source(corpus: DataFrame, rules: list[Rule] | None = None, n: str | None = None) -> DataFrame:
    return pattern_census_by(corpus, "source_id", rules, n)


def pattern_census_by_month(corpus: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """(month, rule, n_lines, n) per UTC month of capture: lines that month and lines matching each rule."""
    cols = rule_columns("value", rules)
    monthly = corpus.withColumn("month", utc_month("seen_at"))
    agg = monthly.groupBy("month").agg(F.count(F.lit(1)).alias("n_lines"),
                                       *[count_true(c).alias(f"r{i}") for i, (_, c) in enumerate(cols)])
    return agg.select("month", "n_lines", _rows([([F.lit(name)], F.col(f"r{i}")) for i, (name, _) in enumerate(cols)],
                                                ["rule", "n"])).select("month", "rule", "n_lines", "n")


def pattern_census_by_length(corpus: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """(len, rule, n) per length held by a non-null value, plus a null-length total per rule."""
    cols = rule_columns("value", rules)
    lengths = corpus.where(F.col("value").isNotNull()).withColumn("len", code_points("value"))
    agg = lengths.rollup("len").agg(*[count_true(c).alias(f"r{i}") for i, (_, c) in enumerate(cols)])
    zeros = [F.lit(0).cast("long").alias(f"r{i}") for i in range(len(cols))]
    agg = agg.unionByName(when_empty(lengths, F.lit(None).cast("int").alias("len"), *zeros))
    return agg.select("len", _rows([([F.lit(name)], F.col(f"r{i}")) for i, (name, _) in enumerate(cols)],
                                   ["rule", "n"]))


def pattern_overlap(corpus: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """(rule_a, rule_b, n): lines matching both rules, for each pair in rule order."""
    cols = rule_columns("value", rules)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    flags = corpus.select(*[c.alias(f"f{i}") for i, (_, c) in enumerate(cols)])
    agg = flags.agg(*[count_true(F.col(f"f{i}") & F.col(f"f{j}")).alias(f"p{i}_{j}") for i, j in pairs])
    return agg.select(_rows([([F.lit(cols[i][0]), F.lit(cols[j][0])], F.col(f"p{i}_{j}"))
                             for i, j in pairs], ["rule_a", "rule_b", "n"]))
