"""Composition policies: how many lines each candidate policy would accept.

Policies are configuration, read once and evaluated in groups.
The lines are reduced to a composition profile -- length plus which character
classes a value holds, one flag per distinct symbol set in use -- and counted
per profile with map-side partial aggregation.  Every policy is then evaluated
against the profile, whose size depends on the distinct lengths and flag
combinations, not on the number of lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordsift.functions.rules import SYMBOLS
from wordsift.functions.text import char_class, code_points, utc_month
from wordsift.operators.groups import in_groups
from wordsift.operators.guessing import flag_public

REASONS = ["too_short", "too_long", "no_lower", "no_upper", "no_digit", "no_symbol", "too_few_classes"]


@dataclass(frozen=True)
class Policy:
    policy_id: int
    name: str
    min_len: int
    max_len: int | None = None
    need_lower: bool = False
    need_upper: bool = False
    need_digit: bool = False
    need_symbol: bool = False
    min_classes: int | None = None
    symbols: str | None = None

    @property
    def symbol_set(self) -> str:
        return SYMBOLS if self.symbols is None else self.symbols


def load_policies(policies: DataFrame) -> list[Policy]:
    """The candidate policies."""
    return [Policy(**r.asDict()) for r in policies.select(*Policy.__dataclass_fields__).toLocalIterator()]


def _symbol_sets(policies: list[Policy]) -> dict[str, str]:
    sets = sorted({p.symbol_set for p in policies})
    return {s: f"sym_{i}" for i, s in enumerate(sets)}


def _composition(policies: list[Policy]) -> list[Column]:
    """len, lower, upper, digit, sym_*: all that a policy asks about a value."""
    v = F.col("value")
    flags = [v.rlike("[a-z]").alias("lower"), v.rlike("[A-Z]").alias("upper"), v.rlike("[0-9]").alias("digit")]
    flags += [v.rlike(char_class(s)).alias(name) if s else F.lit(False).alias(name)
              for s, name in _symbol_sets(policies).items()]
    return [code_points(v).alias("len"), *flags]


def composition_profile(corpus: DataFrame, policies: list[Policy], by: list[str] | None = None) -> DataFrame:
    """(by..., len, lower, upper, digit, sym_*, n) counts of non-null lines.

    A key whose lines are all null keeps a row with ``n`` 0.
    """
    keys = [*(by or []), "len", "lower", "upper", "digit", *_symbol_sets(policies).values()]
    return corpus.select(*(by or []), *_composition(policies)).groupBy(*keys).agg(F.count("len").alias("n"))


def _failures(p: Policy, sym_col: str) -> dict[str, Column]:
    """Predicate per requirement the policy has, true where a profile row fails it."""
    ln = F.col("len")
    out = {"too_short": ln < p.min_len}
    if p.max_len is not None:
        out["too_long"] = ln > p.max_len
    for need, flag, reason in [(p.need_lower, "lower", "no_lower"), (p.need_upper, "upper", "no_upper"),
                               (p.need_digit, "digit", "no_digit"), (p.need_symbol, sym_col, "no_symbol")]:
        if need:
            out[reason] = ~F.col(flag)
    if p.min_classes is not None:
        classes = sum(F.col(c).cast("int") for c in ["lower", "upper", "digit", sym_col])
        out["too_few_classes"] = classes < p.min_classes
    return out


def _passes(p: Policy, sym_col: str) -> Column:
    fails = list(_failures(p, sym_col).values())
    anyfail = fails[0]
    for f in fails[1:]:
        anyfail = anyfail | f
    return ~anyfail


def _n_when(pred: Column) -> Column:
    return F.coalesce(F.sum(F.when(pred, F.col("n"))), F.lit(0)).cast("long")


def _pass_table(profile: DataFrame, policies: list[Policy], by: list[str]) -> DataFrame:
    syms = _symbol_sets(policies)
    aggs = [F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_lines")]
    aggs += [_n_when(_passes(p, syms[p.symbol_set])).alias(f"p{i}") for i, p in enumerate(policies)]
    grouped = profile.groupBy(*by).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(p.policy_id).cast("long").alias("policy_id"), F.lit(p.name).alias("name"),
                              F.col(f"p{i}").alias("n_pass")) for i, p in enumerate(policies)])
    rows = rows.cast("array<struct<policy_id:bigint,name:string,n_pass:bigint>>")  # there may be no policies
    return grouped.select(*by, "n_lines", F.inline(rows))


@in_groups
def policy_pass_rates(corpus: DataFrame, policies: list[Policy]) -> DataFrame:
    """(policy_id, name, n_lines, n_pass, share) over all non-null lines."""
    out = _pass_table(composition_profile(corpus, policies), policies, [])
    share = F.when(F.col("n_lines") > 0, F.col("n_pass") / F.col("n_lines"))
    return out.select("policy_id", "name", "n_lines", "n_pass", share.alias("share"))


@in_groups
def policy_pass_by_source(corpus: DataFrame, policies: list[Policy]) -> DataFrame:
    """(policy_id, source_id, n_lines, n_pass) for every policy and every source present."""
    profile = composition_profile(corpus, policies, by=["source_id"])
    out = _pass_table(profile, policies, ["source_id"])
    return out.select("policy_id", "source_id", "n_lines", "n_pass")


@in_groups
def policy_pass_by_month(corpus: DataFrame, policies: list[Policy]) -> DataFrame:
    """(policy_id, month, n_lines, n_pass, share) per UTC month of capture with lines."""
    monthly = corpus.select(utc_month("seen_at").alias("month"), "value")
    out = _pass_table(composition_profile(monthly, policies, by=["month"]).where("n > 0"), policies, ["month"])
    return out.select("policy_id", "month", "n_lines", "n_pass", (F.col("n_pass") / F.col("n_lines")).alias("share"))


@in_groups
def policy_pass_by_length(corpus: DataFrame, policies: list[Policy]) -> DataFrame:
    """(policy_id, len, n_lines, n_pass, share) per value length in code points.

    Shows what each length floor costs: the lines of a length a policy rejects
    whatever their composition, and how many of the remaining ones pass.
    """
    out = _pass_table(composition_profile(corpus, policies).where("n > 0"), policies, ["len"])
    return out.select("policy_id", "len", "n_lines", "n_pass", (F.col("n_pass") / F.col("n_lines")).alias("share"))


@in_groups
def policy_failure_reasons(corpus: DataFrame, policies: list[Policy]) -> DataFrame:
    """(policy_id, reason, n): lines failing each requirement a policy has."""
    syms = _symbol_sets(policies)
    profile = composition_profile(corpus, policies)
    items = []
    for i, p in enumerate(policies):
        for reason, pred in _failures(p, syms[p.symbol_set]).items():
            items.append((p.policy_id, reason, _n_when(pred).alias(f"f{len(items)}")))
    if not items:
        return profile.sparkSession.createDataFrame([], "policy_id bigint, reason string, n bigint")
    grouped = profile.agg(*[a for _, _, a in items])
    rows = F.array(*[F.struct(F.lit(pid).cast("long").alias("policy_id"), F.lit(reason).alias("reason"),
                              F.col(f"f{j}").alias("n")) for j, (pid, reason, _) in enumerate(items)])
    return grouped.select(F.inline(rows))


def policy_guess_resistance(corpus: DataFrame, breached: DataFrame, policies: list[Policy], guesses: int = 1000) -> DataFrame:
    """Per policy: lines that pass it, and those that public values or the likeliest passing values still open.

    Passing values are folded into a histogram of their counts for each policy,
    which the likeliest ``guesses`` are taken from; ties change no figure.
    """
    counts = corpus.where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("n"))

    @in_groups
    def resistance(values: DataFrame, some: list[Policy]) -> DataFrame:
        syms = _symbol_sets(some)
        passed = F.array_compact(F.array(*[F.when(_passes(p, syms[p.symbol_set]), F.lit(p.policy_id).cast("long")) for p in some]))
        histogram = (values.select("n", "public", *_composition(some)).select("n", "public", F.explode(passed).alias("policy_id"))
                     .groupBy("policy_id", "n").agg(F.count(F.lit(1)).alias("m"), F.count_if("public").alias("m_public")))
        likelier = Window.partitionBy("policy_id").orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, -1)
        left = F.greatest(F.lit(0), guesses - F.coalesce(F.sum("m").over(likelier), F.lit(0)))
        n = F.col("n")
        figures = (histogram.withColumn("guessed", F.least("m", left)).groupBy("policy_id")
                   .agg(F.sum(n * F.col("m")).alias("n_pass"), F.sum(n * F.col("m_public")).alias("n_public"),
                        F.sum(n * F.col("guessed")).alias("n_guessed")))
        names = values.sparkSession.createDataFrame([(p.policy_id, p.name) for p in some], "policy_id bigint, name string")
        return names.join(figures, "policy_id", "left").fillna(0, ["n_pass", "n_public", "n_guessed"])

    share = [F.when(F.col("n_pass") > 0, F.col(c) / F.col("n_pass")) for c in ("n_public", "n_guessed")]
    return resistance(flag_public(counts, breached), policies).select(
        "policy_id", "name", "n_pass", "n_public", share[0].alias("public_share"), "n_guessed", share[1].alias("guessed_share"))
