from conftest import EDGE_VALUES, values_frame

from pyspark.sql import functions as F

from wordsift.operators import policies

POLICIES = [
    policies.Policy(1, "eight all four", 8, None, True, True, True, True),
    policies.Policy(2, "six any", 6),
    policies.Policy(3, "three classes, wide symbols", 4, 12, min_classes=3, symbols="_&"),
]


def brute(value, p):
    if value is None:
        return None
    sym = set(p.symbol_set)
    has = [any("a" <= c <= "z" for c in value), any("A" <= c <= "Z" for c in value),
           any("0" <= c <= "9" for c in value), any(c in sym for c in value)]
    fails = {"too_short": len(value) < p.min_len}
    if p.max_len is not None:
        fails["too_long"] = len(value) > p.max_len
    for need, flag, name in zip([p.need_lower, p.need_upper, p.need_digit, p.need_symbol], has,
                                ["no_lower", "no_upper", "no_digit", "no_symbol"]):
        if need:
            fails[name] = not flag
    if p.min_classes is not None:
        fails["too_few_classes"] = sum(has) < p.min_classes
    return fails


def test_pass_rates_match_brute_force(spark):
    vals = EDGE_VALUES + ["Passw0rd!", "Pass_w0rd", None]
    df = values_frame(spark, vals)
    got = {r.policy_id: (r.n_lines, r.n_pass) for r in policies.policy_pass_rates(df, POLICIES).collect()}
    present = [v for v in vals if v is not None]
    for p in POLICIES:
        want = sum(1 for v in present if not any(brute(v, p).values()))
        assert got[p.policy_id] == (len(present), want)


def test_failure_reasons_match_brute_force(spark):
    vals = EDGE_VALUES + ["Passw0rd!", "Pass_w0rd", None]
    got = {(r.policy_id, r.reason): r.n for r in policies.policy_failure_reasons(values_frame(spark, vals),
                                                                                 POLICIES).collect()}
    want = {}
    for p in POLICIES:
        for v in vals:
            if v is None:
                continue
            for reason, failed in brute(v, p).items():
                want[(p.policy_id, reason)] = want.get((p.policy_id, reason), 0) + int(failed)
    assert got == want


def test_pass_by_length_matches_brute_force(spark):
    vals = EDGE_VALUES + ["Passw0rd!", "Pass_w0rd", "Pass_w0rd", None]
    df = values_frame(spark, vals)
    got = {(r.policy_id, r.len): (r.n_lines, r.n_pass)
           for r in policies.policy_pass_by_length(df, POLICIES).collect()}
    want = {}
    for p in POLICIES:
        for v in vals:
            if v is None:
                continue
            n_lines, n_pass = want.get((p.policy_id, len(v)), (0, 0))
            want[(p.policy_id, len(v))] = (n_lines + 1, n_pass + int(not any(brute(v, p).values())))
    assert got == want


def test_no_policies(spark, edge):
    dated = edge.withColumn("seen_at", F.current_timestamp())
    for found in (policies.policy_pass_rates(edge, []), policies.policy_pass_by_source(edge, []), policies.policy_pass_by_month(dated, []),
                  policies.policy_pass_by_length(edge, [])):
        assert found.collect() == [] and "policy_id" in found.columns
