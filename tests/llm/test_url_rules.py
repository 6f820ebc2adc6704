"""URL verdicts against a plain longest-rule search, and the automaton against regular expressions."""

import random
import re

from wordsift.llm import url_rules

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
URLS = [None, "", "no scheme", "http://", "https://A.Example.ORG/es/1?x#y", "http://example.org/en/12", "http://example.org/en/2", "http://badexample.org/es/",
        "http://x.com/fr/1", "http://com/de/", "http://x.com?q=/de/", "http://x.com#/de/", "http://x.com/de", "a://b://c/d", "http://x.net/login", "http://x.net/a.exe",
        "http://ÄB.org/É", "http://x.org", "http://spam.example.net/a\nb", "http://x.com/DE/", "http://" + "a" * 3000 + ".org/" + "b" * 3000]


def plain(url):
    after = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", after)[0]
    path = re.match(r"[^?#]*", after[len(host):])[0]
    host = "".join(c.lower() if c in url_rules.UPPER else c for c in host)
    fits = [(len(h + p), h + p, verdict) for verdict, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_verdicts(spark):
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(URLS)], "page_id bigint, url string, host string")
    rows = {r.page_id: r for r in url_rules.judge_urls(pages).collect()}
    assert len(rows) == len(URLS)
    for k, url in enumerate(URLS):
        host, path, rule, verdict = plain(url)
        assert (rows[k].host, rows[k].path, rows[k].rule) == (host, path, rule), url
        assert rows[k].verdict == (verdict or rows[k].verdict) and rows[k].verdict in ("allow", "block")
    assert rows[URLS.index("http://x.net/login")].verdict == "block"


def test_automaton_agrees_with_regular_expressions():
    rng = random.Random(1)
    globs = ["".join(rng.choices(["a", "b", "/", "*", "**"], k=rng.randrange(1, 9))) for _ in range(60)]
    globs = [re.sub(r"\*{3,}", "**", g) for g in globs]
    texts = ["".join(rng.choices("ab/", k=rng.randrange(0, 12))) for _ in range(300)]
    as_regex = [re.compile("".join({"**": ".*", "*": "[^/]*"}.get(p, re.escape(p)) for p in re.findall(r"\*\*|.", g))) for g in globs]
    hits = url_rules.GlobAutomaton(globs).matches([t.encode() for t in texts])
    assert hits.tolist() == [[bool(x.fullmatch(t)) for x in as_regex] for t in texts]


def test_empty_table_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (1, "http://a.org/")], "page_id bigint, url string")
    assert url_rules.judge_urls(pages.limit(0)).count() == 0
    assert [(r.rule, r.verdict) for r in url_rules.judge_urls(pages, (), ()).collect()] == [(None, "allow")] * 2
