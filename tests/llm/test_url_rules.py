"""The wildcard automaton agrees with regular expressions, and rules with a plain reading of them."""

from __future__ import annotations

import random
import re

from wordloom.llm.url_rules import GlobAutomaton, Rule, judge_urls

RULES = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"), Rule("block", "com", "/dé/")]


def as_regex(glob: str) -> re.Pattern:
    parts = re.split(r"(\*\*|\*)", glob)
    return re.compile("".join({"*": "[^/]*", "**": ".*"}.get(p, re.escape(p)) for p in parts), re.S)


def test_automaton_matches_like_regular_expressions():
    rnd = random.Random(3)
    globs = ["a*b", "**", "*", "", "ab**c", "*.a/b**", "a" * 70 + "*", "*a*b*", "b**a*", "é*"] + ["".join(rnd.choice("ab/*") for _ in range(6)) for _ in range(20)]
    globs = [g for g in globs if "***" not in g]
    values = ["", "a" * 75, "é!", "x.a/b/c"] + ["".join(rnd.choice("ab/.c") for _ in range(rnd.randrange(9))) for _ in range(300)]
    found = GlobAutomaton(globs).match([v.encode() for v in values])
    for i, v in enumerate(values):
        assert [bool(x) for x in found[i]] == [bool(as_regex(g).fullmatch(v)) for g in globs]


def test_longest_rule_decides(spark):
    cases = {
        "http://Example.ORG/es/1?q": ("example.org", "/es/1", "example.org/es/", "block"),
        "https://a.example.org/en/12#x": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://evil.net/a.org/": ("evil.net", "/a.org/", None, "deny"),
        "http://x.org": ("x.org", "", None, "deny"),
        "http://x.com/dé/a\nb": ("x.com", "/dé/a\nb", "com/dé/", "block"),
        "no scheme": ("", "", None, "deny"),
        None: ("", "", None, "deny"),
        "": ("", "", None, "deny"),
        "://org/": ("org", "/", "org/", "allow"),
        "http://x.org/" + "a" * 20000: ("x.org", "/" + "a" * 20000, "org/", "allow"),
    }
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    out = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES, "deny").collect()}
    assert out == cases


def test_no_rules_and_no_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.b/")], "page_id long, url string")
    assert judge_urls(pages, []).collect()[0].verdict == "allow"
    assert judge_urls(pages.limit(0), RULES).count() == 0
