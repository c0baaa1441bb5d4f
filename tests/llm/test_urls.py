"""URL verdicts against trying every rule on every URL."""

from __future__ import annotations

import random

from candlewick.llm.urls import GENERAL_RULES, Rule, filter_urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def plain(url):
    """Host, path, rule and verdict by the definition, without patterns."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith("/" + r.split("/", 1)[1])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, RULES[rule] if rule else "allow"


def test_every_rule(spark):
    rng = random.Random(1)
    urls = [None, "", "no scheme", "http://", "http://org", "http://org/", "HTTP://A.Example.ORG/en/12?x=://b.com/de/", "a://b://example.org/es/", "x://É.org/ü\n/es/"]
    for _ in range(400):
        host = ".".join(rng.choices(["example", "Example", "notexample", "org", "com", "net", "www"], k=rng.randint(1, 4)))
        urls.append(f"http://{host}{rng.choice(['/en/1', '/en/12', '/es/', '/es', '/fr/3', '/de/x', '', '/'])}{rng.choice(['', '?a=/b', '#/es/'])}")
    df = spark.createDataFrame([(k, u, "x", "y") for k, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(df, RULES).collect()}
    assert found == {k: plain(u) for k, u in enumerate(urls)}


def test_every_rule_has_a_token():
    assert all(Rule(*r).tokens for r in (RULES | GENERAL_RULES).items())


def test_general_rules(spark):
    urls = {
        "http://a.example/login?x": "*/login^", "http://a.example/cart/3": "*/cart^", "http://a.example/files/tool.exe": "*/*.exe^", "http://a.org/login": None,
        "http://a.example/cartoons/1": None, "http://a.example/login-history-of-unix": None, "http://a.example/blog/v1.exercises": None, "http://a.example/b/cart": None,
    }
    df = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    found = filter_urls(df, RULES).orderBy("page_id").collect()
    assert [r.pattern for r in found] == list(urls.values())
    assert [r.verdict for r in found] == ["block" if p else "allow" for p in urls.values()]
    assert filter_urls(df.limit(0), RULES).collect() == []
