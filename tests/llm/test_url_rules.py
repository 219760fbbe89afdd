import random

from skein.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("WWW.example.com", "/en/", "allow"), ("net", "/es", "block"), (None, "/", "block")]


def slow_verdict(url):
    rest = (url or "").partition("://")[2]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(h.lower() + p, v) for h, p, v in RULES if h and ("." + host).endswith("." + h.lower()) and path.startswith(p)]
    rule, verdict = max(fits, key=lambda x: len(x[0]), default=(None, "allow"))
    return host, path, rule, verdict


def test_verdicts_match_a_plain_search(spark):
    """Made-up URLs, with columns named like results."""
    draw = random.Random(3)
    hosts = ["com", "example.com", "www.Example.com", "a.www.example.com", "notexample.com", "x.net", "net", "net.org", "", "a..com"]
    urls = [f"{draw.choice(['http', 'HTTPS', ''])}://{draw.choice(hosts)}{draw.choice(['', '/', '/en', '/en/1', '/es', '/esp/x', '/EN/'])}{draw.choice(['', '?u=/en/', '#t', '?a://b/c'])}" for _ in range(300)]
    urls += [None, "", "no scheme", "://", "line\n://x.com/en/\nnext", *urls[:20]]
    pages = spark.createDataFrame([(i, u, "old", "old", "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string, rule string, decided string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == len(urls)
    assert [r for r in rows if (r.host, r.path, r.rule, r.verdict) != slow_verdict(r.url)] == []


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://x.com/")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [(r.rule, r.verdict) for r in judge_urls(pages, rules, default="block").collect()] == [(None, "block")]
    assert judge_urls(pages.limit(0), rules).count() == 0
