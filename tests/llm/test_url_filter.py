"""URL rules against a plain Python version, and lists of more than a million keys."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ordecho.llm import url_filter

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_verdict(url, blocked, allowed):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.index(c) for c in "?#" if c in rest), default=len(rest))
        cut = min(rest[:end].find("/") % (end + 1), end)
        host, path = rest[:cut].translate(LOWER), rest[cut:end]
    fitting = []
    for rule in {*blocked, *allowed}:
        name, slash, prefix = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + prefix):
            fitting.append((len(rule), len(name), rule))
    rule = max(fitting)[2] if fitting else None
    return host, path, rule, "block" if rule in blocked else "allow"


def test_random_urls_against_plain_python(spark):
    rng = random.Random(3)
    hosts = ["a.org", "b.a.org", "org", "xa.org", "c.b.a.org", "é.net", "", "A.ORG", "a.org.", "..org"]
    paths = ["", "/", "/p", "/p/q", "/P/q", "/p/q/r", "//", "/é/", "/p q"]
    rules = sorted({h.translate(LOWER) + p for h in hosts[:6] for p in paths if p.startswith("/")})
    blocked, allowed = rng.sample(rules, 9), rng.sample(rules, 9)
    urls = [rng.choice(["http://", "https://", "://", "x", ""]) + rng.choice(hosts) + rng.choice(paths) + rng.choice(["", "?a=/b", "#://", "?"])
            for _ in range(600)] + [None, None, "", "http://a.org\n/p", "http://" + "a." * 50 + "org/" + "p" * 20_000]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = url_filter.judge_urls(pages, blocked, allowed).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {
        i: plain_verdict(u, blocked, allowed) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(pages.where("false"), blocked, allowed).isEmpty()
    assert {r.verdict for r in url_filter.judge_urls(pages, [], []).collect()} == {"allow"}


def test_more_than_a_million_keys(spark):
    key = F.concat(F.lit("h"), F.col("id"), F.lit(".org/")).alias("key")
    corpus = spark.range(2_400_000).select("id", key)
    cascade = url_filter.build_cascade(corpus.where("id % 2 = 0"), corpus)
    assert len(cascade.levels) > 1
    assert corpus.where(cascade.contains(F.col("key")) != (F.col("id") % 2 == 0)).isEmpty()
