"""URL rules and path templates on made-up URLs."""

import random
from urllib.parse import quote

from wallscope.llm.url_templates import RULES, judge_urls

SCHEMA = "page_id long, url string, host string"


def judged(spark, urls, **options):
    rows = judge_urls(spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], SCHEMA).repartition(3), **options).collect()
    assert len(rows) == len(urls)
    return [r for _, r in sorted((r.page_id, r) for r in rows)]


def test_parts_and_rules_equal_the_definition(spark):
    rng = random.Random(6)
    hosts = ["org", "Example.ORG", "a.example.org", "badexample.org", "x.com", "com", "É.com", "x.net", ""]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12/x", "/de/", "/fr/a?b", "/de/#/", "?/de/", "#://com/fr/", "//", "/de/" + quote("ü")]
    urls = [rng.choice(["http://", "HTTPS://", "://", "//", ""]) + rng.choice(hosts) + rng.choice(paths) for _ in range(400)] + [None, "", "http://com/" + "a/" * 5000]
    for url, r in zip(urls, judged(spark, urls)):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        end = min([i for i, c in enumerate(rest) if c in "/?#"], default=len(rest))
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, None))
        assert (r.host, r.path, r.rule) == (host, path, rule), url
        assert verdict in (None, r.verdict)


def test_names_become_wildcards_on_every_level(spark):
    name = lambda i: "".join(chr(97 + int(d)) for d in str(7919 * (i + 11)))
    got = judged(spark, [f"http://games.net/{name(i)}/{name(i + 100)}/play" for i in range(48)] + ["http://games.net/about"])
    assert {r.template for r in got[:48]} == {"/*/*/play"}


def test_merged_branches_are_rejected_together(spark):
    """One label in each of twelve branches says little, but together they differ from the rest of the host."""
    rules = [("x.net", "/good/", "allow")] + [("x.net", f"/s{c}/1", "block") for c in "abcdefghijkl"]
    urls = [f"http://x.net/good/{i}" for i in range(200)] + [f"http://x.net/s{c}/{n}" for c in "abcdefghijkl" for n in (1, 2)]
    got = [r for r in judged(spark, urls, rules=rules) if r.rule is None]
    assert {(r.template, r.verdict) for r in got} == {("/sa~/*", "block")}
    alone = [u for u in urls if "/good/" in u or "/sa/" in u]
    assert [r.verdict for r in judged(spark, alone, rules=rules) if r.rule is None] == ["allow"]


def test_one_blocked_branch_says_little_about_others(spark):
    urls = [f"http://x.com/de/{i}" for i in range(50)] + ["http://x.com/en/1", "http://y.com/fr/1"]
    assert [r.verdict for r in judged(spark, urls)] == ["block"] * 50 + ["allow"] * 2


def test_hosts_against_spam_are_not_spam(spark):
    urls = ["http://anti-spam-league.net/a", "http://nospam.net/a", "http://spam-farm.net/a/b", "http://casino-x.net/a/b", "http://plain.net/a"]
    assert [r.verdict for r in judged(spark, urls)] == ["allow", "allow", "block", "block", "allow"]


def test_empty_table(spark):
    assert judged(spark, []) == []
