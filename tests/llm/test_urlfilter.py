"""Address verdicts against trying every rule on every address."""

from __future__ import annotations

import random
import re

import pytest

from voltlake.llm.urlfilter import SITE_RULES, WORD_RULES, RuleIndex, filter_rule, filter_rules, judge_urls, page_verdicts

SITES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def plain(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut], rest[cut:]
        path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = []
    for rule in SITES:
        site, prefix = rule.split("/", 1)
        if (host == site or host.endswith("." + site)) and path.startswith("/" + prefix):
            fits.append(rule)
    best = max(fits, key=len, default=None)
    return host, path, best, SITES.get(best)


@pytest.mark.parametrize("url", [
    None, "", "example.com/en/", "http://COM/", "http://com", "http://a.com?x=/", "https://www.Example.com/en/1", "https://m.example.com/en/",
    "https://example.com/en", "https://example.com/EN/", "https://my-example.com/en/x", "http://x.net/es/#a", "http://net/fr/?b", "http://x.net:80/fr/",
    "http://a.org/x://b.com/", "://com/", "http://xn--é.com/", "http://example.com//en/",
])
def test_site_rules(url):
    got = RuleIndex(SITE_RULES, {"com": 9, "en": 5}).judge(url)
    assert (got["host"], got["path"], got["rule"]) == plain(url)[:3]
    assert got["verdict"] == (plain(url)[3] or "allow")


def test_word_rules_decide_only_without_a_site_rule():
    index = RuleIndex(SITE_RULES + WORD_RULES, {})
    assert index.judge("http://a.org/Casino/x")["verdict"] == "block"
    assert index.judge("http://a.org/casinos")["verdict"] == "allow"
    assert index.judge("http://casino.com/")["verdict"] == "allow"


def test_pages(spark, sf01):
    pages = {r.page_id: plain(r.url) for r in spark.read.parquet(f"{sf01}/pages.parquet").select("page_id", "url").collect()}
    rows = page_verdicts(spark, sf01).collect()
    assert {r.page_id: (r.host, r.path, r.rule) for r in rows} == {i: p[:3] for i, p in pages.items()}
    assert all(r.verdict == pages[r.page_id][3] for r in rows if r.rule)


def test_empty_table(spark):
    urls = spark.createDataFrame([], "url string, host string")
    assert urls.select(judge_urls(urls)).count() == 0


@pytest.mark.parametrize("line, fitting, other", [
    ("||ads.net^", ["http://ads.net", "http://a.ADS.net/x", "http://ads.net:80/"], ["http://myads.net/", "http://ads.net.org/", "http://a.org/ads.net/"]),
    ("/banner/*/img", ["http://a.org/banner/1/img2", "http://a.org/x/Banner/a/b/img"], ["http://a.org/banner/img", "http://a.org/banners/1/img"]),
    ("track", ["http://a.org/tracker", "http://soundtrack.org"], ["http://a.org/?track"]),
    ("|shop.", ["http://shop.org/"], ["http://my.shop.org/"]),
    (".swf|", ["http://a.org/x.swf", "http://a.org/x.swf?y"], ["http://a.org/x.swf/z"]),
    ("^casino^", ["http://a.org/casino", "http://a.org/casino/x"], ["http://a.org/casino-royale", "http://casino.org/"]),
])
def test_block_list_syntax(line, fitting, other):
    index = RuleIndex([filter_rule(line)], {})
    assert [index.judge(u)["verdict"] for u in fitting + other] == ["block"] * len(fitting) + ["allow"] * len(other)


def test_lines_without_a_rule_for_addresses():
    assert filter_rules(["", "  ", "! a comment", "[Adblock Plus 2.0]", "a.org##.banner", "a.org#@#.x", "||a.org^$script", "*", "||", "@@"]) == ()


def test_thousands_of_rules_against_trying_each(spark):
    """Made-up rules and addresses from few words, so that many rules fit."""
    r = random.Random(5)
    words = [a + b for a in ("ad", "Shop", "news", "x1", "k") for b in ("", "s", "er", "-top", "2", "_a")]
    word = lambda: r.choice(words)
    forms = [lambda: f"||{word()}.{word()}.org^", lambda: f"||{word()}.net/{word()}", lambda: f"/{word()}/{word()}.", lambda: f"{word()}*{word()}^{word()}|", lambda: f"|{word()}.*/{word()}^", lambda: f"{word()}.{word()}"]
    rules = filter_rules({r.choice(["", "", "", "@@"]) + r.choice(forms)() for _ in range(4000)})
    urls = [f"https://{word()}.{word()}.{r.choice(['org', 'net'])}/{word()}/{word()}{r.choice(['', '.', '/', '?q'])}" for _ in range(400)] + ["http://\u212a.net/\u017fhop", None, ""]

    patterns = [(rule.verdict, re.compile(rule.pattern)) for rule in rules]

    def every(url):
        place = re.split("[?#]", (url or "").partition("://")[2])[0]
        verdicts = {verdict for verdict, pattern in patterns if pattern.search(place)}
        return "block" if verdicts == {"block"} else "allow"

    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [(x.url, x.judged.verdict) for x in frame.select("url", judge_urls(frame, rules=rules).alias("judged")).collect()]
    assert len(rules) > 2000 and got == [(u, every(u)) for u in urls]
    assert {v for _, v in got} == {"block", "allow"}
