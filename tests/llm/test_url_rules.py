import random
import re

import pytest

from vitalis.llm import url_rules
from vitalis.llm.url_rules import ALLOW, BLOCK, Rule, RuleIndex, judge_urls

RULES = url_rules.SITE_RULES + url_rules.PATTERNS


def plain(url):
    """Host, path, rule and verdict by trying every site rule on every address."""
    host = path = ""
    if url and "://" in url:
        address = re.match(r"[^?#]*", url.split("://", 1)[1]).group()
        host, slash, path = address.partition("/")
        host, path = host.translate(str.maketrans(url_rules.UPPER, url_rules.LOWER)), slash + path
    fits = []
    for rule in url_rules.SITE_RULES:
        site, slash, start = rule.text.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith(slash + start):
            fits.append(rule)
    best = max(fits, key=lambda r: len(r.text), default=None)
    return host, path, best and best.text, best and best.verdict


def made_up_urls(count):
    """Invented addresses from parts that the rules name, with odd ones among them."""
    pick = random.Random(4)
    hosts = ["example.com", "www.example.com", "WWW.Example.COM", "a.www.example.com", "notexample.com", "x.net", "net", "com", "é.net",
             "user@example.com:80", "", "example.com.org"]
    paths = ["", "/", "/en/", "/en", "/EN/x", "/english/", "/es/1", "/fr/2.html", "/x/en/", "//en/"]
    ends = ["", "?a=/en/", "#top", "?u=http://x.com/", "\n"]
    urls = [pick.choice(["http://", "https://", "://", "", "http:/"]) + pick.choice(hosts) + pick.choice(paths) + pick.choice(ends)
            for _ in range(count)]
    return urls + [None, "", "://", "http://com/" + "en/" * 200_000]


def test_site_rules_equal_trying_every_rule(spark):
    urls = made_up_urls(1500)
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path, rule, verdict = plain(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in (ALLOW, BLOCK)


@pytest.mark.parametrize("text,address,fits", [
    ("^casino^", "m.casino-win.org/", True), ("^casino^", "casinos.org/", False), ("^casino^", "a.org/x/casino", True),
    ("/ads/*.js", "a.org/ads/1/x.js", True), ("/ads/*.js", "a.org/ads/x.css", False), ("banner", "a.org/mybanners", True),
    ("a.b", "acb.org", False),
])
def test_patterns(text, address, fits):
    index = RuleIndex([Rule(BLOCK, text, site=False)], {})
    assert (index.decide(address) is not None) == fits


def test_rules_are_filed_under_their_rarest_word():
    rules = [Rule(BLOCK, "example.com/en/"), Rule(ALLOW, "com/"), Rule(BLOCK, "/ads/*.js^", site=False), Rule(BLOCK, "part", site=False)]
    index = RuleIndex(rules, {"com": 900, "en": 500, "example": 700, "ads": 3, "js": 40})
    assert {w: [r.text for r in them] for w, them in index.by_word.items()} == {"en": ["example.com/en/"], "com": ["com/"], "ads": ["/ads/*.js^"]}
    assert [r.text for r in index.candidates("www.example.com/fr/")] == ["part", "com/"]


def test_no_fitting_rule_is_missed_by_the_index():
    """Words at the open end of a rule may go on in an address, so they don't file it."""
    rules = [Rule(BLOCK, "example.com/en"), Rule(BLOCK, "x*casino*y", site=False), Rule(BLOCK, "Mixed.org/Case/")]
    index = RuleIndex(rules, {})
    for address in ("example.com/english", "axcasinoy", "x-casino-y", "Mixed.org/Case/1"):
        assert index.decide(address), address


def test_clashing_columns_repeated_rows_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/", 5), (1, "http://a.com/", 5)], "page_id long, url string, host long")
    assert [tuple(r) for r in judge_urls(pages, RULES).collect()] == [(1, "http://a.com/", "a.com", "/", "com/", None, ALLOW)] * 2
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {ALLOW}
