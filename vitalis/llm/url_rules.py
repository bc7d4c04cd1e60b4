"""Allow and block lists for web addresses.

A list may have many thousands of rules, and most addresses concern none. So
each rule is filed under one word that every address it fits must contain: the
one that is rarest among all the addresses. An address fetches the rules filed
under its own words, and only these run their regular expressions.

There are two kinds of rules. A site rule such as ``example.com/en/`` fits a host
and all its subdomains where the path starts with the rule's. A pattern such as
``^casino^`` fits where its text stands anywhere in host and path; ``*`` stands for
any characters and ``^`` for a border of a word. The longest fitting site rule
decides, else the longest fitting pattern.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
WORD = re.compile("[a-z0-9]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A site (host/path) or a pattern, and what becomes of the addresses that it fits."""

    verdict: str
    text: str
    site: bool = True

    @cached_property
    def expression(self) -> re.Pattern:
        if self.site:
            return re.compile(r"(?:[^/]*\.)?" + re.escape(self.text))
        border = {"*": ".*", "^": r"(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"}
        return re.compile(".*?" + "".join(border.get(c, re.escape(c)) for c in self.text), re.DOTALL)

    @property
    def words(self) -> list[str]:
        """The words that each fitting address has whole: those with a border on either side.

        Words are taken in lower case on both sides, so a rule with capitals is found too.
        """
        text = ("." if self.site else "*") + self.text.translate(str.maketrans(UPPER, LOWER)) + "*"
        return [m.group() for m in WORD.finditer(text) if "*" not in (text[m.start() - 1], text[m.end()])]


SITE_RULES = [
    Rule(ALLOW, "com/"),
    Rule(BLOCK, "example.com/en/"),
    Rule(ALLOW, "www.example.com/en/"),
    Rule(BLOCK, "net/es/"),
    Rule(BLOCK, "net/fr/"),
]
# Words of addresses whose pages are advertising, gambling, drug sales or adult content.
UNWANTED = [
    "adult", "ads", "bets", "betting", "casino", "escort", "jackpot", "lottery", "pills", "poker", "porn", "sex", "slots", "spam",
    "tracker", "viagra", "warez", "xxx",
]
PATTERNS = [Rule(BLOCK, f"^{word}^", site=False) for word in UNWANTED]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the path, A-Z lower-cased, and the path up to ``?`` or ``#``; else empty."""
    after = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    address = F.regexp_extract(after, r"\A[^?#]*", 0)
    host = F.regexp_extract(address, r"\A[^/]*", 0)
    return F.translate(host, UPPER, LOWER), F.substr(address, F.length(host) + 1)


def word_counts(addresses: DataFrame, words: Iterable[str]) -> dict[str, int]:
    """In how many addresses each of the given words stands."""
    found = F.array_distinct(F.split(F.translate(F.concat("host", "path"), UPPER, LOWER), "[^a-z0-9]+"))
    wanted = F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")
    counts = addresses.select(F.explode(F.array_intersect(found, wanted)).alias("word")).groupBy("word").count()
    return {r.word: r["count"] for r in counts.collect()}


class RuleIndex:
    """Rules by the rarest word that the addresses they fit must have."""

    def __init__(self, rules: Iterable[Rule], counts: dict[str, int]):
        self.by_word: dict[str, list[Rule]] = {}
        self.anywhere = []  # rules without a whole word are tried on every address
        for rule in sorted(set(rules), key=lambda r: (not r.site, -len(r.text), r.text, r.verdict)):
            words = rule.words
            home = self.by_word.setdefault(min(words, key=lambda w: (counts.get(w, 0), w)), []) if words else self.anywhere
            home.append(rule)

    def candidates(self, address: str) -> list[Rule]:
        words = set(WORD.findall(address.translate(str.maketrans(UPPER, LOWER))))
        return self.anywhere + [rule for word in words if word in self.by_word for rule in self.by_word[word]]

    def decide(self, address: str) -> Rule | None:
        """The rule that decides: sites before patterns, then the longest text, then the smallest."""
        found = sorted(self.candidates(address), key=lambda r: (not r.site, -len(r.text), r.text, r.verdict))
        return next((rule for rule in found if rule.expression.match(address)), None)


def judge_urls(pages: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """The table with host, path, rule, pattern and verdict for its column ``url``.

    ``rule`` is the site rule that decides, ``pattern`` the pattern where no site
    rule fits; both are null where nothing fits and the address is allowed. A null
    url, and one without ``://``, has an empty host and path. Equal rules count
    once; of a site both allowed and blocked, allowing wins. Columns with a
    result's name are replaced. Repeated rows stay, and no rows give none.

    ``rules`` is a list that the caller holds in memory; it travels to the tasks.
    """
    rules = list(rules)
    host, path = host_and_path(F.col("url"))
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "pattern", "verdict")]
    addresses = pages.select(*own, host.alias("host"), path.alias("path"))
    index = RuleIndex(rules, word_counts(addresses, sorted({w for rule in rules for w in rule.words})))
    shared = pages.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("struct<rule string, pattern string, verdict string>")
    def judged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [shared.value.decide(h + p) for h, p in zip(hosts, paths)]
            yield pd.DataFrame({
                "rule": [r.text if r and r.site else None for r in found],
                "pattern": [r.text if r and not r.site else None for r in found],
                "verdict": [r.verdict if r else ALLOW for r in found],
            })

    return addresses.select("*", judged("host", "path").alias("judged")).select(*own, "host", "path", "judged.*")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page may be used, judged by its address."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, SITE_RULES + PATTERNS).drop("url")
