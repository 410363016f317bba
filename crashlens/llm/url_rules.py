"""Allow or block web addresses by pattern rules, tested only where a URL shares a rare token."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(r"[0-9A-Za-z]+")
_ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


@dataclass(frozen=True)
class Rule:
    """``host/path`` with a verdict; ``*`` stands for any characters of the host or the path.

    The rule fits its host and all subdomains where the URL's path starts with the rule's.
    A ``listed`` rule names sites and goes before the general patterns; among rules of one
    kind the longest decides.
    """

    text: str
    verdict: str
    listed: bool = True

    def pattern(self) -> re.Pattern:
        """The rule as an expression over host and path."""
        host, slash, path = self.text.partition("/")
        host_part = "[^/]*".join(map(re.escape, host.split("*")))
        path_part = ".*".join(map(re.escape, (slash + path).split("*")))
        return re.compile(rf"(?:[^/]*\.)?{host_part}(?=/|\Z){path_part}", re.DOTALL)

    def tokens(self) -> list[str]:
        """Tokens that every URL which the rule fits must have whole."""
        text = self.text if "/" in self.text else self.text + "/"
        return [
            m[0].lower()
            for m in _TOKEN.finditer(text)
            if m.end() < len(text) and text[m.end()] != "*" and (m.start() == 0 or text[m.start() - 1] != "*")
        ]


#: Sites and areas whose verdict is known.
SITE_RULES = (
    Rule("net/", "block"),
    Rule("example.net/en/", "allow"),
    Rule("example.com/de/", "block"),
    Rule("org/fr/", "allow"),
)
#: Addresses that seldom lead to prose, wherever they are.
GENERAL_RULES = tuple(
    Rule(text, "block", listed=False)
    for text in (
        "ads.*",
        "ads-track.*",
        "adserver.*",
        "casino.*",
        "tracker.*",
        "*/wp-login.php",
        "*/cgi-bin/",
        "*/cart/",
        "*/checkout/",
    )
)
DEFAULT_VERDICT = "allow"


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A to Z in lower case, and path; both empty without ``://``."""
    found = _ADDRESS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class RuleIndex:
    """Rules by their rarest token."""

    def __init__(self, rules: tuple[Rule, ...], frequency: dict[str, int]):
        self.by_token: dict[str, list[tuple[Rule, re.Pattern]]] = {}
        self.always: list[tuple[Rule, re.Pattern]] = []
        for rule in rules:
            rarest = min(rule.tokens(), key=lambda t: (frequency.get(t, 0), t), default=None)
            place = self.always if rarest is None else self.by_token.setdefault(rarest, [])
            place.append((rule, rule.pattern()))

    def decide(self, host: str, path: str) -> Rule | None:
        """The rule that decides, or None."""
        address = host + path
        fits = [rule for rule, pattern in self.always if pattern.match(address)] if address else []
        for token in self.by_token.keys() & set(_TOKEN.findall(address.lower())):
            fits += [rule for rule, pattern in self.by_token[token] if pattern.match(address)]
        return max(fits, key=lambda r: (r.listed, len(r.text), r.text), default=None)


def _judge(index: RuleIndex):
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page_id, url in zip(batch["page_id"], batch["url"], strict=True):
                host, path = split_url(url)
                rule = index.decide(host, path)
                rows.append(
                    (
                        page_id,
                        host,
                        path,
                        rule.text if rule and rule.listed else None,
                        rule.verdict if rule else DEFAULT_VERDICT,
                        rule.text if rule and not rule.listed else None,
                    )
                )
            yield pd.DataFrame(rows, columns=["page_id", "host", "path", "rule", "verdict", "pattern"])

    return judge


def token_frequency(pages: DataFrame, rules: tuple[Rule, ...]) -> dict[str, int]:
    """How many times each token of the rules occurs in all URLs; one row per rule token."""
    tokens = sorted({t for rule in rules for t in rule.tokens()})
    if not tokens:
        return {}
    seen = pages.select(F.explode(F.split(F.lower("url"), "[^0-9a-z]+")).alias("token"))
    return {r["token"]: r["count"] for r in seen.where(F.col("token").isin(tokens)).groupBy("token").count().collect()}


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES + GENERAL_RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, pattern)`` for every row of ``pages(page_id, url)``.

    Each rule is filed under its token that is rarest in these URLs, and a URL runs only the
    rules filed under its own tokens. ``rule`` names the site rule that decided, ``pattern``
    the general one; without either the verdict is ``allow``. A URL that is NULL or has no
    ``://`` has an empty host and path. Repeated rows are judged each; other columns are
    ignored. The rules are an argument and travel with the tasks.
    """
    index = RuleIndex(tuple(rules), token_frequency(pages, tuple(rules)))
    return pages.select(F.col("page_id").cast("long"), "url").mapInPandas(
        _judge(index), "page_id long, host string, path string, rule string, verdict string, pattern string"
    )


def url_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for all pages."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
