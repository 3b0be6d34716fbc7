"""URL filter rules, found through their rarest literal token.

A rule is tried only on URLs that hold the rule's rarest token, so a URL is
matched against a handful of regular expressions however long the list is.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

ALLOW, BLOCK = "allow", "block"
_TOKEN = re.compile(r"[A-Za-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for URLs of a host, its subdomains and paths that begin alike.

    ``pattern`` is a host followed by the start of a path, as in
    ``example.net/en/``.  With ``anywhere`` it is a word that may stand in
    any place of host or path, between characters that aren't alphanumeric.
    """

    pattern: str
    verdict: str
    anywhere: bool = False

    def tokens(self) -> set[str]:
        """Literal tokens that every URL the rule fits has as whole tokens."""
        found = list(_TOKEN.finditer(self.pattern))
        if found and found[-1].end() == len(self.pattern) and not self.anywhere:
            found.pop()  # the path may go on with more letters
        return {m[0] for m in found}

    def regex(self) -> str:
        if self.anywhere:
            return rf"(?<![A-Za-z0-9]){re.escape(self.pattern)}(?![A-Za-z0-9])"
        return rf"^(?:[^/]*\.)?{re.escape(self.pattern)}"


#: Words in a host or path that mark gambling, adult and advertising pages.
UNWANTED_WORDS = ("casino", "poker", "betting", "bets", "porn", "xxx", "escort", "viagra", "adserver", "doubleclick")


def unwanted_words(words: Iterable[str] = UNWANTED_WORDS) -> list[UrlRule]:
    return [UrlRule(w, BLOCK, anywhere=True) for w in words]


def host_of(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty like the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleIndex:
    """Rules by the token that ``counts`` (URLs by token) says is rarest."""

    def __init__(self, rules: Iterable[UrlRule], counts: dict[str, int]):
        self.by_token: dict[str, list[tuple[re.Pattern, UrlRule]]] = {}
        self.always: list[tuple[re.Pattern, UrlRule]] = []
        for rule in rules:
            entry = (re.compile(rule.regex(), re.DOTALL), rule)
            if tokens := rule.tokens():
                rarest = min(tokens, key=lambda t: (counts.get(t, 0), t))
                self.by_token.setdefault(rarest, []).append(entry)
            else:
                self.always.append(entry)

    def fitting(self, address: str) -> Iterator[UrlRule]:
        for token in {*_TOKEN.findall(address)} & self.by_token.keys():
            yield from (rule for regex, rule in self.by_token[token] if regex.search(address))
        yield from (rule for regex, rule in self.always if regex.search(address))


def token_counts(addresses: DataFrame, tokens: set[str]) -> dict[str, int]:
    """How many rows of ``addresses(address)`` hold each of the rules' tokens."""
    if not tokens:
        return {}
    found = F.array_distinct(F.regexp_extract_all("address", F.lit(r"([A-Za-z0-9]+)"), 1))
    counted = (
        addresses.select(F.explode(found).alias("token"))
        .filter(F.col("token").isin(sorted(tokens)))
        .groupBy("token")
        .count()
    )
    return {r["token"]: r["count"] for r in counted.collect()}


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = ALLOW) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    Of the host rules that fit, the longest decides and is named in ``rule``;
    at equal length, the first in the list.  Where none fits, ``rule`` is null
    and the page is blocked if a blocking word rule fits, else ``default``.
    A null or malformed URL has an empty host and path, which no rule fits.
    Rules are held in memory by every task.
    """
    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    address = F.concat("host", "path")
    index = RuleIndex(rules, token_counts(parts.select(address.alias("address")), {t for r in rules for t in r.tokens()}))
    order = {rule: -k for k, rule in enumerate(rules)}

    def decide(text: str) -> tuple[str | None, str]:
        fitting = list(index.fitting(text))
        if placed := [r for r in fitting if not r.anywhere]:
            best = max(placed, key=lambda r: (len(r.pattern), order[r]))
            return best.pattern, best.verdict
        return None, BLOCK if any(r.verdict == BLOCK for r in fitting) else default

    @arrow_udf("rule string, verdict string")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rule, verdict = zip(*map(decide, texts.to_pylist()), strict=True) if len(texts) else ((), ())
            yield pa.StructArray.from_arrays(
                [pa.array(rule, pa.string()), pa.array(verdict, pa.string())], ["rule", "verdict"]
            )

    return parts.withColumn("_judged", judged(address)).select("page_id", "host", "path", "_judged.*")
