"""Allow and block URLs by pattern rules that are indexed by a literal token.

A list of rules can be long while a URL meets few of them. Each rule is filed
under the one of its literal tokens that is rarest among the URLs at hand; the
tokens of a URL, in any case, then fetch the few rules that can match it, and only
those run their regular expression. All of it is column expressions: the index is one
constant of the plan (rules are configuration, so its size does not follow the
data), and judging a URL needs no shuffle.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.llm.store import free_name, read_table

TOKEN = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path; each of ``tokens`` stands whole in any match."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def host_rule(verdict: str, host: str, path: str = "") -> UrlRule:
    """A rule for a host with all its subdomains and for paths that start with ``path``.

    The longer rule wins, so an exception can be made for a part of a site.
    """
    host = host.lower()
    end = "(?=/|$)" if not path else ""
    # A path's last token can go on in the URL, unless the rule itself ends it.
    whole = re.findall(TOKEN, host) + re.findall(f"{TOKEN}(?![A-Za-z0-9]|$)", path)
    return UrlRule(host + path, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}{end}",
                   tuple(whole), len(host + path))


def word_rule(verdict: str, *words: str) -> UrlRule:
    """A rule for URLs with these words in a row, anywhere in host or path, in any case of ASCII."""
    gap = "[^A-Za-z0-9]+"
    return UrlRule("-".join(words), verdict,
                   f"(?i)(?<![A-Za-z0-9]){gap.join(words)}(?![A-Za-z0-9])", words, 0)


# Words of hosts and paths that mark gambling, adult, spam and piracy sites.
UNWANTED_WORDS = [
    ("adult",), ("bets",), ("betting",), ("casino",), ("escort",), ("free", "bets"), ("gambling",),
    ("jackpot",), ("payday", "loans"), ("poker",), ("porn",), ("sex",), ("slots",), ("spam",),
    ("torrent",), ("viagra",), ("warez",), ("xxx",),
]
DEFAULT_RULES = [word_rule("block", *words) for words in UNWANTED_WORDS]

SITE_RULES = [
    host_rule("allow", "com", "/"),
    host_rule("block", "example.com", "/en/"),
    host_rule("allow", "www.example.com", "/en/"),
    host_rule("block", "net", "/es/"),
    host_rule("block", "net", "/fr/"),
]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return ascii_lower(host)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def token_counts(urls: DataFrame, target: Column, tokens: Sequence[str]) -> dict[str, int]:
    """How many URLs hold each of the rules' tokens: one row per token reaches the driver."""
    found = F.explode(F.array_distinct(F.regexp_extract_all(ascii_lower(target), F.lit(TOKEN), F.lit(0))))
    rows = (urls.select(found.alias("token")).where(F.col("token").isin(list(tokens)))
            .groupBy("token").count().collect())
    return {r["token"]: r["count"] for r in rows}


def rule_index(rules: Sequence[UrlRule], counts: dict[str, int]) -> tuple[Column, int]:
    """The rules in buckets by the CRC-32 of their rarest token, and the number of buckets."""
    size = 2 * len(rules) + 1
    buckets: list[list[dict]] = [[] for _ in range(size)]
    for rule in rules:
        if not rule.tokens:
            raise ValueError(f"rule {rule.name!r} has no whole literal token to be found by")
        token = min(map(str.lower, rule.tokens), key=lambda t: (counts.get(t, 0), t))
        buckets[zlib.crc32(token.encode()) % size].append(
            {"token": token, "pattern": rule.pattern, "rank": rule.rank, "name": rule.name,
             "verdict": rule.verdict})
    schema = "array<array<struct<token:string,pattern:string,rank:int,name:string,verdict:string>>>"
    return F.from_json(F.lit(json.dumps(buckets)), schema), size


def judge_urls(urls: DataFrame, rules: Sequence[UrlRule] = tuple(SITE_RULES),
               defaults: Sequence[UrlRule] = tuple(DEFAULT_RULES), url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row; no row is dropped.

    The fitting rule of highest rank gives the verdict, of equals the one whose
    name sorts last. Where no rule of ``rules`` fits, ``rule`` is null, and the
    URL is blocked if one of ``defaults`` blocks it, else allowed. A null URL or
    one without ``://`` has an empty host and path. Columns of ``urls`` that
    have one of the new names are replaced.
    """
    target = F.concat(url_host(F.col(url_col)), url_path(F.col(url_col)))
    known = [*rules, *defaults]
    index, size = rule_index(known, token_counts(urls, target, sorted({t.lower() for r in known for t in r.tokens})))
    site_names = [r.name for r in rules]
    text, best = free_name(urls, "target"), free_name(urls, "best")
    tokens = F.array_distinct(F.regexp_extract_all(ascii_lower(F.col(text)), F.lit(TOKEN), F.lit(0)))
    candidates = F.flatten(F.transform(tokens, lambda t: F.filter(
        F.get(index, (F.crc32(t.cast("binary")) % size).cast("int")), lambda r: r["token"] == t)))
    fitting = F.filter(candidates, lambda r: F.regexp_like(F.col(text), r["pattern"]))
    ranked = F.transform(fitting, lambda r: F.struct(
        r["name"].isin(site_names).alias("site"), r["rank"].alias("rank"), r["name"].alias("name"),
        r["verdict"].alias("verdict")))
    judged = urls.withColumn(text, target).withColumn(best, F.array_max(ranked))
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    new = {"host": host, "path": path, "rule": F.when(F.col(best)["site"], F.col(best)["name"]),
           "verdict": F.coalesce(F.col(best)["verdict"], F.lit("allow"))}
    kept = [F.col(f"`{c}`") for c in urls.columns if c.lower() not in new]
    return judged.select(*kept, *[value.alias(name) for name, value in new.items()])


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL by the site rules, else by the unwanted words."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
