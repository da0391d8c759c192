"""URL filtering by pattern rules that are indexed by their rarest literal token.

A rule is a regular expression over `host + path` with literal tokens that every
match must contain. Spark counts how often those tokens occur in the URLs, and
each rule is filed under the one that occurs least. A URL's own tokens fetch the
rules filed under them, and only these rules run. Rules without a usable token
run on every URL, so the index never changes a verdict.

Rules are an argument held by the caller; the index is as large as their list.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.sources.tables import read_table

TOKEN = "[a-z0-9]+"

#: Kinds of site unfit for a training corpus, by words of the host that suffice alone.
UNFIT_WORDS = {
    "adult": "adult escort escorts hentai porn porno porns sex xxx",
    "gambling": """bet bets betting bookie bookies bookmaker bookmakers casino casinos gamble gambler gamblers gambling jackpot jackpots poker roulette
        slots sportsbook sportsbooks""",
    "pharmacy spam": "cialis levitra pills tramadol viagra xanax",
    "link farm": "backlinks linkfarm linkfarms",
    "ad tracking": "adserver adservers adservice adtrack adtracker adtrackers adtracking doubleclick",
    "malware and piracy": "malware phishing torrent torrents warez",
}
#: Kinds of site told by two words of the host, one of each list, side by side in this order or written as one.
UNFIT_PAIRS = {
    "pharmacy spam": ("buy cheap cheapest discount generic order", "drugs med meds medications pharmacies pharmacy pill"),
    "link farm": ("backlink content link links seo spam", "farm farms"),
    "ad tracking": ("ad ads advert adverts click clicks", "click clicks pixel server servers serving track tracker trackers tracking"),
}
#: Pages without a text of their own, by the words of a path segment, side by side.
EMPTY_PAGES = """cart, checkout, basket, login, log in, logout, log out, signin, sign in, signup, sign up, register, my account, add to cart, lost password,
    wp login, wp admin, xmlrpc"""


@dataclass(frozen=True)
class Rule:
    """`name` is reported for a matching URL (null for unnamed rules); a higher `rank` wins, then the earlier rule."""

    name: str | None
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all its subdomains and a path prefix, written like `example.org/en/`; the longest such rule wins."""
    host, slash, path = site.partition("/")
    path = slash + path
    words = re.findall(TOKEN, host.lower())
    whole = re.findall(TOKEN + "(?![a-z0-9])", path.lower())
    if path and path[-1].isalnum():  # the URL's token may go on where the prefix ends
        whole = whole[:-1]
    return Rule(site, verdict, rf"(?s)\A(?:[^/?#]*\.)?{re.escape(host.lower())}(?![^/]){re.escape(path)}", tuple(words + whole), 1 + len(site))


def word_rule(verdict: str, *words: str) -> Rule:
    """An unnamed rule for hosts with `words` as tokens side by side; every site rule outranks it."""
    side_by_side = "[^a-z0-9/]+".join(map(re.escape, words))
    return Rule(None, verdict, rf"\A[^/]*(?<![a-z0-9]){side_by_side}(?![a-z0-9])", words, 0)


def page_rule(verdict: str, *words: str) -> Rule:
    """An unnamed rule for paths with a segment of just these `words`, like `/shop/Add-to-Cart.php`; every site rule outranks it."""
    side_by_side = "[^a-z0-9/]+".join(map(re.escape, words))
    return Rule(None, verdict, rf"(?is)\A[^/]*+/(?:.*/)?{side_by_side}(?:\.[a-z]+)?(?:/|\Z)", words, 0)


def empty_page_rules() -> list[Rule]:
    """Rules that block forms and baskets, whatever the site."""
    return [page_rule("block", *words.split()) for words in EMPTY_PAGES.split(",")]


def unfit_site_rules() -> list[Rule]:
    """Rules that block every kind of unfit site; each has literal tokens of its own, so few of them run on a URL."""
    pairs = [(a, b) for first, second in UNFIT_PAIRS.values() for a in first.split() for b in second.split() if a != b]
    words = {w for kind in UNFIT_WORDS.values() for w in kind.split()} | {a + b for a, b in pairs}
    return [word_rule("block", w) for w in sorted(words)] + [word_rule("block", *pair) for pair in pairs]


def _split(urls: DataFrame, url_column: str) -> DataFrame:
    after = F.regexp_extract(F.col(url_column), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1)
    rest = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    return urls.select(*(F.col(f"`{c}`") for c in rest), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))


def rarest_tokens(rows: DataFrame, rules: Sequence[Rule]) -> list[str | None]:
    """The literal token of each rule that occurs in the fewest URLs (of `host` and `path`); null if it has none."""
    known = sorted({t for rule in rules for t in rule.tokens})
    spark = rows.sparkSession
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(TOKEN), F.lit(0)))
    table = F.broadcast(spark.createDataFrame([(t,) for t in known], "token string"))  # as many rows as the rules have tokens
    counts = {r["token"]: r["count"] for r in rows.select(F.explode(tokens).alias("token")).join(table, "token").groupBy("token").count().collect()}
    return [min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=None) for rule in rules]


def filter_urls(urls: DataFrame, rules: Sequence[Rule], url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """All rows of `urls` with `host`, `path`, `rule` and `verdict` added (or replaced).

    The host is what follows the first `://`, with A-Z in lower case, up to `/`,
    `?`, `#` or the end; the path goes on up to `?`, `#` or the end. A null URL
    or one without `://` has both empty. A URL that no rule matches gets the
    verdict `otherwise` and a null rule.
    """
    rows = _split(urls, url_column)
    filed: dict[str | None, list[int]] = {}
    for place, token in enumerate(rarest_tokens(rows, rules) if rules else []):
        filed.setdefault(token, []).append(place)
    rules = list(rules)

    @F.pandas_udf("rule string, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        token, patterns = re.compile(TOKEN), [re.compile(rule.pattern) for rule in rules]
        for hosts, paths in parts:
            found = []
            for target in hosts + paths:
                fetched = {k for t in {None, *token.findall(target.lower())} for k in filed.get(t, ())}
                hits = [k for k in fetched if patterns[k].search(target)]
                best = max(hits, key=lambda k: (rules[k].rank, -k), default=None)
                found.append((None, otherwise) if best is None else (rules[best].name, rules[best].verdict))
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    return rows.withColumn("_judged", judge("host", "path")).select(*rows.columns, "_judged.rule", "_judged.verdict")


#: Sites that are let in or kept out whatever their words say.
SITE_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def filtered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages may enter the corpus, judged by their address."""
    rules = [site_rule(*r) for r in SITE_RULES] + unfit_site_rules() + empty_page_rules()
    return filter_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
