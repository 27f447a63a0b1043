"""Filtering of page addresses by rules and by the reputation of their hosts.

A host with few judged pages says little by itself.  Its share of bad pages is
therefore shrunk towards that of its registered domain, which is shrunk towards
its suffix, which is shrunk towards all pages.  A page is blocked if its host
is bad with high probability.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.sizes import join_small, store
from freightlens.llm.text import words

# Second-level names under which country registries register domains.
REGISTRY_NAMES = ("ac", "co", "com", "edu", "gov", "net", "org")
# Whole words that mark gambling, pill, adult, advertising and spam pages.
UNWANTED_TERMS = ("ads", "adult", "adserver", "bet", "bets", "betting", "casino", "casinos", "cialis", "escort", "escorts",
                  "gambling", "jackpot", "malware", "phishing", "pills", "poker", "porn", "porno", "spam", "viagra",
                  "warez", "xxx")


@dataclass(frozen=True)
class Reputation:
    """A host is blocked if its bad share exceeds ``bad_share`` by ``deviations`` posterior deviations."""
    bad_share: float = 0.5
    deviations: float = 2.0


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits (of equally long ones the first by name), or NULL.

    A rule is a host and a path prefix, such as ``example.org/fr/``; it holds
    for the host's subdomains too.  Rules are a short hand-kept list.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (-len(r), r), reverse=True):
        name, slash, rest = rule.partition("/")
        fits = (host == name) | host.endswith("." + name)
        found = F.when(fits & path.startswith(slash + rest), F.lit(rule)).otherwise(found)
    return found


def levels(host: Column) -> dict[str, Column]:
    """The suffix and the registered domain of a host; ports do not count."""
    parts = F.split(F.regexp_replace(host, r":\d*\z", ""), r"\.")
    n = F.size(parts)
    second = F.get(parts, n - 2).isin(*REGISTRY_NAMES) & (F.length(F.get(parts, n - 1)) == 2)
    size = F.when(second & (n > 2), F.lit(2)).otherwise(F.lit(1))
    last = lambda k: F.array_join(F.slice(parts, F.greatest(F.lit(1), n - k + 1), k), ".")
    return {"suffix": last(size), "domain": last(size + 1)}


def prior_weight(groups: DataFrame, parent: Column) -> DataFrame:
    """One row with the weight of the beta prior that the groups' spread around their parents suggests."""
    noise = F.sum(parent * (1 - parent))
    excess = F.sum(F.pow(F.col("bad") - F.col("n") * parent, 2) / F.col("n")) - noise
    share = excess / F.sum((F.col("n") - 1) * parent * (1 - parent))
    share = F.greatest(F.lit(0.001), F.least(F.lit(0.9), F.coalesce(F.nanvl(share, F.lit(0.5)), F.lit(0.5))))
    return groups.agg((1 / share - 1).alias("weight"))


def host_rates(outcomes: DataFrame) -> DataFrame:
    """Posterior mean and deviation of the bad share of every host.

    ``outcomes`` has ``host`` and ``bad`` (boolean; NULL: not judged).  Each
    level's prior has its parent's posterior mean; its weight is fitted to
    all groups of the level.
    """
    counts = outcomes.where(F.col("bad").isNotNull() & (F.col("host") != "")).groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
    hosts = store(counts.withColumns(levels(F.col("host"))))
    total = hosts.agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("rate"))
    parents, keys = total, []
    for key in ("suffix", "domain", "host"):
        groups = hosts.groupBy(*keys, key).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = store(groups.join(parents, keys) if keys else groups.crossJoin(parents))
        all_n = F.col("n") + F.col("weight")
        rate = (F.col("bad") + F.col("rate") * F.col("weight")) / all_n
        scored = groups.crossJoin(prior_weight(groups, F.col("rate"))).select(
            *keys, key, rate.alias("rate"), F.sqrt(rate * (1 - rate) / (all_n + 1)).alias("deviation"))
        parents, keys = scored.drop("deviation"), [*keys, key]
    return scored.select("host", "rate", "deviation")


def judge(pages: DataFrame, rules: dict[str, str], limits: Reputation = Reputation(),
          url: str = "url", bad: str = "bad") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and the host's ``bad_rate``.

    ``rules`` maps each rule to ``allow`` or ``block``; pages without a rule go
    by their host's reputation, and are allowed if nothing is known of it.
    Malformed and NULL addresses have an empty host and path.  Repeated rows
    count as separate pages.
    """
    named = (pages.drop("bad_rate").withColumn("host", host_of(F.col(url)))
             .withColumn("path", path_of(F.col(url))))
    rates = host_rates(named.select("host", F.col(bad).alias("bad"))).toDF("host", "bad_rate", "_deviation")
    out = join_small(named, rates, "host", "left")
    out = out.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.coalesce(F.col("bad_rate") - limits.deviations * F.col("_deviation") > limits.bad_share, F.lit(False))
    by_rule = F.when(F.col("rule").isin([r for r, v in rules.items() if v == "block"]), "block").when(
        F.col("rule").isNotNull(), "allow")
    return out.withColumn("verdict", F.coalesce(by_rule, F.when(blocked, "block").otherwise("allow"))).drop("_deviation")


def page_text(html: Column) -> Column:
    """A page without markup, scripts and links."""
    return F.regexp_replace(html, r"(?is)<(script|style|nav|footer|a)\b.*?</\1\s*>|<[^>]*>", " ")


def is_thin(html: Column, min_words: int = 50) -> Column:
    """Whether a page has few words besides markup, scripts and links; NULL without a page."""
    return F.when(html.isNotNull(), F.size(words(page_text(html))) < min_words)


def is_unwanted(url: Column, html: Column, share: float = 0.02) -> Column:
    """Whether the address has an unwanted term or the text consists of them to more than ``share``.

    NULL if the address has none and there is no page.
    """
    in_url = F.split(F.lower(F.coalesce(url, F.lit(""))), "[^a-z]+")
    in_text = F.array_remove(F.split(F.lower(page_text(html)), r"\P{L}+"), "")
    found = F.size(F.filter(in_text, lambda word: word.isin(*UNWANTED_TERMS)))
    return F.arrays_overlap(in_url, F.array(*map(F.lit, UNWANTED_TERMS))) | F.when(
        html.isNotNull(), found > share * F.size(in_text))


PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_pages(spark, folder: str) -> DataFrame:
    """Verdict on every page's address; pages with hardly any text or with unwanted terms count against their host."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    outcomes = store(pages.select("page_id", "url", (is_thin(F.col("html")) | is_unwanted(F.col("url"), F.col("html"))).alias("bad")))
    return judge(outcomes, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict", "bad_rate")
