"""URL filter: explicit rules, and empirical-Bayes reputation of hosts for all other pages.

A host's share of bad pages is estimated from its labelled pages and shrunk towards that of
its registered domain, which is shrunk towards that of its suffix, and that towards all. How
strongly each level shrinks is itself estimated, from how much its groups differ. A page is
blocked only if its host's share lies above the threshold even at the lower bound.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Allow or block the pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` or for null."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def match_rules(rules: list[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, as ``host/path``, and its verdict; both null if none fits."""
    longest = sorted(rules, key=lambda rule: (-len(rule.host + rule.path), rule))
    rule = verdict = F.lit(None).cast("string")
    for r in reversed(longest):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    return rule, verdict


def reputations(pages: DataFrame) -> DataFrame:
    """Posterior share of bad pages of every host: its mean ``share`` and standard ``deviation``.

    ``pages`` has ``host`` and ``bad`` (true or false, null where nobody has labelled the
    page). A host without labelled pages has the share of its domain, or else of its suffix.
    """
    domain = F.substring_index("host", ".", -2)
    hosts = pages.groupBy("host").agg(F.count("bad").alias("seen"), F.count_if("bad").alias("bad"))
    hosts = hosts.withColumn("domain", domain).withColumn("suffix", F.substring_index("host", ".", -1))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
    every = _prior(suffixes)
    suffixes = _shrunk(suffixes.crossJoin(F.broadcast(every)), "suffix")  # one row of totals
    domains = _shrunk(domains.join(suffixes, "suffix").crossJoin(F.broadcast(_strength(domains))), "domain")
    hosts = _shrunk(hosts.join(domains, "domain").crossJoin(F.broadcast(_strength(hosts))), "host", keep_weight=True)
    return hosts.select("host", "share", F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1)).alias("deviation"))


def _strength(groups: DataFrame) -> DataFrame:
    """How many labelled pages the prior of these groups is worth, by the method of moments: the
    less the groups' shares differ beyond chance, the more. One row."""
    rate = F.sum("bad") / F.sum("seen")
    totals = groups.filter("seen > 0").agg(
        F.sum("seen").alias("n"), F.count(F.lit(1)).alias("groups"), rate.alias("rate"), F.sum(F.col("bad") ** 2 / F.col("seen")).alias("squares")
    )
    chance = F.greatest(F.col("rate") * (1 - F.col("rate")), F.lit(1e-6))
    between = F.col("squares") / F.col("n") - F.col("rate") ** 2
    alike = F.col("groups") / F.col("n")
    share = (between / chance - alike) / F.greatest(1 - alike, F.lit(1e-6))
    share = F.coalesce(F.least(F.greatest(share, F.lit(0.01)), F.lit(0.9)), F.lit(0.5))
    return totals.select((1 / share - 1).alias("strength"), F.coalesce("rate", F.lit(0.0)).alias("rate"))


def _prior(suffixes: DataFrame) -> DataFrame:
    return _strength(suffixes).withColumnRenamed("rate", "share")


def _shrunk(groups: DataFrame, key: str, keep_weight: bool = False) -> DataFrame:
    """Posterior mean of a beta-binomial whose prior has mean ``share`` and is worth ``strength`` pages."""
    weight = F.col("seen") + F.col("strength")
    share = (F.col("bad") + F.col("strength") * F.col("share")) / weight
    return groups.select(key, share.alias("share"), *[weight.alias("weight")] * keep_weight)


def judge(pages: DataFrame, rules: list[Rule], threshold: float = 0.5, certainty: float = 1.64) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``, in place of columns of those names.

    Pages that a rule fits are also the labelled pages from which hosts get their reputation.
    The lower bound lies ``certainty`` standard deviations below the posterior mean. A null
    URL has an empty host and path, and is judged by what is known of all pages.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})
    rule, verdict = match_rules(rules, F.col("host"), F.col("path"))
    ruled = split.withColumns({"rule": rule, "_ruled": verdict})
    known = reputations(ruled.select("host", (F.col("_ruled") == "block").alias("bad")))
    bound = F.col("share") - certainty * F.col("deviation")
    blocked = known.filter(bound > threshold).select(F.col("host").alias("_blocked_host"))
    judged = ruled.join(blocked, F.col("host") == F.col("_blocked_host"), "left")
    own = F.when(F.col("_blocked_host").isNotNull(), "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("_ruled", own)).drop("_ruled", "_blocked_host")
