"""URL filter: explicit rules first, then the reputation of hosts, those with few pages included.

A host's share of blocked pages is shrunk towards that of its registered
domain, this towards that of its suffix, and this towards the overall share:
each level is the beta prior of the one below. A page is blocked when the
lower posterior bound of its host's share is above a limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Blocks or allows a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null."""
    fits = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        here = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        fits = F.when(here, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(fits)
    return fits


def host_reputation(outcomes: DataFrame, prior_strength: float = 10.0, z: float = 1.645) -> DataFrame:
    """(host, blocked_share, lower_bound) from ``outcomes(host, bad)``, one row a page; ``bad`` is null for unlabelled pages.

    Hosts without labelled pages get their domain's or suffix's share. The
    registered domain is taken as the last two labels, the suffix as the last.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("double")), F.lit(0.0)).alias("k"))
    hosts = hosts.withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)})
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("domain_n"), F.sum("k").alias("domain_k"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_n").alias("suffix_n"), F.sum("domain_k").alias("suffix_k"))
    overall = suffixes.agg(F.sum("suffix_n").alias("all_n"), F.sum("suffix_k").alias("all_k"))

    def shrunk(k: str, n: str, prior: Column) -> Column:
        return (F.col(k) + prior_strength * prior) / (F.col(n) + prior_strength)

    # The one row of overall counts is known to be small.
    suffixes = suffixes.join(F.broadcast(overall)).select("suffix", shrunk("suffix_k", "suffix_n", shrunk("all_k", "all_n", F.lit(0.5))).alias("suffix_share"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk("domain_k", "domain_n", F.col("suffix_share")).alias("domain_share"))
    share = shrunk("k", "n", F.col("domain_share"))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + prior_strength + 1))
    return hosts.join(domains, "domain").withColumn("share", share).select(
        "host", F.col("share").alias("blocked_share"), F.greatest(F.lit(0.0), F.col("share") - z * spread).alias("lower_bound")
    )


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, block_above: float = 0.5) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, blocked_share.

    Every page is an outcome for its host, a bad one if a rule blocks it. The
    reputation that hosts get from these decides the pages without a rule, so
    a few blocked pages don't block the rest of a host. A null url or one without
    ``://`` has an empty host and path; no rule fits it, and all such pages
    share one reputation. Copies and rows without a page_id each give a row.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    outcomes = judged.select("host", F.coalesce(F.col("fit.verdict") == "block", F.lit(False)).alias("bad"))
    found = judged.join(host_reputation(outcomes), "host", "left")
    learned = F.when(F.col("lower_bound") > block_above, "block").otherwise("allow")
    return found.select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", learned).alias("verdict"), "blocked_share")
