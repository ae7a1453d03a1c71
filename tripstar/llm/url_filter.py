"""Allow or block web pages by rules for their URLs, and by links where no rule fits.

A page that a rule fits gets the rule's verdict. The other pages get that of
their host, which is worked out from the links between hosts: trust starts at
pages that rules allow and follows links forwards, distrust starts at pages
that rules block and follows links backwards, to those who link there. Both are
personalised PageRanks with the same unit (the share of all pages), so they can
be compared: a host is blocked where distrust outweighs trust.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.operators import lookup
from tripstar.session import shared_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Links with a host of their own; others stay within their page's host.
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
# The share of a rank that is passed on.
DAMPING = 0.85
# Ranks are final when a round changes none by more than this share of itself. A
# host that is reached for the first time changes by all of its rank.
TOLERANCE = 1e-6
# Ranks too small for their digits to count.
NOTHING = 1e-300


def _plain_lower(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` and ``path``; both are empty where the URL is NULL or has no ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    return pages.select("*", _plain_lower(F.regexp_extract(url, URL, 1)).alias("host"),
                        F.regexp_extract(url, URL, 2).alias("path"))


def longest_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``fit`` to pages: the longest rule that fits each, with its verdict, or NULL.

    ``pages`` has ``page_id``, ``host``, ``path`` and ``row``, which tells all rows apart;
    ``rules`` has ``rule`` (a host and a path, like ``example.org/en/``) and ``verdict``. A page
    looks up the rules of its host and of all parent domains. The rules are sent to the
    pages if they are few enough, and pages are never gathered by host, so a very popular
    one is no burden on any task.
    """
    parts = rules.select(F.substring_index("rule", "/", 1).alias("of"), F.expr("substring(rule, instr(rule, '/'))").alias("prefix"),
                         F.struct(F.length("rule").alias("length"), "rule", "verdict").alias("fit"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = (F.col("domain") == F.col("of")) & F.startswith("path", "prefix")
    return (lookup(pages.select("*", F.explode(domains).alias("domain")), parts, fits)
            .groupBy("row").agg(*[F.first(c).alias(c) for c in ("page_id", "host", "path")], F.max("fit").alias("fit")))


def host_links(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Number of links from each host to each other host: ``source``, ``target``, ``links``."""
    found = F.explode(F.regexp_extract_all(F.col(html_col), F.lit(LINK), F.lit(1)))
    return (pages.where("host <> ''").select(F.col("host").alias("source"), found.alias("target"))
            .select("source", _plain_lower(F.col("target")).alias("target")).where("source <> target")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def propagate(seeds: DataFrame, links: DataFrame, rounds: int | None = None, damping: float = DAMPING) -> DataFrame:
    """Spread trust forwards and distrust backwards over links.

    ``seeds`` has one row per host with ``trust`` and ``distrust``; hosts that are
    only linked to are added. Returns ``host``, ``trust`` and ``distrust``. Each
    round is checkpointed. Rounds end when no rank changes by more than
    :data:`TOLERANCE`, so every host that links lead to has its share, however
    far away; or after ``rounds``, if given.
    """
    out = links.groupBy("source").agg(F.sum("links").alias("all_out"))
    into = links.groupBy("target").agg(F.sum("links").alias("all_in"))
    shares = (links.join(out, "source").join(into, "target")
              .select("source", "target", (F.col("links") / F.col("all_out")).alias("forward"),
                      (F.col("links") / F.col("all_in")).alias("backward")).checkpoint())
    zero = F.lit(0.0)
    linked = shares.select(F.col("source").alias("host")).union(shares.select("target")).distinct()
    start = (seeds.select("host", "trust", "distrust")
             .union(linked.select("host", zero.alias("trust"), zero.alias("distrust")))
             .groupBy("host").agg(F.sum("trust").alias("trust0"), F.sum("distrust").alias("distrust0")).checkpoint())
    ranks = start.select("host", F.col("trust0").alias("trust"), F.col("distrust0").alias("distrust"))
    if shares.isEmpty():
        return ranks
    for _ in count() if rounds is None else range(rounds):
        # An edge carries trust to its target and distrust to its source.
        forward = (shares.join(ranks, shares["source"] == ranks["host"])
                   .select(F.col("target").alias("to"), (F.col("trust") * F.col("forward")).alias("trust"),
                           zero.alias("distrust")))
        backward = (shares.join(ranks, shares["target"] == ranks["host"])
                    .select(F.col("source").alias("to"), zero.alias("trust"),
                            (F.col("distrust") * F.col("backward")).alias("distrust")))
        moved = (forward.union(backward).groupBy("to")
                 .agg(F.sum("trust").alias("more_trust"), F.sum("distrust").alias("more_distrust")))
        before = ranks.select("host", F.col("trust").alias("old_trust"), F.col("distrust").alias("old_distrust"))
        ranks = (start.join(moved, start["host"] == moved["to"], "left")
                 .select("host", *[((1 - damping) * F.col(f"{n}0") + damping * F.coalesce(f"more_{n}", zero)).alias(n)
                                   for n in ("trust", "distrust")]).checkpoint())
        changes = [F.abs(F.col(n) - F.col(f"old_{n}")) > TOLERANCE * F.col(n) + NOTHING for n in ("trust", "distrust")]
        if ranks.join(before, "host").where(changes[0] | changes[1]).isEmpty():
            break
    return ranks


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] | DataFrame, id_col: str = "page_id",
                url_col: str = "url", html_col: str = "html", caution: float = 1.0) -> DataFrame:
    """The verdict on every page.

    ``rules`` are pairs of a verdict (``allow`` or ``block``) and a rule, a host
    followed by a path, or a DataFrame with ``verdict`` and ``rule``. A rule fits
    its host and all subdomains if the URL's path starts with the rule's; the
    longest one that fits counts, and of equal rules with two verdicts ``block``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (NULL if none fits) and
    ``verdict``. Pages without a rule are blocked if their host's distrust times
    ``caution`` exceeds its trust; a host that neither reaches is allowed, and so
    is a page without a host. NULL pages have no links. An empty table
    gives an empty result.
    """
    spark = pages.sparkSession
    shared_dir(spark)
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "verdict string, rule string")
    placed = with_host_and_path(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                                             F.col(html_col).alias("html")))
    # Stored, so that the row numbers stay the same.
    slim = placed.select("page_id", "host", "path", F.monotonically_increasing_id().alias("row")).checkpoint()
    ruled = longest_rules(slim, rules).select("page_id", "host", "path", "fit.rule", "fit.verdict").checkpoint()
    total = max(1, ruled.count())
    seeds = ruled.where("host <> ''").groupBy("host").agg(
        (F.count_if(F.col("verdict") == "allow") / total).alias("trust"),
        (F.count_if(F.col("verdict") == "block") / total).alias("distrust"))
    ranks = propagate(seeds, host_links(placed, "html"))
    blocked = (ranks.where(F.col("distrust") * caution > F.col("trust"))
               .select(F.col("host").alias("blocked"), F.lit("block").alias("by_links")))
    return (lookup(ruled, blocked, F.col("host") == F.col("blocked"))
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "by_links", F.lit("allow")).alias("verdict")))
