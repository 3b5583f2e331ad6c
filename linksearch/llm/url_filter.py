"""URL filters: host and path rules, then trust and distrust spread over host links.

Pages that the rules allow or block seed two personalised PageRanks.  Trust
flows from the allowed hosts along links; distrust flows from the blocked hosts
against them, to the hosts that link there.  A page that no rule fits follows
its host: it is blocked where distrust outweighs trust.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksearch.llm.common import stored

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
HREF = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([a-z][a-z0-9+.-]*://[^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, ASCII letters in lower case."""
    host = F.translate(F.regexp_extract(url, URL, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as a struct of length, rule and verdict; null if none does.

    A rule ``example.net/en/`` fits the host and its subdomains where the path
    starts with ``/en/``.
    """
    options = []
    for verdict, rule in rules:
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        options.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                                             F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*options))


def page_links(pages: DataFrame) -> DataFrame:
    """url and target of every absolute link in the HTML of ``pages`` (url, html)."""
    return pages.select("url", F.explode(F.regexp_extract_all("html", F.lit(HREF), 1)).alias("target"))


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = 0.85, error: float = 0.005) -> DataFrame:
    """Trust and distrust per host from ``links`` (source, target, n) and ``seeds`` (host, kind, weight).

    ``kind`` is ``trust`` or ``distrust``; each kind's ranks sum to 1 at most.
    Both ranks advance in the same joins, distrust over reversed links.  A host
    passes rank on by its number of links, or keeps it if it has none.  Rounds go
    on until no further host is reached and the ranks of each kind are within
    about ``error`` of their limit in sum, as every round shrinks the rest by
    ``damping``.
    """
    both = links.where("source != target").select(
        F.explode(F.array(F.struct(F.lit("trust").alias("kind"), "source", "target", "n"),
                          F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("source"),
                                   F.col("source").alias("target"), "n"))).alias("e")).select("e.*")
    totals = both.groupBy("kind", "source").agg(F.sum("n").alias("_all"))
    edges = stored(both.join(totals, ["kind", "source"]).select(
        "kind", "source", "target", (F.col("n") / F.col("_all")).alias("part")), "host-edges")
    all_seeds = seeds.groupBy("kind").agg(F.sum("weight").alias("_all"))
    start = stored(seeds.join(F.broadcast(all_seeds), "kind").select(
        "kind", "host", (F.col("weight") / F.col("_all")).alias("rank")), "seeds")
    ranks, turn, reached = start, 0, -1
    while True:
        for _ in range(4):
            moved = ranks.withColumnRenamed("host", "source").join(edges, ["kind", "source"], "left").select(
                "kind", F.coalesce("target", "source").alias("host"),
                (F.col("rank") * F.coalesce("part", F.lit(1.0)) * damping).alias("rank"))
            ranks = moved.unionByName(start.withColumn("rank", F.col("rank") * (1 - damping))).groupBy(
                "kind", "host").agg(F.sum("rank").alias("rank"))
        ranks, turn = stored(ranks, "host-ranks"), turn + 4
        before, reached = reached, ranks.count()
        if reached == before and damping**turn <= error:
            break
    of_kind = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("rank"))), F.lit(0.0)).alias(k)
               for k in ("trust", "distrust")]
    return ranks.groupBy("host").agg(*of_kind)


def judge_urls(pages: DataFrame, links: DataFrame, rules: tuple[tuple[str, str], ...] = RULES,
               tolerance: float = 1.0) -> DataFrame:
    """Verdict for every row of ``pages`` (page_id, url), given ``links`` (url, target).

    Returns page_id, host, path, rule (null if none fits), verdict, trust and
    distrust of the host.  Without a rule, a page is blocked if its host's
    distrust is over ``tolerance`` times its trust.  A null url, or one without
    ``://``, has an empty host and path and is allowed, for nothing links to it.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "_fit", fitting_rule(F.col("host"), F.col("path"), rules))
    kind = F.when(F.col("_fit.verdict") == "allow", "trust").otherwise("distrust")
    seeds = judged.where("_fit IS NOT NULL").groupBy("host", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("weight"))
    between = links.select(host_of(F.col("url")).alias("source"), host_of(F.col("target")).alias("target")) \
        .where("source != '' AND target != ''").groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    # Stored, so that the join knows the size of the host table.
    hosts = stored(spread_trust(between, seeds), "hosts").withColumnRenamed("host", "_host")
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    return judged.join(hosts, F.col("host") == F.col("_host"), "left").select(
        "page_id", "host", "path", F.col("_fit.rule").alias("rule"),
        F.coalesce("_fit.verdict", F.when(distrust > trust * tolerance, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"))
