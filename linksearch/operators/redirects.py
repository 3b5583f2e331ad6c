"""Follow redirect pages to where they finally lead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksearch.session import stored


def follow_redirects(redirects: DataFrame, titles: DataFrame) -> DataFrame:
    """``(title, target, final_title, hops, status)`` for ``redirects`` (title, target), one row per title.

    Every round, each redirect that has not arrived jumps as far as the redirect
    it stands on has come, so reach doubles and a chain of n redirects takes
    log2(n) rounds.  What has not arrived after as many steps as there are
    redirects is a loop or leads into one.
    """
    first = stored(redirects, "redirects")
    total = first.count()
    sources = first.select(F.col("title").alias("at"), F.lit(True).alias("going"))
    reach = first.select("title", "target", F.col("target").alias("at"), F.lit(1).cast("bigint").alias("hops")).join(
        sources, "at", "left").select("title", "target", "at", "hops", F.coalesce("going", F.lit(False)).alias("going"))
    reach = stored(reach, "reach")
    steps = 1
    while steps <= total and not reach.where("going").isEmpty():
        ahead = reach.select(F.col("title").alias("at"), F.col("at").alias("_at"), F.col("hops").alias("_hops"),
                             F.col("going").alias("_going"))
        moved = reach.where("going").join(ahead, "at").select(
            "title", "target", F.col("_at").alias("at"), (F.col("hops") + F.col("_hops")).alias("hops"),
            F.col("_going").alias("going"))
        reach = stored(reach.where("NOT going").unionByName(moved), "reach")
        steps *= 2
    pages = titles.select(F.col("title").alias("at"), F.lit(True).alias("_page")).distinct()
    arrived = ~F.col("going")
    return reach.join(pages, "at", "left").select(
        "title", "target", F.when(arrived, F.col("at")).alias("final_title"),
        F.when(arrived, F.col("hops")).cast("int").alias("hops"),
        F.when(~arrived, "loop").when(F.col("_page"), "page").otherwise("missing").alias("status"))
