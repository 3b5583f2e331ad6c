"""Link graph of the dump: link extraction, dead-link removal, adjacency and degrees.

Vertices are distinct page titles; records sharing a title merge into one vertex.
Edges are link occurrences whose target is a title, with repeats and self-links
kept, so a repeated link counts repeatedly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksearch.functions.text import link_targets


def extract_links(pages: DataFrame) -> DataFrame:
    """``(src, dst)``: one row per link occurrence in the page's ``all_text``."""
    return pages.select(
        F.col("title").alias("src"), F.explode(link_targets("all_text")).alias("dst")
    )


def page_titles(pages: DataFrame) -> DataFrame:
    """Distinct titles of the pages (the graph's vertices)."""
    return pages.select("title").distinct()


def resolve_links(links: DataFrame, titles: DataFrame) -> DataFrame:
    """Links whose ``dst`` is a title; these are the edges.

    A left semi join: a hot target is split by adaptive skew-join handling, and
    each title is shipped once whatever its number of records.
    """
    return links.join(titles.select(F.col("title").alias("dst")), "dst", "left_semi").select(
        "src", "dst"
    )


def dead_link_targets(links: DataFrame, titles: DataFrame) -> DataFrame:
    """``(dst, n_links, n_sources)`` for link targets that name no page."""
    dead = links.join(titles.select(F.col("title").alias("dst")), "dst", "left_anti")
    per_pair = dead.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("dst").agg(
        F.sum("n").alias("n_links"), F.count(F.lit(1)).alias("n_sources")
    )


def adjacency(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """``(title, out_links, out_degree)``; out-links ascending with repeats, [] and 0 without."""
    out = edges.groupBy("src").agg(
        F.sort_array(F.collect_list("dst")).alias("out_links"),
        F.count(F.lit(1)).alias("out_degree"),
    )
    return titles.join(out, titles.title == out.src, "left").select(
        "title",
        F.coalesce("out_links", F.array().cast("array<string>")).alias("out_links"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
    )


def link_degrees(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """``(title, out_degree, in_degree, n_records, dangling)`` per distinct title."""
    records = pages.groupBy("title").agg(F.count(F.lit(1)).alias("n_records"))
    out_deg = edges.groupBy(F.col("src").alias("title")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = edges.groupBy(F.col("dst").alias("title")).agg(F.count(F.lit(1)).alias("in_degree"))
    joined = records.join(out_deg, "title", "left").join(in_deg, "title", "left")
    out_degree = F.coalesce("out_degree", F.lit(0)).cast("bigint")
    return joined.select(
        "title",
        out_degree.alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        "n_records",
        (out_degree == 0).alias("dangling"),
    )
