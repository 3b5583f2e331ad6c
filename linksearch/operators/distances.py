"""How many links each page is away from a start page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksearch.session import stored, work_path

REACHED = "title_id bigint, via bigint"


def link_distances(ids: DataFrame, edges: DataFrame, start: str) -> DataFrame:
    """``(title, distance, via)``: the fewest links from ``start`` to every title of ``ids`` (title_id, title).

    ``via`` is the first title, in title order, on a shortest way's last step;
    ``title_id`` must follow that order.  Both are null for titles that no way
    reaches, ``via`` also for ``start``.

    Each round follows the links of the titles reached last and stores what is
    new as one more level.  Sources are reduced to one per target before the
    shuffle, so a page that everything links to makes no large group.
    """
    spark = ids.sparkSession
    links = edges.where("src != dst").distinct()
    links = links.join(ids.toDF("src_id", "src"), "src").join(ids.toDF("dst_id", "dst"), "dst")
    links = stored(links.select("src_id", "dst_id"), "numbered-links")
    root = work_path(spark, "levels")
    level = ids.where(F.col("title") == start).select("title_id", F.lit(None).cast("bigint").alias("via"))
    distance = 0
    while True:
        level.write.parquet(f"{root}/distance={distance}")
        last = spark.read.schema(REACHED).parquet(f"{root}/distance={distance}")
        reached = spark.read.schema(f"{REACHED}, distance int").parquet(root)
        if last.isEmpty():
            break
        ahead = links.join(last.select(F.col("title_id").alias("src_id")), "src_id")
        level = ahead.groupBy(F.col("dst_id").alias("title_id")).agg(F.min("src_id").alias("via")).join(
            reached.select("title_id"), "title_id", "left_anti")
        distance += 1
    named = reached.join(ids.toDF("via", "via_title"), "via", "left").select(
        "title_id", "distance", F.col("via_title").alias("via"))
    return ids.join(named, "title_id", "left").select("title", "distance", "via")
