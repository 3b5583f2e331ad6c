"""Global positions in a sort order, computed without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linksearch.session import stored


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    The rows are range-partitioned and sorted (a distributed sort in which a key
    shared by many rows is split across partitions by the later sort columns).
    The id taken there holds the partition and the place within it, so the rows
    move once; only one row per partition reaches the offset computation.
    """
    placed = stored(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    offsets = sizes.select("_part", (before - F.col("_first") + 1).alias("_offset"))
    return placed.join(F.broadcast(offsets), part == F.col("_part")).withColumn(
        name, (F.col("_at") + F.col("_offset")).cast("bigint")
    ).drop("_at", "_part", "_offset")
