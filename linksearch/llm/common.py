"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linksearch.session import stored

#: A word: code points other than space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("bigint")


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, all columns, whose id is in the one column of ``kept``."""
    ids = kept.toDF("_kept_id").distinct()
    return docs.join(ids, docs[id_col].eqNullSafe(ids["_kept_id"]), "left_semi")


def number_within(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its ``group`` by ``order``.

    A range sort splits a large group over many partitions.  Rows get their
    place within the partition there, and each group's partitions are then
    shifted by the rows before them.  Only one row per group and partition is
    windowed, so no task sees a whole group.
    """
    placed = stored(
        df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumn("_at", F.monotonically_increasing_id()), "numbered",
    ).withColumn("_part", F.shiftright("_at", 33))
    runs = placed.groupBy(group, "_part").agg(F.min("_at").alias("_first"),
                                              F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col(group).alias("_group"), F.col("_part").alias("_run"), "_first",
                       F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    same = placed[group].eqNullSafe(runs["_group"]) & (placed["_part"] == runs["_run"])
    return placed.join(runs, same).withColumn(
        name, F.col("_before") + F.col("_at") - F.col("_first") + 1
    ).drop("_at", "_part", "_group", "_run", "_first", "_before")
