"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table of (digest, id of the document that holds the
text), bucketed and sorted by digest.  A batch is reduced to one row per
distinct text, texts that the index already holds are taken out by a sort-merge
anti-join that needs no shuffle of the index, and the rest is appended.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksearch.llm.common import keep_rows, stored
from linksearch.session import work_path
from linksearch.sources.tables import read_table

#: DuckDB SQL for the result of :func:`exact_duplicates` over a new index.
EXACT_DUPLICATES_SQL = """
WITH digests AS (SELECT doc_id, sha256(coalesce(text, '')) AS text_sha256 FROM documents)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""


def open_index(spark: SparkSession, path: str, buckets: int) -> str:
    """Register the index at ``path``, new or written by an earlier run; return its table name."""
    name = f"digest_index_{zlib.crc32(path.encode()):08x}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (text_sha256 STRING, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS "
        f"LOCATION '{path}'"
    )
    return name


def deduplicate(docs: DataFrame, index_path: str, buckets: int = 64) -> DataFrame:
    """Deduplicate ``docs`` (doc_id, text) against the index and append its new texts.

    Texts are equal when identical; null counts as empty.  A text that the index
    holds keeps its stored document, otherwise the largest doc_id of the batch
    stays.  Returns doc_id, keep_id, group_size (equal texts in this batch),
    kept and text_sha256 for every row.  Rows that share a doc_id are one
    document.  ``buckets`` must stay the same for the life of an index.
    """
    spark = docs.sparkSession
    digests = stored(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("text_sha256")), "digests")
    batch = digests.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"),
                                               F.count(F.lit(1)).alias("group_size"))
    index = open_index(spark, index_path, buckets)
    fresh = batch.join(spark.table(index).hint("merge"), "text_sha256", "left_anti")
    (fresh.select("text_sha256", "keep_id").repartition(buckets, "text_sha256")
     .write.insertInto(index))
    holders = spark.table(index)
    # Stored, so that the join below shuffles both sides and can split a text with many copies.
    groups = stored(batch.drop("keep_id").join(holders, "text_sha256"), "groups")
    return digests.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """``docs`` with all its columns, without rows whose text the index or a later row holds."""
    path = index_path or work_path(docs.sparkSession, "digest-index")
    return keep_rows(docs, deduplicate(docs, path).where("kept").select("doc_id"))


def exact_duplicates(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Deduplicate the documents table; a new index is made unless ``index_path`` names one."""
    path = index_path or work_path(spark, "digest-index")
    return deduplicate(read_table(spark, data_dir, "documents"), path)
