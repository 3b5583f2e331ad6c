"""The search store: documents, postings, title postings, term stats, ranks, heads and N.

Tables are Parquet folders under one root.  Tables keyed by term have one folder
per hash bucket of the term and are sorted by term inside, so a lookup reads
only the buckets of its terms, and there only the row groups that can hold
them.  The ``stats`` table (corpus size N) is the
commit marker: it is first overwritten with an incomplete marker, then every
table is replaced, and N is written last.  ``load_tables`` refuses a root whose
``stats`` is missing or incomplete, so a store left half-written by a stopped
run is never read.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

#: Fixed for all stores, since readers find a term's folder by it.
TERM_BUCKETS = 64
BY_TERM = ("postings", "title_postings", "term_stats", "snippet_heads")
TABLES = ("documents", "postings", "title_postings", "term_stats", "ranks", "heads")
#: Given to the reader, as the table has no files where every title has one record.
SNIPPET_HEADS = ("term string, title string, doc_id bigint, text_order bigint, tf bigint, positions array<int>, rn int, "
                 "bucket int")


class IncompleteStore(RuntimeError):
    """The store has no corpus size N, so its tables may be partial."""


@dataclass
class SearchTables:
    documents: DataFrame  # doc_id, title, text, text_order
    postings: DataFrame  # term, doc_id, tf, positions
    title_postings: DataFrame  # term, title_id, tf, impact
    term_stats: DataFrame  # term, df, cf
    ranks: DataFrame  # title_id, title, pagerank
    heads: DataFrame  # term, title_id: first titles of zero-weight terms
    snippet_heads: DataFrame  # term, title, doc_id, text_order, tf, positions, rn: for titles of several records
    n_docs: int

    def for_terms(self, terms: DataFrame) -> SearchTables:
        """The same tables, reading only the buckets of the terms in column ``term``."""
        buckets = term_buckets(terms)
        return replace(self, **{name: in_buckets(getattr(self, name), buckets) for name in BY_TERM})


def _bucket() -> Column:
    return F.pmod(F.xxhash64("term"), F.lit(TERM_BUCKETS)).cast("int")


def write_by_term(df: DataFrame, path: str, *order: str) -> None:
    """Replace the table at ``path``, in term buckets and sorted by term and ``order``.

    Range partitioning spreads the rows of a frequent term over several files.
    """
    p = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["bucket", "term", *order]
    df.withColumn("bucket", _bucket()).repartitionByRange(p, *keys).sortWithinPartitions(*keys) \
        .write.mode("overwrite").partitionBy("bucket").parquet(path)


def term_buckets(terms: DataFrame) -> list[int]:
    """The buckets of the terms in column ``term``, at most ``TERM_BUCKETS`` numbers."""
    return [row[0] for row in terms.select(_bucket()).distinct().collect()]


def in_buckets(table: DataFrame, buckets: list[int]) -> DataFrame:
    """The rows of a stored table in ``buckets``; other folders are not read."""
    return table.where(F.col("bucket").isin(buckets)).drop("bucket")


def _write_stats(spark: SparkSession, root: str, n_docs: int | None) -> None:
    complete = n_docs is not None
    spark.createDataFrame([(n_docs if complete else 0, complete)], "n_docs long, complete boolean") \
        .coalesce(1).write.mode("overwrite").parquet(f"{root}/stats")


def save_tables(tables: SearchTables, root: str) -> None:
    """Replace every table under ``root``; N is written last as the commit marker."""
    spark = tables.documents.sparkSession
    _write_stats(spark, root, None)
    tables.documents.write.mode("overwrite").parquet(f"{root}/documents")
    write_by_term(tables.postings, f"{root}/postings", "doc_id")
    write_by_term(tables.title_postings, f"{root}/title_postings", "title_id")
    write_by_term(tables.term_stats, f"{root}/term_stats")
    write_by_term(tables.snippet_heads, f"{root}/snippet_heads", "title", "rn")
    tables.ranks.write.mode("overwrite").parquet(f"{root}/ranks")
    tables.heads.write.mode("overwrite").parquet(f"{root}/heads")
    _write_stats(spark, root, tables.n_docs)


def load_tables(spark: SparkSession, root: str) -> SearchTables:
    """Reopen a complete store; raise :class:`IncompleteStore` otherwise."""
    try:
        row = spark.read.parquet(f"{root}/stats").first()
    except AnalysisException as exc:
        raise IncompleteStore(f"no corpus size under {root}") from exc
    if row is None or not row["complete"]:
        raise IncompleteStore(f"store under {root} was not completed")
    read = {name: spark.read.parquet(f"{root}/{name}") for name in TABLES}
    heads = spark.read.schema(SNIPPET_HEADS).parquet(f"{root}/snippet_heads")
    return SearchTables(n_docs=int(row["n_docs"]), snippet_heads=heads, **read)
