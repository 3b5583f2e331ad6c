"""Mix sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the source's
target over its size.  Documents are laid in a row by size, their expected
copies are summed along it, one random offset is added, and a document is
emitted once for each whole number its stretch crosses.  Sorting by size spreads
the draw over short and long documents, so the words taken differ from the
target by about one document at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linksearch.llm.common import number_within, stored, word_count
from linksearch.sources.tables import read_table


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """Target words per source from ``sizes`` (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn.  They
    divide ``share`` times all words by weight; none gets more than ``most``
    times its own size, and what it leaves goes to the others by weight.
    Filling sources in order of cap over weight finds that division in one pass.
    The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    s = sizes.withColumn("_w", F.element_at(
        cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    s = s.withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    fill = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    rest = F.sum("source_size").over(Window.partitionBy()) * share - F.coalesce(
        F.sum("_cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    s = s.withColumn("_level", rest / F.sum("_w").over(fill.rowsBetween(0, Window.unboundedFollowing)))
    free = F.when(F.col("_level") * F.col("_w") <= F.col("_cap"), F.col("_level"))
    level = F.max(free).over(Window.partitionBy())
    return s.select("source", "source_size",
                    F.coalesce(F.least("_cap", level * F.col("_w")), F.col("_cap")).alias("target"))


def sample_copies(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                  most: float = 2.0, seed: int = 17) -> DataFrame:
    """How many copies of each row of ``docs`` (doc_id, source, text) the mix takes.

    Returns doc_id, size (words; 0 for null), source, source_size, target and
    copies.  The draw depends only on ``seed``, the sources, the sizes and the
    ids, so reruns agree.  An empty source has target 0 and no copies.
    """
    sizes = stored(docs.select("source", word_count(F.col("text")).alias("size"), "doc_id"), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = stored(source_targets(totals, weights, share, most), "targets").select(
        F.col("source").alias("_source"), "source_size", "target")
    ranked = number_within(sizes, "source", ["size", "doc_id"], "_rank")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    crossed = F.floor(rate * F.col("_rank") + offset) - F.floor(rate * (F.col("_rank") - 1) + offset)
    return ranked.join(plan, ranked["source"].eqNullSafe(plan["_source"])).select(
        "doc_id", "size", "source", "source_size", "target", crossed.cast("bigint").alias("copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with all its columns, each row as often as the mix takes it.

    Rows that share a doc_id are each repeated alike, by the most copies drawn
    for one of them.
    """
    picks = sample_copies(docs, **options).groupBy(F.col("doc_id").alias("_pick")).agg(
        F.max("copies").cast("int").alias("_n")).where("_n > 0").select(
        "_pick", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
    return docs.join(picks, docs["doc_id"].eqNullSafe(picks["_pick"])).select(*[docs[c] for c in docs.columns])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each row of the documents table."""
    return sample_copies(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))
