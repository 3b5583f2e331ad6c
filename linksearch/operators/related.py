"""Related pages: titles that the same records cite, an exact top-k join of sets by Jaccard similarity.

Every title is the set of records that cite it.  Records that cite few titles
name all their pairs, which is linear in the citations.  In a wide record, such
as a list of thousands of titles, most pairs share nothing else, and of those
only the partners with the smallest sets can be among a title's best.  Pairs
that meet in several wide records and nowhere else are looked for only as far
as they could still beat what a title already has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linksearch.functions.text import link_targets
from linksearch.operators.search import TOP_K
from linksearch.session import stored

#: Titles that a record may cite before it counts as wide.
WIDE = 128


def citations(pages: DataFrame, titles: DataFrame) -> DataFrame:
    """``(doc_id, title_id)``: the titles that each record links to, once each."""
    cited = pages.select("doc_id", F.explode(F.array_distinct(link_targets("all_text"))).alias("title"))
    return cited.join(titles, "title").select("doc_id", "title_id")


def _similarity(common: Column) -> Column:
    return common / (F.col("size_a") + F.col("size_b") - common)


def _best(scored: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("a").orderBy(F.desc("similarity"), F.asc("b"))
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def _both_ways(pairs: DataFrame) -> DataFrame:
    turned = pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("size_b").alias("size_a"),
                          F.col("size_a").alias("size_b"), "n_common")
    return pairs.select("a", "b", "size_a", "size_b", "n_common").unionByName(turned)


def narrow_pairs(cited: DataFrame) -> DataFrame:
    """``(a, b, size_a, size_b, n_common)``, a < b: pairs of titles that narrow records cite together."""
    item = F.struct(F.col("title_id").alias("id"), "size")
    lists = cited.groupBy("doc_id").agg(F.sort_array(F.collect_list(item)).alias("all"))
    firsts = lists.select("all", F.posexplode("all").alias("at", "x"))
    pairs = firsts.select("x", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("y"))
    return pairs.groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b")).agg(
        F.first("x.size").alias("size_a"), F.first("y.size").alias("size_b"), F.count(F.lit(1)).alias("n_common"))


def wide_candidates(wide: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """``(a, b, size_a, size_b, n_common)``: all pairs that can be among a title's ``k`` best.

    ``known`` holds the pairs of narrow records, both ways, which are kept.
    ``n_common`` leaves out the wide records.
    """
    a = wide.select("doc_id", F.col("title_id").alias("a"), F.col("size").alias("size_a"), F.col("n_wide").alias("wide_a"), "width")
    b = wide.select("doc_id", F.col("title_id").alias("b"), F.col("size").alias("size_b"), F.col("n_wide").alias("wide_b"))
    # Of partners that share one wide record only, the smallest sets are the most alike.
    smallest = Window.partitionBy("doc_id").orderBy("size_b", "b")
    few = b.withColumn("_r", F.row_number().over(smallest)).where(F.col("_r") <= k + 1)
    near = a.join(few, "doc_id").where("a != b").select("a", "b", "size_a", "size_b").distinct()
    seen = stored(known.unionByName(near.withColumn("n_common", F.lit(0).cast("bigint"))).groupBy("a", "b").agg(
        F.first("size_a").alias("size_a"), F.first("size_b").alias("size_b"), F.sum("n_common").alias("n_common")), "related-seen")
    # The similarity that a new partner must reach, and the records that it must share for that.
    least = _best(seen.withColumn("similarity", _similarity(F.greatest("n_common", F.lit(1)))), k)
    bar = least.where(F.col("rank") == k).select("a", F.col("similarity").alias("bar"))
    asked = a.where("wide_a > 1").join(bar, "a", "left").fillna(0.0, "bar").withColumn(
        "shared", F.greatest(F.lit(2), F.ceil(F.col("bar") * F.col("size_a") - 1e-6)))
    # Such a partner is in at least one of these records, taken from the narrowest on.
    place = F.row_number().over(Window.partitionBy("a").orderBy("width", "doc_id"))
    prefix = asked.where("wide_a >= shared").withColumn("_at", place).where(F.col("_at") <= F.col("wide_a") - F.col("shared") + 1)
    fits = (F.col("a") != F.col("b")) & (F.col("wide_b") >= F.col("shared")) & (
        F.least("size_a", "size_b") >= (F.col("bar") - 1e-6) * F.greatest("size_a", "size_b"))
    more = prefix.join(b, "doc_id").where(fits).select("a", "b", "size_a", "size_b").distinct()
    return seen.unionByName(more.join(seen, ["a", "b"], "left_anti").withColumn("n_common", F.lit(0).cast("bigint")))


def count_in_wide(pairs: DataFrame, wide: DataFrame) -> DataFrame:
    """Add the wide records that cite both titles to ``n_common``.

    Each pair is looked up from the title with fewer wide records.
    """
    counts = wide.select("title_id", "n_wide").distinct()
    pairs = stored(pairs, "related-pairs")
    once = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    known = once.join(counts.toDF("a", "wide_a"), "a").join(counts.toDF("b", "wide_b"), "b")
    first = F.col("wide_a") <= F.col("wide_b")
    asked = known.select("a", "b", F.when(first, F.col("a")).otherwise(F.col("b")).alias("title_id"),
                         F.when(first, F.col("b")).otherwise(F.col("a")).alias("other"))
    held = wide.select("doc_id", "title_id")
    both = asked.join(held, "title_id").join(held.toDF("doc_id", "other"), ["doc_id", "other"])
    shared = both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("_wide")).toDF("_low", "_high", "_wide")
    return pairs.join(shared, (F.least("a", "b") == F.col("_low")) & (F.greatest("a", "b") == F.col("_high")), "left").withColumn(
        "n_common", F.col("n_common") + F.coalesce("_wide", F.lit(0))).drop("_low", "_high", "_wide")


def related_titles(cited: DataFrame, k: int = TOP_K, wide_from: int = WIDE) -> DataFrame:
    """``(title_id, rank, related_id, n_common, similarity)`` from ``cited`` (doc_id, title_id), without repeats.

    Similarity is the number of records that cite both titles, divided by the
    number that cite either.  Ties go to the smaller id.  ``wide_from`` changes
    the work done, not the result.
    """
    sizes = cited.groupBy("title_id").agg(F.count(F.lit(1)).alias("size"))
    widths = cited.groupBy("doc_id").agg(F.count(F.lit(1)).alias("width")).where("width > 1")
    table = stored(cited.join(sizes, "title_id").join(widths, "doc_id"), "citations")
    pairs = _both_ways(narrow_pairs(table.where(F.col("width") <= wide_from)))
    wide = table.where(F.col("width") > wide_from)
    if not wide.isEmpty():
        wide = stored(wide.join(wide.groupBy("title_id").agg(F.count(F.lit(1)).alias("n_wide")), "title_id"), "wide-citations")
        pairs = count_in_wide(wide_candidates(wide, stored(pairs, "related-narrow"), k), wide)
    best = _best(pairs.withColumn("similarity", _similarity(F.col("n_common"))), k)
    return best.select(F.col("a").alias("title_id"), "rank", F.col("b").alias("related_id"), "n_common", "similarity")
