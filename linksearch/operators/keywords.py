"""The words that set each page apart from the rest of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linksearch.functions.text import letter_tokens
from linksearch.operators.search import idf


def page_keywords(pages: DataFrame, stats: DataFrame, n_docs: int, k: int = 10) -> DataFrame:
    """``(title, rank, term, weight)``: per title of ``pages`` (title, text), the ``k`` words of highest weight.

    A word weighs its occurrences in all records of the title times its inverse
    document frequency, as in search.  Words of weight 0 are left out.  Weights
    that agree to 9 decimals tie, and ties go by word.

    Words held by over half the records are dropped before the counts meet, and
    each task keeps ``k`` words per title before the final ranking.
    """
    words = pages.select("title", F.explode(letter_tokens("text")).alias("term"))
    counts = words.groupBy("title", "term").agg(F.count(F.lit(1)).alias("tf"))
    telling = stats.select("term", idf(n_docs, F.col("df")).alias("idf")).where("idf > 0")
    weighed = counts.join(telling, "term").select("title", "term", (F.col("tf") * F.col("idf")).alias("weight"))
    best = Window.partitionBy("title").orderBy(F.desc(F.round("weight", 9)), F.asc("term"))
    return weighed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "title", "rank", "term", "weight")
