"""The closest known word for a word that no page holds.

If two words are at most two edits apart and one of them is cut into three
pieces, some piece is untouched and occurs in the other word, moved by two places
at most.  Joining on such pieces finds every close pair without comparing each
missed word with the whole vocabulary, and the number of pieces does not depend
on the length of a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
PIECES = MOST_EDITS + 1


def _cut(length: Column, piece: Column) -> Column:
    """Where piece number ``piece`` of a word of ``length`` starts."""
    return F.floor(length * piece / PIECES).cast("int")


def _pieces(words: DataFrame) -> DataFrame:
    """Add ``length`` and ``piece`` to every word, one row per piece, with its ``start`` and ``size``."""
    numbered = words.withColumn("piece", F.explode(F.array(*map(F.lit, range(PIECES)))))
    start = _cut(F.col("length"), F.col("piece"))
    return numbered.withColumn("start", start).withColumn(
        "size", _cut(F.col("length"), F.col("piece") + 1) - start)


def suggest(missed: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(term, suggestion, distance, df)`` for every row of ``missed`` (term).

    ``vocabulary`` is ``(term, df)``.  The fewest edits win, then the larger df,
    then the first word in code-point order; null where no word is close enough.
    """
    known = _pieces(vocabulary.select(F.col("term").alias("word"), "df", F.length("term").alias("length")))
    known = known.select("word", "df", "length", "piece", F.expr("substring(word, start + 1, size)").alias("part"))
    shifts = F.array(*map(F.lit, range(-MOST_EDITS, MOST_EDITS + 1)))
    near = missed.select("term", F.explode(F.transform(shifts, lambda d: F.length("term") + d)).alias("length"))
    probes = _pieces(near.where("length > 0")).withColumn("shift", F.explode(shifts)).where(
        "start + shift >= 0 AND start + shift + size <= length(term)")
    probes = probes.select(
        "term", "length", "piece", F.expr("substring(term, start + shift + 1, size)").alias("part")).distinct()
    pairs = probes.join(known, ["length", "piece", "part"]).select("term", "word", "df").distinct()
    close = pairs.withColumn("distance", F.levenshtein("term", "word", MOST_EDITS)).where("distance >= 0")
    best = close.groupBy("term").agg(F.min(F.struct("distance", -F.col("df"), "word", "df")).alias("b"))
    return missed.join(best, "term", "left").select(
        "term", F.col("b.word").alias("suggestion"), F.col("b.distance").alias("distance"), F.col("b.df").alias("df"))
