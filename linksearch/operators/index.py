"""Positional inverted index: tokens, postings, term statistics and nested index rows.

The flat ``postings`` table (one row per term and document) is the form that is
stored and searched: a common term's posting list is spread over many rows and
partitions.  The nested one-row-per-term form is built only for export.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linksearch.functions.text import WORD, letter_tokens

BATCH_ROWS = 1 << 16


def tokenize(docs: DataFrame) -> DataFrame:
    """``(doc_id, pos, term)``: one row per ASCII letter run, ordinals from 0 per row."""
    return docs.select(
        "doc_id", F.posexplode(letter_tokens("text")).alias("pos", "term")
    ).select("doc_id", F.col("pos").cast("int").alias("pos"), "term")


def build_postings(tokens: DataFrame) -> DataFrame:
    """``(term, doc_id, tf, positions)``: occurrences and ascending ordinals per pair.

    Rows sharing a ``doc_id`` pool their ordinals, repeats kept.
    """
    return tokens.groupBy("term", "doc_id").agg(
        F.count(F.lit(1)).alias("tf"),
        F.sort_array(F.collect_list("pos")).alias("positions"),
    )


def postings_from_docs(docs: DataFrame) -> DataFrame:
    """Postings of ``(doc_id, text)`` rows."""
    return build_postings(tokenize(docs))


def record_postings(docs: DataFrame, terms: list[str] | None = None) -> DataFrame:
    """:func:`postings_from_docs` for rows that are one document each; with ``terms``, only theirs.

    All occurrences of a word in a document stand in one row, so they are
    gathered there and no token is shuffled.
    """
    word = re.compile(WORD)
    wanted = None if terms is None else set(terms)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names: list[str] = []
            ids: list[int] = []
            places: list[list[int]] = []
            for i, (doc_id, text) in enumerate(zip(batch["doc_id"].to_pylist(), batch["text"]), 1):
                found: dict[str, list[int]] = {}
                for pos, term in enumerate(word.findall(text.as_py() or "")):
                    if wanted is None or term in wanted:
                        found.setdefault(term, []).append(pos)
                names.extend(found)
                ids.extend([doc_id] * len(found))
                places.extend(found.values())
                if len(names) >= BATCH_ROWS or i == len(batch):
                    yield pa.record_batch({
                        "term": pa.array(names, pa.string()), "doc_id": pa.array(ids, pa.int64()),
                        "tf": pa.array(map(len, places), pa.int64()), "positions": pa.array(places, pa.list_(pa.int32()))})
                    names, ids, places = [], [], []

    return docs.select("doc_id", "text").mapInArrow(gather, "term string, doc_id bigint, tf bigint, positions array<int>")


def term_stats(postings: DataFrame) -> DataFrame:
    """``(term, df, cf)``: documents holding the term and its total occurrences."""
    return postings.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf")
    )


def document_frequencies(docs: DataFrame) -> DataFrame:
    """``(term, df)`` over rows of ``docs`` (text) that are one document each."""
    words = docs.select(F.explode(F.array_distinct(letter_tokens("text"))).alias("term"))
    return words.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def inverted_index(postings: DataFrame) -> DataFrame:
    """``(term, df, postings)`` with postings ascending by ``doc_id``, for export."""
    return postings.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"),
        F.sort_array(
            F.collect_list(F.struct("doc_id", "tf", "positions"))
        ).alias("postings"),
    )


def index_statistics(docs: DataFrame) -> DataFrame:
    """One row: kept lines, distinct ids, tokens, terms, postings and the largest df.

    Each figure comes from a partially aggregated stage, so no single task sees
    more than one partition's worth of rows.
    """
    lines = docs.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("doc_id").alias("n_docs"),
        F.sum(F.size(letter_tokens("text"))).alias("n_tokens"),
    )
    stats = term_stats(postings_from_docs(docs)).agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.sum("df").alias("n_postings"),
        F.max("df").alias("max_df"),
    )
    return lines.crossJoin(stats).select(
        "n_lines",
        "n_docs",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        "n_terms",
        F.coalesce("n_postings", F.lit(0)).cast("bigint").alias("n_postings"),
        F.coalesce("max_df", F.lit(0)).cast("bigint").alias("max_df"),
    )


def top_terms_by_df(stats: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, term, df)`` for the ``k`` terms with the largest df, ties by term.

    The global top-k is planned as a per-partition limit followed by a merge of
    ``k`` rows per partition, not a sort of every term.
    """
    top = stats.select("term", "df").orderBy(F.desc("df"), F.asc("term")).limit(k)
    w = Window.orderBy(F.desc("df"), F.asc("term"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "df")


def lookup_postings(postings: DataFrame, stats: DataFrame, terms: list[str]) -> DataFrame:
    """Postings and df of the listed terms; the term filter reaches the Parquet scan."""
    wanted = sorted(set(terms))
    found = postings.filter(F.col("term").isin(wanted))
    dfs = stats.filter(F.col("term").isin(wanted)).select("term", "df")
    return found.join(dfs, "term").select("term", "doc_id", "tf", "positions", "df")
