"""Snippet selection and cutting for search hits.

For each hit, the matching (term occurrence, record) pairs are walked in the
order weight descending, term index ascending, record text ascending; each
pair's token ordinals are walked ascending, an ordinal equal to the last one
kept is skipped, and the walk stops once ``limit`` ordinals are kept.

Since a skipped ordinal always equals the last one kept, the next kept ordinal
is simply the first row after the previous kept one (in walk order) whose
ordinal differs from it.  Each step is therefore a grouped ``min`` over a
struct key, which Spark aggregates partially on the map side, so no per-group
sort is needed.

A title held by very many records would still feed all of them to every hit
on it, so the walk runs on the first few records per (term, title), kept in a
precomputed table, and goes deeper in steps only for the hits where the trimmed
lists provably might not suffice.  That table leaves out titles of one record,
whose postings are read as they are.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linksearch.operators.ordering import global_position
from linksearch.operators.search import idf, indexable, zero_weight
from linksearch.session import stored

SNIPPETS_PER_HIT = 3
SNIPPET_WIDTH = 50
# Records per (term, title) walked before checking whether more are needed.
HEAD_RECORDS = 8
# How many times as many are walked where they were too few.
DEEPER = 8
# A record can hold at most this many useful ordinals for one term: only its
# first ordinal can be skipped, and at most SNIPPETS_PER_HIT are kept.
_ORDINALS_PER_PAIR = SNIPPETS_PER_HIT + 1


def record_candidates(postings: DataFrame, documents: DataFrame) -> DataFrame:
    """``(term, title, doc_id, text_order, tf, positions)`` with the first useful ordinals."""
    return postings.select(
        "term", "doc_id", "tf", F.slice("positions", 1, _ORDINALS_PER_PAIR).alias("positions")
    ).join(documents.select("doc_id", "title", "text_order"), "doc_id")


def snippet_heads(postings: DataFrame, documents: DataFrame, stats: DataFrame, n_docs: int,
                  depth: int = HEAD_RECORDS) -> DataFrame:
    """The first ``depth + 1`` records of every (term, title) in walk order, numbered ``rn``.

    Only titles of several records are listed; :func:`lone_records` gives the others.
    Within one term the walk visits records by weight descending (tf
    descending, as the term's idf is fixed; all ties when the idf is 0) and
    then by text.  The ``row_number`` limit is applied partially before the
    shuffle, so a title held by very many records never meets in one task.
    Row ``depth + 1`` marks where a trimmed list would continue.
    """
    shared = documents.groupBy("title").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("title")
    records = stored(documents.select("doc_id", "title", "text_order").join(shared, "title", "left_semi"), "shared-titles")
    cands = record_candidates(postings, records).join(stats.select("term", "df"), "term")
    tf_order = F.when(zero_weight(n_docs, F.col("df")), F.lit(0)).otherwise(-F.col("tf"))
    w = Window.partitionBy("term", "title").orderBy(tf_order, "text_order", "doc_id")
    return (
        cands.withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= depth + 1)
        .select("term", "title", "doc_id", "text_order", "tf", "positions", "rn")
    )


def lone_records(hits: DataFrame, terms: DataFrame, postings: DataFrame, documents: DataFrame) -> DataFrame:
    """The rows that :func:`snippet_heads` leaves out, for the ``terms`` and titles of ``hits`` only."""
    records = documents.select("doc_id", "title", "text_order").join(hits.select("title").distinct(), "title", "left_semi")
    lone = records.groupBy("title").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id"), F.min("text_order").alias("text_order")).where("n = 1")
    asked = postings.join(terms.select("term").distinct(), "term", "left_semi")
    return record_candidates(asked, lone).select(
        "term", "title", "doc_id", "text_order", "tf", "positions", F.lit(1).alias("rn"))


def walk_rows(hits: DataFrame, terms: DataFrame, candidates: DataFrame, stats: DataFrame,
              n_docs: int, key: str = "query") -> DataFrame:
    """One row per (hit, term occurrence, record, ordinal) with its walk-order key ``k``.

    ``hits`` has ``(key, title)``, ``terms`` ``(key, term_idx, term)`` and
    ``candidates`` ``(term, title, doc_id, text_order, tf, positions[, rn])``,
    where ``text_order`` orders the records of one title by text.  The key is
    a small struct, so texts never travel through the selection steps.
    """
    wanted = terms.filter(indexable(F.col("term")))
    per_hit = wanted.join(hits.select(key, "title"), key)
    cand = per_hit.join(candidates, ["term", "title"]).join(stats.select("term", "df"), "term")
    weight = F.col("tf") * idf(n_docs, F.col("df"))
    rn = F.col("rn") if "rn" in candidates.columns else F.lit(1)
    exploded = cand.select(
        key, "title", "doc_id", "text_order", "term_idx", weight.alias("weight"), rn.alias("rn"),
        F.explode("positions").alias("pos"),
    )
    walk_key = F.struct(
        (-F.col("weight")).alias("neg_weight"),
        F.col("term_idx"),
        F.col("text_order"),
        F.col("doc_id"),
        F.col("pos"),
    )
    return exploded.select(key, "title", "rn", walk_key.alias("k"))


def choose_positions(rows: DataFrame, key: str = "query",
                     limit: int = SNIPPETS_PER_HIT) -> DataFrame:
    """``(key, title, step, k)`` for the kept ordinals, step 1..limit."""
    rows = stored(rows)
    group = [key, "title"]
    kept = rows.groupBy(*group).agg(F.min("k").alias("k")).withColumn("step", F.lit(1))
    kept = stored(kept)
    chosen = [kept]
    prev = kept
    for step in range(2, limit + 1):
        following = rows.join(prev.select(*group, F.col("k").alias("prev")), group).filter(
            (F.col("k") > F.col("prev")) & (F.col("k.pos") != F.col("prev.pos"))
        )
        prev = stored(
            following.groupBy(*group).agg(F.min("k").alias("k")).withColumn("step", F.lit(step))
        )
        chosen.append(prev)
    out = chosen[0]
    for c in chosen[1:]:
        out = out.unionByName(c)
    return out.select(*group, "step", "k")


def select_positions(hits: DataFrame, terms: DataFrame, heads: DataFrame, postings: DataFrame,
                     documents: DataFrame, stats: DataFrame, n_docs: int, key: str = "query",
                     depth: int = HEAD_RECORDS, limit: int = SNIPPETS_PER_HIT) -> DataFrame:
    """``(key, title, step, term_idx, doc_id, pos)``: the walk on trimmed lists, checked and deepened.

    The walk first runs on the first ``depth`` records of every (term, title)
    from ``heads`` and on titles of one record.  Its result is exact for a hit when no list of that hit
    was trimmed, or when its last kept ordinal comes before the first record
    that trimming dropped.  Only the remaining hits are walked again, over
    ``DEEPER`` times as many records each time, so a title of very many records
    is read no further than its snippets need.
    """
    group = [key, "title"]
    heads = heads.unionByName(lone_records(hits, terms, postings, documents))
    done: DataFrame | None = None
    while True:
        rows = stored(walk_rows(hits, terms, heads, stats, n_docs, key))
        stops = rows.filter(F.col("rn") == depth + 1).groupBy(*group).agg(F.min("k").alias("stop"))
        found = choose_positions(rows.filter(F.col("rn") <= depth), key, limit)
        summary = found.groupBy(*group).agg(
            F.max("step").alias("n_kept"), F.max_by("k", "step").alias("last")
        )
        # Without a stop, every record was walked.
        checked = stops.join(summary, group, "left")
        exact = (F.col("n_kept") == limit) & (F.col("last") < F.col("stop"))
        redo = stored(checked.filter(~F.coalesce(exact, F.lit(False))).select(*group))
        kept = found.join(redo, group, "left_anti")
        done = kept if done is None else done.unionByName(kept)
        if redo.isEmpty():
            return done.select(*group, "step", *[F.col(f"k.{c}").alias(c) for c in ("term_idx", "doc_id", "pos")])
        hits, depth = redo, depth * DEEPER
        terms = stored(terms.join(redo.select(key).distinct(), key, "left_semi"))
        heads = stored(snippet_heads(
            postings.join(terms.select("term").distinct(), "term", "left_semi"),
            documents.join(redo.select("title").distinct(), "title", "left_semi"), stats, n_docs, depth))


def number_snippets(chosen: DataFrame, key: str = "query") -> DataFrame:
    """Number the kept ordinals 1..n by ascending ordinal (walk order breaks ties)."""
    w = Window.partitionBy(key, "title").orderBy("pos", "step")
    return chosen.withColumn("snippet_no", F.row_number().over(w).cast("int"))


def text_places(documents: DataFrame) -> DataFrame:
    """``(doc_id, text_no, copies)``: the place of each record's text among its title's distinct texts.

    ``copies`` counts the records of the title with that very text.  Texts are
    compared by digest and numbered over all titles at once, so a title of very
    many records is never in one task.
    """
    records = documents.select("doc_id", "title", "text_order", F.sha2("text", 256).alias("digest"))
    texts = records.groupBy("title", "digest").agg(F.min("text_order").alias("first"), F.count(F.lit(1)).alias("copies"))
    texts = stored(global_position(texts, [F.asc("first")], "place"), "texts")
    before = texts.groupBy("title").agg(F.min("place").alias("before"))
    numbered = texts.join(before, "title").withColumn("text_no", F.col("place") - F.col("before") + 1)
    return records.join(numbered, ["title", "digest"]).select("doc_id", "text_no", "copies")


def _cut_function(width: int):
    """An Arrow-batched UDF: (text, token ordinals) -> [(ordinal, char_offset, snippet)].

    It walks the letter tokens of one text once, up to the largest wanted
    ordinal, and slices ``width`` code points from each wanted token.  Built
    inside a function so it is shipped to the Python workers by value.
    """

    @F.pandas_udf("array<struct<start_token:int,char_offset:int,snippet:string>>")
    def cut_at_tokens(text: pd.Series, ordinals: pd.Series) -> pd.Series:
        import re

        word = re.compile("[A-Za-z]+")
        out = []
        for t, ks in zip(text, ordinals):
            wanted = sorted(int(k) for k in ks)
            starts = {}
            last = wanted[-1] if wanted else -1
            for i, m in enumerate(word.finditer(t)):
                if i > last:
                    break
                starts[i] = m.start()
            rows = []
            for k in wanted:
                o = starts.get(k, len(t))
                rows.append({"start_token": k, "char_offset": o, "snippet": t[o:o + width]})
            out.append(rows)
        return pd.Series(out)

    return cut_at_tokens


def cut_snippets(chosen: DataFrame, documents: DataFrame, width: int = SNIPPET_WIDTH,
                 lead_tokens: int = 1) -> DataFrame:
    """Add ``char_offset`` (start of token ``max(pos - lead_tokens, 0)``) and ``snippet``.

    Many hits share a few long records, so each needed record is read once with
    the list of its distinct start tokens, walked once in Python up to the
    furthest one, and the results are joined back to the hits.
    """
    start = F.greatest(F.col("pos") - F.lit(lead_tokens), F.lit(0)).cast("int")
    keyed = chosen.withColumn("start_token", start)
    wanted = keyed.groupBy("doc_id").agg(F.collect_set("start_token").alias("ordinals"))
    texts = documents.select("doc_id", "text").join(wanted, "doc_id")
    cut = texts.select(
        "doc_id", F.explode(_cut_function(width)("text", "ordinals")).alias("c")
    ).select("doc_id", "c.start_token", "c.char_offset", "c.snippet")
    return keyed.join(cut, ["doc_id", "start_token"]).select(
        *chosen.columns, "char_offset", "snippet"
    )
