"""Keyword search: match query terms, weigh them, score titles, keep the top k.

    weight(t, d)   = tf(t, d) * log10(floor(N / df(t)))
    score(q, T)    = pagerank(T) * sum over term occurrences t of q and records d
                     titled T of weight(t, d)

Queries are split at every single space; repeated terms count again; empty and
unknown terms match nothing; there is no case folding.  A term in more than half
the records weighs 0, and candidates with score 0 stay eligible.

Scoring works per distinct query string and joins the hits back to the query
ids, so a query typed by many users is evaluated once.  The candidate join reads
title-level postings (term frequencies summed over the records of one title), so
a title that many records share contributes one row per term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linksearch.functions.text import WORD, letter_tokens
from linksearch.operators.ordering import global_position
from linksearch.session import stored

TOP_K = 10
# Postings of each term, for each hit wanted, that a search for all terms looks at first.
FIRST_DEPTH = 4
# How many times as many are looked at where they were too few.
DEEPER = 8


def distinct_queries(query_log: DataFrame) -> DataFrame:
    """``(query_id, query)`` once per query id (redelivered rows are copies)."""
    return query_log.select("query_id", "query").dropDuplicates(["query_id"])


def split_terms(queries: DataFrame, key: str = "query_id") -> DataFrame:
    """``(key, term_idx, term)``: the query split at every single space, repeats kept.

    A NULL query has no terms; an empty query is one empty term.
    """
    return queries.select(
        key, F.posexplode(F.split(F.col("query"), " ", -1)).alias("term_idx", "term")
    ).select(key, F.col("term_idx").cast("int").alias("term_idx"), "term")


def indexable(term: Column) -> Column:
    """True for terms that can occur in the index (one run of ASCII letters)."""
    return term.rlike(f"^{WORD}$")


def idf(n_docs: int, df: Column) -> Column:
    """``log10(floor(N / df))``: integer division, so df > N/2 weighs 0."""
    return F.log10(F.floor(F.lit(float(n_docs)) / df))


def match_terms(terms: DataFrame, postings: DataFrame, stats: DataFrame,
                key: str = "query_id") -> DataFrame:
    """Postings of every query term occurrence: ``(key, term_idx, term, doc_id, tf, df, positions)``."""
    wanted = terms.filter(indexable(F.col("term")))
    wanted_terms = wanted.select("term").distinct()
    hit_postings = postings.join(wanted_terms, "term", "left_semi")
    with_df = hit_postings.join(stats.select("term", "df"), "term")
    return wanted.join(with_df, "term").select(
        key, "term_idx", "term", "doc_id", "tf", "df", "positions"
    )


def attach_titles(matches: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each record's ``title`` to rows carrying ``doc_id``."""
    return matches.join(documents.select("doc_id", "title"), "doc_id")


def tfidf(matches: DataFrame, n_docs: int) -> DataFrame:
    """Add ``weight = tf * log10(floor(N / df))`` to rows carrying ``tf`` and ``df``."""
    return matches.withColumn("weight", F.col("tf") * idf(n_docs, F.col("df")))


def title_ids(documents: DataFrame) -> DataFrame:
    """``(title_id, title)``: distinct titles numbered in ascending title order.

    Search ranks ties by title, which is the same as ranking them by this id,
    so the candidate joins, sums and top-k sorts work on 64-bit integers and
    names are attached only to the final hits.
    """
    titles = documents.select("title").distinct()
    return global_position(titles, [F.asc("title")], "title_id").select("title_id", "title")


def title_postings(postings: DataFrame, documents: DataFrame, titles: DataFrame) -> DataFrame:
    """``(term, title_id, tf)`` with tf summed over the records that share a title.

    Postings of titles with one record are taken as they are and not shuffled.
    """
    records = documents.groupBy("title").agg(F.count(F.lit(1)).alias("n")).join(titles, "title")
    doc_titles = stored(documents.select("doc_id", "title").join(records, "title").select("doc_id", "title_id", "n"), "record-titles")

    def titled(which: str) -> DataFrame:
        return postings.select("term", "doc_id", "tf").join(doc_titles.where(which), "doc_id").select("term", "title_id", "tf")

    return titled("n = 1").unionByName(titled("n > 1").groupBy("term", "title_id").agg(F.sum("tf").alias("tf")))


def score_candidates(terms: DataFrame, tpostings: DataFrame, stats: DataFrame,
                     ranks: DataFrame, n_docs: int, key: str = "query") -> DataFrame:
    """``(key, title_id, tfidf, score)`` for every title matching a term of the query.

    ``ranks`` is keyed by ``title_id``.
    """
    wanted = terms.filter(indexable(F.col("term")))
    per_term = wanted.groupBy(key, "term").agg(F.count(F.lit(1)).alias("m"))
    weighted = per_term.join(stats.select("term", "df"), "term").select(
        key, "term", (F.col("m") * idf(n_docs, F.col("df"))).alias("w")
    )
    tp = tpostings.join(weighted.select("term").distinct(), "term", "left_semi")
    cand = weighted.join(tp, "term").select(key, "title_id", (F.col("w") * F.col("tf")).alias("x"))
    summed = cand.groupBy(key, "title_id").agg(F.sum("x").alias("tfidf"))
    return summed.join(ranks.select("title_id", "pagerank"), "title_id").select(
        key, "title_id", "tfidf", (F.col("tfidf") * F.col("pagerank")).alias("score")
    )


def candidate_counts(terms: DataFrame, tpostings: DataFrame, key: str = "query_id") -> DataFrame:
    """``(key, n_candidates)``: distinct titles holding at least one of the key's terms.

    Needs neither weights nor ranks.  Keys with the same terms are counted once.
    A term's titles come as 64-bit masks, one for each 64 neighbouring title ids,
    so that frequent terms bring far fewer rows than titles.
    """
    wanted = terms.filter(indexable(F.col("term"))).groupBy(key).agg(F.sort_array(F.collect_set("term")).alias("terms"))
    wanted = stored(wanted, "term-sets")
    sets = stored(wanted.select("terms").distinct().withColumn("_set", F.monotonically_increasing_id()), "term-sets")
    masks = tpostings.groupBy("term", F.shiftright("title_id", 6).alias("_block")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(title_id & 63 AS INT))")).alias("_mask"))
    held = sets.select("_set", F.explode("terms").alias("term")).join(masks, "term")
    counted = held.groupBy("_set", "_block").agg(F.bit_or("_mask").alias("_mask")).groupBy("_set").agg(
        F.sum(F.bit_count("_mask")).cast("bigint").alias("n_candidates"))
    return wanted.join(sets.join(counted, "_set"), "terms").select(key, "n_candidates")


def top_k(scored: DataFrame, key: str = "query", k: int = TOP_K,
          title: str = "title") -> DataFrame:
    """The ``k`` best titles per key by score, ties by ``title``; ``rank`` from 1.

    ``row_number() <= k`` plans as a window group limit that already trims each
    key to ``k`` rows before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.desc("score"), F.asc(title))
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select(key, "rank", title, "score")
    )


def zero_weight(n_docs: int, df: Column) -> Column:
    """True where ``floor(N / df) = 1``, i.e. the term is in more than half the records."""
    return df * 2 > F.lit(n_docs)


def common_term_heads(tpostings: DataFrame, stats: DataFrame, n_docs: int,
                      k: int = TOP_K) -> DataFrame:
    """``(term, title_id)``: the ``2k - 1`` smallest titles of every zero-weight term.

    Titles matched only by zero-weight terms score exactly 0, so they enter a
    query's top k only to fill it up, smallest titles first, after at most
    ``k - 1`` positive hits.  Those fillers are always among the first
    ``2k - 1`` titles of one of the query's zero-weight terms, so this short
    list replaces the long posting lists of the most common terms.  The
    ``row_number`` limit is applied partially before the shuffle.
    """
    common = stats.filter(zero_weight(n_docs, F.col("df"))).select("term")
    tp = tpostings.select("term", "title_id").join(common, "term", "left_semi")
    w = Window.partitionBy("term").orderBy("title_id")
    return tp.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2 * k - 1).drop("_r")


def impacts(tpostings: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(term, title_id, tf, impact)``: what a posting adds to a score, but for the term's weight."""
    return tpostings.join(ranks.select("title_id", "pagerank"), "title_id").select(
        "term", "title_id", "tf", (F.col("tf") * F.col("pagerank")).alias("impact"))


def _level(impact: Column) -> Column:
    """Impacts by powers of two, so that strong postings are found by equality."""
    return F.floor(F.log2(impact)).cast("int")


def contenders(weights: DataFrame, postings: DataFrame, key: str, k: int) -> DataFrame:
    """``(key, title_id)``: every title that can be among the k best of a key, ties included.

    ``weights`` is ``(key, term, w)`` and ``postings`` are :func:`impacts`.  The
    strongest k postings of each term give every key k titles and so a score to
    reach.  A title of that score owes at least an equal share of it to one of
    the key's terms, so of a frequent term only the postings that give such a
    share are looked at.
    """
    strongest = Window.partitionBy("term").orderBy(F.desc("impact"), "title_id")
    tops = stored(postings.select("term", "title_id", "impact").withColumn("_r", F.row_number().over(strongest))
                  .where(F.col("_r") <= k).drop("_r"), "strongest-postings")
    first = weights.join(tops, "term").groupBy(key, "title_id").agg(F.sum(F.col("w") * F.col("impact")).alias("score"))
    bar = top_k(first, key, k, "title_id").where(F.col("rank") == k).select(key, F.col("score").alias("bar"))
    n_terms = weights.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    share = F.coalesce(F.col("bar") * (1 - 1e-9) / F.col("n") / F.col("w"), F.lit(0.0))
    asked = weights.join(n_terms.join(bar, key, "left"), key).select(key, "term", share.alias("least"))
    levelled = postings.select("term", "title_id", "impact", _level(F.col("impact")).alias("level"))
    levels = levelled.select("term", "level").distinct()
    open_levels = asked.join(levels, "term").where((F.col("least") == 0) | (F.col("level") >= _level(F.col("least"))))
    return open_levels.join(levelled, ["term", "level"]).where(F.col("impact") >= F.col("least")).select(key, "title_id").distinct()


def best_titles(terms: DataFrame, postings: DataFrame, stats: DataFrame, ranks: DataFrame,
                heads: DataFrame, n_docs: int, key: str = "query", k: int = TOP_K) -> DataFrame:
    """``(key, rank, title_id, score)``: the top k of each key without expanding frequent terms.

    Only the :func:`contenders` are scored in full, over ``postings`` with
    their :func:`impacts`; zero-weight terms only contribute filler titles from
    ``heads`` (see :func:`common_term_heads`).  The result equals ranking every
    candidate.
    """
    wanted = terms.filter(indexable(F.col("term")))
    per_term = wanted.groupBy(key, "term").agg(F.count(F.lit(1)).alias("m"))
    with_df = per_term.join(stats.select("term", "df"), "term")
    positive = stored(with_df.filter(~zero_weight(n_docs, F.col("df"))).select(
        key, "term", (F.col("m") * idf(n_docs, F.col("df"))).alias("w")), "query-terms")
    asked = postings.join(positive.select("term").distinct(), "term", "left_semi")
    cand = contenders(positive, asked, key, k).join(positive, key).join(
        asked.select("term", "title_id", "tf"), ["term", "title_id"]).select(
        key, "title_id", (F.col("w") * F.col("tf")).alias("x"))
    summed = cand.groupBy(key, "title_id").agg(F.sum("x").alias("tfidf"))
    scored = summed.join(ranks.select("title_id", "pagerank"), "title_id").select(
        key, "title_id", (F.col("tfidf") * F.col("pagerank")).alias("score")
    )
    zero_terms = with_df.filter(zero_weight(n_docs, F.col("df"))).select(key, "term")
    fillers = zero_terms.join(heads, "term").select(key, "title_id").distinct()
    fillers = fillers.join(scored.select(key, "title_id"), [key, "title_id"], "left_anti").select(
        key, "title_id", F.lit(0.0).alias("score")
    )
    return top_k(scored.unionByName(fillers), key, k, "title_id")


def number_strings(queries: DataFrame) -> DataFrame:
    """``(query, qkey)``: each distinct non-null query string once, with a 64-bit key.

    The strings are stored before numbering, so the keys stay fixed for
    every later use of the table.
    """
    strings = stored(queries.filter(F.col("query").isNotNull()).select("query").distinct())
    return stored(strings.withColumn("qkey", F.monotonically_increasing_id()))


def search(queries: DataFrame, postings: DataFrame, stats: DataFrame, ranks: DataFrame,
           n_docs: int, k: int = TOP_K, heads: DataFrame | None = None) -> DataFrame:
    """``(query_id, rank, title, score)``: the k best titles of every query id.

    ``postings`` are :func:`impacts`; ``ranks`` is ``(title_id, title, pagerank)``.
    ``heads`` is :func:`common_term_heads` of the same tables; it is derived
    when not given.
    """
    if heads is None:
        heads = common_term_heads(postings, stats, n_docs, k)
    strings = number_strings(queries)
    terms = split_terms(strings, "qkey")
    best = best_titles(terms, postings, stats, ranks, heads, n_docs, "qkey", k)
    return named_hits(queries, strings, best, ranks)


def search_one(query: str, tpostings: DataFrame, stats: DataFrame, ranks: DataFrame,
               n_docs: int, k: int = TOP_K) -> DataFrame:
    """``(rank, title, score)`` for one query string.

    The query's letter terms are pushed into the scans as an IN filter, so only
    their postings are read from a stored, term-sorted index.
    """
    spark = tpostings.sparkSession
    pieces = query.split(" ")
    letters = sorted({t for t in pieces if t.isascii() and t.isalpha()})
    q = spark.createDataFrame([(query,)], "query string")
    terms = split_terms(q, "query")
    tp = tpostings.filter(F.col("term").isin(letters))
    st = stats.filter(F.col("term").isin(letters))
    heads = common_term_heads(tp, st, n_docs, k)
    best = best_titles(terms, tp, st, ranks, heads, n_docs, "query", k)
    named = best.join(ranks.select("title_id", "title"), "title_id")
    return named.select("rank", "title", "score")


def named_hits(queries: DataFrame, strings: DataFrame, best: DataFrame, ranks: DataFrame) -> DataFrame:
    """Hits of numbered query strings as ``(query_id, rank, title, score)``."""
    named = best.join(ranks.select("title_id", "title"), "title_id")
    return queries.join(strings, "query").join(named, "qkey").select("query_id", "rank", "title", "score")


def search_all_terms(queries: DataFrame, postings: DataFrame, stats: DataFrame, ranks: DataFrame,
                     n_docs: int, k: int = TOP_K) -> DataFrame:
    """``(query_id, rank, title, score)``: the k best titles that hold every term of the query.

    ``postings`` are :func:`impacts`.  Empty terms ask nothing.  Only the
    strongest postings of a query's terms are looked at first.  The weakest of
    them limit the score of any other title; queries whose k hits do not reach
    that limit are answered again from ``DEEPER`` times as many.
    """
    strings = number_strings(queries)
    asked = split_terms(strings, "qkey").where("term != ''").groupBy("qkey", "term").agg(F.count(F.lit(1)).alias("m"))
    known = asked.join(stats.select("term", "df"), "term", "left")
    whole = known.groupBy("qkey").agg(
        F.count(F.lit(1)).alias("n_terms"), F.count("df").alias("n_known"),
        F.min(F.struct("df", "term")).alias("rarest")).where("n_terms = n_known").drop("n_known")
    terms = stored(known.join(whole, "qkey").select(
        "qkey", "n_terms", "rarest", "term", (F.col("m") * idf(n_docs, F.col("df"))).alias("w"),
        # Where all terms weigh zero, titles are ranked by name alone.
        zero_weight(n_docs, F.col("rarest.df")).alias("by_name")), "query-terms")
    depth, best = FIRST_DEPTH * k, None
    while True:
        hits, redo = _hold_all_terms(terms, postings, ranks, k, depth)
        best = hits if best is None else best.unionByName(hits)
        if redo.isEmpty():
            return named_hits(queries, strings, best, ranks)
        terms, depth = stored(terms.join(redo, "qkey", "left_semi"), "query-terms"), depth * DEEPER


def _hold_all_terms(terms: DataFrame, postings: DataFrame, ranks: DataFrame, k: int,
                    depth: int) -> tuple[DataFrame, DataFrame]:
    """The hits of the queries that ``depth`` postings a term suffice for, and the keys of the others."""
    # A short list is read whole, and then no other term has to name titles.
    leads = terms.where(F.when(F.col("rarest.df") <= depth, F.col("term") == F.col("rarest.term"))
                        .otherwise((F.col("w") > 0) | F.col("by_name"))).select("qkey", "term", "w", "by_name")
    strength = F.when(F.col("by_name"), -F.col("title_id")).otherwise(F.col("impact"))
    strongest = Window.partitionBy("term").orderBy(F.desc("strength"), "title_id")
    tops = stored(postings.join(leads.select("term", "by_name").distinct(), "term").select("term", "title_id", strength.alias("strength"))
                  .withColumn("_r", F.row_number().over(strongest)).where(F.col("_r") <= depth), "strongest-postings")
    candidates = leads.select("qkey", "term").join(tops, "term").select("qkey", "title_id").distinct()
    held = candidates.join(terms.select("qkey", "n_terms", "term", "w"), "qkey").join(
        postings.select("term", "title_id", "tf"), ["term", "title_id"])
    scored = held.groupBy("qkey", "title_id", "n_terms").agg(
        F.sum(F.col("w") * F.col("tf")).alias("tfidf"), F.count(F.lit(1)).alias("n_held"),
    ).where("n_held = n_terms").join(ranks.select("title_id", "pagerank"), "title_id").select(
        "qkey", "title_id", (F.col("tfidf") * F.col("pagerank")).alias("score"))
    hits = stored(top_k(scored, "qkey", k, "title_id"), "hits")
    # A term without a cut has all its titles among the candidates.
    cuts = tops.where(F.col("_r") == depth).select("term", F.col("strength").alias("cut"))
    limits = leads.join(cuts, "term", "left").groupBy("qkey", "by_name").agg(
        F.count_if(F.col("cut").isNull()).alias("n_read"), F.sum(F.col("w") * F.col("cut")).alias("most"), F.min("cut").alias("name"))
    last = hits.where(F.col("rank") == k).select("qkey", "title_id", "score")
    enough = F.when(F.col("by_name"), -F.col("title_id") >= F.col("name")).otherwise(F.col("score") > F.col("most") * (1 + 1e-9))
    redo = stored(limits.where("n_read = 0").join(last, "qkey", "left").where(~F.coalesce(enough, F.lit(False))).select("qkey"), "open-queries")
    return hits.join(redo, "qkey", "left_anti"), redo


def word_pairs(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(first, next, doc_id, pos)``: where the ``wanted`` pairs of words stand side by side in ``documents``."""
    words = documents.select("doc_id", letter_tokens("text").alias("words"))
    pairs = words.select("doc_id", F.posexplode(F.arrays_zip(
        F.col("words").alias("first"), F.slice("words", F.lit(2), F.size("words")).alias("next"))).alias("pos", "pair"))
    return pairs.select("pair.first", "pair.next", "doc_id", "pos").where("next IS NOT NULL").join(
        wanted, ["first", "next"], "left_semi")


def phrase_counts(phrases: DataFrame, documents: DataFrame, postings: DataFrame) -> DataFrame:
    """``(qkey, doc_id, tf)``: how often each record holds each of ``phrases`` (qkey, words).

    A phrase is looked for where its rarest pair of neighbouring words stands,
    so two frequent words cost no more than the places where they meet.
    """
    single = phrases.where(F.size("words") == 1).select("qkey", F.col("words")[0].alias("term")).join(
        postings.select("term", "doc_id", "tf"), "term").select("qkey", "doc_id", "tf")
    pairs = stored(phrases.where(F.size("words") > 1).select("qkey", F.posexplode(F.arrays_zip(
        F.col("words").alias("first"), F.expr("slice(words, 2, size(words) - 1)").alias("next"))).alias("at", "pair")).select(
        "qkey", "at", "pair.first", "pair.next").where("next IS NOT NULL"), "phrase-pairs")
    places = stored(word_pairs(documents, pairs.select("first", "next").distinct()), "word-pairs")
    sizes = places.groupBy("first", "next").agg(F.count(F.lit(1)).alias("n"))
    rarest = pairs.join(sizes, ["first", "next"], "left").groupBy("qkey").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count("n").alias("n_known"),
        F.min(F.struct("n", "at", "first", "next")).alias("r")).where("n_pairs = n_known")
    starts = stored(rarest.select("qkey", "n_pairs", "r.at", "r.first", "r.next").join(places, ["first", "next"]).select(
        "qkey", "n_pairs", "at", "doc_id", (F.col("pos") - F.col("at")).alias("start")), "phrase-starts")
    others = starts.where("n_pairs > 1").withColumnRenamed("at", "known").join(pairs, "qkey").where("at != known").select(
        "qkey", "n_pairs", "doc_id", "start", "first", "next", (F.col("start") + F.col("at")).alias("pos"))
    longer = others.join(places, ["first", "next", "doc_id", "pos"]).groupBy("qkey", "doc_id", "start", "n_pairs").agg(
        F.count(F.lit(1)).alias("n")).where("n = n_pairs - 1")
    whole = starts.where("n_pairs = 1").select("qkey", "doc_id").unionByName(longer.select("qkey", "doc_id"))
    return single.unionByName(whole.groupBy("qkey", "doc_id").agg(F.count(F.lit(1)).alias("tf")))


def search_phrases(queries: DataFrame, documents: DataFrame, postings: DataFrame, record_titles: DataFrame,
                   ranks: DataFrame, n_docs: int, k: int = TOP_K) -> DataFrame:
    """``(query, rank, title, n_matches, score)``: the k best titles that hold the query as a phrase.

    A phrase occurs where its words have consecutive ordinals, and is weighed as
    one term.  ``record_titles`` is ``(doc_id, title_id)``.
    """
    strings = number_strings(queries)
    phrases = strings.select("qkey", F.filter(F.split("query", " ", -1), lambda t: t != "").alias("words"))
    found = stored(phrase_counts(phrases, documents, postings), "phrases")
    weights = found.groupBy("qkey").agg(F.count(F.lit(1)).alias("df")).select(
        "qkey", idf(n_docs, F.col("df")).alias("w"))
    matches = found.join(record_titles, "doc_id").groupBy("qkey", "title_id").agg(F.sum("tf").alias("n_matches"))
    scored = matches.join(weights, "qkey").join(ranks.select("title_id", "pagerank"), "title_id").select(
        "qkey", "title_id", "n_matches",
        (F.col("n_matches") * F.col("w") * F.col("pagerank")).alias("score"))
    best = top_k(scored, "qkey", k, "title_id").join(matches, ["qkey", "title_id"])
    return strings.join(best.join(ranks.select("title_id", "title"), "title_id"), "qkey").select(
        "query", "rank", "title", "n_matches", "score")


def click_quality(hits: DataFrame, clicks: DataFrame, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """How many of the titles users chose are among a query's hits, and how high.

    ``clicks`` is ``(query_id, title)``; repeats, null titles and unknown
    queries do not count.  A chosen title that is no hit counts as not found.
    """
    chosen = clicks.where("title IS NOT NULL").select("query_id", "title").distinct().join(
        queries.select("query_id"), "query_id", "left_semi")
    found = chosen.join(hits.select("query_id", "title", "rank"), ["query_id", "title"], "left")
    return found.groupBy("query_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_chosen"),
        F.count("rank").cast("int").alias("n_found"),
        (F.count("rank") / F.lit(k)).alias("precision_at_10"),
        F.coalesce(1 / F.min("rank"), F.lit(0.0)).alias("reciprocal_rank"),
    )
