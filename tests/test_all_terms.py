"""Search for all terms over lists longer than what is looked at first, against scoring every title."""

from __future__ import annotations

import math
import random

from linksearch.operators import search

N = 400
#: How many of the titles hold each term; a term in more than half of them weighs zero.
HELD = {"most": 390, "half": 300, "many": 190, "some": 150, "few": 60, "rare": 5}
QUERIES = ["many some", "many many some", "most half", "half", "most many", "some few", "few rare", "rare  most", "many none", "", None]


def tables(spark):
    r = random.Random(5)
    ranks = {i: r.choice([0.001, 0.002, r.random()]) for i in range(N)}
    held = {t: {i: r.randint(1, 4) for i in r.sample(range(N), n)} for t, n in HELD.items()}
    rank_rows = spark.createDataFrame([(i, f"{i:04}", p) for i, p in ranks.items()], "title_id long, title string, pagerank double")
    postings = spark.createDataFrame([(t, i, tf) for t, d in held.items() for i, tf in d.items()], "term string, title_id long, tf long")
    stats = spark.createDataFrame(list(HELD.items()), "term string, df long")
    return ranks, held, search.impacts(postings, rank_rows), stats, rank_rows


def best(query, ranks, held, k):
    terms = [t for t in (query or "").split(" ") if t]
    if not terms:
        return []
    both = set.intersection(*(set(held.get(t, ())) for t in terms))
    scores = {i: ranks[i] * sum(held[t][i] * math.log10(N // HELD[t]) for t in terms) for i in both}
    return [(f"{i:04}", round(scores[i], 9)) for i in sorted(both, key=lambda i: (-round(scores[i], 12), i))[:k]]


def test_long_lists_give_the_same_hits(spark):
    ranks, held, postings, stats, rank_rows = tables(spark)
    queries = spark.createDataFrame(list(enumerate(QUERIES)), "query_id long, query string")
    for k in (1, 10):
        got = search.search_all_terms(queries, postings, stats, rank_rows, N, k).orderBy("query_id", "rank").collect()
        for i, q in enumerate(QUERIES):
            assert [(h.title, round(h.score, 9)) for h in got if h.query_id == i] == best(q, ranks, held, k), q


def test_frequent_terms_are_not_read_to_the_end(spark, monkeypatch):
    _, _, postings, stats, rank_rows = tables(spark)
    seen = []
    ranked = search.top_k

    def counted(scored, *args):
        seen.append(scored.count())
        return ranked(scored, *args)

    monkeypatch.setattr(search, "top_k", counted)
    queries = spark.createDataFrame([(1, "most half")], "query_id long, query string")
    assert search.search_all_terms(queries, postings, stats, rank_rows, N, 2).count() == 2
    assert sum(seen) <= 2 * search.FIRST_DEPTH * 2
