"""Click distances, page keywords and the snippet walk against plain-Python versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from conftest import data_root, ordered, rows
from linksearch.plans import graph_jobs, search_jobs

PAGE = "<page><title>{}</title><revision><text>{}</text></revision></page>"


@pytest.fixture(scope="module")
def data_dir():
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="module")
def recs(data_dir):
    return brute.records(pq.read_table(f"{data_dir}/wiki_dump.parquet")["line"].to_pylist())


def clicks(recs, start):
    """title -> (distance, via) by a breadth-first walk."""
    titles = {r["title"] for r in recs}
    out = defaultdict(set)
    for s, d in brute.edges(recs):
        out[s].add(d)
    found, level = ({start: (0, None)} if start in titles else {}), [start]
    while level := sorted(level):
        ahead = {}
        for s in level:
            for d in out[s] if s in titles else ():
                if d not in found:
                    ahead.setdefault(d, (found[s][0] + 1, s))
        found.update(ahead)
        level = list(ahead)
    return ordered((t, *found.get(t, (None, None))) for t in titles)


def test_distances_of_a_dump(spark, data_dir, recs):
    assert rows(graph_jobs.link_distances(spark, data_dir)) == clicks(recs, "Sandbox")


def test_distances_with_loops_repeats_and_unreached_pages(spark, tables):
    folder = tables(wiki_dump=[
        PAGE.format("A", "[[C]] [[b]] [[b]] [[A]] [[Nowhere]]"), PAGE.format("B", "[[D]] [[A]]"), PAGE.format("C", "[[D]]"),
        PAGE.format("D", "[[E|x]]"), PAGE.format("E", ""), PAGE.format("F", "[[A]]"), PAGE.format("F", "[[A]]"), "<page>"])
    assert rows(graph_jobs.link_distances(spark, folder, "A")) == [
        ("A", 0, None), ("B", 1, "A"), ("C", 1, "A"), ("D", 2, "B"), ("E", 3, "D"), ("F", None, None)]
    assert {r[1:] for r in rows(graph_jobs.link_distances(spark, folder, "a"))} == {(None, None)}


def test_keywords_of_a_dump(spark, data_dir, recs):
    df, tf = Counter(), defaultdict(Counter)
    for r in recs:
        words = brute.tokens(r["text"])
        df.update(set(words))
        tf[r["title"]].update(words)
    want = []
    for title, counts in tf.items():
        weights = [(t, n * math.log10(len(recs) // df[t])) for t, n in counts.items()]
        best = sorted((w for w in weights if w[1] > 0), key=lambda w: (-round(w[1], 9), w[0]))[:10]
        want += [(title, i, t, pytest.approx(w)) for i, (t, w) in enumerate(best, 1)]
    key = lambda r: r[:2]
    assert sorted(rows(search_jobs.page_keywords(spark, data_dir)), key=key) == sorted(want, key=key)


@pytest.mark.parametrize("depth", [8, 1])
def test_snippet_walk_of_a_dump(spark, data_dir, recs, depth):
    t = pq.read_table(f"{data_dir}/query_log.parquet")
    queries = dict(zip(t["query_id"].to_pylist(), t["query"].to_pylist()))
    df = Counter(w for r in recs for w in set(brute.tokens(r["text"])))
    texts = defaultdict(Counter)
    for r in recs:
        texts[r["title"]][r["text"]] += 1
    want = []
    for h in search_jobs.top_k_search(spark, data_dir).collect():
        mine = texts[h.title]
        for no, (pos, text, term) in enumerate(brute.snippet_walk(recs, queries[h.query_id], h.title, len(recs), df), 1):
            want.append((h.query_id, h.title, no, term, pos, sorted(mine).index(text) + 1, mine[text]))
    assert want and rows(search_jobs.snippet_text_order(spark, data_dir, depth)) == ordered(want)


def test_equal_texts_are_walked_one_after_the_other(spark, tables):
    text = "a b c d e ox f g h ox"
    folder = tables(wiki_dump=[PAGE.format("T", text), PAGE.format("T", text), PAGE.format("T", "a"), PAGE.format("U", "b")],
                    query_log=[(1, 1, None, "ox")])
    assert rows(search_jobs.snippet_text_order(spark, folder), "walk_no", "pos", "text_no", "copies") == [
        (1, 5, 2, 2), (2, 9, 2, 2), (3, 5, 2, 2)]
