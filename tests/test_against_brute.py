"""Spark jobs against the plain-Python versions on the smallest tables and the odd copy."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

import brute
from conftest import data_root, ordered, rows
from linksearch.plans import dump_jobs, graph_jobs, index_jobs, search_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    return str(data_root() / request.param)


def _lines(data_dir, table="wiki_dump"):
    return [r[0] for r in duckdb.sql(f"select line from '{data_dir}/{table}.parquet'").fetchall()]


def _queries(data_dir):
    got = duckdb.sql(f"select query_id, any_value(query) from '{data_dir}/query_log.parquet' "
                     "group by query_id").fetchall()
    return dict(got)


def test_accepted_records(spark, data_dir):
    recs = brute.records(_lines(data_dir))
    got = rows(dump_jobs.parse_dump_pages(spark, data_dir), "title", "text", "all_text")
    assert got == ordered((r["title"], r["text"], r["all_text"]) for r in recs)
    n_bad = len(_lines(data_dir)) - len(recs)
    assert rows(dump_jobs.corpus_size(spark, data_dir)) == [(len(recs), n_bad)]
    assert len(dump_jobs.quarantine_dump_lines(spark, data_dir).collect()) == n_bad


def test_doc_ids_unique_and_stable(spark, data_dir):
    a = rows(dump_jobs.assign_doc_ids(spark, data_dir))
    b = rows(dump_jobs.assign_doc_ids(spark, data_dir))
    assert a == b
    assert len({r[0] for r in a}) == len(a)


def test_links_and_edges(spark, data_dir):
    recs = brute.records(_lines(data_dir))
    assert rows(graph_jobs.extract_links(spark, data_dir)) == ordered(brute.links(recs))
    assert rows(graph_jobs.resolve_links(spark, data_dir)) == ordered(brute.edges(recs))


def test_pagerank(spark, data_dir):
    recs = brute.records(_lines(data_dir))
    ranks, trace = brute.pagerank(recs)
    got = {r.title: r.pagerank for r in graph_jobs.build_pagerank(spark, data_dir).collect()}
    assert got == pytest.approx(ranks, abs=1e-12)
    got_trace = sorted(tuple(r) for r in graph_jobs.pagerank_trace(spark, data_dir).collect())
    assert [t[0] for t in got_trace] == [t[0] for t in trace]
    assert [t[2] for t in got_trace] == pytest.approx([t[2] for t in trace], abs=1e-12)


def test_top_k_search(spark, data_dir):
    recs = brute.records(_lines(data_dir))
    queries = _queries(data_dir)
    want = brute.search(recs, queries)
    got = {}
    for r in search_jobs.top_k_search(spark, data_dir).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.title, r.score))
    for qid, hits in want.items():
        mine = sorted(got.get(qid, []))
        assert [h[1] for h in mine] == [h[1] for h in hits], queries[qid]
        assert [h[2] for h in mine] == pytest.approx([h[2] for h in hits], rel=1e-9, abs=1e-15)


@pytest.mark.parametrize("depth", [8, 1])
def test_snippets(spark, data_dir, depth):
    recs = brute.records(_lines(data_dir))
    queries = _queries(data_dir)
    n = len(recs)
    df = Counter()
    for r in recs:
        df.update(set(brute.tokens(r["text"])))
    got = {}
    for r in search_jobs.cut_snippets(spark, data_dir, depth=depth).collect():
        got.setdefault((r.query_id, r.title), []).append((r.snippet_no, r.char_offset, r.snippet))
    hits = search_jobs.top_k_search(spark, data_dir).collect()
    assert {(h.query_id, h.title) for h in hits} >= set(got)
    for h in hits:
        kept = brute.snippet_walk(recs, queries[h.query_id], h.title, n, df)
        order = sorted(range(len(kept)), key=lambda i: (kept[i][0], i))
        want = []
        for no, i in enumerate(order, 1):
            pos, text, _ = kept[i]
            off = brute.token_offset(text, max(pos - 1, 0))
            want.append((no, off, text[off:off + 50]))
        assert sorted(got.get((h.query_id, h.title), [])) == want


def test_index_build(spark, data_dir):
    docs = brute.doc_lines(_lines(data_dir, "doc_text"))
    post = brute.postings(docs)
    got = rows(index_jobs.build_postings(spark, data_dir))
    assert got == ordered((t, d, len(p), p) for (t, d), p in post.items())
    df = Counter(t for t, _ in post)
    stats = rows(index_jobs.term_stats(spark, data_dir))
    cf = Counter()
    for (t, _), p in post.items():
        cf[t] += len(p)
    assert stats == ordered((t, df[t], cf[t]) for t in df)
    top = sorted(tuple(r) for r in index_jobs.top_terms_by_df(spark, data_dir).collect())
    want = sorted(df.items(), key=lambda x: (-x[1], x[0]))[:100]
    assert [(r, t, d) for r, t, d in top] == [(i + 1, t, d) for i, (t, d) in enumerate(want)]


def test_idf_is_integer_division():
    assert math.log10(7 // 3) == math.log10(2)


def test_pagerank_hot_sources(spark, data_dir):
    from linksearch.plans.corpus import DumpCorpus

    recs = brute.records(_lines(data_dir))
    ranks, trace = brute.pagerank(recs)
    run = DumpCorpus(spark, data_dir, min_hot_fanout=1).pagerank()
    got = {r.title: r.pagerank for r in run.ranks.collect()}
    assert got == pytest.approx(ranks, abs=1e-12)
    assert len(run.trace) == len(trace)
