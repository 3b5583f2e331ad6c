"""Golden values on the seven-page corpus: index, graph, PageRank, search, snippets."""

from __future__ import annotations

from datetime import datetime

import pytest
from golden import FINAL_RANKS, FIRST_ROUND, GOLDEN_DUMP, SEARCHES, SNIPPETS

from conftest import ordered, rows
from linksearch.plans import dump_jobs, graph_jobs, search_jobs

QUERIES = list(SEARCHES)


@pytest.fixture
def golden(tables):
    log = [(i, 1, datetime(2016, 3, 1), q) for i, q in enumerate(QUERIES)]
    return tables(wiki_dump=GOLDEN_DUMP, query_log=log)


def test_corpus_size(spark, golden):
    assert rows(dump_jobs.corpus_size(spark, golden)) == [(7, 0)]


def test_parse_keeps_entities_and_spaces(spark, golden):
    pages = {r.title: r for r in dump_jobs.parse_dump_pages(spark, golden).collect()}
    assert pages["Gamma"].text.startswith("  Spark & the café")
    assert pages["Eta"].text == "ranks last"
    assert pages["Epsilon"].text == ""
    assert "see [[Alpha]]" in pages["Beta"].all_text
    assert "see" not in pages["Beta"].text


def test_edges(spark, golden):
    got = rows(graph_jobs.resolve_links(spark, golden))
    assert got == ordered([
        ("Alpha", "Beta"), ("Alpha", "Beta"), ("Alpha", "Gamma"), ("Beta", "Alpha"),
        ("Beta", "Gamma"), ("Gamma", "Alpha"), ("Gamma", "Gamma"), ("Zeta", "Delta"),
    ])
    assert len(graph_jobs.extract_links(spark, golden).collect()) == 10


def test_pagerank_first_round_and_final(spark, golden):
    step = {r.title: r.pagerank for r in graph_jobs.pagerank_step(spark, golden).collect()}
    assert step == pytest.approx(FIRST_ROUND, abs=1e-9)
    final = {r.title: r.pagerank for r in graph_jobs.build_pagerank(spark, golden).collect()}
    assert final == pytest.approx(FINAL_RANKS, abs=1e-9)


def test_pagerank_trace(spark, golden):
    trace = sorted(tuple(r) for r in graph_jobs.pagerank_trace(spark, golden).collect())
    assert len(trace) == 11
    assert trace[0][2] == pytest.approx(0.416326531, abs=1e-9)
    assert trace[-1][2] == pytest.approx(0.000917776, abs=1e-9)
    assert all(t[2] > 0.001 for t in trace[:-1])


def test_pagerank_with_every_source_hot(spark, golden):
    from linksearch.plans.corpus import DumpCorpus

    run = DumpCorpus(spark, golden, min_hot_fanout=1).pagerank()
    final = {r.title: r.pagerank for r in run.ranks.collect()}
    assert final == pytest.approx(FINAL_RANKS, abs=1e-9)


def test_pagerank_resume_equals_full_run(spark, golden):
    got = {r.title: r.pagerank for r in graph_jobs.pagerank_resume(spark, golden).collect()}
    full = {r.title: r.pagerank for r in graph_jobs.build_pagerank(spark, golden).collect()}
    assert got == pytest.approx(full, abs=1e-15)


def test_rank_export_order(spark, golden):
    got = sorted(tuple(r) for r in graph_jobs.pagerank_text_export(spark, golden).collect())
    assert [t for _, t, _ in got] == ["Gamma", "Alpha", "Beta", "Delta", "Epsilon", "Eta", "Zeta"]


def test_search(spark, golden):
    hits = search_jobs.top_k_search(spark, golden).collect()
    by_query = {i: [] for i in range(len(QUERIES))}
    for r in sorted(hits, key=lambda r: (r.query_id, r.rank)):
        by_query[r.query_id].append((r.title, r.score))
    for i, q in enumerate(QUERIES):
        want = SEARCHES[q]
        assert [t for t, _ in by_query[i]] == [t for t, _ in want], q
        assert [s for _, s in by_query[i]] == pytest.approx([s for _, s in want], abs=1e-9), q


def test_search_single_query(spark, golden):
    got = rows(search_jobs.search_single_query(spark, golden, q="spark index"))
    assert [(r, t) for r, t, _ in got] == [(1, "Alpha"), (2, "Beta"), (3, "Zeta")]


def test_snippets(spark, golden):
    qid = QUERIES.index("spark index")
    got = [r for r in search_jobs.cut_snippets(spark, golden).collect() if r.query_id == qid]
    by_title = {}
    for r in sorted(got, key=lambda r: (r.title, r.snippet_no)):
        by_title.setdefault(r.title, []).append(r.char_offset)
    assert by_title == {t: offs for t, (_, offs) in SNIPPETS.items()}
    beta = [r.snippet for r in got if r.title == "Beta" and r.snippet_no == 1]
    assert beta == ["while spark reads an index of every single page in"]


def test_repeated_terms_in_snippets(spark, golden):
    qid = QUERIES.index("spark spark")
    got = [r for r in search_jobs.snippet_positions(spark, golden).collect() if r.query_id == qid]
    alpha = sorted(r.pos for r in got if r.title == "Alpha")
    beta = sorted(r.pos for r in got if r.title == "Beta")
    assert alpha == [0, 0, 5]
    assert beta == [6]


@pytest.mark.parametrize("partitions", ["3", "8"])
def test_results_do_not_depend_on_partitioning(spark, golden, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        final = {r.title: r.pagerank for r in graph_jobs.build_pagerank(spark, golden).collect()}
        hits = sorted((r.query_id, r.rank, r.title)
                      for r in search_jobs.top_k_search(spark, golden).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert final == pytest.approx(FINAL_RANKS, abs=1e-9)
    want = sorted((i, rank, t) for i, q in enumerate(QUERIES)
                  for rank, (t, _) in enumerate(SEARCHES[q], 1))
    assert hits == want
