"""Degenerate dump inputs: malformed lines, empty elements, graphs without dangling pages.

All dump lines here are made up for the tests; the broken ones are broken on purpose.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from linksearch.plans import dump_jobs, graph_jobs, index_jobs, search_jobs


def test_malformed_line_fails_unless_dropped(spark, tables):
    d = tables(wiki_dump=["<page><title>A</title></page>", "<page><title>B &nbsp;</title></page>"])
    with pytest.raises(Exception):
        dump_jobs.parse_dump_pages(spark, d, drop_malformed=False).collect()
    kept = dump_jobs.parse_dump_pages(spark, d).collect()
    assert [r.title for r in kept] == ["A"]


def test_accepted_and_rejected_shapes(spark, tables):
    lines = [
        '  <?xml version="1.0"?><page><title>Decl</title></page>\t ',
        "<page><title>C</title></page><!-- trailing -->",
        "<page/>",
        "",
        "   ",
        "<page><title>X</title></page> loose",
        "<page><title>Y</title></page><page><title>Z</title></page>",
        "<page><title>Open</title>",
    ]
    d = tables(wiki_dump=lines)
    got = sorted((r.title, r.text) for r in dump_jobs.parse_dump_pages(spark, d).collect())
    assert got == [("", ""), ("C", ""), ("Decl", "")]
    assert sorted(r.line for r in dump_jobs.quarantine_dump_lines(spark, d).collect()) == sorted(
        lines[3:]
    )


def test_two_pages_linking_each_other(spark, tables):
    d = tables(wiki_dump=[
        "<page><title>A</title><revision><text>[[B]]</text></revision></page>",
        "<page><title>B</title><revision><text>[[a]]</text></revision></page>",
    ])
    ranks = {r.title: r.pagerank for r in graph_jobs.pagerank_step(spark, d).collect()}
    assert ranks == pytest.approx({"A": 0.5, "B": 0.5})
    mass = graph_jobs.dangling_mass(spark, d).first()
    assert mass.n_dangling == 0 and mass.mass == 0.0


def test_shared_title_counts_twice_in_n(spark, tables):
    d = tables(wiki_dump=[
        "<page><title>T</title><revision><text>one</text></revision></page>",
        "<page><title>T</title><revision><text>two</text></revision></page>",
    ])
    ranks = graph_jobs.build_pagerank(spark, d).collect()
    assert len(ranks) == 1
    assert ranks[0].pagerank == pytest.approx(0.130828154, abs=1e-9)
    assert [tuple(r) for r in dump_jobs.duplicate_titles(spark, d).collect()] == [("T", 2, 2)]


def test_store_refuses_incomplete_root(spark, tables, tmp_path):
    from golden import GOLDEN_DUMP

    from linksearch.plans import search_jobs
    from linksearch.sources.store import IncompleteStore, _write_stats, load_tables

    d = tables(wiki_dump=GOLDEN_DUMP)
    root = str(tmp_path / "store")
    with pytest.raises(IncompleteStore):
        load_tables(spark, root)
    counts = search_jobs.build_search_tables(spark, d, root=root).first()
    assert (counts.n_docs, counts.n_titles, counts.n_terms, counts.n_postings, counts.n_edges) == (
        7, 7, 36, 49, 8)
    assert load_tables(spark, root).n_docs == 7
    _write_stats(spark, root, None)
    with pytest.raises(IncompleteStore):
        load_tables(spark, root)


def test_more_hits_than_the_default_when_asked(spark, tables):
    """A word in most pages weighs nothing, so its pages tie at 0; all asked for must come."""
    lines = [f"<page><title>T{i:02}</title><id>{i}</id><revision><text>common</text></revision></page>"
             for i in range(40)]
    folder = tables(wiki_dump=lines, query_log=[(1, 1, datetime(2016, 3, 1), "common")])
    root = f"{folder}/store"
    assert search_jobs.top_k_search(spark, folder, k=25).count() == 25
    assert search_jobs.search_stored_tables(spark, folder, root, k=25).count() == 25


def test_a_term_without_postings_stays_in_the_merged_index(spark, tables):
    folder = tables(index_text=["foo,0,", "bar,1,5:1:0"])
    got = {r["term"]: (r["df"], len(r["postings"])) for r in index_jobs.merge_index_shards(spark, folder).collect()}
    assert got == {"foo": (0, 0), "bar": (1, 1)}
