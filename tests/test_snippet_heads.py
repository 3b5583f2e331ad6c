"""What the precomputed snippet table and the title postings hold for titles of one and of several records."""

from __future__ import annotations

from conftest import rows
from linksearch.plans.corpus import DumpCorpus
from linksearch.plans import search_jobs
from linksearch.sources.store import load_tables

PAGE = "<page><title>{}</title><revision><text>{}</text></revision></page>"


def test_only_titles_of_several_records_are_trimmed_ahead(spark, tables):
    folder = tables(wiki_dump=[PAGE.format(*p) for p in (("A", "ox elk"), ("B", "ox ox"), ("B", "ox"), ("C", "yak"))])
    corpus = DumpCorpus(spark, folder)
    # More than half the records hold "ox", so it weighs nothing and the order of texts decides.
    assert rows(corpus.snippet_heads, "term", "title", "tf", "rn") == [("ox", "B", 1, 1), ("ox", "B", 2, 2)]
    named = corpus.title_postings.join(corpus.title_ids, "title_id")
    assert rows(named, "term", "title", "tf") == [("elk", "A", 1), ("ox", "A", 1), ("ox", "B", 3), ("yak", "C", 1)]


def test_store_without_shared_titles(spark, tables, tmp_path):
    folder = tables(wiki_dump=[PAGE.format("A", "ox elk"), PAGE.format("B", "elk"), PAGE.format("C", "yak")],
                    query_log=[(1, 1, None, "ox")])
    root = str(tmp_path / "store")
    search_jobs.build_search_tables(spark, folder, root)
    assert load_tables(spark, root).snippet_heads.isEmpty()
    (hit,) = search_jobs.answer_from_store(spark, folder, root).collect()
    assert (hit["title"], [s["snippet"] for s in hit["snippets"]]) == ("A", ["ox elk"])
