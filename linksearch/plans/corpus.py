"""The parsed dump and everything derived from it, built once per job and shared.

Accepted dump records are parsed once and stored by column; the index, the link graph and PageRank all branch from that one parse.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from linksearch.operators import graph, index, search, snippets
from linksearch.operators.ordering import global_position
from linksearch.operators.pagerank import PageRankRun, pagerank
from linksearch.session import stored
from linksearch.sources.dump import read_dump, parse_pages
from linksearch.sources.store import SearchTables
from linksearch.sources.tables import read_table


class DumpCorpus:
    """Accepted records of a page dump with their index, graph and ranks."""

    def __init__(self, spark: SparkSession, data_dir: str, min_hot_fanout: int = 10_000,
                 terms: list[str] | None = None):
        """With ``terms``, only their postings are built."""
        self.terms = terms
        self.spark = spark
        self.data_dir = data_dir
        self.min_hot_fanout = min_hot_fanout

    @cached_property
    def lines(self) -> DataFrame:
        return read_dump(self.spark, self.data_dir)

    @cached_property
    def pages(self) -> DataFrame:
        """``(doc_id, title, text, all_text)`` of accepted records, stored."""
        pages = stored(parse_pages(self.lines, drop_malformed=True), "pages")
        self.lines.unpersist()
        return pages

    @cached_property
    def documents(self) -> DataFrame:
        """``(doc_id, title, text, text_order)``; ``text_order`` follows (title, text).

        Snippet selection breaks ties between records of one title by text;
        comparing this number instead keeps texts out of its shuffles.
        """
        return stored(
            global_position(
                self.pages.select("doc_id", "title", "text"),
                [F.asc("title"), F.asc("text"), F.asc("doc_id")],
                "text_order",
            )
        )

    @cached_property
    def n_docs(self) -> int:
        return self.pages.count()

    @cached_property
    def postings(self) -> DataFrame:
        return stored(index.record_postings(self.pages, self.terms), "postings")

    @cached_property
    def vocabulary(self) -> DataFrame:
        """``(term, df)`` without building postings: each record names its distinct words."""
        return stored(index.document_frequencies(self.pages), "vocabulary")

    @cached_property
    def term_stats(self) -> DataFrame:
        return stored(index.term_stats(self.postings))

    @cached_property
    def title_ids(self) -> DataFrame:
        """``(title_id, title)`` numbered in title order."""
        return stored(search.title_ids(self.pages))

    @cached_property
    def record_titles(self) -> DataFrame:
        """``(doc_id, title_id)``."""
        return stored(self.pages.select("doc_id", "title").join(self.title_ids, "title").select(
            "doc_id", "title_id"))

    @cached_property
    def title_postings(self) -> DataFrame:
        """``(term, title_id, tf)``."""
        return stored(search.title_postings(self.postings, self.pages, self.title_ids))

    @cached_property
    def impacts(self) -> DataFrame:
        """``(term, title_id, tf, impact)``: the title postings as search reads them."""
        return stored(search.impacts(self.title_postings, self.search_ranks))

    @cached_property
    def search_ranks(self) -> DataFrame:
        """``(title_id, title, pagerank)``: the ranks keyed for search."""
        return stored(self.ranks.join(self.title_ids, "title").select(
            "title_id", "title", "pagerank"))

    @cached_property
    def heads(self) -> DataFrame:
        """First titles of the zero-weight terms (see ``search.common_term_heads``)."""
        return stored(search.common_term_heads(self.title_postings, self.term_stats,
                                                    self.n_docs))

    @cached_property
    def snippet_heads(self) -> DataFrame:
        """First records per (term, title) in snippet walk order, for titles of several records."""
        return stored(snippets.snippet_heads(self.postings, self.documents,
                                                  self.term_stats, self.n_docs))

    @cached_property
    def titles(self) -> DataFrame:
        return graph.page_titles(self.pages)

    @cached_property
    def links(self) -> DataFrame:
        return graph.extract_links(self.pages)

    @cached_property
    def edges(self) -> DataFrame:
        return stored(graph.resolve_links(self.links, self.titles))

    def pagerank(self, **kwargs) -> PageRankRun:
        kwargs.setdefault("min_hot_fanout", self.min_hot_fanout)
        kwargs.setdefault("ids", self.title_ids)
        return pagerank(self.titles, self.edges, self.n_docs, **kwargs)

    @cached_property
    def ranks(self) -> DataFrame:
        return self.pagerank_run.ranks

    @cached_property
    def pagerank_run(self) -> PageRankRun:
        return self.pagerank()

    def search_tables(self) -> SearchTables:
        return SearchTables(
            documents=self.documents,
            postings=self.postings,
            title_postings=self.impacts,
            term_stats=self.term_stats.select("term", "df", "cf"),
            ranks=self.search_ranks,
            heads=self.heads,
            snippet_heads=self.snippet_heads,
            n_docs=self.n_docs,
        )


def query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(query_id, query)`` once per query id."""
    return search.distinct_queries(read_table(spark, data_dir, "query_log"))

