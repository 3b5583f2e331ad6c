"""Search jobs over the page dump and the query log.

Every job parses the dump once (``DumpCorpus``), builds what it needs and
answers each distinct query id of the log independently.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksearch.functions.text import after_first_tab, before_first_tab, escape_breaks, unescape_breaks
from linksearch.operators import clicks, index, keywords, search, snippets, spelling
from linksearch.plans.corpus import DumpCorpus, query_log
from linksearch.session import stored, work_path
from linksearch.sources.doc_text import valid_documents, write_doc_text
from linksearch.sources.index_text import read_postings_text, write_postings_text
from linksearch.sources.store import IncompleteStore, SearchTables, load_tables, save_tables
from linksearch.sources.tables import read_table


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.split_terms(query_log(spark, data_dir), "query_id")


def match_query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting of every query term occurrence, with df and the record's title."""
    c = DumpCorpus(spark, data_dir)
    m = search.match_terms(_terms(spark, data_dir), c.postings, c.term_stats)
    return search.attach_titles(m, c.pages).select(
        "query_id", "term_idx", "term", "title", "tf", "df", "positions"
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched term occurrences with ``weight = tf * log10(floor(N / df))``."""
    c = DumpCorpus(spark, data_dir)
    m = search.match_terms(_terms(spark, data_dir), c.postings, c.term_stats)
    m = search.tfidf(search.attach_titles(m, c.pages), c.n_docs)
    return m.select("query_id", "term_idx", "term", "title", "tf", "df", "weight")


def score_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate title of every query id with its summed weights and score.

    Each distinct query string is scored once.
    """
    c = DumpCorpus(spark, data_dir)
    queries = query_log(spark, data_dir)
    strings = search.number_strings(queries)
    scored = search.score_candidates(search.split_terms(strings, "qkey"), c.title_postings, c.term_stats,
                                     c.search_ranks, c.n_docs, "qkey")
    named = scored.join(c.title_ids, "title_id")
    return queries.join(strings, "query").join(named, "qkey").select("query_id", "title", "tfidf", "score")


def top_k_search(spark: SparkSession, data_dir: str, k: int = search.TOP_K) -> DataFrame:
    """The flagship: the k best titles per query id, ranked from 1."""
    c = DumpCorpus(spark, data_dir)
    return search.search(query_log(spark, data_dir), c.impacts, c.term_stats,
                         c.search_ranks, c.n_docs, k, c.heads if k <= search.TOP_K else None)


def search_single_query(spark: SparkSession, data_dir: str, q: str = "wu est",
                        k: int = search.TOP_K) -> DataFrame:
    """Top k titles for one query string ``q``."""
    c = DumpCorpus(spark, data_dir, terms=q.split(" "))
    return search.search_one(q, c.impacts, c.term_stats, c.search_ranks, c.n_docs, k)


def query_term_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query term occurrences that no record holds (empty and non-letter terms included)."""
    c = DumpCorpus(spark, data_dir)
    terms = _terms(spark, data_dir)
    known = c.vocabulary.select("term")
    return terms.join(known, "term", "left_anti").select("query_id", "term_idx", "term")


def query_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query id: terms, terms that match, and candidate titles before the top-k cut.

    Each distinct query string is counted once.
    """
    c = DumpCorpus(spark, data_dir)
    queries = query_log(spark, data_dir)
    strings = search.number_strings(queries)
    terms = search.split_terms(strings, "qkey")
    known = c.term_stats.select("term", F.lit(True).alias("known"))
    per_string = terms.join(known, "term", "left").groupBy("qkey").agg(
        F.count(F.lit(1)).cast("int").alias("n_terms"),
        F.count("known").cast("int").alias("n_matched"),
    ).join(search.candidate_counts(terms, c.title_postings, "qkey"), "qkey", "left")
    counted = queries.join(strings.join(per_string, "qkey"), "query", "left")
    return counted.select(
        "query_id",
        F.coalesce("n_terms", F.lit(0)).cast("int").alias("n_terms"),
        F.coalesce("n_matched", F.lit(0)).cast("int").alias("n_matched"),
        F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
    )


def zero_hit_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(query_id, query)`` of logged queries that no page matches at all.

    A query misses when none of its space-separated terms is held by any
    record; NULL and empty queries miss too.  Search teams read this list to
    find vocabulary gaps.
    """
    c = DumpCorpus(spark, data_dir)
    queries = query_log(spark, data_dir)
    terms = search.split_terms(queries, "query_id")
    hit = terms.join(c.vocabulary, "term", "left_semi").select("query_id")
    return queries.join(hit, "query_id", "left_anti").select("query_id", "query")


def _snippet_choice(c: DumpCorpus | SearchTables, queries: DataFrame, hits: DataFrame,
                    depth: int = snippets.HEAD_RECORDS) -> DataFrame:
    """Kept ordinals per (query string, title) hit, numbered, with their record text."""
    strings = queries.filter(F.col("query").isNotNull()).select("query").distinct()
    terms = search.split_terms(strings, "query")
    per_string = hits.join(queries, "query_id").select("query", "title").distinct()
    chosen = snippets.select_positions(per_string, terms, c.snippet_heads, c.postings,
                                       c.documents, c.term_stats, c.n_docs, "query", depth)
    return snippets.number_snippets(chosen, "query")


def snippet_positions(spark: SparkSession, data_dir: str,
                      depth: int = snippets.HEAD_RECORDS) -> DataFrame:
    """Up to three token ordinals per hit, numbered by ascending ordinal.

    ``depth`` records per (term, title) are walked before the exactness check.
    """
    c = DumpCorpus(spark, data_dir)
    queries = query_log(spark, data_dir)
    hits = search.search(queries, c.impacts, c.term_stats, c.search_ranks, c.n_docs,
                         heads=c.heads)
    chosen = _snippet_choice(c, queries, hits, depth)
    return queries.join(chosen, "query").select("query_id", "title", "snippet_no", "pos")


def snippet_text_order(spark: SparkSession, data_dir: str,
                       depth: int = snippets.HEAD_RECORDS) -> DataFrame:
    """The walk behind :func:`snippet_positions`: each kept ordinal with its term and record text.

    Texts are numbered among the distinct texts of their title, so that it shows
    how records with equal texts follow each other.
    """
    c = DumpCorpus(spark, data_dir)
    queries = query_log(spark, data_dir)
    hits = search.search(queries, c.impacts, c.term_stats, c.search_ranks, c.n_docs,
                         heads=c.heads)
    chosen = stored(_snippet_choice(c, queries, hits, depth), "snippet-walk")
    places = snippets.text_places(c.documents.join(chosen.select("title").distinct(), "title", "left_semi"))
    return queries.join(chosen.join(places, "doc_id"), "query").select(
        "query_id", "title", F.col("step").alias("walk_no"), "term_idx", "pos", "text_no", "copies")


def page_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k words that set each page apart from the rest of the corpus, for tags and overviews."""
    c = DumpCorpus(spark, data_dir)
    return keywords.page_keywords(c.pages, c.vocabulary, c.n_docs, k)


def cut_snippets(spark: SparkSession, data_dir: str,
                 depth: int = snippets.HEAD_RECORDS) -> DataFrame:
    """Snippet text per kept ordinal: 50 characters from one token before it."""
    c = DumpCorpus(spark, data_dir)
    queries = query_log(spark, data_dir)
    hits = search.search(queries, c.impacts, c.term_stats, c.search_ranks, c.n_docs,
                         heads=c.heads)
    cut = snippets.cut_snippets(_snippet_choice(c, queries, hits, depth), c.documents)
    return queries.join(cut, "query").select(
        "query_id", "title", "snippet_no", "char_offset", "snippet"
    )


def build_search_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build and store documents, index, ranks and N from the dump; one row of counts."""
    c = DumpCorpus(spark, data_dir)
    root = root or work_path(spark, "search-store")
    save_tables(c.search_tables(), root)
    t = load_tables(spark, root)
    counts = t.term_stats.agg(
        F.count(F.lit(1)).alias("n_terms"), F.sum("df").cast("bigint").alias("n_postings")
    )
    titles = t.ranks.agg(F.count(F.lit(1)).alias("n_titles"))
    edges = c.edges.agg(F.count(F.lit(1)).alias("n_edges"))
    n = spark.createDataFrame([(t.n_docs,)], "n_docs long")
    return n.crossJoin(titles).crossJoin(counts).crossJoin(edges).select(
        "n_docs", "n_titles", "n_terms",
        F.coalesce("n_postings", F.lit(0)).cast("bigint").alias("n_postings"), "n_edges",
    )


def search_stored_tables(spark: SparkSession, data_dir: str, root: str | None = None,
                         k: int = search.TOP_K) -> DataFrame:
    """Build the store, reopen it without the dump, and answer the query log."""
    root = root or work_path(spark, "search-store")
    c = DumpCorpus(spark, data_dir)
    save_tables(c.search_tables(), root)
    return search_stored(spark, root, query_log(spark, data_dir), k)


def search_stored(spark: SparkSession, root: str, queries: DataFrame,
                  k: int = search.TOP_K) -> DataFrame:
    """Answer ``(query_id, query)`` rows from a stored search root."""
    t = load_tables(spark, root).for_terms(search.split_terms(queries))
    heads = t.heads if k <= search.TOP_K else None  # the stored ones suffice for TOP_K hits
    return search.search(queries, t.title_postings, t.term_stats, t.ranks, t.n_docs, k, heads)


def answer_stored(spark: SparkSession, root: str, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hits and their snippets for ``(query_id, query)`` rows, from a stored search root.

    Returns ``(query_id, rank, title, score)`` and ``(query_id, title,
    snippet_no, char_offset, snippet)``.  The store is only read.
    """
    t = load_tables(spark, root).for_terms(search.split_terms(queries))
    hits = stored(search.search(queries, t.title_postings, t.term_stats, t.ranks, t.n_docs,
                                heads=t.heads), "hits")
    cut = snippets.cut_snippets(_snippet_choice(t, queries, hits), t.documents)
    return hits, queries.join(cut, "query").select(
        "query_id", "title", "snippet_no", "char_offset", "snippet")


def answer_queries(spark: SparkSession, data_dir: str, root: str | None = None,
                   out: str | None = None) -> DataFrame:
    """Build the store, answer the query log from it with up to three snippets per hit.

    Hits and snippets are written under ``out``, both sorted by query; the hits
    are returned.
    """
    root = root or work_path(spark, "search-store")
    out = out or work_path(spark, "answers")
    save_tables(DumpCorpus(spark, data_dir).search_tables(), root)
    hits, cut = answer_stored(spark, root, query_log(spark, data_dir))
    hits.orderBy("query_id", "rank").write.mode("overwrite").parquet(f"{out}/hits")
    cut.orderBy("query_id", "title", "snippet_no").write.mode("overwrite").parquet(f"{out}/snippets")
    return spark.read.parquet(f"{out}/hits").select("query_id", "rank", "title", "score")


def answer_from_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The query log's hits, each with its list of snippets, from the store at ``root``.

    The store of an earlier run is reopened as it is; one is built from the dump
    only when no ``root`` is given.
    """
    if root is None:
        root = work_path(spark, "search-store")
        save_tables(DumpCorpus(spark, data_dir).search_tables(), root)
    hits, cut = answer_stored(spark, root, query_log(spark, data_dir))
    per_hit = cut.groupBy("query_id", "title").agg(
        F.array_sort(F.collect_list(F.struct("snippet_no", "char_offset", "snippet"))).alias("s"))
    return hits.join(per_hit, ["query_id", "title"], "left").select(
        "query_id", "rank", "title", "score",
        F.transform("s", lambda x: F.struct(x["char_offset"].alias("char_offset"), x["snippet"].alias("snippet")))
        .alias("snippets"))


def build_text_files(spark: SparkSession, data_dir: str, root: str, dump_files: int | None = None) -> None:
    """Turn the page dump into folders of plain text under ``root``; a rerun replaces them all.

    ``wiki_dump`` holds the dump's lines (in ``dump_files`` files if given) and is
    the only input of the rest: ``doc_text`` (id TAB text), ``index_text`` (made
    from ``doc_text``), ``titles_text`` (id TAB title), ``ranks_text`` (title TAB
    rank) and ``size_text`` (N), which is emptied first and written last.
    Titles have their tabs and line breaks escaped.
    """
    def write(rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").text(f"{root}/{name}")

    write(spark.createDataFrame([], "line string"), "size_text")
    dump = read_table(spark, data_dir, "wiki_dump").select("line")
    write(dump if dump_files is None else dump.repartition(dump_files), "wiki_dump")
    c = DumpCorpus(spark, root)
    write_doc_text(c.pages, f"{root}/doc_text")
    documents = valid_documents(read_table(spark, root, "doc_text"))
    write_postings_text(index.record_postings(documents), f"{root}/index_text")
    title = escape_breaks("title")
    write(c.pages.select(F.concat_ws("\t", F.col("doc_id").cast("string"), title)), "titles_text")
    write(c.ranks.select(F.concat_ws("\t", title, F.col("pagerank").cast("string"))), "ranks_text")
    write(spark.createDataFrame([(str(c.n_docs),)], "line string"), "size_text")


def search_text_files(spark: SparkSession, root: str, queries: DataFrame, k: int = search.TOP_K) -> DataFrame:
    """Answer ``(query_id, query)`` rows from the files of :func:`build_text_files` alone."""
    def read(name: str) -> DataFrame:
        return spark.read.text(f"{root}/{name}").toDF("line")

    size = read("size_text").first()
    if size is None:
        raise IncompleteStore(f"text files under {root} were not completed")
    n_docs, first, rest = int(size[0]), before_first_tab("line"), after_first_tab("line")
    documents = stored(read("titles_text").select(first.cast("bigint").alias("doc_id"), unescape_breaks(rest).alias("title")))
    postings = stored(read_postings_text(read("index_text")), "postings")
    ids = stored(search.title_ids(documents))
    ranks = stored(read("ranks_text").select(unescape_breaks(first).alias("title"), rest.cast("double").alias("pagerank"))
                   .join(ids, "title").select("title_id", "title", "pagerank"))
    weighed = stored(search.impacts(search.title_postings(postings, documents, ids), ranks), "impacts")
    return search.search(queries, weighed, stored(index.term_stats(postings)), ranks, n_docs, k)


def search_from_text_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The whole chain over plain text: dump to hand-off, index and rank files, then the query log's hits."""
    root = root or work_path(spark, "text-files")
    build_text_files(spark, data_dir, root)
    return search_text_files(spark, root, query_log(spark, data_dir))


def search_terms_and(spark: SparkSession, data_dir: str, k: int = search.TOP_K) -> DataFrame:
    """The k best titles per query id among those that hold every term of the query."""
    c = DumpCorpus(spark, data_dir)
    return search.search_all_terms(query_log(spark, data_dir), c.impacts, c.term_stats,
                                   c.search_ranks, c.n_docs, k)


def phrase_search(spark: SparkSession, data_dir: str, k: int = search.TOP_K) -> DataFrame:
    """The k best titles per query string that hold its words side by side, in order."""
    c = DumpCorpus(spark, data_dir)
    return search.search_phrases(query_log(spark, data_dir), c.pages, c.postings, c.record_titles,
                                 c.search_ranks, c.n_docs, k)


def search_click_quality(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Precision and reciprocal rank of the pages users chose, per query with a choice.

    The means over all these queries are written to ``out``.
    """
    out = out or work_path(spark, "click-quality")
    quality = stored(search.click_quality(
        top_k_search(spark, data_dir), read_table(spark, data_dir, "query_clicks"), query_log(spark, data_dir)))
    quality.agg(F.mean("precision_at_10").alias("precision_at_10"),
                F.mean("reciprocal_rank").alias("reciprocal_rank")).write.mode("overwrite").parquet(out)
    return quality


def rerank_by_clicks(spark: SparkSession, data_dir: str, since: datetime = datetime(2016, 3, 25),
                     out: str | None = None) -> DataFrame:
    """The hits of all queries from ``since`` on, with pages that users chose before moved up.

    The mean reciprocal rank of chosen pages before and after is written to ``out``.
    """
    out = out or work_path(spark, "rerank-quality")
    log = read_table(spark, data_dir, "query_log").select("query_id", "ts", "query").dropDuplicates(["query_id"])
    chosen = read_table(spark, data_dir, "query_clicks")
    reranked = stored(clicks.rerank(top_k_search(spark, data_dir), log, chosen, since), "reranked")
    clicks.rank_quality(reranked, chosen).write.mode("overwrite").parquet(out)
    return reranked


def query_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """How users reword a query that led them to no page into one that did."""
    log = read_table(spark, data_dir, "query_log").dropDuplicates(["query_id"])
    return clicks.query_rewrites(log, read_table(spark, data_dir, "query_clicks"))


def suggest_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest indexed word for every logged query term that no page holds."""
    c = DumpCorpus(spark, data_dir)
    asked = _terms(spark, data_dir).where("term != ''").select("term").distinct()
    missed = asked.join(c.vocabulary, "term", "left_anti")
    return spelling.suggest(missed, c.vocabulary)
