"""Search variants, redirects, suggestions and reuse of stores against plain-Python versions."""

from __future__ import annotations

import random
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from conftest import data_root, ordered, rows
from linksearch.operators import search
from linksearch.operators.redirects import follow_redirects
from linksearch.operators.spelling import suggest
from linksearch.plans import dump_jobs, file_jobs, graph_jobs, index_jobs, search_jobs
from linksearch.plans.corpus import DumpCorpus
from linksearch.sources.store import load_tables, save_tables


@pytest.fixture(scope="module")
def data_dir():
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="module")
def recs(data_dir):
    return brute.records(pq.read_table(f"{data_dir}/wiki_dump.parquet")["line"].to_pylist())


@pytest.fixture(scope="module")
def queries(data_dir):
    t = pq.read_table(f"{data_dir}/query_log.parquet")
    return dict(zip(t["query_id"].to_pylist(), t["query"].to_pylist()))


@pytest.fixture(scope="module")
def store(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    save_tables(DumpCorpus(spark, data_dir).search_tables(), root)
    return root


def close(got, want):
    """Equal rows whose last column may differ by rounding."""
    assert [g[:-1] for g in got] == [w[:-1] for w in want]
    assert [g[-1] for g in got] == pytest.approx([w[-1] for w in want], rel=1e-9)


def test_every_term_must_be_held(spark, data_dir, recs, queries):
    got = rows(search_jobs.search_terms_and(spark, data_dir))
    close(got, ordered((q, *h) for q, hits in brute.search_all(recs, queries).items() for h in hits))


def test_phrases(spark, data_dir, recs, queries):
    ranks, _ = brute.pagerank(recs)
    got = rows(search_jobs.phrase_search(spark, data_dir))
    close(got, ordered((q, *h) for q in {q for q in queries.values() if q is not None}
                       for h in brute.phrases(recs, q, ranks)))


def test_overlapping_phrases_all_count(spark, tables):
    page = "<page><title>{}</title><revision><text>{}</text></revision></page>"
    folder = tables(wiki_dump=[page.format("A", "la la, la"), page.format("B", "la lo")],
                    query_log=[(1, 1, None, "la  la"), (2, 1, None, "la lo "), (3, 1, None, "l-a"), (4, 1, None, None)])
    got = rows(search_jobs.phrase_search(spark, folder), "query", "title", "n_matches")
    assert got == [("la  la", "A", 2), ("la lo ", "B", 1)]


def test_personalized_ranks(spark, data_dir, recs):
    seeds = {recs[0]["title"], recs[5]["title"]}
    want, _ = brute.pagerank(recs, seeds=seeds)
    got = graph_jobs.pagerank_personalized(spark, data_dir, seeds=(*seeds, recs[0]["title"], "no such page"))
    close(rows(got), ordered(want.items()))
    assert graph_jobs.pagerank_personalized(spark, data_dir, seeds=("no such page",)).isEmpty()


def test_click_quality(spark, data_dir, recs, queries, tmp_path):
    clicks = pq.read_table(f"{data_dir}/query_clicks.parquet")
    chosen: dict = {}
    for q, t in zip(clicks["query_id"].to_pylist(), clicks["title"].to_pylist()):
        if t is not None and q in queries:
            chosen.setdefault(q, set()).add(t)
    hits = brute.search(recs, queries)
    want = []
    for q, titles in chosen.items():
        at = [rank for rank, t, _ in hits[q] if t in titles]
        want.append((q, len(titles), len(at), len(at) / 10, 1 / min(at) if at else 0.0))
    out = str(tmp_path / "means")
    assert rows(search_jobs.search_click_quality(spark, data_dir, out)) == ordered(want)
    assert spark.read.parquet(out).first()[0] == pytest.approx(sum(w[3] for w in want) / len(want))


def test_suggestions(spark):
    known = {"a": 3, "ox": 9, "oxen": 2, "house": 4, "mouse": 4, "horse": 7, "abcdefghij": 1, "Ox": 9}
    missed = ["", "x", "ho", "oxe", "huose", "louse", "abXcdefghijY", "abXcdYefghiZj", "cdefghij", "häuse", "ö𝔘ö", "bcdefghijkl"]
    want = []
    for m in missed:
        best = min((brute.edits(m, w), -df, w) for w, df in known.items())
        want.append((m, best[2], best[0], -best[1]) if best[0] <= 2 else (m, None, None, None))
    got = suggest(spark.createDataFrame([(m,) for m in missed], "term string"),
                  spark.createDataFrame(list(known.items()), "term string, df long"))
    assert rows(got) == ordered(want)


def test_suggested_terms_of_the_log(spark, data_dir, recs, queries):
    df = Counter(t for r in recs for t in set(brute.tokens(r["text"])))
    want = []
    for m in {t for q in queries.values() if q for t in q.split(" ") if t and t not in df}:
        best = min((brute.edits(m, w), -n, w) for w, n in df.items())
        want.append((m, best[2], best[0], -best[1]) if best[0] <= 2 else (m, None, None, None))
    assert rows(search_jobs.suggest_terms(spark, data_dir)) == ordered(want)


def test_redirect_chains_and_loops(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(9)]
    redirects = [*chain, ("x", "y"), ("y", "x"), ("in", "x"), ("self", "self"), ("gone", "nowhere")]
    got = follow_redirects(spark.createDataFrame(redirects, "title string, target string"),
                           spark.createDataFrame([("c9",), ("c9",), ("x",)], "title string"))
    want = [(a, b, "c9", 9 - i, "page") for i, (a, b) in enumerate(chain)]
    want += [(a, b, None, None, "loop") for a, b in redirects[9:13]] + [("gone", "nowhere", "nowhere", 1, "missing")]
    assert rows(got) == ordered(want)


def test_redirects_come_from_the_newest_record(spark, tables):
    page = "<page><title>{}</title>{}<revision><timestamp>20{}-01-01T00:00:00Z</timestamp></revision></page>"
    to = '<redirect title="{}"/>'.format
    folder = tables(wiki_dump=[page.format("A", to("B &amp; C"), 12), page.format("A", "", 11),
                               page.format("D", to("A"), 11), page.format("D", to(""), 12),
                               page.format("E", to("A"), 10)])
    assert rows(graph_jobs.resolve_redirects(spark, folder)) == [
        ("A", "B & C", "B & C", 1, "missing"), ("E", "A", "B & C", 2, "missing")]


def test_answers_from_a_store_carry_their_snippets(spark, data_dir, store, tables):
    got = search_jobs.answer_from_store(spark, data_dir, store)
    close(rows(got, "query_id", "rank", "title", "score"), rows(search_jobs.top_k_search(spark, data_dir)))
    flat = got.selectExpr("query_id", "title", "posexplode(snippets) AS (n, s)").selectExpr(
        "query_id", "title", "n + 1 AS snippet_no", "s.char_offset", "s.snippet")
    assert rows(flat) == rows(search_jobs.cut_snippets(spark, data_dir))


def test_written_answers(spark, data_dir, tmp_path):
    out = str(tmp_path / "out")
    hits = rows(search_jobs.answer_queries(spark, data_dir, out=out))
    assert hits == rows(spark.read.parquet(f"{out}/hits"))
    assert rows(spark.read.parquet(f"{out}/snippets")) == rows(search_jobs.cut_snippets(spark, data_dir))


def test_stored_search_reads_only_the_buckets_of_its_terms(spark, store):
    tables = load_tables(spark, store)
    one = tables.for_terms(spark.createDataFrame([("ox",)], "term string"))
    assert len(one.title_postings.inputFiles()) > 0
    plan = one.title_postings._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan
    assert rows(one.title_postings.where("term = 'ox'")) == rows(
        tables.title_postings.drop("bucket").where("term = 'ox'"))


def test_logged_terms_from_a_stored_index(spark, data_dir, queries, tmp_path):
    index_jobs.store_postings(spark, data_dir, str(tmp_path))
    lines = pq.read_table(f"{data_dir}/doc_text.parquet")["line"].to_pylist()
    asked = {t for q in queries.values() if q for t in q.split(" ")}
    found = {k: v for k, v in brute.postings(brute.doc_lines(lines)).items() if k[0] in asked}
    df = Counter(t for t, _ in found)
    want = ordered((t, d, len(p), p, df[t]) for (t, d), p in found.items())
    assert rows(index_jobs.lookup_logged_terms(spark, data_dir, str(tmp_path))) == want


def test_a_second_dump_is_merged_into_the_store(spark, tables, tmp_path):
    page = ("<page><title>{}</title><revision><timestamp>20{}-01-01T00:00:00Z</timestamp>"
            "<text>{}</text></revision></page>")
    store = str(tmp_path / "latest")
    first = tables(wiki_dump=[page.format("Old", 10, "stays"), page.format("Both", 16, "newer")])
    dump_jobs.latest_page_per_title(spark, first, store)
    second = tables(wiki_dump=[page.format("Both", 13, "older"), page.format("New", 14, "added")])
    got = dump_jobs.latest_page_per_title(spark, second, store)
    assert rows(got, "title", "text", "n_records") == [("Both", "newer", 2), ("New", "added", 1), ("Old", "stays", 1)]


def test_text_folders_serve_as_tables(spark, data_dir, tmp_path):
    """Export hand-off lines as text, and index them from there."""
    dump_jobs.export_doc_text(spark, data_dir, str(tmp_path / "doc_text"))
    want = DumpCorpus(spark, data_dir).postings.groupBy("term").sum("tf")
    assert rows(index_jobs.term_stats(spark, str(tmp_path)).select("term", "cf")) == rows(want)


def test_dump_and_files_from_text(spark, tmp_path):
    (tmp_path / "wiki_dump").mkdir()
    (tmp_path / "wiki_dump" / "a b+%20é.xml").write_text("<page><title>A</title></page>\n<page>\n")
    assert rows(dump_jobs.corpus_size(spark, str(tmp_path))) == [(1, 1)]
    shutil.move(tmp_path / "wiki_dump", tmp_path / "text_files")
    assert rows(file_jobs.term_file_counts(spark, str(tmp_path))) == [
        ("<page>", "a b+%20é.xml", 1), ("<page><title>A</title></page>", "a b+%20é.xml", 1)]


def test_only_one_element_and_trailing_comments_are_accepted(spark, tables):
    good = ["<a/>", "<a/><!-- x -->", "<a><![CDATA[</_line>]]></a>", '<?xml version="1.0"?> <a/> ']
    bad = ["<!-- x --><a/>", "<a/><?p x?>", "<a/><b/>", "<a/></_line><_line><b/>", "", "text", None]
    folder = tables(wiki_dump=good + bad)
    assert rows(dump_jobs.corpus_size(spark, folder)) == [(len(good), len(bad))]


@pytest.mark.parametrize("seed", range(3))
def test_best_titles_score_few_candidates(spark, seed):
    """Made-up postings of frequent terms: the hits of a full ranking, from a fraction of its candidates."""
    draw = random.Random(seed)
    n, terms = 2000, "abcdefgh"
    ranks = {t: draw.paretovariate(1.2) / n for t in range(n)}
    held = {(term, t): draw.choice([1, 1, 1, 2, 9]) for i, term in enumerate(terms) for t in draw.sample(range(n), n // (2 + i))}
    asked = {(q, term): draw.choice([0.5, 1.0, 3.0]) for q in range(40) for term in draw.sample(terms, draw.randint(1, 4))}
    postings = search.impacts(spark.createDataFrame([(*key, tf) for key, tf in held.items()], "term string, title_id long, tf long"),
                              spark.createDataFrame(list(ranks.items()), "title_id long, pagerank double"))
    weights = spark.createDataFrame([(*key, w) for key, w in asked.items()], "q long, term string, w double")
    got = {tuple(r) for r in search.contenders(weights, postings, "q", 5).collect()}
    full = Counter()
    for (q, term), w in asked.items():
        for t in range(n):
            full[q, t] += w * held.get((term, t), 0) * ranks[t]
    for q in range(40):
        best = sorted((-full[q, t], t) for t in range(n))[:5]
        assert {(q, t) for _, t in best} <= got
    assert len(got) < sum(s > 0 for s in full.values()) / 10
