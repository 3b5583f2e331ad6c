"""More jobs against their plain-Python versions: query tables, link reports, upserts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import duckdb
import pytest

import brute
from conftest import data_root
from linksearch.plans import dump_jobs, graph_jobs, search_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    return str(data_root() / request.param)


def _recs(data_dir):
    lines = [r[0] for r in duckdb.sql(f"select line from '{data_dir}/wiki_dump.parquet'").fetchall()]
    return brute.records(lines)


def _queries(data_dir):
    return dict(duckdb.sql(f"select query_id, any_value(query) from '{data_dir}/query_log.parquet' "
                           "group by query_id").fetchall())


def _index(recs):
    df = Counter()
    tfs = []
    for r in recs:
        toks = brute.tokens(r["text"])
        pos = defaultdict(list)
        for i, t in enumerate(toks):
            pos[t].append(i)
        tfs.append(pos)
        df.update(pos.keys())
    return df, tfs


def test_query_tables(spark, data_dir):
    recs = _recs(data_dir)
    queries = _queries(data_dir)
    n = len(recs)
    df, tfs = _index(recs)
    want_w, want_miss, want_counts = [], set(), {}
    for qid, q in queries.items():
        terms = [] if q is None else q.split(" ")
        matched, cands = 0, set()
        for ti, t in enumerate(terms):
            if df.get(t, 0) == 0:
                want_miss.add((qid, ti, t))
                continue
            matched += 1
            for r, pos in zip(recs, tfs):
                if t in pos:
                    w = len(pos[t]) * math.log10(n // df[t])
                    want_w.append((qid, ti, t, r["title"], len(pos[t]), df[t], w))
                    cands.add(r["title"])
        want_counts[qid] = (len(terms), matched, len(cands))
    got = search_jobs.tfidf_weights(spark, data_dir).collect()
    def key(x):
        return (x[0], x[1], x[3], x[4], x[6])
    got_rows = sorted((tuple(r) for r in got), key=key)
    want_rows = sorted(want_w, key=key)
    assert [r[:6] for r in got_rows] == [r[:6] for r in want_rows]
    assert [r[6] for r in got_rows] == pytest.approx([r[6] for r in want_rows], rel=1e-12)
    misses = {tuple(r) for r in search_jobs.query_term_misses(spark, data_dir).collect()}
    assert misses == want_miss
    counts = {r.query_id: (r.n_terms, r.n_matched, r.n_candidates)
              for r in search_jobs.query_match_counts(spark, data_dir).collect()}
    assert counts == want_counts
    zero = {r.query_id for r in search_jobs.zero_hit_queries(spark, data_dir).collect()}
    assert zero == {qid for qid, c in want_counts.items() if c[2] == 0}


def test_score_pages(spark, data_dir):
    recs = _recs(data_dir)
    queries = _queries(data_dir)
    n = len(recs)
    df, tfs = _index(recs)
    ranks, _ = brute.pagerank(recs)
    want = {}
    for qid, q in queries.items():
        for t in ([] if q is None else q.split(" ")):
            if df.get(t, 0) == 0:
                continue
            for r, pos in zip(recs, tfs):
                if t in pos:
                    k = (qid, r["title"])
                    want[k] = want.get(k, 0.0) + len(pos[t]) * math.log10(n // df[t])
    got = {(r.query_id, r.title): (r.tfidf, r.score)
           for r in search_jobs.score_pages(spark, data_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][0] == pytest.approx(v, rel=1e-12, abs=1e-15)
        assert got[k][1] == pytest.approx(v * ranks[k[1]], rel=1e-9, abs=1e-18)


def test_link_reports(spark, data_dir):
    recs = _recs(data_dir)
    titles = {r["title"] for r in recs}
    links = brute.links(recs)
    dead = defaultdict(list)
    for s, d in links:
        if d not in titles:
            dead[d].append(s)
    want_dead = {d: (len(v), len(set(v))) for d, v in dead.items()}
    got_dead = {r.dst: (r.n_links, r.n_sources)
                for r in graph_jobs.dead_link_targets(spark, data_dir).collect()}
    assert got_dead == want_dead
    edges = brute.edges(recs)
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    got_adj = {r.title: (r.out_links, r.out_degree)
               for r in graph_jobs.link_adjacency(spark, data_dir).collect()}
    assert got_adj == {t: (sorted(out[t]), len(out[t])) for t in titles}
    indeg = Counter(d for _, d in edges)
    nrec = Counter(r["title"] for r in recs)
    got_deg = {r.title: (r.out_degree, r.in_degree, r.n_records, r.dangling)
               for r in graph_jobs.link_degrees(spark, data_dir).collect()}
    assert got_deg == {t: (len(out[t]), indeg[t], nrec[t], len(out[t]) == 0) for t in titles}


def test_latest_page_per_title(spark, data_dir, tmp_path):
    recs = _recs(data_dir)
    best = {}
    count = Counter()
    for r in recs:
        count[r["title"]] += 1
        cand = (r["ts"] is not None, r["ts"] or 0, r["text"])
        cur = best.get(r["title"])
        if cur is None or (cand[0], cand[1] if cand[0] else 0, cand[2]) > (
            cur[0], cur[1] if cur[0] else 0, cur[2]
        ):
            best[r["title"]] = cand
    got = {r.title: (r.text, r.latest_ts, r.n_records) for r in
           dump_jobs.latest_page_per_title(spark, data_dir, store=str(tmp_path / "s")).collect()}
    want = {t: (v[2], v[1] if v[0] else None, count[t]) for t, v in best.items()}
    assert got == want
