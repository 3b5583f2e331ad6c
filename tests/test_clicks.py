"""Reordering hits by clicks, and reworded queries."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from conftest import data_root, rows
from linksearch.plans import search_jobs

SINCE = datetime(2016, 3, 25)
HITS = "query_id bigint, title string, rank int"
LOG = "query_id bigint, ts timestamp, query string"
CLICKS = "query_id bigint, clicked_at timestamp, title string"


def log_of(spark, n, later=10):
    """``n`` queries an hour apart before the date and ``later`` ones after it, of two strings with the hits A, B, C."""
    times = [SINCE + timedelta(hours=i) for i in range(-n, later)]
    queries = [(i, t, "ox" if i % 2 else "elk") for i, t in enumerate(times)]
    hits = [(i, title, r) for i, _, _ in queries for r, title in enumerate("ABC", 1)]
    # Users who ask for "ox" choose C, the others take the first page.
    chosen = [(i, t, "C" if q == "ox" else "A") for i, t, q in queries]
    return spark.createDataFrame(hits, HITS), spark.createDataFrame(queries, LOG), chosen


def test_later_hits_of_a_log_keep_their_pages(spark, tmp_path):
    folder = str(data_root() / "sf0.001")
    t = pq.read_table(f"{folder}/query_log.parquet").to_pylist()
    since = sorted(r["ts"] for r in t)[len(t) // 2]
    got = defaultdict(list)
    for q, _, base, rank in rows(search_jobs.rerank_by_clicks(spark, folder, since, str(tmp_path / "quality"))):
        got[q].append((base, rank))
    hits = {r.query_id for r in search_jobs.top_k_search(spark, folder).collect()}
    assert set(got) == {r["query_id"] for r in t if r["ts"] >= since} & hits
    assert all(sorted(b for b, _ in v) == sorted(r for _, r in v) == list(range(1, len(v) + 1)) for v in got.values())
    assert spark.read.parquet(str(tmp_path / "quality")).count() == 1
