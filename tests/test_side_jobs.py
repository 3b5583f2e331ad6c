"""Per-file word index, log routing, index-text parsing and checks, sketches.

Lines built in these tests are made up; the malformed ones are malformed on purpose.
"""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import duckdb
import pytest

import brute
from conftest import data_root, ordered, rows
from linksearch.plans import file_jobs, index_jobs


def test_file_index_shards(spark, tables, tmp_path):
    d = tables(text_files=[("a.txt", 1, "go go Zoo"), ("a.txt", 2, "hat, snake_case"),
                           ("b.txt", 1, "go hat"), ("b.txt", 2, "")])
    out = str(tmp_path / "out")
    got = rows(file_jobs.file_index_text(spark, d, out=out))
    assert got == ordered([
        (0, "Zoo\t{a.txt=1}"),
        (0, "go\t{a.txt=2, b.txt=1}"),
        (1, "hat\t{b.txt=1}"),
        (1, "hat,\t{a.txt=1}"),
        (1, "snake_case\t{a.txt=1}"),
    ])
    assert sorted(p for p in os.listdir(out) if p.startswith("shard=")) == ["shard=0", "shard=1"]
    with pytest.raises(Exception):
        file_jobs.file_index_text(spark, d, out=out)


def test_routes(spark, tables, tmp_path):
    def line(route):
        return ",".join(["7"] + ["x"] * 71 + [route])

    lines = [line("a"), line("007"), line("x/y"), line(""), "1,2", line("a") + ",extra"]
    d = tables(op_log=lines)
    got = rows(file_jobs.route_log_lines(spark, d, out=str(tmp_path / "r")))
    assert got == ordered([("a", lines[0]), ("007", lines[1]), ("x/y", lines[2]),
                           (None, lines[3]), (None, lines[4]), ("a", lines[5])])
    counts = rows(file_jobs.route_counts(spark, d))
    assert counts == ordered([("a", 2, 2), ("007", 1, 1), ("x/y", 1, 1), (None, 2, 2)])


def test_index_text_parse_and_checks(spark, tables):
    lines = [
        "go,2,1:2:0 3;5:1:7",
        "go,2,1:2:0 3;5:1:7",
        "bad,1,1:x:",
        "",
        "odd,3,9:1:4;2:2:5 5;",
        "go,1,8:1:1",
    ]
    d = tables(index_text=lines)
    parsed = index_jobs.parse_index_text(spark, d).collect()
    assert len(parsed) == 4
    odd = [r for r in parsed if r.term == "odd"][0]
    assert [(p.doc_id, p.tf, p.positions) for p in odd.postings] == [(9, 1, [4]), (2, 2, [5, 5])]
    probs = rows(index_jobs.validate_index_text(spark, d))
    assert ("rejected", "bad,1,1:x:", 1) in probs
    assert ("rejected", "", 1) in probs
    assert ("df_mismatch", "odd,3,9:1:4;2:2:5 5;", 1) in probs
    assert ("ordinal_order", "odd,3,9:1:4;2:2:5 5;", 1) in probs
    assert ("posting_order", "odd,3,9:1:4;2:2:5 5;", 1) in probs
    assert ("repeated_term", "go,2,1:2:0 3;5:1:7", 2) in probs
    assert ("repeated_term", "go,1,8:1:1", 1) in probs
    merged = {r.term: r for r in index_jobs.merge_index_shards(spark, d).collect()}
    assert merged["go"].df == 3
    assert [(p.doc_id, p.tf, p.positions) for p in merged["go"].postings] == [
        (1, 2, [0, 3]), (5, 1, [7]), (8, 1, [1])]
    assert [(p.doc_id, p.positions) for p in merged["odd"].postings] == [(2, [5]), (9, [4])]


def test_doc_text_checks(spark, tables):
    lines = ["1\tab", "1\tcd", "doc17\tx", "no tab here", "2\t", "3\ta\tb", " +4 \tok", "3\ta\tb"]
    d = tables(doc_text=lines)
    probs = rows(index_jobs.validate_doc_text(spark, d))
    assert probs == ordered([
        ("repeated_id", "1\tab", 1), ("repeated_id", "1\tcd", 1), ("bad_id", "doc17\tx", 1),
        ("no_tab", "no tab here", 1), ("empty_text", "2\t", 1), ("extra_tab", "3\ta\tb", 2),
    ])
    parsed = rows(index_jobs.parse_doc_text(spark, d))
    assert (" +4 ", 4, "ok") in parsed
    assert ("no tab here", None, "") in parsed


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_sketch_bounds(spark, sf):
    d = str(data_root() / sf)
    lines = [r[0] for r in duckdb.sql(f"select line from '{d}/doc_text.parquet'").fetchall()]
    post = brute.postings(brute.doc_lines(lines))
    df = Counter(t for t, _ in post)
    p = len(post)
    est = dict(index_jobs.approx_term_df(spark, d).collect())
    assert set(est) == set(df)
    assert all(df[t] <= est[t] <= df[t] + 0.001 * p for t in df)
    row = index_jobs.approx_distinct_terms(spark, d).first()
    assert abs(row.terms_est - len(df)) <= 0.05 * len(df)
    assert row.tokens == sum(len(v) for v in post.values())


def test_frequent_queries(spark, tables):
    log = [(i, 1, datetime(2016, 3, 1), "hot query") for i in range(60)]
    log += [(100 + i, 2, datetime(2016, 3, 1), f"rare {i}") for i in range(400)]
    log += [(1000 + i, 3, datetime(2016, 3, 1), "warm") for i in range(6)]
    log += [(5000, 4, datetime(2016, 3, 1), None), (0, 1, datetime(2016, 3, 1), "hot query")]
    d = tables(query_log=log)
    got = dict(file_jobs.approx_top_queries(spark, d).collect())
    total = 466
    assert got["hot query"] == pytest.approx(60 / total, abs=0.005)
    assert got["warm"] == pytest.approx(6 / total, abs=0.005)
    assert not any(k.startswith("rare") for k in got)
