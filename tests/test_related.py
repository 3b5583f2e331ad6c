"""Related pages against a comparison of every two titles."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from conftest import data_root, rows
from linksearch.operators.related import related_titles
from linksearch.plans import graph_jobs


def plain_related(cited, k=10):
    """``cited`` is (record, title); compares each title with all others."""
    by = defaultdict(set)
    for record, title in cited:
        by[title].add(record)
    out = []
    for a, held in by.items():
        alike = [(-len(held & other) / len(held | other), b, len(held & other)) for b, other in by.items() if b != a and held & other]
        out += [(a, rank, b, n, -s) for rank, (s, b, n) in enumerate(sorted(alike)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("seed", range(4))
def test_wide_records_change_nothing(spark, seed):
    """Records of very different widths; with a low limit most of them take the path for wide ones."""
    draw = random.Random(seed)
    cited = set()
    for record in range(60):
        width = draw.choice([1, 2, 3, 5, 8, 40, 80])
        few = draw.random() < 0.3
        cited |= {(record, draw.randint(0, 12 if few else 150)) for _ in range(width)}
    table = spark.createDataFrame(sorted(cited), "doc_id bigint, title_id bigint")
    for k, wide in ((3, 4), (10, 6), (10, 1000)):
        assert rows(related_titles(table, k, wide)) == sorted(plain_related(cited, k), key=repr)


def test_list_of_thousands_stays_small(spark):
    """One record cites 4,000 titles that nothing else ties together: ten partners each, no 16 million pairs."""
    table = spark.createDataFrame([(0, t) for t in range(4000)] + [(t, t) for t in range(1, 4000, 2)], "doc_id bigint, title_id bigint")
    got = {(r["title_id"], r["rank"]): r for r in related_titles(table).collect()}
    assert len(got) == 40_000
    assert got[5, 1]["related_id"] == 0 and got[5, 1]["similarity"] == 0.5
    assert got[0, 1]["related_id"] == 2 and got[0, 1]["similarity"] == 1.0


def test_related_pages_of_a_dump(spark):
    folder = str(data_root() / "sf0.001")
    recs = brute.records(pq.read_table(f"{folder}/wiki_dump.parquet")["line"].to_pylist())
    titles = {r["title"] for r in recs}
    cited = {(i, dst) for i, r in enumerate(recs) for _, dst in brute.links([r]) if dst in titles}
    assert rows(graph_jobs.related_pages(spark, folder)) == sorted(plain_related(cited), key=repr)


def test_no_links(spark):
    assert related_titles(spark.createDataFrame([], "doc_id bigint, title_id bigint")).collect() == []
