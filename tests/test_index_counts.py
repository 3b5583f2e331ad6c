"""Postings of single records, and candidate counts over many titles."""

from __future__ import annotations

from conftest import rows

from linksearch.operators import index, search


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_postings_of_records_are_gathered_in_place(spark):
    docs = spark.createDataFrame([(1, "a b a, café"), (2, None), (3, "b 1 B"), (4, "")], "doc_id bigint, text string")
    got = index.record_postings(docs)
    assert "Exchange" not in plan(got)
    assert rows(got) == rows(index.postings_from_docs(docs))
    assert rows(index.record_postings(docs, ["b"]), "doc_id", "positions") == [(1, [1]), (3, [0])]


def test_candidates_are_counted_by_blocks_of_titles(spark):
    """Two keys with the same terms, and titles on both sides of a 64-bit block's edge."""
    terms = spark.createDataFrame([(1, "a"), (1, "b"), (1, "a"), (2, "b"), (2, "a"), (3, "a"), (4, "none"), (5, "")],
                                  "qkey bigint, term string")
    postings = spark.createDataFrame([("a", i) for i in range(1, 201)] + [("b", i) for i in (63, 64, 127, 500)],
                                     "term string, title_id bigint")
    counted = search.candidate_counts(terms, postings, "qkey")
    assert rows(counted) == [(1, 201), (2, 201), (3, 200)]
    assert "bit_or" in plan(counted)
