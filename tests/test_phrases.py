"""Phrases of frequent words are looked for only where these words meet."""

from __future__ import annotations

from conftest import rows
from linksearch.operators import index, search


def test_frequent_words_that_seldom_meet(spark):
    texts = ["a b, a x b x b x a"] * 3 + ["b x a x b x a"] * 20 + ["a b a b c", "b c a b c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame([("a", "b")], "first string, next string")
    assert rows(search.word_pairs(docs, asked), "doc_id", "pos") == [(0, 0), (1, 0), (2, 0), (23, 0), (23, 2), (24, 2)]
    phrases = {1: ["a", "b"], 2: ["a", "b", "c"], 3: ["a", "b", "a", "b"], 4: ["c"], 5: ["b", "b"], 6: [], 7: ["c", "a", "none"]}
    got = search.phrase_counts(spark.createDataFrame(list(phrases.items()), "qkey long, words array<string>"),
                               docs, index.record_postings(docs))
    assert rows(got, "qkey", "doc_id", "tf") == [
        (1, 0, 1), (1, 1, 1), (1, 2, 1), (1, 23, 2), (1, 24, 1), (2, 23, 1), (2, 24, 1), (3, 23, 1), (4, 23, 1), (4, 24, 2)]
