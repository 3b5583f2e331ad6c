"""The keyed table against a dictionary, over many merges, repeats and a stopped one."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from conftest import rows
from linksearch.sources.keyed import KeyedTable


def counts(spark, root, **options):
    return KeyedTable(spark, str(root), "word string, n long", "word",
                      lambda r: r.groupBy("word").agg(F.sum("n").alias("n")), **options)


def test_merges_equal_a_dictionary(spark, tmp_path):
    draw, want = random.Random(0), {}
    for batch in range(9):
        table = counts(spark, tmp_path, buckets=4, max_parts=3)  # opened anew, as after a restart
        words = [(draw.choice("abcdefgh"), draw.randint(1, 9)) for _ in range(draw.choice([0, 1, 6]))]
        for _ in range(2):  # the second time, the batch is known
            table.merge(spark.createDataFrame(words, "word string, n long"), batch)
        for w, n in words:
            want[w] = want.get(w, 0) + n
        assert rows(table.read()) == sorted(want.items())
        depth = [b for b, part, _ in table._latest()[1] if part]
        assert all(depth.count(b) < 3 for b in depth)


def test_stopped_merge_changes_nothing(spark, tmp_path, monkeypatch):
    table = counts(spark, tmp_path)
    assert table.read().collect() == []
    table.merge(spark.createDataFrame([("a", 1), (None, 2)], "word string, n long"), 0)
    more = spark.createDataFrame([("a", 5), ("b", 1)], "word string, n long")
    with monkeypatch.context() as m:
        m.setattr("linksearch.sources.keyed.LISTING", "no schema")
        with pytest.raises(Exception, match="(?i)parse|syntax|schema"):
            table.merge(more, 1)
    assert rows(table.read()) == [("a", 1), (None, 2)]
    table.merge(more, 1)
    assert rows(table.read()) == [("a", 6), ("b", 1), (None, 2)]
