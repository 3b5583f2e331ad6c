"""Search over plain text files gives the hits of search over tables."""

from __future__ import annotations

import pytest

from conftest import data_root, rows
from linksearch.functions.text import escape_breaks, unescape_breaks
from linksearch.plans import search_jobs
from linksearch.plans.corpus import query_log
from linksearch.sources.index_text import read_postings_text, write_postings_text
from linksearch.sources.store import IncompleteStore


def same_hits(got, want):
    got, want = rows(got), rows(want)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want], rel=1e-12)


def test_breaks_are_escaped_and_restored(spark):
    texts = ["", "\\", "\\t", "\\\\t\t", "a\tb\nc\rd\\", "\\\\\\n\n", "é\U0001F600,\"'"]
    table = spark.createDataFrame([(t,) for t in texts], "s string").select("s", escape_breaks("s").alias("e"))
    got = table.select("s", "e", unescape_breaks("e").alias("u")).collect()
    assert all(r["s"] == r["u"] and not set(r["e"]) & set("\t\n\r") for r in got)
    assert len({r["e"] for r in got}) == len(texts)


def test_frequent_terms_take_several_lines(spark, tmp_path):
    postings = spark.createDataFrame([("ox", d, 2, [d, d + 1]) for d in range(50)] + [("elk", 1, 1, [0])],
                                     "term string, doc_id long, tf long, positions array<int>")
    write_postings_text(postings, str(tmp_path / "i"), per_line=8)
    lines = spark.read.text(str(tmp_path / "i")).toDF("line")
    assert lines.count() > 5 and max(len(r[0]) for r in lines.collect()) < 400
    assert rows(read_postings_text(lines)) == rows(postings)


def test_odd_titles_survive_text_files(spark, tables, tmp_path):
    page = "<page><title>{}</title><revision><text>{}</text></revision></page>"
    titles = ["a&#9;b", "a&#10;b", "a&#13;b", "a\\tb", "a\\\\", "", "x,y;z:1", '"q"', "\U0001F600", "Same", "Same"]
    lines = [page.format(t, f"ox&#10;elk {'ox ' * i}[[Same]]") for i, t in enumerate(titles)] + [page.format(f"T{i}", "yak") for i in range(30)]
    lines.append("<page><title>cut\nin two</title></page>")  # two lines in a file, neither of which is a page
    folder = tables(wiki_dump=lines, query_log=[(1, 1, None, "ox"), (2, 1, None, "elk ox"), (3, 1, None, None), (4, 1, None, "yak")])
    want = search_jobs.top_k_search(spark, tables(wiki_dump=lines[:-1]))
    queries = query_log(spark, folder)
    for files in (1, 5):  # the second run replaces the first one's files
        search_jobs.build_text_files(spark, folder, str(tmp_path / "text"), files)
        same_hits(search_jobs.search_text_files(spark, str(tmp_path / "text"), queries), want)
    spark.createDataFrame([], "line string").write.mode("overwrite").text(str(tmp_path / "text/size_text"))
    with pytest.raises(IncompleteStore):
        search_jobs.search_text_files(spark, str(tmp_path / "text"), queries)


def test_text_files_answer_the_query_log(spark):
    data = str(data_root() / "sf0.001")
    same_hits(search_jobs.search_from_text_files(spark, data), search_jobs.top_k_search(spark, data))
