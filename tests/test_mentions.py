"""Unlinked mentions against a plain-Python search for every title in every text."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq

import brute
from conftest import data_root, ordered, rows
from linksearch.operators.mentions import count_mentions
from linksearch.plans import graph_jobs

PAGE = "<page><title>{}</title><revision><text>{}</text></revision></page>"


def sign(c):
    return unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"


def mentions(recs):
    titles = {r["title"] for r in recs if any(map(sign, r["title"]))}
    linked, found = set(brute.links(recs)), Counter()
    for r in recs:
        text = re.sub(r"(?s)\[\[((?!\[\[).)*?\]\]", "\0", r["text"])
        for t in titles - {r["title"]}:
            low = t[0].lower() + t[1:] if len(t[0].lower()) == 1 else t
            for form in {t, low}:
                at = text.find(form)
                while at >= 0:
                    end = at + len(form)
                    if not (at and sign(text[at - 1])) and not (end < len(text) and sign(text[end])):
                        found[r["title"], t] += 1
                    at = text.find(form, at + 1)
    return ordered((*pair, n) for pair, n in found.items() if pair not in linked)


def test_mentions_of_a_dump(spark):
    folder = str(data_root() / "sf0.001")
    recs = brute.records(pq.read_table(f"{folder}/wiki_dump.parquet")["line"].to_pylist())
    assert rows(graph_jobs.unlinked_mentions(spark, folder)) == mentions(recs)


def test_odd_titles_and_texts(spark, tables):
    dump = [PAGE.format(*p) for p in (
        ("York", "new York, New York; York [[York]] york1 yorké (york)"), ("New York", "York York York"), ("York York", ""),
        ("C++ (x)", "a York [[b York ]] [[ York York [[New York]] ]] New"), (r"\E.Q", "c++ (x) C++ (x)s  ...  New  York"), ("...", r"\E.Q"),
        ("Élan", "élan Élan İx"), ("İx", "x ix [[York|élan]] élan"), ("York", "New York"), ("", "\\E.Q York]] [["))]
    got = rows(graph_jobs.unlinked_mentions(spark, tables(wiki_dump=dump)))
    assert got == mentions(brute.records(dump))
    assert ("York", "New York", 3) in got and ("New York", "York", 3) in got and ("New York", "York York", 2) in got


def test_one_reading_of_a_text_counts_all_titles():
    names = [f"w{i} x" for i in range(3000)]
    assert count_mentions(" ".join(names * 20), names) == [20] * 3000
    assert count_mentions("a² a²b a-a-a (a) aa", ["a", "a²", "a-a", "(a)", "b"]) == [6, 1, 2, 1, 1]
