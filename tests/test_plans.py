"""Physical plan checks: built-in expressions only, pushed filters, one shuffle per PageRank round."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from conftest import data_root
from linksearch.operators import pagerank as pr
from linksearch.plans import index_jobs, search_jobs
from linksearch.plans.corpus import DumpCorpus
from linksearch.session import fixed_partitioning

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_search_plan_stays_in_the_jvm(spark):
    """Scoring is all built-in; only the snippet cut uses an Arrow-batched helper."""
    d = str(data_root() / "sf0.001")
    text = plan_text(search_jobs.top_k_search(spark, d))
    assert not any(node in text for node in PYTHON_NODES)
    text = plan_text(search_jobs.cut_snippets(spark, d))
    assert "BatchEvalPython" not in text
    assert "ArrowEvalPython" in text


def test_lookup_pushes_terms_into_the_scan(spark):
    d = str(data_root() / "sf0.001")
    text = plan_text(index_jobs.lookup_postings(spark, d, terms=["ox", "dy"]))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("In(term, [dy,ox])" in line for line in pushed)
    assert "ReadSchema: struct<term:string>" in text


def test_pagerank_round_moves_only_contributions(spark):
    d = str(data_root() / "sf0.001")
    c = DumpCorpus(spark, d)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with fixed_partitioning(spark):
            g = pr.prepare_graph(c.titles, c.edges, c.n_docs)
            text = plan_text(pr.pagerank_round(g, g.state, c.n_docs, 0.0))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    exchanges = [line for line in text.splitlines() if line.startswith("(") and "Exchange" in line]
    assert len(exchanges) == 1
    assert "hashpartitioning(dst" in text
