"""Link-graph and PageRank jobs over the page dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksearch.operators import distances, graph, mentions, related
from linksearch.operators.pagerank import resume_pagerank
from linksearch.plans.corpus import DumpCorpus
from linksearch.operators.ordering import global_position
from linksearch.operators.redirects import follow_redirects
from linksearch.session import stored, work_path
from linksearch.sources.dump import parse_pages, read_dump


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(src, dst)`` per link occurrence, dead links included."""
    return DumpCorpus(spark, data_dir).links


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edges: links whose target is a title of the dump."""
    return DumpCorpus(spark, data_dir).edges


def dead_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets naming no page, with link and distinct-source counts."""
    c = DumpCorpus(spark, data_dir)
    return graph.dead_link_targets(c.links, c.titles)


def link_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-links (ascending, repeats kept) and out-degree per title."""
    c = DumpCorpus(spark, data_dir)
    return graph.adjacency(c.titles, c.edges)


def link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree, out-degree, record count and dangling flag per title."""
    c = DumpCorpus(spark, data_dir)
    return graph.link_degrees(c.pages, c.edges)


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks after one update from the uniform start."""
    c = DumpCorpus(spark, data_dir)
    return c.pagerank(stop_after=1).ranks


def pagerank_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(iteration, dangling_share, l1)`` per round of the project's PageRank."""
    c = DumpCorpus(spark, data_dir)
    return c.pagerank_run.trace_frame(spark)


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of vertices without out-edges, their final rank mass, and the total mass."""
    c = DumpCorpus(spark, data_dir)
    deg = graph.adjacency(c.titles, c.edges).select("title", "out_degree")
    joined = c.ranks.join(deg, "title")
    return joined.agg(
        F.count(F.when(F.col("out_degree") == 0, 1)).cast("bigint").alias("n_dangling"),
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("pagerank"))), F.lit(0.0)).alias("mass"),
        F.coalesce(F.sum("pagerank"), F.lit(0.0)).alias("total"),
    )


def build_pagerank(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Compute PageRank, store ranks, the run report and N; return the ranks.

    The old N is emptied first and the new one written last, so a stopped run
    leaves no N beside ranks it does not fit.
    """
    out = out or work_path(spark, "pagerank")
    spark.createDataFrame([], "n_docs long").write.mode("overwrite").parquet(f"{out}/stats")
    c = DumpCorpus(spark, data_dir)
    run = c.pagerank_run
    run.ranks.write.mode("overwrite").parquet(f"{out}/ranks")
    last = run.trace[-1] if run.trace else (-1, 0.0, 0.0)
    spark.createDataFrame(
        [(len(run.trace), float(last[2]))], "rounds int, last_l1 double"
    ).coalesce(1).write.mode("overwrite").parquet(f"{out}/report")
    spark.createDataFrame([(c.n_docs,)], "n_docs long").coalesce(1).write.mode("overwrite").parquet(
        f"{out}/stats"
    )
    return spark.read.parquet(f"{out}/ranks")


def rank_order(ranks: DataFrame) -> DataFrame:
    """``(position, title, pagerank)``: rank descending, then title ascending.

    A distributed sort numbered from per-partition counts (see
    :func:`linksearch.operators.ordering.global_position`).
    """
    positioned = global_position(
        ranks.select("title", "pagerank"), [F.desc("pagerank"), F.asc("title")]
    )
    return positioned.select("position", "title", "pagerank")


def pagerank_text_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write ``title TAB rank`` lines in rank order (replacing the folder); return positions."""
    out = out or work_path(spark, "ranks-text")
    c = DumpCorpus(spark, data_dir)
    ordered = rank_order(c.ranks)
    ordered.orderBy("position").select(
        F.concat_ws("\t", "title", F.col("pagerank").cast("string")).alias("line")
    ).write.mode("overwrite").text(out)
    return ordered


def pagerank_resume(spark: SparkSession, data_dir: str, state: str | None = None,
                    stop_after: int = 3) -> DataFrame:
    """Run PageRank for ``stop_after`` rounds saving every round, then resume to the end."""
    state = state or work_path(spark, "pagerank-state")
    c = DumpCorpus(spark, data_dir)
    first = c.pagerank(state_path=state, stop_after=stop_after)
    if first.converged:
        return first.ranks
    return resume_pagerank(c.titles, c.edges, state, min_hot_fanout=c.min_hot_fanout,
                           ids=c.title_ids).ranks


def pagerank_personalized(spark: SparkSession, data_dir: str,
                          seeds: tuple[str, ...] = ("Sandbox",)) -> DataFrame:
    """PageRank that restarts at ``seeds``, to rank pages by their closeness to a topic."""
    c = DumpCorpus(spark, data_dir)
    chosen = spark.createDataFrame([(s,) for s in seeds], "title string")
    return c.pagerank(seeds=chosen).ranks


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every page, the ten pages that are most often linked by the same records ("see also")."""
    c = DumpCorpus(spark, data_dir)
    best = related.related_titles(stored(related.citations(c.pages, c.title_ids), "cited"))
    return best.join(c.title_ids, "title_id").join(c.title_ids.toDF("related_id", "related"), "related_id").select(
        "title", "rank", "related", "n_common", "similarity")


def link_distances(spark: SparkSession, data_dir: str, start: str = "Sandbox") -> DataFrame:
    """How many clicks every page is away from ``start``, by which page, and what readers can't reach."""
    c = DumpCorpus(spark, data_dir)
    return distances.link_distances(c.title_ids, c.edges, start)


def unlinked_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that name another page without linking to it, as suggestions for new links."""
    c = DumpCorpus(spark, data_dir)
    return mentions.unlinked_mentions(c.pages, c.links)


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every redirect page finally leads; finds broken and circular redirects.

    A title redirects if its newest record does.
    """
    pages = stored(parse_pages(read_dump(spark, data_dir), drop_malformed=True, with_all_text=False,
                               with_time=True, with_redirect=True))
    newest = pages.groupBy("title").agg(F.max(F.struct("latest_ts", "text", "target")).alias("w"))
    redirects = newest.select("title", F.col("w.target").alias("target")).where("target IS NOT NULL")
    return follow_redirects(redirects, pages)


def pagerank_converged(spark: SparkSession, data_dir: str, tol: float = 1e-10) -> DataFrame:
    """PageRank run close to its fixed point (stop at L1 <= ``tol``)."""
    c = DumpCorpus(spark, data_dir)
    return c.pagerank(tol=tol, max_iter=1000).ranks

