"""PageRank over title vertices, one synchronous update per round.

    r0(v)  = 1 / N
    D      = sum of r(u) over vertices u without out-edges
    r'(v)  = (1 - d) / N + d * D / N + d * sum over edges u->v of r(u) / outdeg(u)

The loop stops after the first round whose L1 change ``sum |r' - r|`` is at most
``tol``.  N is passed in: records sharing a title are one vertex but each counts
in N, so ranks may sum to less than 1.

Execution plan per round:

* Titles are numbered once (in title order, so the numbering repeats across
  runs) and repeated links are collapsed into ``(src, dst, mult)`` rows of
  64-bit ids, so every round joins and shuffles integers.
* The rank state ``(title, out_degree, rank)`` and the edges of ordinary sources
  are hash-partitioned the same way on the source title and kept in the shared
  checkpoint folder, so the per-round join of edges with ranks moves no edges.
* Sources whose fan-out exceeds a partition's fair share (for example a title
  that a tenth of all records carry) would make one task hold most edges.  Their
  edges are spread evenly instead and joined with a broadcast of just their
  ranks.  At most ``4 * partitions`` sources qualify, which bounds the broadcast.
* Contributions are summed per target with map-side partial aggregation, the
  only shuffle of a round, and left-joined back onto the co-partitioned state.
* The loop runs with adaptive execution paused, because its checkpoints must
  remember the hash layout for the joins above to stay shuffle-free.
* Every round's state is a reliable checkpoint in the shared folder (and also a
  written table when a state folder is given), so lineage stays one round long
  and survives executor loss.  L1 and the next dangling mass are observed as
  metrics of the checkpoint job itself, so a round is one Spark job.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from linksearch.operators.ordering import global_position
from linksearch.session import cut_lineage, fixed_partitioning, remove_own_folder

DAMPING = 0.85
TOLERANCE = 0.001
TRACE_SCHEMA = StructType(
    [
        StructField("iteration", IntegerType()),
        StructField("dangling_share", DoubleType()),
        StructField("l1", DoubleType()),
    ]
)


class NotConverged(RuntimeError):
    """Raised when PageRank reaches its round limit before the tolerance."""


@dataclass
class PageRankRun:
    """Final ranks plus the per-round trace (iteration, dangling share, L1)."""

    ranks: DataFrame
    trace: list[tuple[int, float, float]] = field(default_factory=list)
    converged: bool = True

    def trace_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.trace, TRACE_SCHEMA)


@dataclass
class _Graph:
    ids: DataFrame  # (title_id, title)
    state: DataFrame  # (title, out_degree, rank) with title ids, partitioned by id
    cold: DataFrame  # (src, dst, mult), partitioned by src
    hot: DataFrame | None  # (src, dst, mult), spread evenly; None without hot sources
    hot_titles: DataFrame | None  # (title), at most 4 * partitions rows
    partitions: int


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _teleport(damping: float) -> float:
    return round(1.0 - damping, 12)


def vertex_ids(vertices: DataFrame) -> DataFrame:
    """``(title_id, title)``: distinct titles numbered in title order (repeatable)."""
    titles = vertices.select("title").distinct()
    return cut_lineage(global_position(titles, [F.asc("title")], "title_id"))


def weighted_id_edges(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """``(src, dst, mult)`` on title ids, repeated links collapsed into ``mult``.

    Repeats are collapsed before the titles are swapped for ids, so each
    distinct link crosses the two lookups once.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    by_src = ids.select(F.col("title").alias("src"), F.col("title_id").alias("src_id"))
    by_dst = ids.select(F.col("title").alias("dst"), F.col("title_id").alias("dst_id"))
    mapped = pairs.join(by_src, "src").join(by_dst, "dst")
    return cut_lineage(mapped.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"),
                                     "mult"))


def prepare_graph(
    vertices: DataFrame,
    edges: DataFrame,
    n: int,
    ranks: DataFrame | None = None,
    min_hot_fanout: int = 10_000,
    ids: DataFrame | None = None,
) -> _Graph:
    """Number the titles, collapse, split and co-partition the edges, build the start state.

    ``ranks``, when given, is ``(title_id, pagerank)`` from an earlier round.
    ``ids`` is a ready ``(title_id, title)`` numbering of the vertices in title
    order (see :func:`vertex_ids`), computed when not given.
    """
    spark = vertices.sparkSession
    ids = vertex_ids(vertices) if ids is None else ids
    weighted = weighted_id_edges(edges, ids)
    with fixed_partitioning(spark):
        return _layout(ids, weighted, n, ranks, min_hot_fanout)


def _layout(ids: DataFrame, weighted: DataFrame, n: int, ranks: DataFrame | None,
            min_hot_fanout: int) -> _Graph:
    spark = ids.sparkSession
    p = _partitions(spark)
    vertices = ids.select(F.col("title_id").alias("title"))
    fanout = weighted.groupBy("src").agg(
        F.count(F.lit(1)).alias("fanout"), F.sum("mult").alias("out_degree")
    )
    n_rows = weighted.count()
    threshold = max(min_hot_fanout, math.ceil(n_rows / (4 * p)) if n_rows else 1)
    hot_titles = cut_lineage(
        fanout.filter(F.col("fanout") >= threshold).select(F.col("src").alias("title"))
    )
    if hot_titles.count() == 0:
        hot_titles = hot = None
        cold = cut_lineage(weighted.repartition(p, "src"))
    else:
        hot_key = hot_titles.select(F.col("title").alias("src"))
        cold = cut_lineage(
            weighted.join(F.broadcast(hot_key), "src", "left_anti").repartition(p, "src")
        )
        hot = cut_lineage(
            weighted.join(F.broadcast(hot_key), "src", "left_semi").repartition(p, "src", "dst")
        )
    base = vertices.select("title").join(
        fanout.select(F.col("src").alias("title"), "out_degree"), "title", "left"
    )
    base = base.select("title", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"))
    if ranks is None:
        state = base.withColumn("rank", F.lit(1.0 / n))
    else:
        saved = ranks.select(F.col("title_id").alias("title"), F.col("pagerank").alias("rank"))
        state = base.join(saved, "title", "left")
        state = state.withColumn("rank", F.coalesce("rank", F.lit(1.0 / n)))
    state = cut_lineage(state.repartition(p, "title"))
    return _Graph(ids, state, cold, hot, hot_titles, p)


def _dangling_mass(state: DataFrame) -> float:
    row = state.agg(F.sum(F.when(F.col("out_degree") == 0, F.col("rank")))).first()
    return float(row[0] or 0.0)


def pagerank_round(g: _Graph, state: DataFrame, n: int, dangling: float,
                   damping: float = DAMPING) -> DataFrame:
    """One synchronous update; returns ``(title, out_degree, rank, prev_rank)``."""
    share = state.filter(F.col("out_degree") > 0).select(
        F.col("title").alias("src"), (F.col("rank") / F.col("out_degree")).alias("share")
    )
    contrib = g.cold.join(share, "src").select(
        "dst", (F.col("mult") * F.col("share")).alias("c")
    )
    if g.hot is not None:
        hot_share = share.join(
            F.broadcast(g.hot_titles.select(F.col("title").alias("src"))), "src", "left_semi"
        )
        hot = g.hot.join(F.broadcast(hot_share), "src").select(
            "dst", (F.col("mult") * F.col("share")).alias("c")
        )
        contrib = contrib.unionByName(hot)
    sums = contrib.groupBy("dst").agg(F.sum("c").alias("s"))
    if "restart" in state.columns:  # each vertex's share of the restarts
        base = F.lit(damping * dangling / n) + F.lit(_teleport(damping)) * F.col("restart")
        kept = ["restart"]
    else:
        base, kept = F.lit(_teleport(damping) / n + damping * dangling / n), []
    new = state.join(sums, state.title == sums.dst, "left").select(
        "title",
        "out_degree",
        *kept,
        (base + F.lit(damping) * F.coalesce("s", F.lit(0.0))).alias("rank"),
        F.col("rank").alias("prev_rank"),
    )
    return new


def _materialise_round(new_state: DataFrame) -> tuple[DataFrame, float, float]:
    """Checkpoint a round and observe its L1 change and dangling mass in the same job."""
    obs = Observation("pagerank_round")
    observed = new_state.observe(
        obs,
        F.coalesce(F.sum(F.abs(F.col("rank") - F.col("prev_rank"))), F.lit(0.0)).alias("l1"),
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("d"),
    )
    done = cut_lineage(observed)
    metrics = obs.get
    return done, float(metrics["l1"]), float(metrics["d"])


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    n: int | None = None,
    damping: float = DAMPING,
    tol: float = TOLERANCE,
    max_iter: int = 100,
    min_hot_fanout: int = 10_000,
    state_path: str | None = None,
    stop_after: int | None = None,
    ids: DataFrame | None = None,
    seeds: DataFrame | None = None,
) -> PageRankRun:
    """Iterate from the uniform start until the L1 change is at most ``tol``.

    ``vertices`` has a ``title`` column, ``edges`` ``(src, dst)`` with both ends
    among the vertices.  ``n`` defaults to the vertex count.  With ``state_path``
    every round's ranks and round number are written there, and
    ``stop_after`` ends the run early after that many rounds (for a later
    :func:`resume_pagerank`).  With ``seeds`` (title), the walk restarts evenly at
    those titles only, and the result is empty if none is a vertex.  Raises :class:`NotConverged` at ``max_iter``.
    """
    if n is None:
        n = vertices.select("title").distinct().count()
    spark = vertices.sparkSession
    if n == 0:
        empty = spark.createDataFrame([], "title string, pagerank double")
        return PageRankRun(empty, [], True)
    g = prepare_graph(vertices, edges, n, None, min_hot_fanout, ids)
    if seeds is not None:
        chosen = cut_lineage(g.ids.join(seeds, "title", "left_semi").select(F.col("title_id").alias("title")))
        n_seeds = chosen.count()
        if n_seeds == 0:
            return PageRankRun(spark.createDataFrame([], "title string, pagerank double"), [], True)
        with fixed_partitioning(spark):
            marked = g.state.join(chosen.withColumn("restart", F.lit(1.0 / n_seeds)), "title", "left")
            g.state = cut_lineage(marked.fillna(0.0, ["restart"]))
    with fixed_partitioning(spark):
        run = _iterate(spark, g, g.state, n, damping, tol, max_iter, 0, state_path, stop_after)
    return _named(run, g)


def _named(run: PageRankRun, g: _Graph) -> PageRankRun:
    """Swap title ids back for titles in a run's ranks."""
    ranks = run.ranks.join(g.ids, run.ranks.title == g.ids.title_id).select(
        g.ids.title, run.ranks.pagerank
    )
    return PageRankRun(ranks, run.trace, run.converged)


def _iterate(spark, g, state, n, damping, tol, max_iter, first_iteration, state_path,
             stop_after) -> PageRankRun:
    dangling = _dangling_mass(state)
    trace: list[tuple[int, float, float]] = []
    iteration = first_iteration
    written: list[str] = []
    while True:
        if iteration >= max_iter:
            raise NotConverged(f"PageRank did not reach tol={tol} in {max_iter} rounds")
        new, l1, next_dangling = _materialise_round(pagerank_round(g, state, n, dangling, damping))
        if state_path is not None:
            round_dir = f"{state_path}/rounds/{iteration:08d}"
            new.write.mode("overwrite").parquet(f"{round_dir}/ranks")
        trace.append((iteration, damping * dangling / n, l1))
        if state_path is not None:
            _save_progress(spark, round_dir, iteration, n, next_dangling, l1)
            written.append(round_dir)
            if len(written) > 2:
                remove_own_folder(spark, written.pop(0))
        state = new.drop("prev_rank")
        dangling = next_dangling
        iteration += 1
        done = l1 <= tol
        if done or (stop_after is not None and iteration - first_iteration >= stop_after):
            ranks = state.select("title", F.col("rank").alias("pagerank"))
            return PageRankRun(ranks, trace, done)


def _save_progress(spark, round_dir, iteration, n, dangling, l1) -> None:
    """Mark a round complete; written after its ranks, so a marker implies ranks."""
    row = [(iteration, n, dangling, l1)]
    spark.createDataFrame(
        row, "iteration int, n long, dangling double, l1 double"
    ).coalesce(1).write.mode("overwrite").parquet(f"{round_dir}/done")


def resume_pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    state_path: str,
    damping: float = DAMPING,
    tol: float = TOLERANCE,
    max_iter: int = 100,
    min_hot_fanout: int = 10_000,
    ids: DataFrame | None = None,
) -> PageRankRun:
    """Continue a run from the last round saved under ``state_path``."""
    spark = vertices.sparkSession
    progress = spark.read.parquet(f"{state_path}/rounds/*/done")
    last = progress.orderBy(F.desc("iteration")).first()
    n = int(last["n"])
    saved = spark.read.parquet(
        f"{state_path}/rounds/{int(last['iteration']):08d}/ranks"
    ).select(F.col("title").alias("title_id"), F.col("rank").alias("pagerank"))
    g = prepare_graph(vertices, edges, n, saved, min_hot_fanout, ids)
    if last["l1"] <= tol:
        done = PageRankRun(saved.select(F.col("title_id").alias("title"), "pagerank"), [], True)
        return _named(done, g)
    with fixed_partitioning(spark):
        run = _iterate(spark, g, g.state, n, damping, tol, max_iter,
                       int(last["iteration"]) + 1, state_path, None)
    return _named(run, g)
