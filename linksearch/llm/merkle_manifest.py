"""Merkle manifest of a dataset: a digest per row, a root per group and overall, and a proof for every row.

Rows are dealt into aligned blocks of consecutive leaves.  Each block hashes its
own subtree; then blocks swap subtree roots in rounds (a butterfly exchange): in
every round a block hears from one block of each neighbouring subtree, hashes
their common parent itself and so holds one more level of its upper proof.  No
task ever sees more than one block, and nothing is sent back down the tree.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksearch.llm.common import number_within
from linksearch.session import stored

FANOUT = 3
#: A block holds FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 6
#: Per level from the leaf up: the digests left and right of the node in its run, each joined to one string.
PROOF = "array<struct<left: string, right: string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields: each is its length in UTF-8 bytes, a colon and the value, or ``-`` when null."""
    texts = [f.cast("string") for f in fields]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof; it equals the stored root if the row is unchanged."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of all digests of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _parents(nodes: list[str], fanout: int) -> list[str]:
    return [sha256("".join(nodes[i:i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)]


def _levels(leaves: list[str], height: int | None, fanout: int) -> list[list[str]]:
    """The nodes of each level, leaves first, up to ``height`` or else to the first single node."""
    levels = [leaves]
    while len(levels[-1]) > 1 if height is None else len(levels) <= height:
        levels.append(_parents(levels[-1], fanout))
    return levels


def _block_levels(block: pa.Table, height: int, fanout: int) -> list[list[str]]:
    """Levels of a block; one that is its whole tree ends at its single node, others at ``height``."""
    alone = block["_blocks"][0].as_py() == 1
    return _levels(block["leaf"].to_pylist(), None if alone else height, fanout)


def _block_root(height: int, fanout: int) -> Callable[[pa.Table], pa.Table]:
    def root(block: pa.Table) -> pa.Table:
        top = _block_levels(block.sort_by("_place"), height, fanout)[-1][0]
        return block.select(["_tree", "_block", "_blocks"]).slice(0, 1).append_column("root", pa.array([top]))
    return root


def _block_proofs(height: int, fanout: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def proofs(block: pa.Table, upper: pa.Table) -> pa.Table:
        block = block.sort_by("_place")
        levels = _block_levels(block, height, fanout)[:-1]
        above, root = upper["proof"][0].as_py(), upper["root"][0].as_py()
        runs = [[{"left": "".join(nodes[i - i % fanout:i]), "right": "".join(nodes[i + 1:i - i % fanout + fanout])}
                 for i in range(len(nodes))] for nodes in levels]
        found = [[level[i // fanout**k] for k, level in enumerate(runs)] + above for i in range(len(block))]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"_row": block["_row"], "proof": pa.array(found, kind), "root": pa.array([root] * len(block))})
    return proofs


def _exchange(blocks: DataFrame, span: int, fanout: int) -> DataFrame:
    """One round: blocks whose subtrees cover ``span`` blocks learn their common parent.

    The block at place i of its subtree hears from place i of the others in its
    run.  The last subtree of a tree may have fewer blocks; then each of them
    also answers for places that are missing.  A message group so has at most
    ``fanout`` messages and as many receivers.
    """
    at, width = F.col("_block"), F.lit(span)
    subtree = F.floor(at / width)
    there = F.least(width, F.col("_blocks") - subtree * width)  # blocks of this subtree
    run = F.floor(subtree / fanout)
    sent = blocks.select("_tree", run.alias("_run"), subtree.alias("_from"), "root",
                         F.explode(F.sequence(at % width, width - 1, there)).alias("_at"))
    heard = sent.groupBy("_tree", "_run", "_at").agg(F.sort_array(F.collect_list(F.struct("_from", "root"))).alias("_run_nodes"))
    own = blocks.withColumns({"_run": run, "_at": at % width, "_subtree": subtree})
    joined = own.join(heard, own["_tree"].eqNullSafe(heard["_tree"]) & (own["_run"] == heard["_run"]) & (own["_at"] == heard["_at"]))

    def side(keep: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform(F.filter("_run_nodes", lambda x: keep(x["_from"])), lambda x: x["root"]), "")

    level = F.struct(side(lambda s: s < F.col("_subtree")).alias("left"), side(lambda s: s > F.col("_subtree")).alias("right"))
    return joined.select(
        own["_tree"], "_block", "_blocks", F.sha2(side(lambda s: s >= 0), 256).alias("root"),
        F.concat("proof", F.array(level)).alias("proof"))


def prove(leaves: DataFrame, tree: str, order: list[str], fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` with the ``root`` of each row's tree and the ``proof`` that leads there.

    Rows with the same ``tree`` (null is a tree of its own) are the leaves of
    one tree, in the given order; equal rows are leaves of their own.  While a
    level has several nodes, every ``fanout`` consecutive ones are hashed into
    their parent, the last run even if it is one node.  A lone leaf is its root
    and has an empty proof.  ``leaf`` holds the digests; other columns are kept,
    but for earlier ones named ``proof`` or ``root``.
    """
    size = fanout**block_levels
    numbered = number_within(leaves.drop("proof", "root"), tree, order, "_place")
    rows = stored(numbered.withColumn("_row", F.monotonically_increasing_id()), "leaves")
    sizes = rows.groupBy(F.col(tree).alias("_tree")).agg(F.ceil(F.count(F.lit(1)) / size).alias("_blocks"))
    thin = rows.select(F.col(tree).alias("_own"), "_row", "_place", "leaf", F.floor((F.col("_place") - 1) / size).alias("_block"))
    dealt = stored(thin.join(sizes, F.col("_own").eqNullSafe(F.col("_tree"))).drop("_own"), "leaf-blocks")
    tree_type = dealt.schema["_tree"].dataType.simpleString()
    keys = ["_tree", "_block"]
    blocks = stored(dealt.groupBy(*keys).applyInArrow(
        _block_root(block_levels, fanout), f"_tree {tree_type}, _block bigint, _blocks bigint, root string",
    ).withColumn("proof", F.array().cast(PROOF)), "subtrees")
    most, span, ready = blocks.agg(F.max("_blocks")).first()[0] or 0, 1, []
    while span < most:
        ready.append(blocks.where(F.col("_blocks") <= span))
        blocks = stored(_exchange(blocks.where(F.col("_blocks") > span), span, fanout), "subtrees")
        span *= fanout
    for part in ready:
        blocks = blocks.unionByName(part)
    found = dealt.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInArrow(
        _block_proofs(block_levels, fanout), f"_row bigint, proof {PROOF}, root string")
    return rows.join(found, "_row").drop("_row", "_place")


def manifest(leaves: DataFrame, group: str = "source", order: tuple[str, ...] = ("doc_id", "leaf")) -> DataFrame:
    """``leaves`` with ``subroot`` (of the row's group), ``root`` (of all groups) and ``proof`` up to the root.

    Groups are ordered by name, null first.  An empty table gives no rows.
    """
    inner = stored(prove(leaves.drop("subroot"), group, list(order)).withColumnRenamed("root", "subroot"), "group-proofs")
    groups = inner.select(F.col(group).alias("_name"), F.col("subroot").alias("leaf")).distinct().withColumn("_all", F.lit(0))
    outer = prove(groups, "_all", ["_name"]).select("_name", "root", F.col("proof").alias("_above"))
    return inner.join(outer, inner[group].eqNullSafe(outer["_name"])).withColumn(
        "proof", F.concat("proof", "_above")).drop("_name", "_above")
