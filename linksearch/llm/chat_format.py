"""Chat formatting for preference training.

A preference pair is two conversations that begin alike.  The turns they share
become the prompt, rendered once; the turns in which they part become the chosen
and the rejected completion, each with a mask that marks what the model is
trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _turns(talks: DataFrame) -> DataFrame:
    """One row per conversation and turn number, with the rendered turn and its trained spans.

    A null turn number stands before all others.  Rows that repeat a turn
    number follow each other by role and text; equal rows count once.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = talks.select(F.col("conv_id"), F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn"),
                        F.struct(role.alias("role"), text.alias("text")).alias("said")).distinct()
    return rows.groupBy("conv_id", "turn").agg(F.sort_array(F.collect_list("said")).alias("said"))


def _render(said: Column) -> Column:
    """The template text of an array of (role, text)."""
    return F.array_join(F.transform(said, lambda s: F.concat(
        F.lit(OPEN), s["role"], F.lit("\n"), s["text"], F.lit(CLOSE))), "")


def _mask(said: Column) -> Column:
    """Spans (start, end) of the rendered assistant texts with their closing mark, end exclusive."""
    def step(state: Column, s: Column) -> Column:
        start = state["at"] + F.length(s["role"]) + len(OPEN) + 1
        end = start + F.length(s["text"]) + len(CLOSE)
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(s["role"] == "assistant", F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(said, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame, block: int = 256) -> DataFrame:
    """Render pairs of conversations (conv_id, turn, role, text) that share a conv_id.

    Returns conv_id, block, prompt, chosen, chosen_mask, rejected and
    rejected_mask.  The prompt is the longest run of turns from the start that
    both conversations hold alike.  Masks list the spans of a completion, in
    code points, that carry loss: assistant texts and their closing mark.

    A conversation gives one row for each ``block`` turn numbers it spans, in
    order; those of ordinary length give one.  The texts of its rows, joined by
    block, are the whole conversation, so no task holds a very long one.  If one
    side is missing, or the two are equal, the other columns are empty strings
    and empty masks.
    """
    a = _turns(chosen).withColumnRenamed("said", "_a")
    b = _turns(rejected).withColumnRenamed("said", "_b")
    turns = a.join(b, ["conv_id", "turn"], "full")
    parts = turns.where(~F.col("_a").eqNullSafe(F.col("_b"))).groupBy("conv_id").agg(F.min("turn").alias("_fork"))
    placed = turns.join(parts.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")), "left")
    shared = F.col("_fork").isNull() | (F.col("turn") < F.col("_fork"))

    def gathered(said: str, when: Column) -> Column:
        kept = F.collect_list(F.when(when & F.col(said).isNotNull(), F.struct("turn", F.col(said).alias("said"))))
        return F.flatten(F.transform(F.sort_array(kept), lambda t: t["said"]))

    rows = placed.groupBy("conv_id", F.floor(F.greatest("turn", F.lit(0)) / F.lit(block)).alias("block")).agg(
        gathered("_a", shared).alias("_p"), gathered("_a", ~shared).alias("_c"), gathered("_b", ~shared).alias("_r"))
    return rows.select("conv_id", "block", _render(F.col("_p")).alias("prompt"),
                       _render(F.col("_c")).alias("chosen"), _mask(F.col("_c")).alias("chosen_mask"),
                       _render(F.col("_r")).alias("rejected"), _mask(F.col("_r")).alias("rejected_mask"))
