"""Consistency checks of hand-off lines and index lines, one row per problem and line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksearch.functions.text import after_first_tab, before_first_tab, parse_decimal_id
from linksearch.sources.index_text import parse_index_lines


def _strictly_ascending(arr: Column) -> Column:
    return arr == F.array_sort(F.array_distinct(arr))


def _problems(per_line: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Turn boolean check columns into ``(problem, line, n)`` rows for the failing ones."""
    tagged = per_line.select(
        "line",
        "n",
        F.filter(
            F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]),
            lambda x: x.isNotNull(),
        ).alias("problems"),
    )
    return tagged.select(F.explode("problems").alias("problem"), "line", "n")


def doc_text_problems(lines: DataFrame) -> DataFrame:
    """``(problem, line, n)`` for hand-off lines: no_tab, bad_id, empty_text, extra_tab, repeated_id."""
    per_line = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    p = per_line.select("line", "n", (F.instr("line", "\t") > 0).alias("has_tab"))
    p = p.select(
        "line", "n", "has_tab",
        F.when(F.col("has_tab"), parse_decimal_id(before_first_tab(F.col("line")))).alias("doc_id"),
        after_first_tab(F.col("line")).alias("text"),
    )
    ids = p.filter(F.col("doc_id").isNotNull())
    reused = ids.groupBy("doc_id").agg(F.count_distinct("text").alias("texts")).filter("texts > 1")
    p = p.join(reused.select("doc_id", F.lit(True).alias("reused")), "doc_id", "left")
    checks = {
        "no_tab": ~F.col("has_tab"),
        "bad_id": F.col("has_tab") & F.col("doc_id").isNull(),
        "empty_text": F.col("has_tab") & (F.col("text") == ""),
        "extra_tab": F.col("has_tab") & F.col("text").contains("\t"),
        "repeated_id": F.coalesce(F.col("reused"), F.lit(False)),
    }
    return _problems(p, checks)


def index_text_problems(lines: DataFrame) -> DataFrame:
    """``(problem, line, n)`` for index lines.

    rejected, df_mismatch, tf_mismatch, ordinal_order, posting_order and
    repeated_term (another accepted line of the same term with different text).
    """
    per_line = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    parsed = parse_index_lines(per_line)
    accepted = parsed.filter("accepted")
    repeated = accepted.groupBy("term").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    parsed = parsed.join(
        repeated.select("term", F.lit(True).alias("repeated")), "term", "left"
    )
    ok = F.col("accepted")
    checks = {
        "rejected": ~ok,
        "df_mismatch": ok & (F.col("df") != F.size("postings")),
        "tf_mismatch": ok & F.exists("postings", lambda p: p["tf"] != F.size(p["positions"])),
        "ordinal_order": ok & F.exists("postings", lambda p: ~_strictly_ascending(p["positions"])),
        "posting_order": ok & ~_strictly_ascending(F.transform("postings", lambda p: p["doc_id"])),
        "repeated_term": ok & F.coalesce(F.col("repeated"), F.lit(False)),
    }
    return _problems(parsed, checks)


def merge_index_rows(index_rows: DataFrame) -> DataFrame:
    """Merge accepted ``(term, df, postings)`` rows sharing a term into one consistent row.

    Declared df and tf are ignored: positions are the distinct ordinals listed for
    a (term, id) anywhere, tf their number, postings ascending by id, df the
    number of ids.  A term whose lines list no posting has df 0 and no postings.
    """
    flat = index_rows.select("term", F.explode_outer("postings").alias("p")).select(
        "term", F.col("p.doc_id").alias("doc_id"), F.explode_outer("p.positions").alias("pos")
    )
    pairs = flat.groupBy("term", "doc_id").agg(
        F.array_sort(F.collect_set("pos")).alias("positions")
    ).withColumn("tf", F.size("positions").cast("bigint"))
    return pairs.groupBy("term").agg(
        F.count("doc_id").alias("df"),
        F.sort_array(F.collect_list(F.when(
            F.col("doc_id").isNotNull(), F.struct("doc_id", "tf", "positions")))).alias("postings"),
    )
