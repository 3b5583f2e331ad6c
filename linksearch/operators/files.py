"""Per-file word index and log routing.

The word index counts whitespace-separated tokens (case and punctuation kept)
per file and writes ``term TAB {file=n, ...}`` lines in two shards split by the
term's first code point.  The router sends every log line to a folder named by
one comma-separated field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksearch.functions.text import space_tokens

# Terms whose first code point is at most this one go to shard 0.
SHARD_BOUNDARY = "g"
ROUTE_FIELD = 72
ROUTE_SEPARATOR = ","


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """``(file, term)``: one row per whitespace-separated token of each line."""
    return lines.select("file", F.explode(space_tokens("line")).alias("term"))


def term_file_counts(tokens: DataFrame) -> DataFrame:
    """``(term, file, n)``: occurrences per term and file (map-side partial counts)."""
    return tokens.groupBy("term", "file").agg(F.count(F.lit(1)).alias("n"))


def shard_of(term, boundary: str = SHARD_BOUNDARY):
    """0 when the term's first code point is at most ``boundary``, else 1."""
    first = F.substring(term, 1, 1)
    return F.when(first <= F.lit(boundary), F.lit(0)).otherwise(F.lit(1)).cast("int")


def file_index(counts: DataFrame) -> DataFrame:
    """``(shard, term, counts)`` with one file -> count map per term, files ascending."""
    per_term = counts.groupBy("term").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("file", "n")))).alias("counts")
    )
    return per_term.select(shard_of(F.col("term")).alias("shard"), "term", "counts")


def format_file_index(index: DataFrame) -> DataFrame:
    """``(shard, term, line)`` with ``line = term TAB {file=n, ...}``, files ascending."""
    entries = F.array_sort(F.map_entries("counts"))
    body = F.array_join(
        F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"].cast("string"))),
        ", ",
    )
    line = F.concat(F.col("term"), F.lit("\t{"), body, F.lit("}"))
    return index.select("shard", "term", line.alias("line"))


def write_file_index(index: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write shard folders ``shard=0`` and ``shard=1``, each sorted by term.

    Range partitioning on (shard, term) keeps the sort distributed; within a
    shard the part files are in term order.  An existing path is refused.
    """
    lines = format_file_index(index)
    (
        lines.repartitionByRange("shard", "term")
        .sortWithinPartitions("shard", "term")
        .select("shard", "line")
        .write.mode(mode)
        .partitionBy("shard")
        .text(path)
    )


def route_of(line, field: int = ROUTE_FIELD, sep: str = ROUTE_SEPARATOR):
    """Field ``field`` (zero-based) of the line split at every ``sep``; NULL when absent or empty.

    Quotes carry no meaning.  The separator is quoted, since ``split`` takes a
    regular expression.
    """
    pattern = "\\Q" + sep + "\\E"
    value = F.get(F.split(line, pattern, -1), field)
    return F.when(value != "", value)


def route_lines(lines: DataFrame, field: int = ROUTE_FIELD, sep: str = ROUTE_SEPARATOR) -> DataFrame:
    """``(route, line)`` for every input line, lines unaltered."""
    return lines.select(route_of(F.col("line"), field, sep).alias("route"), "line")


def write_routes(routed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One folder per route (``route=...``); NULL routes share Spark's default folder."""
    routed.select("route", "line").write.mode(mode).partitionBy("route").text(path)


def route_counts(routed: DataFrame) -> DataFrame:
    """``(route, n_lines, n_distinct)`` per route, NULL included as one group."""
    per_line = routed.groupBy("route", "line").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("route").agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_distinct")
    )
