"""Index lines ``term,df,id:tf:p p;id:tf:p`` and their typed form.

A line is a term, a comma, the document frequency, a comma, and postings
separated by ';' (empty pieces are ignored).  A posting is a decimal id, the
term frequency and space-separated decimal ordinals, separated by ':'.  A line
that is empty or holds a number that does not parse is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksearch.functions.text import parse_digits

POSTINGS_TYPE = "array<struct<doc_id:bigint,tf:bigint,positions:array<int>>>"


def _parse_posting(piece: Column) -> Column:
    parts = F.split(piece, ":", -1)
    ordinals_text = F.get(parts, 2)
    ordinals = F.when(ordinals_text == "", F.array().cast("array<string>")).otherwise(
        F.split(ordinals_text, " ", -1)
    )
    return F.struct(
        (F.size(parts) == 3).alias("ok_shape"),
        parse_digits(F.get(parts, 0), "bigint").alias("doc_id"),
        parse_digits(F.get(parts, 1), "bigint").alias("tf"),
        F.transform(ordinals, lambda o: parse_digits(o, "int")).alias("positions"),
    )


def parse_index_lines(lines: DataFrame) -> DataFrame:
    """Parse index lines, keeping the line: ``(line, accepted, term, df, postings)``.

    Other input columns are passed through.
    Values are taken as written: no check of df against the postings or of tf
    against the ordinals, and posting and ordinal order and repeats are kept.
    Rejected lines have ``accepted`` false and NULL values.
    """
    line = F.col("line")
    commas = F.size(F.split(line, ",", -1)) - 1
    term = F.substring_index(line, ",", 1)
    rest = F.substring(line, F.length(term) + 2, F.length(line))
    df_text = F.substring_index(rest, ",", 1)
    postings_text = F.substring(rest, F.length(df_text) + 2, F.length(rest))
    pieces = F.filter(F.split(postings_text, ";", -1), lambda p: p != "")
    extra = [c for c in lines.columns if c != "line"]
    raw = lines.select(
        "line",
        *extra,
        (commas >= 2).alias("_shape"),
        term.alias("_term"),
        parse_digits(df_text, "bigint").alias("_df"),
        F.transform(pieces, _parse_posting).alias("_postings"),
    )
    postings_ok = F.forall(
        "_postings",
        lambda p: p["ok_shape"]
        & p["doc_id"].isNotNull()
        & p["tf"].isNotNull()
        & F.forall(p["positions"], lambda o: o.isNotNull()),
    )
    accepted = (F.col("line") != "") & F.col("_shape") & F.col("_df").isNotNull() & postings_ok
    clean = F.transform(
        "_postings",
        lambda p: F.struct(p["doc_id"].alias("doc_id"), p["tf"].alias("tf"),
                           p["positions"].alias("positions")),
    )
    return raw.select(
        "line",
        *extra,
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
        F.when(accepted, F.col("_term")).alias("term"),
        F.when(accepted, F.col("_df")).alias("df"),
        F.when(accepted, clean).cast(POSTINGS_TYPE).alias("postings"),
    )


def accepted_index_rows(lines: DataFrame) -> DataFrame:
    """``(term, df, postings)`` of the accepted lines, one row per line."""
    return parse_index_lines(lines).filter("accepted").select("term", "df", "postings")


def rejected_index_lines(lines: DataFrame) -> DataFrame:
    """The rejected lines, unaltered."""
    return parse_index_lines(lines).filter(~F.col("accepted")).select("line")


def format_index_lines(index: DataFrame) -> DataFrame:
    """``line`` = term,df,id:tf:p p;... for ``(term, df, postings)`` rows, postings as given."""
    def posting(p: Column) -> Column:
        return F.concat_ws(
            ":",
            p["doc_id"].cast("string"),
            p["tf"].cast("string"),
            F.array_join(F.transform(p["positions"], lambda o: o.cast("string")), " "),
        )

    return index.select(
        F.concat_ws(
            ",",
            F.col("term"),
            F.col("df").cast("string"),
            F.array_join(F.transform("postings", posting), ";"),
        ).alias("line")
    )


def write_index_text(index: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write index lines as text files, replacing the folder by default."""
    format_index_lines(index).write.mode(mode).text(path)


def write_postings_text(postings: DataFrame, path: str, per_line: int = 100_000) -> None:
    """Write ``(term, doc_id, tf, positions)`` as index lines, replacing the folder.

    A frequent term gets several lines of about ``per_line`` postings, each with
    its own df, so that no row holds all its postings.
    """
    df = postings.groupBy("term").agg(F.count(F.lit(1)).alias("_all"))
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("_all") / per_line))
    parts = postings.join(df, "term").groupBy("term", part.alias("_part")).agg(
        F.count(F.lit(1)).alias("df"),
        F.sort_array(F.collect_list(F.struct("doc_id", "tf", "positions"))).alias("postings"))
    write_index_text(parts, path)


def read_postings_text(lines: DataFrame) -> DataFrame:
    """``(term, doc_id, tf, positions)`` of the accepted lines, whatever lines a term is spread over."""
    return accepted_index_rows(lines).select("term", F.inline("postings"))
