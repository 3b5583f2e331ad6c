"""Hand-off lines ``id TAB text`` between the dump parser and the index build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksearch.functions.text import after_first_tab, before_first_tab, parse_decimal_id


def parse_doc_text(lines: DataFrame) -> DataFrame:
    """Split every line at its first tab into ``(raw_id, doc_id, text)``.

    ``raw_id`` is everything before the first tab (the whole line without one),
    ``text`` everything after it ('' without one), and ``doc_id`` the trimmed
    ``raw_id`` read as a signed decimal 64-bit integer, NULL when it is not one.
    """
    line = F.col("line")
    raw_id = before_first_tab(line)
    return lines.select(
        raw_id.alias("raw_id"),
        parse_decimal_id(raw_id).alias("doc_id"),
        after_first_tab(line).alias("text"),
    )


def valid_documents(lines: DataFrame) -> DataFrame:
    """``(doc_id, text)`` of the lines that have a tab and a valid id; others are dropped."""
    parsed = lines.select(
        F.instr("line", "\t").alias("_tab"),
        parse_decimal_id(before_first_tab(F.col("line"))).alias("doc_id"),
        after_first_tab(F.col("line")).alias("text"),
    )
    return parsed.filter((F.col("_tab") > 0) & F.col("doc_id").isNotNull()).select("doc_id", "text")


def format_doc_text(docs: DataFrame) -> DataFrame:
    """One ``line`` per document: id, a tab, and the text with CR and LF as one space each."""
    text = F.translate(F.col("text"), "\r\n", "  ")
    return docs.select(F.concat(F.col("doc_id").cast("string"), F.lit("\t"), text).alias("line"))


def write_doc_text(docs: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write hand-off lines as text files, replacing the folder by default."""
    format_doc_text(docs).write.mode(mode).text(path)
