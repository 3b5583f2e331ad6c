"""Jobs that parse the page dump into documents and maintain the document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksearch.plans.corpus import DumpCorpus
from linksearch.session import stored, work_path
from linksearch.sources.doc_text import write_doc_text
from linksearch.sources.dump import classify_lines, count_lines, parse_pages, read_dump
from linksearch.sources.keyed import KeyedTable


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dump(spark, data_dir)


def parse_dump_pages(spark: SparkSession, data_dir: str, drop_malformed: bool = True) -> DataFrame:
    """``(title, text, all_text)`` per accepted line; fails on a malformed line unless dropping."""
    return parse_pages(_lines(spark, data_dir), drop_malformed=drop_malformed).select(
        "title", "text", "all_text"
    )


def quarantine_dump_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write accepted and malformed lines to separate folders; return the malformed ones."""
    out = out or work_path(spark, "dump-lines")
    c = stored(classify_lines(_lines(spark, data_dir)).select("line", "accepted"))
    c.filter("accepted").select("line").write.mode("overwrite").parquet(f"{out}/accepted")
    c.filter(~F.col("accepted")).select("line").write.mode("overwrite").parquet(f"{out}/quarantined")
    return spark.read.parquet(f"{out}/quarantined")


def assign_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, title, text)``: accepted records with ids stable across reruns."""
    return parse_pages(_lines(spark, data_dir), drop_malformed=True, with_all_text=False)


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: accepted records N and malformed lines."""
    return count_lines(_lines(spark, data_dir)).select(
        F.col("n_docs").cast("bigint"), F.col("n_malformed").cast("bigint")
    )


def export_doc_text(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write ``id TAB text`` hand-off lines (line breaks as spaces); return them read back."""
    out = out or work_path(spark, "doc-text")
    docs = parse_pages(_lines(spark, data_dir), drop_malformed=True, with_all_text=False)
    write_doc_text(docs, out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def build_document_store(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store documents, hand-off lines and N; report the malformed count; return the documents.

    Each output is replaced on rerun.  The old N is emptied first and the new one
    written last, so a stopped run leaves no N beside tables it does not fit.
    """
    out = out or work_path(spark, "document-store")
    stats = "n_docs long, n_malformed long"
    spark.createDataFrame([], stats).write.mode("overwrite").parquet(f"{out}/stats")
    lines = stored(classify_lines(_lines(spark, data_dir)))
    counts = lines.agg(
        F.count(F.when(F.col("accepted"), 1)).alias("n_docs"),
        F.count(F.when(~F.col("accepted"), 1)).alias("n_malformed"),
    ).first()
    docs = parse_pages(lines, drop_malformed=True, with_all_text=False)
    docs.write.mode("overwrite").parquet(f"{out}/documents")
    documents = spark.read.parquet(f"{out}/documents")
    write_doc_text(documents, f"{out}/doc_text")
    spark.createDataFrame(
        [(int(counts["n_docs"]), int(counts["n_malformed"]))], stats
    ).coalesce(1).write.mode("overwrite").parquet(f"{out}/stats")
    return documents.select("doc_id", "title", "text")


def latest_records(pages: DataFrame) -> DataFrame:
    """``(title, text, latest_ts, n_records)``: per title the newest record wins.

    Records without a timestamp are oldest; equal times go to the greatest text.
    ``max`` over a struct aggregates partially, so a title held by very many
    records is reduced on the map side.
    """
    winner = F.max(F.struct(F.col("latest_ts"), F.col("text")))
    return pages.groupBy("title").agg(
        winner.alias("w"), F.count(F.lit(1)).alias("n_records")
    ).select("title", F.col("w.text").alias("text"), F.col("w.latest_ts").alias("latest_ts"),
             "n_records")


LATEST = "title string, text string, latest_ts timestamp, n_records bigint"


def merge_latest(records: DataFrame) -> DataFrame:
    """One row per title from rows of :func:`latest_records`: the newest wins, counts add up."""
    winner = F.max(F.struct(F.col("latest_ts"), F.col("text")))
    return records.groupBy("title").agg(winner.alias("w"), F.sum("n_records").alias("n_records")).select(
        "title", F.col("w.text").alias("text"), F.col("w.latest_ts").alias("latest_ts"),
        F.col("n_records").cast("bigint"),
    )


def title_store(spark: SparkSession, root: str) -> KeyedTable:
    """The title-keyed document store under ``root``."""
    return KeyedTable(spark, root, LATEST, "title", merge_latest)


def latest_page_per_title(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the dump into the title-keyed store and return the merged store.

    Titles that the dump lacks stay, and the newer record of a title wins.
    ``n_records`` counts the records of all merged dumps, so a dump that is
    merged twice counts twice.
    """
    table = title_store(spark, store or work_path(spark, "latest-store"))
    pages = parse_pages(_lines(spark, data_dir), drop_malformed=True, with_all_text=False,
                        with_time=True)
    table.merge(latest_records(pages))
    return table.read()


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles held by two or more accepted records, with record and distinct-text counts."""
    c = DumpCorpus(spark, data_dir)
    per_text = c.pages.groupBy("title", "text").agg(F.count(F.lit(1)).alias("n"))
    per_title = per_text.groupBy("title").agg(
        F.sum("n").cast("bigint").alias("n_records"), F.count(F.lit(1)).alias("n_texts")
    )
    return per_title.filter(F.col("n_records") >= 2)
