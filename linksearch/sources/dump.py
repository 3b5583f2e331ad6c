"""The page dump: one XML ``<page>`` element per line.

``read_dump`` gives every input line a stable 64-bit ``line_id`` taken from its
position in the input (file ordinal in the sorted file listing, times 2^40, plus
the row index inside the file).  The id needs no shuffle and no extra pass over
the data, and a rerun over the same files gives every line the same id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linksearch.functions import xmlpage
from linksearch.session import spread, stored
from linksearch.sources.tables import is_folder, read_table

ROWS_PER_FILE_BITS = 40


def with_line_ids(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Add ``line_id`` to a Parquet-backed DataFrame from its input position.

    The file list is the one Spark's driver already holds for the scan, so the
    broadcast table has one small row per input file.
    """
    files = sorted(_same_form(p) for p in df.inputFiles())
    ordinals = spark.createDataFrame(
        list(enumerate(files)), "file_ordinal long, file_path string"
    )
    local_form = F.regexp_replace(F.col("_metadata.file_path"), "^file:/+", "file:///")
    positioned = df.select("*", local_form.alias("file_path"),
                           F.col("_metadata.row_index").alias("row_index"))
    joined = positioned.join(F.broadcast(ordinals), "file_path")
    line_id = F.shiftleft(F.col("file_ordinal"), ROWS_PER_FILE_BITS) + F.col("row_index")
    return joined.withColumn("line_id", line_id).drop("file_path", "row_index", "file_ordinal")


def _same_form(path: str) -> str:
    """Local paths print as ``file:/x`` or ``file:///x``; use the latter everywhere."""
    if path.startswith("file:"):
        return "file:///" + path[len("file:"):].lstrip("/")
    return path


def read_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines of ``data_dir`` as ``(line_id, line)``, spread over the cores.

    A dump of plain text files is stored as a table first, whose rows have
    positions that later steps can rely on.
    """
    raw = read_table(spark, data_dir, "wiki_dump")
    if is_folder(spark, f"{data_dir.rstrip('/')}/wiki_dump"):
        raw = stored(raw, "dump-lines")
    return spread(with_line_ids(spark, raw).select("line_id", "line"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``page`` (the line's fields, see :data:`xmlpage.PAGE`) and ``accepted`` to dump lines."""
    schema = StructType([*lines.schema.fields, *StructType.fromDDL(f"page {xmlpage.PAGE}").fields])
    return lines.mapInArrow(xmlpage.read_lines, schema).withColumn("accepted", F.col("page").isNotNull())


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Dump lines that are not exactly one well-formed element, unaltered."""
    return classify_lines(lines).filter(~F.col("accepted")).select("line_id", "line")


def parse_pages(
    lines: DataFrame,
    drop_malformed: bool = False,
    with_all_text: bool = True,
    with_time: bool = False,
    with_redirect: bool = False,
    with_line: bool = False,
) -> DataFrame:
    """Parse dump lines into ``(doc_id, title, text[, all_text][, latest_ts][, target][, line])``.

    ``doc_id`` is the line's stable ``line_id``.  ``title`` is the text of the
    root's first ``title`` child and ``text`` the character data of all
    ``revision/text`` children joined with no separator ('' when absent);
    entities are decoded and nothing is trimmed.  ``all_text`` is all character
    data of the element, edit comments included.  A malformed line fails the job
    unless ``drop_malformed`` is set, in which case it is skipped.  Lines that
    :func:`classify_lines` has checked are not checked again.
    """
    classified = lines if "accepted" in lines.columns else classify_lines(lines)
    if drop_malformed:
        classified = classified.filter(F.col("accepted"))
    else:
        classified = classified.withColumn("page", F.when(F.col("accepted"), F.col("page")).otherwise(
            F.raise_error(F.concat(F.lit("malformed dump line: "), F.substring("line", 1, 200)))))
    doc_id = F.col("line_id") if "line_id" in lines.columns else F.lit(None).cast("bigint")
    cols = [doc_id.alias("doc_id"), F.col("page.title"), F.col("page.text")]
    if with_all_text:
        cols.append(F.col("page.all_text"))
    if with_time:
        parsed = F.transform("page.stamps", lambda s: F.try_to_timestamp(F.trim(s), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
        cols.append(F.array_max(F.filter(parsed, lambda t: t.isNotNull())).alias("latest_ts"))
    if with_redirect:
        cols.append(F.col("page.redirect").alias("target"))
    if with_line:
        cols.append(F.col("line"))
    return classified.select(*cols)


def count_lines(lines: DataFrame) -> DataFrame:
    """One row: accepted and malformed line counts."""
    c = classify_lines(lines)
    return c.agg(
        F.count(F.when(F.col("accepted"), 1)).alias("n_docs"),
        F.count(F.when(~F.col("accepted"), 1)).alias("n_malformed"),
    )
