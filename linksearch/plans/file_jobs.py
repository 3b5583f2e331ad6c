"""Side jobs: the per-file word index and the operation-log router."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksearch.operators import files
from linksearch.operators.search import distinct_queries
from linksearch.operators.sketches import frequent_queries
from linksearch.session import stored, work_path
from linksearch.sources.tables import is_folder, read_table
from linksearch.sources.text_folder import read_text_folder, write_text_folder


def tokenize_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file, term)`` per whitespace token of every line."""
    return files.tokenize_lines(read_table(spark, data_dir, "text_files"))


def term_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(term, file, n)`` occurrences per term and file."""
    return files.term_file_counts(tokenize_file_lines(spark, data_dir))


def index_text_folder(spark: SparkSession, data_dir: str, folder: str | None = None,
                      left_out: str | None = None) -> DataFrame:
    """``(term, file, n)`` straight from a folder of text files, named by the files themselves.

    The folder is ``text_files`` in ``data_dir``.  Where that is a table, it is
    first written to ``folder`` as plain files, and names that no file can have
    are reported in ``left_out``.
    """
    given = f"{data_dir.rstrip('/')}/text_files"
    if is_folder(spark, given):
        folder = given
    else:
        folder = folder or work_path(spark, "text-folder")
        report = write_text_folder(read_table(spark, data_dir, "text_files"), folder)
        report.write.mode("overwrite").parquet(left_out or work_path(spark, "left-out-files"))
    return files.term_file_counts(files.tokenize_lines(read_text_folder(spark, folder)))


def file_word_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """``(shard, term, counts)``; also written as two term-sorted text shards."""
    out = out or work_path(spark, "file-index")
    idx = stored(files.file_index(term_file_counts(spark, data_dir)))
    files.write_file_index(idx, out)
    return idx


def file_index_text(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """``(shard, line)`` text lines of the per-file index, written in two shards."""
    out = out or work_path(spark, "file-index")
    idx = files.file_index(term_file_counts(spark, data_dir))
    files.write_file_index(idx, out)
    return spark.read.schema("value string, shard int").text(out).select(
        "shard", F.col("value").alias("line")
    )


def route_log_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every log line into the folder of its route; return ``(route, line)`` read back."""
    out = out or work_path(spark, "routes")
    routed = files.route_lines(read_table(spark, data_dir, "op_log"))
    files.write_routes(routed, out)
    return spark.read.schema("value string, route string").text(out).select(
        "route", F.col("value").alias("line")
    )


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and distinct line texts per route."""
    return files.route_counts(files.route_lines(read_table(spark, data_dir, "op_log")))


def approx_top_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query strings held by a large share of the query ids, from a bounded summary."""
    return frequent_queries(distinct_queries(read_table(spark, data_dir, "query_log")))


# Reference SQL (DuckDB dialect) for the jobs above, over the input tables
# registered as views by name.  Tests compare the jobs with them.

TOKENIZE_FILE_LINES_SQL = r"""
SELECT file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS term FROM text_files
"""

TERM_FILE_COUNTS_SQL = f"""
SELECT term, file, count(*) AS n FROM ({TOKENIZE_FILE_LINES_SQL}) GROUP BY term, file
"""

FILE_INDEX_TEXT_SQL = f"""
SELECT CASE WHEN substr(term, 1, 1) <= 'g' THEN 0 ELSE 1 END AS shard,
       term || chr(9) || '{{' || string_agg(file || '=' || n, ', ' ORDER BY file) || '}}' AS line
FROM ({TERM_FILE_COUNTS_SQL}) GROUP BY term
"""

ROUTE_LOG_LINES_SQL = """
SELECT nullif(string_split(line, ',')[73], '') AS route, line FROM op_log
"""

ROUTE_COUNTS_SQL = f"""
SELECT route, count(*) AS n_lines, count(DISTINCT line) AS n_distinct
FROM ({ROUTE_LOG_LINES_SQL}) GROUP BY route
"""
