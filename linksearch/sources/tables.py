"""Access to a folder of input tables: ``<table>.parquet``, or a folder ``<table>`` of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from linksearch.sources.text_folder import read_text_folder

LINE_SCHEMA = StructType([StructField("line", StringType())])
TEXT_FILES_SCHEMA = StructType(
    [
        StructField("file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)
QUERY_LOG_SCHEMA = StructType(
    [
        StructField("query_id", LongType()),
        StructField("session_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("query", StringType()),
    ]
)
SCHEMAS = {
    "wiki_dump": LINE_SCHEMA,
    "doc_text": LINE_SCHEMA,
    "index_text": LINE_SCHEMA,
    "op_log": LINE_SCHEMA,
    "text_files": TEXT_FILES_SCHEMA,
    "query_log": QUERY_LOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, on any file system that Spark reads, is an existing folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Tables of lines may also be folders of plain text files named ``<name>``.
    """
    text = f"{data_dir.rstrip('/')}/{name}"
    if (SCHEMAS.get(name) is LINE_SCHEMA or name == "text_files") and is_folder(spark, text):
        lines = read_text_folder(spark, text)
        return lines if name == "text_files" else lines.select("line")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
