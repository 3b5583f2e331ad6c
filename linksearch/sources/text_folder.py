"""Folders of plain text files whose names carry meaning.

Spark's readers leave out files whose names start with ``_`` or ``.``.  Those
are listed here and read by ranges, so that every file of a folder counts.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linksearch.session import remove_own_folder, stored

LINES = "file string, line string"
RANGE_BYTES = 64 * 2**20
BATCH_LINES = 4096


def _hidden_files(spark: SparkSession, path: str, seen: list[str]) -> list[tuple[str, int]]:
    """Names and sizes of the files in ``path`` that Spark does not read; it lists the files ``seen``.

    Listed files that start with an underscore, such as ``_metadata``, are not
    read either, unless they look like a partition (``_a=b``).
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    names = {name for p in seen if (name := unquote(p.rsplit("/", 1)[-1]))[0] != "_" or "=" in name}
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return [(f.getPath().getName(), f.getLen()) for f in found
            if f.isFile() and f.getLen() and f.getPath().getName() not in names]


def _lines_of_range(file: io.BufferedReader, start: int, end: int) -> Iterator[bytes]:
    """The lines that begin at ``start`` or later and before ``end``."""
    file.seek(max(start - 1, 0))
    if start:
        file.readline()
    while file.tell() < end and (line := file.readline()):
        yield from line.splitlines()


def _read_ranges(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    system, folder = FileSystem.from_uri(path)
    for batch in batches:
        for name, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            with system.open_input_file(f"{folder}/{name}") as raw:
                lines = _lines_of_range(io.BufferedReader(raw, 2**20), start, end)
                while block := [line.decode(errors="replace") for _, line in zip(range(BATCH_LINES), lines)]:
                    yield pa.record_batch({"file": pa.array([name] * len(block)), "line": pa.array(block)})


def read_text_folder(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``(file, line)``: every line of the text files in ``path``, with the name of its file.

    Files in folders below are not read.  On local disks, Hadoop takes
    ``.name.crc`` for a checksum, not for a file.
    """
    text = spark.read.text(path)
    # Spark gives file names with percent escapes, in which a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    lines = text.select(name.alias("file"), F.col("value").alias("line"))
    ranges = [(name, at, min(at + range_bytes, size)) for name, size in _hidden_files(spark, path, text.inputFiles())
              for at in range(0, size, range_bytes)]
    if not ranges:
        return lines
    table = spark.createDataFrame(ranges, "file string, first long, last long").repartition(len(ranges))
    return lines.unionByName(table.mapInArrow(lambda batches: _read_ranges(path, batches), LINES))


def unusable_name(name: Column) -> Column:
    """Why ``name`` can't be a file's name in every store, or null if it can."""
    return (F.when(name.isNull() | name.isin("", ".", ".."), "no name")
            .when(F.octet_length(name) > 255, "too long")
            .when(name.rlike("[/:\\x00]"), "forbidden character"))


def write_text_folder(lines: DataFrame, path: str) -> DataFrame:
    """Write ``(file, line_no, line)`` as one plain text file per name and return the names left out.

    A file's lines are sorted by Spark and streamed to it, each ended by a line
    feed, so a large file takes time but no memory.  A file appears under its
    name once it is whole, also if a task is run again.  The result is
    ``(file, reason)``.
    """
    spark = lines.sparkSession
    system, folder = FileSystem.from_uri(path)
    system.create_dir(folder)
    parts = f"{path.rstrip('/')}-parts"
    system.create_dir(FileSystem.from_uri(parts)[1])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        system, folder = FileSystem.from_uri(path)
        part = f"{FileSystem.from_uri(parts)[1]}/{TaskContext.get().taskAttemptId()}"
        rows = ((f, line or "") for b in batches for f, line in zip(b["file"].to_pylist(), b["line"].to_pylist()))
        for name, group in groupby(rows, key=lambda row: row[0]):
            with system.open_output_stream(part, buffer_size=2**20) as out:
                for _, line in group:
                    out.write(f"{line}\n".encode())
            system.move(part, f"{folder}/{name}")
            yield pa.record_batch({"file": pa.array([name])})

    reason = unusable_name(F.col("file"))
    usable = lines.where(reason.isNull()).select("file", "line_no", "line")
    usable.repartition("file").sortWithinPartitions("file", "line_no").mapInArrow(write, "file string") \
        .write.format("noop").mode("overwrite").save()
    remove_own_folder(spark, parts)
    return stored(lines.select("file", reason.alias("reason")).where("reason IS NOT NULL").distinct(), "left-out")
