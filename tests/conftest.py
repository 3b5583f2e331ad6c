"""Shared Spark session and helpers for building small input tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("PYTHONPATH", str(Path(__file__).resolve().parent.parent))
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("linksearch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    if s.sparkContext.getCheckpointDir() is None and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture
def tables(tmp_path):
    """Write small tables as ``<name>.parquet`` files and return their folder."""

    def write(**named):
        for name, rows in named.items():
            if name == "query_log":
                schema = pa.schema([("query_id", pa.int64()), ("session_id", pa.int64()),
                                    ("ts", pa.timestamp("us")), ("query", pa.string())])
                cols = list(zip(*rows)) if rows else [[], [], [], []]
                t = pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema)
            elif name == "text_files":
                schema = pa.schema([("file", pa.string()), ("line_no", pa.int64()),
                                    ("line", pa.string())])
                cols = list(zip(*rows)) if rows else [[], [], []]
                t = pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema)
            else:
                t = pa.table({"line": pa.array(rows, type=pa.string())})
            pq.write_table(t, str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def rows(df, *cols):
    """Collected rows as tuples, sorted, for order-blind comparison."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def ordered(values):
    """Expected rows sorted the way :func:`rows` sorts collected ones."""
    return sorted(values, key=repr)
