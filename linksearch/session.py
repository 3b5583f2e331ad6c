"""Session-level helpers: the shared work folder, lineage cuts and input spreading."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Work folders named since the innermost open call of :func:`settled`.
_interim: ContextVar[list[str] | None] = ContextVar("interim", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints and intermediate tables go there, so they survive the
    loss of any executor.  The setting is read from the session; a session
    without it is refused rather than given a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if current is None:
        if not configured:
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(configured)
    return configured or current


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared checkpoint folder for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/linksearch-work/{name}-{uuid.uuid4().hex}"
    if (interim := _interim.get()) is not None:
        interim.append(path)
    return path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote earlier; pass no other."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, and lets later steps read
    only the columns they need.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, build: Callable[[], DataFrame], name: str = "table") -> DataFrame:
    """Store what ``build`` returns, then remove the work folders that it made on the way.

    A long job so holds its interim tables only until its result is written.
    """
    path = work_path(spark, name)
    interim: list[str] = []
    outer = _interim.set(interim)
    try:
        result = build()
        result.write.parquet(path)
    finally:
        _interim.reset(outer)
        for folder in interim:
            remove_own_folder(spark, folder)
    return spark.read.schema(result.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint, which remembers its partitioning.

    Iterations that join on that partitioning use it; elsewhere :func:`stored`
    is the better choice, as it keeps columns apart.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores before expensive per-row work.

    Large inputs already arrive in many file splits and are left alone.  An
    input with fewer splits than the default parallelism is at most that many
    splits in size, so the round-robin shuffle here stays small.  The spread
    rows are persisted: otherwise the optimizer pushes later filters (such as
    the XML well-formedness check) below the repartition, back into the one
    task that reads the file.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target).persist(StorageLevel.MEMORY_AND_DISK)
    return df


@contextmanager
def fixed_partitioning(spark: SparkSession) -> Iterator[None]:
    """Run a block with adaptive execution off, restoring the setting afterwards.

    Iterative jobs keep their state hash-partitioned like their static inputs
    and rely on checkpoints remembering that layout, so joins between them
    need no shuffle.  Adaptive execution re-plans partition counts at run time
    and its checkpoints do not record the layout, so it is paused here.
    """
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
