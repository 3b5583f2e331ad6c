"""A stored table that is merged by key, batch after batch.

Rows are dealt into buckets by their key.  A merge writes only the batch's own
rows, as one more part of each bucket that they touch; a bucket that has
gathered ``max_parts`` parts is rewritten as one.  So a merge costs about as
much as its batch, and a reader never finds more than ``max_parts`` rows per
key, however many batches came before.

A version of the table is a short list of bucket parts.  It is written last, so
a stopped merge leaves the table as it was, and it names the batch, so a batch
that arrives again changes nothing.  Earlier versions stay for readers that have
them open; their files may be deleted once no one reads them.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksearch.session import stored

LISTING = "bucket int, part string, batch bigint"


class KeyedTable:
    """The table under ``root`` with columns ``schema``, keyed by column ``key``.

    ``combine`` reduces rows to one per key.  It must not matter in which order
    and in which groups rows are combined.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str,
                 combine: Callable[[DataFrame], DataFrame], buckets: int = 64, max_parts: int = 8):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key
        self.combine, self.buckets, self.max_parts = combine, buckets, max_parts

    def _latest(self) -> tuple[int, list[tuple[int, str, int]]]:
        """Number of the newest complete version (0 without one) and its bucket parts."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        folder = path(f"{self.root}/versions")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        for name in sorted(found, reverse=True):
            if fs.exists(path(f"{self.root}/versions/{name}/_SUCCESS")):
                rows = self.spark.read.schema(LISTING).parquet(f"{self.root}/versions/{name}").collect()
                return int(name), [tuple(r) for r in rows]
        return 0, []

    def _rows(self, parts: list[tuple[int, str, int]]) -> DataFrame:
        paths = [f"{self.root}/data/{part}/bucket={bucket}" for bucket, part, _ in parts if part]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """One row per key."""
        return self.combine(self._rows(self._latest()[1]))

    def merge(self, rows: DataFrame, batch: int = -1) -> None:
        """Merge ``rows``; a numbered ``batch`` that is already in the table is left out."""
        version, parts = self._latest()
        last = max((b for _, _, b in parts), default=-1)
        if 0 <= batch <= last:
            return
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        new = stored(self.combine(rows), "merge-batch")
        touched = {r[0] for r in new.select(bucket).distinct().collect()}  # at most one number per bucket
        depth = Counter(b for b, part, _ in parts if part)
        full = {b for b in touched if depth[b] + 1 >= self.max_parts}
        if full:
            new = self.combine(new.unionByName(self._rows([p for p in parts if p[0] in full])))
        part = uuid.uuid4().hex
        (new.withColumn("bucket", bucket).repartition("bucket", self.key).write.partitionBy("bucket")
         .parquet(f"{self.root}/data/{part}"))
        last = max(last, batch)
        listing = [(b, p, last) for b, p, _ in parts if p and b not in full] + [(b, part, last) for b in sorted(touched)]
        self.spark.createDataFrame(listing or [(0, None, last)], LISTING).coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/versions/{version + 1:010d}")
