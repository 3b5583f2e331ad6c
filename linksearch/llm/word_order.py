"""How much the order of a text's words speaks against it, by word trigrams of all other texts.

An interpolated modified Kneser-Ney model of word trigrams gives each word its
probability after the two before it and its probability on its own.  In running
text the first is higher; in shuffled words it is not.  A text's own counts are
taken out of the model before it is scored, so that it cannot vouch for itself.

The model grows with the texts and is never in one place.  Tasks gather texts
into batches, and the different n-grams of a batch go to buckets by hash.  A
bucket sums them over all batches and sends the sums back to each.  An n-gram
is sent once per batch, so frequent ones make no bucket larger than others.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from linksearch.llm.common import stored
from linksearch.session import settled, work_path

ORDER = 3
BATCH_WORDS = 1 << 19
BUCKET_BITS = 6  # at least; more for many batches
KEY_BITS = 48  # of an n-gram's hash
RUN_BYTES = 1 << 22  # compressed n-grams from which on buckets are no longer summed together
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0, column by column, with only as many bytes each as the largest needs, compressed."""
    flat = np.ascontiguousarray(values.T, np.int64).ravel()
    width = max(1, (int(flat.max(initial=0)).bit_length() + 7) // 8)
    data = flat.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return bytes([width]) + len(data).to_bytes(7, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes, rows: int = -1) -> np.ndarray:
    """What :func:`packed` got: one column, or as many as there are for ``rows`` rows."""
    planes = pa.decompress(data[8:], int.from_bytes(data[1:8], "little"), "zstd", asbytes=True)
    planes = np.frombuffer(planes, np.uint8).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :data[0]] = planes.T
    values = values.view(np.int64).ravel()
    return values if rows < 0 else values.reshape(-1, rows).T


def gather(docs: DataFrame) -> DataFrame:
    """Batches of texts: their words as numbers in a list of word hashes, and the other columns of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[pa.RecordBatch] = []
        number: dict[bytes, int] = defaultdict(count().__next__)
        texts: list[np.ndarray] = []
        held = 0

        def batch_row() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows[0].schema) as out:
                for part in rows:
                    out.write_batch(part)
            hashes = b"".join(hashlib.blake2b(w, digest_size=8).digest() for w in number)
            columns = (int.from_bytes(uuid.uuid4().bytes[:8], "little", signed=True), sink.getvalue().to_pybytes(), hashes,
                       packed(np.array([len(t) for t in texts])), packed(np.concatenate(texts)))
            return pa.record_batch({n: [c] for n, c in zip(("batch", "rows", "hashes", "lengths", "words"), columns)})

        for batch in batches:
            at = 0
            for i, text in enumerate(batch["text"]):
                words = (text.as_py() or "").lower().encode("utf-8", "replace").split()
                texts.append(np.fromiter(map(number.__getitem__, words), np.uint32, len(words)))
                held += len(words)
                if held >= BATCH_WORDS:
                    rows.append(batch.slice(at, i + 1 - at).drop_columns(["text"]))
                    yield batch_row()
                    rows, number, texts, held, at = [], defaultdict(count().__next__), [], 0, i + 1
            if at < len(batch):
                rows.append(batch.slice(at).drop_columns(["text"]))
        if rows:
            yield batch_row()

    return docs.mapInArrow(run, "batch bigint, rows binary, hashes binary, lengths binary, words binary")


class Batch:
    """The n-grams of a batch of texts from length ``least`` on, and the sums over all batches that came back for them."""

    def __init__(self, home: pa.Table, back: pa.Table | None = None, least: int = 1):
        home = home.select(["hashes", "lengths", "words"]).to_pylist()[0]
        self.lengths = unpacked(home["lengths"])
        self.doc = np.repeat(np.arange(len(self.lengths)), self.lengths)
        #: Places of the words; ORDER - 1 blanks precede each text.
        self.at = np.arange(len(self.doc)) + (ORDER - 1) * (self.doc + 1)
        words = np.zeros(len(self.doc) + (ORDER - 1) * len(self.lengths), np.uint64)
        words[self.at] = np.frombuffer(home["hashes"], np.uint64)[unpacked(home["words"])]
        context = np.zeros(len(words), bool)
        context[self.at - 1] = context[self.at] = True
        #: For each length n, the different n-grams, below the highest order also those of the blanks before a text.
        self.keys: dict[int, np.ndarray] = {}
        #: For each length n, which of them ends at each place.
        self.ids = {0: np.zeros(len(words), np.int64)}
        gram = np.zeros(len(words), np.uint64)
        for n in range(1, ORDER + 1):
            gram = mix(np.roll(gram, 1) * ODD + words)
            if n >= least:
                places = self.at if n == ORDER else np.flatnonzero(context)
                self.ids[n] = np.zeros(len(words), np.int64)
                self.keys[n], self.ids[n][places] = np.unique(gram[places] >> np.uint64(64 - KEY_BITS), return_inverse=True)
        #: For each length n, the columns of :meth:`ask` and whether this batch passes the n-gram on.
        self.sums = {}
        rows = back.sort_by("bucket").to_pylist() if back else []
        for n in {r["level"] for r in rows}:
            self.sums[n] = np.concatenate([unpacked(r["sums"], r["size"]) for r in rows if r["level"] == n])

    def ask(self, n: int) -> np.ndarray:
        """What this batch adds to the sums of its n-grams.

        Columns: count; below the highest order also, for the n-gram as a context,
        the counts that follow and how many followers have count 1, 2 and more.
        Counts below the highest order are numbers of different words before the n-gram.
        """
        size = len(self.keys[n])
        if n == ORDER:
            return np.bincount(self.ids[n][self.at], minlength=size)[:, None]
        at = np.zeros(len(self.keys[n + 1]), np.int64)
        at[self.ids[n + 1][self.at]] = self.at  # any place of each longer n-gram
        mine = np.flatnonzero((self.sums[n + 1][:, -1] > 0) & (at > 0)) if len(at) else at  # each is passed on by one batch
        at, count = at[mine], self.sums[n + 1][mine, 0] if len(at) else at
        context = self.ids[n][at - 1]
        followers = np.bincount(3 * context + np.minimum(count, 3) - 1, minlength=3 * size).reshape(-1, 3)
        return np.column_stack((np.bincount(self.ids[n][at], minlength=size),
                                np.bincount(context, count, size).astype(np.int64), followers))

    def disorder(self, tallies: dict[int, np.ndarray]) -> np.ndarray:
        """For each text, the mean log of each word's probability on its own over that after two words."""
        if not len(self.at):
            return np.zeros(len(self.lengths))
        levels = []
        own = after = None
        for n in range(ORDER, 0, -1):
            cut = discounts(tallies[n])
            _, first, of = np.unique(self.doc * len(self.keys[n]) + self.ids[n][self.at], return_index=True, return_inverse=True)
            own = np.bincount(of) if n == ORDER else np.bincount(of[after], own, len(first))
            at = self.at[first]
            count = self.sums[n][self.ids[n][at], 0]
            left = (count - own).astype(np.int64)
            before = self.ids[n - 1][at - 1]
            if n > 1:
                context = self.sums[n - 1][before, 1:5]
            else:
                context = np.array([[tallies[1][0], *tallies[1][1:3], tallies[1][5] - tallies[1][1:3].sum()]])
            _, group = np.unique(self.doc[first] * (before.max() + 1) + before, return_inverse=True)
            total = context[:, 0] - np.bincount(group, own)[group]
            kept = cut[np.minimum(left, 3)]
            rest = context[:, 1:] @ cut[1:] - np.bincount(group, cut[np.minimum(count, 3)] - kept)[group]
            known = total > 0.5
            total = np.where(known, total, 1.0)
            levels.append((np.where(known, (left - kept) / total, 0.0)[of], np.where(known, rest / total, 1.0)[of]))
            after, own = first, ((left == 0) & (own > 0)).astype(float)
        chance = np.full(len(self.at), 1 / max(tallies[1][5], 1))
        alone = None
        for share, rest in reversed(levels):
            chance = np.maximum(share + rest * chance, 1e-300)
            alone = chance if alone is None else alone
        return np.bincount(self.doc, np.log(alone / chance), len(self.lengths)) / np.maximum(self.lengths, 1)


def discounts(tally: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many n-grams have count 1 to 4."""
    seen = tally[:5].astype(float)
    y = seen[1] / max(seen[1] + 2 * seen[2], 1)
    return np.array([0.0, *(min(max(k - (k + 1) * y * seen[k + 1] / seen[k], 0.1), k - 0.1) if seen[k] else 0.5
                            for k in (1, 2, 3))])


def sum_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`sum_run` over rows sorted by bucket, as many whole buckets at a time as are small together."""
    waiting: list[pa.RecordBatch] = []
    held, last = 0, None
    for batch in filter(len, batches):
        buckets = batch["bucket"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(buckets)) + 1), len(buckets)]
        for i, j in zip(edges, edges[1:]):
            if held > RUN_BYTES and buckets[i] != last:
                yield from sum_run(pa.Table.from_batches(waiting)).combine_chunks().to_batches()
                waiting, held = [], 0
            waiting.append(batch.slice(i, j - i))
            held += waiting[-1].nbytes
            last = buckets[j - 1]
    if held:
        yield from sum_run(pa.Table.from_batches(waiting)).combine_chunks().to_batches()


def sum_run(table: pa.Table) -> pa.Table:
    """For each batch, the sums over all batches of the n-grams that it sent, and whether it is to pass them on.

    The first row also gets the tally of the run: all counts, how many n-grams have count 1 to 4, and how many have any.
    """
    keys = [np.cumsum(unpacked(k.as_py())) for k in table["keys"]]
    adds = np.concatenate([unpacked(s.as_py(), len(k)) for s, k in zip(table["sums"], keys)])
    _, first, of = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    sums = np.column_stack([np.bincount(of, column).astype(np.int64) for column in adds.T])
    count = sums[:, 0]
    tally = [int(count.sum()), *(int(np.count_nonzero(count == k)) for k in (1, 2, 3, 4)), int(np.count_nonzero(count))]
    passes = np.zeros((len(of), 1), np.int64)
    passes[first, 0] = count > 0
    sizes = [len(k) for k in keys]
    parts = np.split(np.hstack((sums[of], passes)), np.cumsum(sizes)[:-1])
    return pa.table({"batch": table["batch"], "bucket": table["bucket"], "size": pa.array(sizes, pa.int32()),
                     "sums": pa.array(map(packed, parts), pa.binary()),
                     "tally": pa.array([tally] + [[0] * 6] * (len(parts) - 1), pa.list_(pa.int64()))})


def add_disorder(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``disorder`` in place of ``text``.

    It is near 0 or above for shuffled words, and the further below 0, the
    better the words fit those before them.  Copies speak for each other.
    """
    spark, name = docs.sparkSession, f"word_batches_{uuid.uuid4().hex}"
    try:
        return settled(spark, lambda: _scored(docs, name), "word-order")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _scored(docs: DataFrame, name: str) -> DataFrame:
    spark = docs.sparkSession
    # Bucketed, so that the sums go to the batches and the much larger batches are never shuffled.
    gather(docs).write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "batch").saveAsTable(
        name, format="parquet", path=work_path(spark, "word-batches"))
    homes = spark.table(name)
    bits = max(BUCKET_BITS, homes.count().bit_length() - 2)  # a bucket so gets about as many n-grams as two batches hold
    tallies: dict[int, np.ndarray] = {}
    back: dict[int, DataFrame] = {}

    def ask(n: int) -> DataFrame:
        def run(home: pa.Table, sums: pa.Table | None = None) -> pa.Table:
            batch = Batch(home, sums, n)
            keys, adds = batch.keys[n].astype(np.int64), batch.ask(n)
            buckets, starts = np.unique((keys >> (KEY_BITS - bits)).astype(np.int32), return_index=True)
            ends = [*starts[1:], len(keys)]
            return pa.table({
                "batch": pa.array([home["batch"][0].as_py()] * len(buckets), pa.int64()), "bucket": buckets,
                "keys": pa.array([packed(np.diff(keys[i:j], prepend=0)) for i, j in zip(starts, ends)], pa.binary()),
                "sums": pa.array([packed(adds[i:j]) for i, j in zip(starts, ends)], pa.binary())})

        batches = homes.drop("rows").groupBy("batch")
        asked = "batch bigint, bucket int, keys binary, sums binary"
        if n == ORDER:
            return batches.applyInArrow(lambda home: run(home), asked)
        return batches.cogroup(back[n + 1].groupBy("batch")).applyInArrow(lambda home, sums: run(home, sums), asked)

    for n in range(ORDER, 0, -1):
        sums = stored(ask(n).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
            sum_buckets, "batch bigint, bucket int, size int, sums binary, tally array<bigint>"), "n-gram-sums")
        tallies[n] = np.array([x or 0 for x in sums.agg(*[F.sum(F.col("tally")[i]) for i in range(6)]).first()])
        back[n] = sums.select("batch", F.lit(n).alias("level"), "bucket", "size", "sums")

    def finish(home: pa.Table, sums: pa.Table) -> pa.Table:
        rows = pa.ipc.open_stream(home["rows"][0].as_py()).read_all()
        return rows.append_column("disorder", pa.array(Batch(home, sums).disorder(tallies)))

    fields = [f for f in docs.schema.fields if f.name != "text"]
    return homes.groupBy("batch").cogroup(reduce(DataFrame.unionByName, back.values()).groupBy("batch")).applyInArrow(
        finish, StructType([*fields, StructField("disorder", DoubleType())]))
