"""Near-duplicate classes by order MinHash, checked by banded alignment.

A text is a row of overlapping five-word shingles, each labelled with how often
it occurred before.  For every hash function, the few smallest labelled shingles
are kept in text order and hashed to one key, so two texts meet only if they
share these shingles in the same order.  Texts that meet are aligned, and those
that keep 80% of their shingles in order are linked.  A class is a connected
group of links.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksearch.llm.common import keep_rows, stored
from linksearch.session import settled
from linksearch.sources.tables import read_table

SHINGLE = 5
KEPT = 3  # smallest shingles per hash function
FUNCTIONS = 12  # texts with similarity 0.8 miss each other about twice in 10,000 pairs
SEEDS = np.random.default_rng(20).integers(1, 1 << 63, (FUNCTIONS, 1), np.uint64)
#: Longer keys split large groups; texts with similarity 0.8 miss each other there twice in 100,000 pairs.
LONG_KEPT = 6
LONG_SEEDS = np.random.default_rng(21).integers(1, 1 << 63, (36, 1), np.uint64)
BLOCK = 256  # texts of a group that one task compares; groups of more are split first
ODD = np.uint64(0x9E3779B97F4A7C15)
#: Characters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words, or of the whole text if it is shorter."""
    width = min(SHINGLE, len(words))
    if not width:
        return np.zeros(0, np.uint64)
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = out * ODD + words[i:len(words) - width + 1 + i].astype(np.uint64) + np.uint64(1)
    return mix(out)


def order_keys(parts: np.ndarray, seeds: np.ndarray = SEEDS, most: int = KEPT) -> np.ndarray:
    """One key per hash function from the ``most`` smallest shingles of a text."""
    order = parts.argsort(kind="stable")
    s = parts[order]
    first = np.concatenate(([True], s[1:] != s[:-1]))
    if not first.all():  # label repeats with their number
        at = np.arange(len(s))
        earlier = np.zeros(len(s), np.uint64)
        earlier[order] = at - np.maximum.accumulate(np.where(first, at, 0))
        parts = mix(parts + earlier * ODD)
    kept = min(most, len(parts))
    ranks = mix(parts ^ seeds)
    where = np.sort(np.argpartition(ranks, kept - 1, axis=1)[:, :kept], axis=1)
    key = seeds[:, 0].copy()
    for i in range(kept):
        key = mix(key * ODD + parts[where[:, i]])
    return key.view(np.int64)


def in_order(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence of ``a`` and ``b`` near the diagonal.

    Matches more than ``band`` places apart do not count.  A row of the
    alignment is one arbitrary-length integer with a bit per element of ``a``.
    """
    n = min(len(a), len(b))
    apart = np.flatnonzero(a[:n] != b[:n])
    head = int(apart[0]) if len(apart) else n
    a, b = a[head:], b[head:]
    n = min(len(a), len(b))
    apart = np.flatnonzero(a[len(a) - n:][::-1] != b[len(b) - n:][::-1])
    tail = int(apart[0]) if len(apart) else n
    a, b = a[:len(a) - tail].tolist(), b[:len(b) - tail].tolist()
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    window = (1 << 2 * band + 1) - 1
    row = full
    for j, x in enumerate(b):
        match = places.get(x, 0)
        if match:
            match &= window << j - band if j >= band else window >> band - j
            hit = row & match
            row = (row + hit | row - hit) & full
    return head + tail + len(a) - row.bit_count()


def similar(a: np.ndarray, b: np.ndarray, kinds_a: np.ndarray, kinds_b: np.ndarray, threshold: float) -> bool:
    """Whether two rows of shingles share ``threshold`` of all their shingles in the same order.

    ``kinds_a`` and ``kinds_b`` are their different shingles, sorted.
    """
    least = ceil(threshold * (len(a) + len(b)) / (1 + threshold) - 1e-9)
    repeats = len(a) - len(kinds_a)
    if min(len(a), len(b)) < least or len(np.intersect1d(kinds_a, kinds_b, assume_unique=True)) < least - repeats:
        return False
    return in_order(a, b, len(a) + len(b) - 2 * least) >= least


def split_words(text: str) -> list[bytes]:
    """The lower-cased words of ``text``; each character of a script without spaces is a word."""
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", text)
    return text.lower().encode("utf-8", "replace").split()


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, digest of the words, order keys and 32-bit word codes of each text.

    Texts of a single shingle have no keys, as only equal ones are similar.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, keys, codes = [], [], []
            for text in batch["text"]:
                words = split_words(text.as_py() or "")
                digests.append(hashlib.blake2b(b" ".join(words), digest_size=16).digest())
                word = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
                keys.append(order_keys(shingles(word)) if len(words) > SHINGLE else None)
                codes.append(word.tobytes())
            yield pa.record_batch({"doc_id": batch["doc_id"], "digest": pa.array(digests, pa.binary()),
                                   "keys": pa.array(keys, pa.list_(pa.int64())),
                                   "codes": pa.array(codes, pa.binary())})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, digest binary, keys array<bigint>, codes binary")


def confirm(pairs: DataFrame, threshold: float) -> DataFrame:
    """class_a and class_b of the ``pairs`` (class_a, class_b, _x, _y) whose word codes ``_x`` and ``_y`` are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}  # a text stands in many pairs
            alike = []
            for x, y in zip(batch["_x"], batch["_y"]):
                x, y = x.as_py(), y.as_py()
                for text in (x, y):
                    if text not in read:
                        parts = shingles(np.frombuffer(text, np.uint32))
                        read[text] = parts, np.unique(parts)
                (a, kinds_a), (b, kinds_b) = read[x], read[y]
                alike.append(similar(a, b, kinds_a, kinds_b, threshold))
            yield batch.select(["class_a", "class_b"]).filter(pa.array(alike, pa.bool_()))

    return pairs.select("class_a", "class_b", "_x", "_y").mapInArrow(run, "class_a bigint, class_b bigint")


def central_pairs(held: DataFrame, codes: DataFrame) -> DataFrame:
    """Each text of a group with the group's most central one."""
    central = F.struct("near", F.xxhash64("doc_id"))
    pivots = stored(held.groupBy("key").agg(F.max_by("doc_id", central).alias("b"),
                                            F.max_by("class_id", central).alias("class_b")), "pivots")
    pairs = held.join(pivots, "key").where("class_id != class_b").select(
        F.col("doc_id").alias("a"), "b", F.col("class_id").alias("class_a"), "class_b").distinct()
    return pairs.join(codes.toDF("a", "_x"), "a").join(codes.toDF("b", "_y"), "b")


def split_large(groups: DataFrame, codes: DataFrame) -> DataFrame:
    """``groups`` (key, doc_id, size) with those of more than ``BLOCK`` texts replaced by groups of longer keys.

    Texts that have only a passage in common seldom share a longer key, and
    similar texts share at least one of so many.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [order_keys(shingles(np.frombuffer(c.as_py(), np.uint32)), LONG_SEEDS, LONG_KEPT) for c in batch["codes"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "keys": pa.array(keys, pa.list_(pa.int64()))})

    crowded = groups.where(F.col("size") > BLOCK).select("doc_id").distinct()
    longer = stored(codes.join(crowded, "doc_id", "left_semi").select("doc_id", "codes").mapInArrow(
        run, "doc_id bigint, keys array<bigint>").select("doc_id", F.explode("keys").alias("key")), "long-keys")
    sizes = longer.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return stored(groups.where(F.col("size") <= BLOCK).select("key", "doc_id", "size").unionByName(
        longer.join(sizes, "key")), "split-groups")


def mixed_groups(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``groups`` that hold several classes, with the class of each text."""
    held = groups.join(classes, "doc_id")
    mixed = held.groupBy("key").agg(F.min("class_id").alias("_lo"), F.max("class_id").alias("_hi"))
    return stored(held.join(mixed.where("_lo < _hi").select("key"), "key", "left_semi"), "mixed-groups")


def drawn_pairs(held: DataFrame, codes: DataFrame, first: int, last: int, threshold: float) -> DataFrame:
    """Each text of a group with the texts drawn as numbers ``first`` to ``last`` of the group, by hash.

    A text only meets those drawn before it, so further draws repeat no pair,
    and two texts meet in the smallest group they share.  Texts whose lengths
    alone rule out ``threshold`` do not meet.  Blocks of a large group go to
    different tasks, each with the drawn texts.
    """
    groups_of = held.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("size", "key"))).alias("_in"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    # Groups of no more than ``first`` texts have been compared in full.
    rows = held.where(F.col("size") > first).join(groups_of, "doc_id").join(codes, "doc_id").select(
        "key", "size", "_in", draw.alias("_draw"), "doc_id", "class_id", "codes",
        F.floor(draw * F.col("size") / F.lit(1 << 30)).alias("_number"))
    texts = rows.select("key", "size", F.floor(F.col("_number") / BLOCK).alias("_block"), "_in", "_draw", "doc_id",
                        F.col("class_id").alias("class_a"), F.col("codes").alias("_x"))
    drawn = rows.where(F.col("_number").between(first, last)).select(
        F.col("key").alias("_key"), F.explode(F.sequence(F.floor(F.col("_number") / BLOCK), F.floor(F.col("size") / BLOCK)))
        .alias("_to"), F.col("_in").alias("_also"), F.col("_draw").alias("_from"), F.col("doc_id").alias("b"),
        F.col("class_id").alias("class_b"), F.col("codes").alias("_y"))
    smallest = F.array_intersect("_in", "_also")[0]["key"] == F.col("key")
    long_x, long_y = (F.greatest(F.octet_length(c) / 4 - (SHINGLE - 1), F.lit(1)) for c in ("_x", "_y"))
    close = F.least(long_x, long_y) >= F.greatest(long_x, long_y) * threshold - 1e-6
    return texts.join(drawn, (F.col("key") == F.col("_key")) & (F.col("_block") == F.col("_to"))).where(
        (F.col("class_a") != F.col("class_b")) & close & (F.struct("_draw", "doc_id") > F.struct("_from", "b")) & smallest)


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For undirected ``edges`` (class_a, class_b), each node that a smaller one reaches, and the smallest.

    Every round hangs each node on its smallest neighbour, then moves the
    remaining edges to the nodes hung on, until no edge joins two nodes.
    """
    hung: DataFrame | None = None
    ends = [F.greatest("class_a", "class_b").alias("node"), F.least("class_a", "class_b").alias("root")]
    edges = edges.select(*ends).where("node > root").distinct()
    while True:
        edges = stored(edges, "edges")
        if edges.isEmpty():
            return hung if hung is not None else edges
        step = stored(edges.groupBy("node").agg(F.min("root").alias("root")), "hung")
        up = step.toDF("_node", "_root")

        def move(frame: DataFrame, column: str) -> DataFrame:
            return frame.join(up, frame[column] == up["_node"], "left").withColumn(
                column, F.coalesce("_root", column)).drop("_node", "_root")

        moved = move(move(edges, "node"), "root")
        edges = moved.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")) \
            .where("node > root").distinct()
        hung = stored(step if hung is None else move(hung, "root").unionByName(
            step.join(hung.select("node"), "node", "left_anti")), "roots")


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id, class_id and kept for every row of ``docs`` (doc_id, text).

    ``class_id`` is the smallest doc_id of the class, whose document stays.
    Case and white space do not count; texts without words, null ones too, are
    one class.  Equal texts are joined first and compared once.

    Texts that share a key form a group.  First, all texts of a group are compared
    with its most central one, which has the most neighbours in all its groups, as
    an original has among its edited copies.  Large groups that still hold several
    classes are split by longer keys.  The texts of all mixed groups then meet 16,
    256, 4096 ... of their group, drawn by hash, each pair once, until every pair
    of different classes that share a group has been compared.
    """
    return settled(docs.sparkSession, lambda: _classes(docs, threshold), "near-duplicates")


def _classes(docs: DataFrame, threshold: float) -> DataFrame:
    texts = stored(sketch(docs), "sketches")
    copies = stored(texts.groupBy("digest").agg(F.min("doc_id").alias("first")), "copies")
    distinct = texts.join(copies, texts["doc_id"].eqNullSafe(copies["first"]), "left_semi")
    entries = stored(distinct.where("doc_id IS NOT NULL").select("doc_id", F.explode("keys").alias("key")), "entries")
    shared = stored(entries.groupBy("key").agg(F.min("doc_id").alias("_lo"), F.max("doc_id").alias("_hi"),
                                               F.count(F.lit(1)).alias("size"))
                    .where("_lo < _hi").select("key", "size"), "shared-keys")
    groups = stored(entries.join(shared, "key"), "groups")
    # The class of each text that has neighbours, and how many it has.
    classes = stored(groups.groupBy("doc_id").agg(F.sum("size").alias("near"))
                     .withColumn("class_id", F.col("doc_id")), "classes")
    codes = stored(texts.join(classes, "doc_id", "left_semi").select("doc_id", "codes"), "codes")

    def linked(pairs: DataFrame) -> DataFrame:
        links = stored(confirm(pairs, threshold).distinct(), "links")
        if links.isEmpty():
            return classes
        roots = smallest_reachable(links)
        return stored(classes.join(roots, classes["class_id"] == roots["node"], "left").select(
            "doc_id", "near", F.coalesce("root", "class_id").alias("class_id")), "classes")

    classes = linked(central_pairs(groups.join(classes, "doc_id"), codes))
    held = mixed_groups(groups, classes)
    if not held.where(F.col("size") > BLOCK).isEmpty():
        groups = split_large(held, codes)
        held = mixed_groups(groups, classes)
    first, last = 0, 15
    while not held.where(F.col("size") > first).isEmpty():
        classes = linked(drawn_pairs(held, codes, first, last, threshold))
        held = mixed_groups(groups, classes)
        first, last = last + 1, 16 * last + 15
    named = stored(copies.join(classes, copies["first"] == classes["doc_id"], "left").select(
        "digest", F.coalesce("class_id", "first").alias("class_id")), "class-names")
    return texts.select("doc_id", "digest").join(named, "digest").select(
        "doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, one document of each class."""
    return keep_rows(docs, near_duplicates(docs).where("kept").select("doc_id"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the documents table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
