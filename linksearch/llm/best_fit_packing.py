"""Pack token sequences so that as few as possible are needed.

Documents are tokenized and cut into pieces of at most one sequence.  Best-fit
decreasing (the longest piece goes to the fullest sequence that can hold it) is
planned over the histogram of lengths: pieces of one length are alike, and so
are sequences with the same room left.  The plan's size depends on the
sequence length, not on the number of documents.  Each piece then takes its
planned slot by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksearch.llm.common import number_within
from linksearch.llm.token_ids import id_encoder
from linksearch.session import stored
from linksearch.sources.tables import read_table

PLAN = "length int, first bigint, last bigint, each int, sequence bigint, place int"


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` of lengths up to ``capacity``.

    Each row (length, first, last, each, sequence, place) gives slots to the
    pieces of that length with the ranks first to last: ``each`` to a sequence,
    from ``sequence`` on, the first of them at ``place``.
    """
    rooms: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, how many)
    plan, made = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 1
        while left:
            room = min((r for r in rooms if r >= length), default=None)
            if room is None:
                room, many = capacity, -(-left // (capacity // length))
                rooms[room] = [(made, many)]
                made += many
            first, many = rooms[room].pop()
            each = room // length
            taken = min(left, many * each)
            plan.append((length, rank, rank + taken - 1, each, first, capacity - room))
            full, more = divmod(taken, each)
            used = full + (more > 0)
            for run, left_over in (((first, full), room - each * length), ((first + full, int(more > 0)), room - more * length),
                                   ((first + used, many - used), room)):
                if run[1] and left_over:
                    rooms.setdefault(left_over, []).append(run)
            if not rooms[room]:
                del rooms[room]
            left, rank = left - taken, rank + taken
    return plan


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: every text's ids and ``end_id``, cut every ``capacity`` tokens.

    ``ids`` holds little-endian 32-bit numbers.  A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end, step = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_encoder(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                rows += [(doc_id, at // step, at // 4, min(len(ids) - at, step) // 4, ids[at:at + step])
                         for at in range(0, len(ids), step)]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length int, ids binary")


def pack_best_fit(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every piece of every text of ``docs`` (doc_id, text) in a sequence.

    Returns the columns of :func:`token_pieces` with ``sequence_id`` and
    ``offset``, the piece's place in its sequence.  Sequences have no gaps.
    Rows that share a doc_id are packed each for itself; an empty table gives no
    rows.  The histogram and the plan are all that the driver holds.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, end_id).withColumn(
        "_row", F.monotonically_increasing_id()), "pieces")
    counts = dict(pieces.groupBy("length").count().collect())
    plan = spark.createDataFrame(plan_slots(counts, capacity), PLAN)
    ranked = number_within(pieces.select("length", "doc_id", "piece", "_row"), "length", ["doc_id", "piece", "_row"], "_rank")
    slots = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & F.col("_rank").between(F.col("first"), F.col("last")))
    nth = F.col("_rank") - F.col("first")
    placed = slots.select("_row", (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                          (F.col("place") + nth % F.col("each") * plan["length"]).cast("bigint").alias("offset"))
    return pieces.join(placed, "_row").drop("_row")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents table for training; ids are given as their checksum.

    The tokenizer folder defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack_best_fit(read_table(spark, data_dir, "documents"), f"{folder}/word_bpe_49k.json")
    return packed.select("doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
