"""Pack documents into padded batches with as little padding as possible.

Lengths are tokens of the model's tokenizer.  Texts longer than the longest
sequence are cut, between tokens, into full-length pieces and a remainder.  Dynamic programming over the histogram of piece lengths chooses the
padded lengths (buckets) that waste the fewest tokens, and each bucket's pieces
fill batches of a fixed token budget.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksearch.llm.common import number_within, stored
from linksearch.llm.token_counts import count_tokens
from linksearch.session import work_path
from linksearch.sources.tables import read_table


def bucket_lengths(counts: np.ndarray, buckets: int) -> list[int]:
    """Padded lengths that minimise total padding, ascending.

    ``counts[n]`` is the number of sequences of length n.  The cost of padding
    lengths i+1..j to j is j * (how many) - (their tokens), so one row of the
    recurrence is a vector minimum.
    """
    top = len(counts) - 1
    lengths = np.arange(top + 1, dtype=np.float64)
    many, tokens = np.cumsum(counts, dtype=np.float64), np.cumsum(counts * lengths)
    best = np.where(lengths > 0, np.inf, 0.0)
    cuts = []
    for _ in range(min(buckets, top)):
        row, cut = best.copy(), np.arange(top + 1)
        for j in range(1, top + 1):
            cost = best[:j] + j * (many[j] - many[:j]) - (tokens[j] - tokens[:j])
            i = int(cost.argmin())
            if cost[i] < row[j]:
                row[j], cut[j] = cost[i], i
        best = row
        cuts.append(cut)
    ends, j = [], top
    for cut in reversed(cuts):
        if j > 0 and cut[j] < j:
            ends.append(j)
            j = int(cut[j])
    return ends[::-1]


def pack(docs: DataFrame, max_length: int = 2048, buckets: int = 12,
         batch_tokens: int = 65536, tokenizer_file: str | None = None, cache_path: str | None = None) -> DataFrame:
    """Assign every part of every text of ``docs`` (doc_id, text) to a padded batch.

    Returns one row per piece: doc_id, piece (from 0), token_start, n_tokens,
    bucket (padded length) and batch (from 0 within its bucket).  The piece holds
    the tokens from ``token_start`` on of the whole text's encoding.  A batch holds
    ``batch_tokens // bucket`` pieces.  A null or empty text gives one row whose
    bucket and batch are null.  Repeated rows are packed as often as they occur.
    The histogram that reaches the driver has at most ``max_length`` rows.

    ``tokenizer_file`` defaults to byte_bpe_50k.json in the folder that the
    environment variable TOKENIZER_DIR names.  ``cache_path`` is a folder of token
    counts to reuse and extend; without it, every distinct text is encoded.
    """
    counted = count_tokens(docs, tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json",
                           cache_path or work_path(docs.sparkSession, "token-cache"))
    n = F.col("n_tokens")
    last = F.greatest(F.ceil(n / F.lit(max_length)) - 1, F.lit(0))
    starts = counted.select("doc_id", n.alias("_n"), F.posexplode(F.sequence(F.lit(0), last)))
    start = F.col("pos").cast("bigint") * max_length
    pieces = stored(starts.select(
        "doc_id", F.col("pos").alias("piece"), start.alias("token_start"),
        F.least(F.lit(max_length), F.col("_n") - start).cast("int").alias("n_tokens")), "pieces")
    counts = np.zeros(max_length + 1)
    for length, many in pieces.where("n_tokens > 0").groupBy("n_tokens").count().collect():
        counts[length] = many
    ends = bucket_lengths(counts[: int(counts.nonzero()[0].max(initial=0)) + 1], buckets)
    fits = F.when(F.col("n_tokens") > 0, F.array_min(F.filter(
        F.array(*map(F.lit, ends or [0])), lambda end: end >= F.col("n_tokens"))))
    placed = number_within(pieces.withColumn("bucket", fits), "bucket",
                           ["n_tokens", "doc_id", "piece"], "_place")
    per_batch = F.floor(F.lit(batch_tokens) / F.greatest("bucket", F.lit(1)))
    batch = F.floor((F.col("_place") - 1) / F.greatest(per_batch, F.lit(1)))
    return placed.select("doc_id", "piece", "token_start", "n_tokens", "bucket",
                         F.when(F.col("bucket").isNotNull(), batch).alias("batch"))


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table."""
    return pack(read_table(spark, data_dir, "documents"))
