"""Token counts with a persistent cache keyed by content and tokenizer.

Texts are reduced to SHA-256 digests and joined to counts stored by earlier runs
for the same tokenizer file.  Only distinct texts without a stored count are
encoded, and their counts are appended to the cache.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksearch.llm.common import stored
from linksearch.session import work_path
from linksearch.sources.tables import read_table

CACHE_SCHEMA = "digest string, tokenizer string, n_tokens bigint"
#: How byte-level tokenizers cut a text before they join bytes.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Ids by the bytes they stand for, if the file is a plain byte-level tokenizer whose ids follow its merges.

    Such files write printable bytes as themselves and the others as the
    characters from 256 on.
    """
    file = json.loads(tokenizer_json)
    model, cut = file["model"], file["pre_tokenizer"] or {}
    if file["normalizer"] or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut.get("use_regex", True):
        return None
    vocab = model["vocab"]
    merged = [vocab.get("".join(m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    names = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"] for t in file["added_tokens"]}
    if model.get("ignore_merges") or None in merged or merged != sorted(merged) or set(names) - set(vocab):
        return None
    return {bytes(names[c] for c in token): i for token, i in vocab.items() if token not in special}


@lru_cache(maxsize=1)  # one tokenizer for all tasks of a worker process
def token_counter(tokenizer_json: str) -> Callable[[str], int]:
    """A function that counts the tokens of a text as the tokenizer library does.

    For byte-level files, tiktoken finds the same tokens several times faster;
    what it can't cut, such as millions of spaces, goes to the library.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each thread would hold memory; Spark runs the tasks
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(text: str) -> int:
        return len(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0])

    ranks = byte_ranks(tokenizer_json)
    added = tokenizer.get_added_tokens_decoder()
    if ranks is None or any(t.lstrip or t.rstrip or t.single_word for t in added.values()):
        return count
    fast = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                             special_tokens={t.content: i for i, t in added.items()})

    def count_fast(text: str) -> int:
        try:
            return len(fast.encode(text, allowed_special="all"))
        except ValueError:
            return count(text)

    return count_fast


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens for every whole text of ``docs`` (doc_id, text).

    Null counts as empty, with 0 tokens.  No special tokens are added; those
    that a text spells out count as the library reads them.  ``cache_path`` is
    a folder of stored counts, made if missing; a run appends to it, and a
    count that two runs stored at once is the same in both.
    """
    spark = docs.sparkSession
    content = Path(tokenizer_file).read_text(encoding="utf-8")
    version = hashlib.sha256(content.encode()).hexdigest()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    digests = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.sha2(text, 256).alias("digest"),
                                 F.octet_length(text).cast("bigint").alias("n_bytes")), "digests")

    def cached() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)

    misses = digests.groupBy("digest").agg(F.min("doc_id").alias("_holder")).join(
        cached(), "digest", "left_anti").hint("shuffle_hash")  # hashes ids, so that texts are not sorted
    shared = spark.sparkContext.broadcast(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(shared.value)
        for batch in batches:
            yield pa.record_batch({"digest": batch["digest"],
                                   "tokenizer": pa.array([version] * len(batch), pa.string()),
                                   "n_tokens": pa.array([count(t.as_py()) for t in batch["_text"]], pa.int64())})

    holders = docs.select(F.col("doc_id").alias("_id"), text.alias("_text"))
    (holders.join(misses, F.col("_id").eqNullSafe(F.col("_holder"))).where(F.sha2("_text", 256) == F.col("digest"))
     .select("digest", "_text").mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path))
    counts = stored(cached().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")), "counts")
    return digests.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, data_dir: str, cache_path: str | None = None,
                    tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Count the tokens of the documents table and mark texts of more than ``limit``.

    The tokenizer folder defaults to the environment variable TOKENIZER_DIR.
    Without ``cache_path`` the cache starts empty.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(read_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json",
                          cache_path or work_path(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
