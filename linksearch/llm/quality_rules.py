"""Quality rules: word statistics and per-language bands for spelling and word order.

A modified Kneser-Ney model of character n-grams is counted by Spark over all
documents of each language and kept as sorted key arrays.  Documents whose
perplexity lies far below the usual for their language (repetition, tables of
one symbol) or far above (garbled text) are rejected.  Correctly spelled words
in no sensible order are found by a model of word trigrams, which grows with
the documents and stays distributed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksearch.llm.common import keep_rows
from linksearch.llm.word_order import add_disorder
from linksearch.sources.tables import read_table

ORDER = 4
BITS = 6  # a character is one of 64 symbols, so a language has at most 2**24 n-grams
CHUNK = 1 << 20
WINDOW = 64  # n-grams that are taken to be in one language
SPACES = b" \t\n\v\f\r"
MARKS = b"#*$%&|<>"


def _symbol(b: int) -> int:
    """0 white space, 1-26 letters, 27 digits, 28 sentence marks, 29 rare signs, 30 other ASCII, 32+ other bytes."""
    c = chr(b)
    if b > 127:
        return 32 + b % 32
    if c.isalpha():
        return ord(c.lower()) - 96
    if b <= 32:
        return 0
    return 27 if c.isdigit() else 28 if c in ".,;:!?'\"()-" else 29 if b in MARKS else 30


SYMBOLS = np.array([_symbol(b) for b in range(256)], np.int32)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Keys of the character n-grams of ``text``; runs of white space or of rare signs count as one."""
    for at in range(0, len(text), CHUNK):
        s = SYMBOLS[np.frombuffer(f" {text[at:at + CHUNK]} ".encode("utf-8", "replace"), np.uint8)]
        s = s[np.concatenate(([True], (s[1:] != s[:-1]) | ((s[1:] != 0) & (s[1:] != 29))))]
        if len(s) >= ORDER:
            key = np.zeros(len(s) - ORDER + 1, np.int32)
            for i in range(ORDER):
                key = (key << BITS) | s[i:len(s) - ORDER + 1 + i]
            yield key


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """lang, ngram and n over all texts of ``docs`` (lang, text); each task sums before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        held: dict[str, int] = {}
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def settle(lang: str) -> None:
            new = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
            held[lang] = 0
            sums[lang] = _merge([sums[lang], new]) if lang in sums else new

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                for keys in ngrams(text.as_py()):
                    waiting.setdefault(lang, []).append(keys)
                    held[lang] = held.get(lang, 0) + len(keys)
                    if sum(held.values()) > 2 * CHUNK:
                        settle(max(held, key=held.get))
        for lang in list(waiting):
            settle(lang)
        for lang, (keys, n) in sums.items():
            yield pa.record_batch({"lang": pa.array([lang] * len(keys), pa.string()),
                                   "ngram": pa.array(keys, pa.int32()), "n": pa.array(n, pa.int64())})

    texts = docs.select(F.coalesce(F.col("lang"), F.lit("")).alias("lang"), "text").where("text != ''")
    counted = texts.mapInArrow(count, "lang string, ngram int, n bigint")
    return counted.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


class KneserNey:
    """Interpolated modified Kneser-Ney probabilities for one language.

    For each order it holds the n-gram keys in sorted order beside their log
    probabilities, and the context keys beside the log weight of the next lower
    order, which scores n-grams that were never counted.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        levels = [(keys, counts.astype(np.float64))]
        for order in range(ORDER - 1, 0, -1):  # how many symbols precede each shorter n-gram
            keys, counts = np.unique(levels[0][0] & ((1 << BITS * order) - 1), return_counts=True)
            levels.insert(0, (keys, counts.astype(np.float64)))
        self.grams: list[tuple[np.ndarray, np.ndarray]] = []
        self.contexts: list[tuple[np.ndarray, np.ndarray]] = []
        for order, (keys, counts) in enumerate(levels, 1):
            seen = [np.count_nonzero(counts == k) for k in range(5)]
            y = seen[1] / max(seen[1] + 2 * seen[2], 1)
            cut = np.array([0.0, *(min(max(k - (k + 1) * y * seen[k + 1] / seen[k], 0.1), k - 0.1)
                                   if seen[k] else 0.5 for k in (1, 2, 3))])
            discount = cut[np.minimum(counts, 3).astype(int)]
            contexts, of = np.unique(keys >> BITS, return_inverse=True)
            total = np.bincount(of, counts)
            rest = np.bincount(of, discount) / total
            lower = np.exp(self.log_probability(keys & ((1 << BITS * (order - 1)) - 1), order - 1))
            self.grams.append((keys, np.log((counts - discount) / total[of] + rest[of] * lower)))
            self.contexts.append((contexts, np.log(rest)))
        self._row = self._after = None  # made where texts are scored, so that the model stays small to send
        #: Mean log perplexity over the counted text.
        self.usual = -float(levels[-1][1] @ self.log_probability(levels[-1][0])) / levels[-1][1].sum()

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """:meth:`log_probability` for long texts, from a table of every symbol after each context that was counted."""
        if self._row is None:
            contexts = self.contexts[-1][0]
            self._row = np.full(1 << BITS * (ORDER - 1), -1, np.int32)
            self._row[contexts] = np.arange(len(contexts))
            every = (contexts[:, None] << BITS) | np.arange(1 << BITS, dtype=contexts.dtype)
            self._after = self.log_probability(every.ravel())
        row = self._row[keys >> BITS]
        found = self._after[(row << BITS) | (keys & ((1 << BITS) - 1))]
        new = np.flatnonzero(row < 0)
        if len(new):
            found[new] = self.log_probability(keys[new])
        return found

    def log_probability(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Natural log of the probability of each key's last symbol after the others."""
        if order == 0:
            return np.full(len(keys), -BITS * np.log(2))
        known, values = self.grams[order - 1]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        found = values[at]
        missing = np.flatnonzero(known[at] != keys)
        if len(missing):
            rare = keys[missing]
            contexts, weights = self.contexts[order - 1]
            at = np.minimum(np.searchsorted(contexts, rare >> BITS), len(contexts) - 1)
            weight = np.where(contexts[at] == rare >> BITS, weights[at], 0.0)
            found[missing] = weight + self.log_probability(rare & ((1 << BITS * (order - 1)) - 1), order - 1)
        return found


def fit_models(counts: DataFrame) -> dict[str, KneserNey]:
    """One model per language from :func:`count_ngrams`, whose size the symbol set bounds."""
    table = counts.toArrow()
    lang, keys, n = (table[c].to_numpy() for c in ("lang", "ngram", "n"))
    models = {}
    for name in np.unique(lang.astype(str)):
        own = np.flatnonzero(lang == name)
        own = own[keys[own].argsort()]
        models[str(name)] = KneserNey(keys[own], n[own])
    return models


def log_perplexity(text: str, lang: str, models: dict[str, KneserNey], doubt: float = 0.05) -> float | None:
    """Mean negative log probability per character of the whole text.

    A text that is over ``doubt`` above what is usual for its language may be
    mislabelled or switch between languages.  Each of its windows then counts by
    the model that finds it least unusual.
    """
    own, total, n = models.get(lang), 0.0, 0
    for keys in ngrams(text) if own else ():
        costs = -own.lookup(keys) - own.usual
        if costs.mean() > doubt:
            starts = np.arange(0, len(keys), WINDOW)
            total += np.min([np.add.reduceat(-m.lookup(keys) - m.usual, starts)
                             for m in models.values()], axis=0).sum()
        else:
            total += costs.sum()
        n += len(keys)
    return float(total) / n + own.usual if n else None


def word_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, code points in words, rare signs, repeated lines, and words in repeated 8-word windows."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    blanks = len(raw) - len(raw.translate(None, SPACES))
    lines = [line for line in raw.split(b"\n") if line.strip(SPACES)]
    repeated = 0
    if len(words) > 8:
        ids = np.fromiter(map(defaultdict(count(1).__next__).__getitem__, words), np.uint64, len(words))
        window = np.zeros(len(ids) - 7, np.uint64)
        for i in range(8):
            window = window * np.uint64(0x9E3779B97F4A7C15) + ids[i:len(ids) - 7 + i]
        ranked = np.sort(window)
        if (ranked[1:] == ranked[:-1]).any():
            _, of, many = np.unique(window, return_inverse=True, return_counts=True)
            starts = (many[of] > 1).astype(np.int64)
            edge = np.zeros(len(ids) + 1, np.int64)
            edge[:len(starts)] += starts
            edge[8:] -= starts
            repeated = int(np.count_nonzero(edge.cumsum()[:-1]))
    return (len(words), len(text) - blanks, len(raw) - len(raw.translate(None, MARKS)),
            len(lines) - len(set(lines)), repeated)


def score_quality(docs: DataFrame, models: dict[str, KneserNey]) -> DataFrame:
    """``docs`` (doc_id, lang, text) with word statistics and mean log perplexity per character.

    A null text has no words.  Perplexity is null where the text is too short
    for an n-gram or its language has no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                rows.append((*word_statistics(text), log_perplexity(text, lang, shared.value)))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang": batch["lang"], "text": batch["text"], **{
                name: pa.array(c, pa.int64()) for name, c in zip(
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), columns)},
                "log_perplexity": pa.array(columns[5], pa.float64())})

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("lang"), F.lit("")).alias("lang"),
                       F.col("text").cast("string")).mapInArrow(score, (
        "doc_id bigint, lang string, text string, n_words bigint, word_chars bigint, n_symbols bigint, "
        "n_dup_lines bigint, n_repeat_words bigint, log_perplexity double"))


def judge_quality(docs: DataFrame, spread: float = 6.0) -> DataFrame:
    """Apply the word rules and the perplexity bands to ``docs`` (doc_id, lang, text).

    A language's band reaches ``spread`` quartile distances below and above the
    quartiles of its documents' log perplexity, but no less than 0.2 below and
    0.1 above, and further for short texts, whose mean varies more.  Word order is
    judged likewise, but only upwards, from 0.2 above the upper quartile.
    ``base_failed`` marks fewer than 20 words or over 30% of the words in repeated
    windows.  Rows without a language are judged together.  Rows that share a
    doc_id are judged each on its own.
    """
    scored = add_disorder(score_quality(docs, fit_models(count_ngrams(docs))))
    bands = scored.where("n_words >= 20").groupBy("lang").agg(*[
        F.percentile_approx(c, [0.25, 0.5, 0.75], 10000).alias(q) for c, q in (("log_perplexity", "_q"), ("disorder", "_d"))])
    reach = [F.greatest((F.col(q)[i] - F.col(q)[i - 1]) * spread, F.lit(least)).alias(name) for name, q, i, least in (
        ("_down", "_q", 1, 0.2), ("_up", "_q", 2, 0.1), ("_loose", "_d", 2, 0.2))]
    bands = bands.select(F.col("lang").alias("_lang"), "_q", "_d", *reach)
    wider = F.sqrt(1 + 100 / F.greatest("n_words", F.lit(1)))
    low, high = F.col("_q")[0] - F.col("_down") * wider, F.col("_q")[2] + F.col("_up") * wider
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    most = F.col("_d")[2] + F.col("_loose") * wider
    usual = F.coalesce(F.col("log_perplexity").between(low, high), F.lit(True)) & F.coalesce(F.col("disorder") <= most, F.lit(True))
    # One band per language: small enough for every executor.
    return scored.join(F.broadcast(bands), F.col("lang") == F.col("_lang"), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & usual).alias("kept"), "log_perplexity",
        low.alias("low"), high.alias("high"), "disorder", most.alias("most_disorder"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the rows that the rules reject."""
    return keep_rows(docs, judge_quality(docs).where("kept").select("doc_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the documents table."""
    return judge_quality(read_table(spark, data_dir, "documents"))
