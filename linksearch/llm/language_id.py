"""Language identification in two steps: the family first, then the language within it.

Texts are seen as hashed letter trigrams.  A naive Bayes model picks the
language family; within the family, linear support vector machines, one for each
pair of languages, vote.  Both are fitted on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linksearch.sources.tables import read_table

#: ISO 639 codes by family. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "fy", "lb"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "cs", "sk", "pl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
}
UNKNOWN = "und"
HASH_BITS = 12
SLOTS = 1 << HASH_BITS
CHUNK = 1 << 20  # code points hashed at once, so that memory does not grow with a text
#: ASCII characters that are no letters become a space.
FOLD = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Hash slots of the byte trigrams of ``text``, lower-cased, runs of non-letters as one space."""
    for at in range(0, len(text), CHUNK):
        raw = f" {text[at:at + CHUNK].lower()} ".encode("utf-8", "replace")
        s = FOLD[np.frombuffer(raw, np.uint8)]
        s = s[np.concatenate(([True], (s[1:] != 32) | (s[:-1] != 32)))].astype(np.uint32)
        if len(s) > 2:
            yield (s[:-2] * np.uint32(0x9E3779B1) + s[1:-1] * np.uint32(0x85EBCA77)
                   + s[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - HASH_BITS)


@dataclass
class LanguageModel:
    families: list[list[str]]
    log_odds: np.ndarray  # slots x families: log probability of a trigram in each family
    pairs: dict[tuple[str, str], tuple[np.ndarray, float]]  # weights and bias; positive for the first

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of the whole text and a confidence from 0 to 1."""
        if not self.families or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        counts = np.zeros(SLOTS)
        for slots in trigrams(text):
            counts += np.bincount(slots, minlength=SLOTS)
        odds = counts @ self.log_odds
        share = np.exp(odds - odds.max())
        family, sure = self.families[int(odds.argmax())], float(share.max() / share.sum())
        votes = {lang: [0, 0.0] for lang in family}
        frequency = counts / counts.sum()
        margins = {}
        for first, second in combinations(family, 2):
            weights, bias = self.pairs[first, second]
            margin = float(frequency @ weights + bias)
            margins[first, second], margins[second, first] = margin, -margin
            votes[first if margin > 0 else second][0] += 1
            votes[first][1] += margin
            votes[second][1] -= margin
        best = max(family, key=lambda lang: votes[lang])
        least = min((margins[best, other] for other in family if other != best), default=20.0)
        return best, sure / (1 + float(np.exp(-2 * np.clip(least, -20, 20))))


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, passes: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine, by coordinate ascent on the dual problem."""
    inner = x @ x.T
    alpha, margin = np.zeros(len(y)), np.zeros(len(y))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(y)):
            new = min(max(alpha[i] - (y[i] * margin[i] - 1) / max(inner[i, i], 1e-12), 0.0), cost)
            if new != alpha[i]:
                margin += (new - alpha[i]) * y[i] * inner[i]
                alpha[i] = new
    return (alpha * y) @ x


def fit_model(langs: list[str], counts: np.ndarray) -> LanguageModel:
    """Fit from one row of trigram counts per labelled text."""
    family_of = {lang: name for name, members in FAMILIES.items() for lang in members}
    groups: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        groups.setdefault(family_of.get(lang, lang), []).append(lang)
    families = list(groups.values())
    of = np.array(langs)
    sums = np.array([counts[np.isin(of, f)].sum(axis=0) + 0.5 for f in families]).reshape(-1, SLOTS)
    log_odds = np.log(sums / sums.sum(axis=1, keepdims=True)).T
    frequency = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    pairs = {}
    for family in families:
        for first, second in combinations(family, 2):
            x, y = frequency[np.isin(of, (first, second))], None
            y = np.where(of[np.isin(of, (first, second))] == first, 1.0, -1.0)
            centre = x.mean(axis=0)
            scale = 1 / max(float(np.linalg.norm(x - centre, axis=1).mean()), 1e-9)
            weights = np.hstack([(x - centre) * scale, np.ones((len(x), 1))])
            w = fit_svm(weights, y)
            pairs[first, second] = (w[:-1] * scale, float(w[-1] - centre @ w[:-1] * scale))
    return LanguageModel(families, log_odds, pairs)


def learn_languages(labelled: DataFrame, sample: int = 2000) -> LanguageModel:
    """Fit on ``labelled`` (text, lang), on about ``sample`` different texts in equal parts per language.

    Rows without a language or a letter are left out, and copies count once.
    Each language gives at least 20 texts if it has them.  Texts are chosen by
    their hash, so a rerun chooses the same.
    """
    known = labelled.select("text", "lang", F.xxhash64("text").alias("_hash")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    different = known.select("lang", "_hash").distinct()
    sizes = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}
    each = max(20, sample // max(len(sizes), 1))
    # A few times as many as needed are drawn first, so that no task ranks all texts of a language.
    draw = F.pmod("_hash", F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(4 * each / size)).otherwise(share)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(draw, "_hash"))
    chosen = different.where(draw < share).withColumn("_place", place).where(F.col("_place") <= each).drop("_place")
    texts = known.join(F.broadcast(chosen), ["lang", "_hash"]).groupBy("lang", "_hash").agg(F.min("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [sum((np.bincount(s, minlength=SLOTS) for s in trigrams(t.as_py())), np.zeros(SLOTS))
                    for t in batch["text"]]
            yield pa.record_batch({"lang": batch["lang"].cast(pa.string()), "counts": pa.array(
                [r.astype(np.float32).tobytes() for r in rows], pa.binary())})

    rows = texts.select("lang", "text").mapInArrow(count, "lang string, counts binary").collect() if sizes else []
    rows.sort(key=lambda r: (r["lang"], bytes(r["counts"])))
    counts = np.array([np.frombuffer(r["counts"], np.float32) for r in rows], np.float64)
    return fit_model([r["lang"] for r in rows], counts.reshape(-1, SLOTS))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score for every whole text of ``docs`` (doc_id, text).

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no
    letter, or where the model learned no language.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"],
                                   "lang_pred": pa.array([f[0] for f in found], pa.string()),
                                   "score": pa.array([f[1] for f in found], pa.float64())})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of the labelled ones.

    ``held_out`` marks the documents whose labels the model never saw.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
