"""Secret scans: fixed token patterns, and credential values that are hard to guess.

The patterns find assignments of long values, access keys and hexadecimal runs.
Shorter or odder values that stand in a credential context are judged by how
many guesses they would take: the cheapest way to cut them into common words,
dates, repeats, keyboard walks and brute-force characters.  The documents' own
words, ranked by how often they occur, tell prose from random letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linksearch.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")  # 18 characters at least
HEX = re.compile(r"[0-9a-f]{16,}")
#: Where credentials stand: a name for them, a sign, and a value up to white space or a quote.
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|credentials?|auth)["']?"""
                     r"""[\x20\t]*(?:[:=]|=>)[\x20\t]*(?:"([^"\s]{6,})"|'([^'\s]{6,})'|([^\s"'<>]{6,}))""",
                     re.ASCII | re.IGNORECASE)
#: Words that guessers try first, the likeliest first.
COMMON_WORDS = (
    "password", "pass", "admin", "user", "test", "login", "welcome", "letmein", "master", "secret", "token", "key",
    "example", "changeme", "default", "guest", "root", "dragon", "monkey", "football", "baseball", "iloveyou", "love",
    "sunshine", "princess", "shadow", "superman", "batman", "michael", "jordan", "hunter", "summer", "winter",
    "spring", "autumn", "hello", "world", "freedom", "whatever", "trustno", "ninja", "access", "flower",
    "server", "system", "database", "public", "private", "demo", "sample", "dummy", "placeholder", "your", "here",
    "value", "none", "null", "true", "false", "config", "local", "host", "service", "account", "manager", "support",
    "office", "company", "internet", "computer", "orange", "apple", "cheese", "coffee", "cookie", "pepper", "ginger",
    "tigger", "charlie", "thomas", "george", "jennifer", "jessica", "ashley", "daniel", "andrew", "joshua", "matthew",
    "money", "music", "game", "player", "star", "wars", "blue", "red", "green", "black", "white", "silver", "gold",
)
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qazwsxedcrfvtgbyhnujmikolp", "abcdefghijklmnopqrstuvwxyz")
WALKS = tuple(row for r in KEY_ROWS for row in (r, r[::-1]))
#: Ranked words that every task holds; a rarer word costs more than five digits to guess anyway.
RANKED_WORDS = 100_000
LONGEST_WORD = 32
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
#: Letters written as digits or signs.
PLAIN = str.maketrans("430157$@!", "aeoistsai")


def guess_cost(value: str, words: dict[str, int]) -> float:
    """Decimal log of the guesses that the cheapest cut of ``value`` needs.

    A span costs the log of how many values of its kind are tried before it;
    costs of spans add up.  The time grows with the length of the value.
    """
    lower = value.lower()
    plain = lower.translate(PLAIN)
    letters = log10(26 * (1 + (value != lower)) + 10 * any(c.isdigit() for c in value)
                    + 32 * any(not c.isalnum() for c in value))
    best = [0.0] + [float("inf")] * len(value)
    for i in range(len(value)):
        here = best[i]
        best[i + 1] = min(best[i + 1], here + letters)  # brute force
        for j in range(i + 3, min(len(value), i + LONGEST_WORD) + 1):
            for form, more in ((lower[i:j], 0.0), (plain[i:j], 0.5)):
                if form in words:
                    capital = 0.3 if value[i:j] != lower[i:j] else 0.0
                    best[j] = min(best[j], here + log10(words[form] + 1) + more + capital)
        if date := DATE.match(value, i):
            best[date.end()] = min(best[date.end()], here + (2.1 if date.end() - i == 4 else 4.6))
        if i == 0 or value[i - 1] != value[i]:
            j = i + 1
            while j < len(value) and value[j] == value[i]:
                j += 1
            if j - i > 2:
                best[j] = min(best[j], here + letters + log10(j - i))
        for row in WALKS:
            at, j = row.find(lower[i]), i
            while 0 <= at < len(row) and j < len(value) and lower[j] == row[at]:
                at, j = at + 1, j + 1
            if j - i > 2:
                best[j] = min(best[j], here + log10(len(WALKS) * 10) + log10(j - i))
    return best[-1]


def find_secrets(text: str, words: dict[str, int], hard: float) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Pattern spans as (start, kind, end), and spans of credential values that cost ``hard`` or more.

    Kinds are 0 assign, 1 access and 2 hex.  A value inside a pattern span is left out.
    """
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] + [
        (m.start(), 2, m.end()) for m in HEX.finditer(text)]
    values = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 12]
        found.sort()
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            value = text[start:end].rstrip(",.;:)]}")
            end = start + len(value)
            if not any(s <= start and end <= e for s, _, e in found) and guess_cost(value, words) >= hard:
                values.append((start, end))
    return sorted(found), values


def frequent_words(docs: DataFrame) -> list[str]:
    """The words of all texts of ``docs``, lower-cased, the most frequent first.

    Credential values do not count, so that a secret never vouches for itself.
    """
    prose = F.lower(F.regexp_replace(F.col("text").cast("string"), F.lit("(?i)" + CONTEXT.pattern), F.lit(" ")))
    words = docs.select(F.explode(F.regexp_extract_all(prose, F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
    counts = words.where(F.length("word") <= LONGEST_WORD).groupBy("word").count()
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(RANKED_WORDS).collect()]


def scan_secrets(docs: DataFrame, common_words: tuple[str, ...] = COMMON_WORDS, hard: float = 8.0) -> DataFrame:
    """Secrets in every whole text of ``docs`` (doc_id, text); null counts as empty.

    Returns doc_id and ``found``, an array of (kind, start, end) in code points,
    end exclusive, ordered by start and then assign, access, hex, guess.  Rows
    without a secret have an empty array.  ``hard`` is the decimal log of the
    guesses from which a credential value counts as a secret.  A word is as easy
    to guess as its better rank among ``common_words`` and the words of ``docs``.
    """
    words: dict[str, int] = {}
    for ranked in (common_words, frequent_words(docs)):
        for rank, word in enumerate(ranked, 1):
            words[word] = min(rank, words.get(word, rank))
    shared = docs.sparkSession.sparkContext.broadcast(words)
    names = ("assign", "access", "hex", "guess")
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found, values = find_secrets(text.as_py() or "", shared.value, hard)
                rows.append([{"kind": names[k], "start": s, "end": e}
                             for s, k, e in sorted(found + [(s, 3, e) for s, e in values])])
            yield pa.record_batch({"doc_id": batch["doc_id"], "found": pa.array(rows, span)})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id bigint, found array<struct<kind: string, start: int, end: int>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets of the documents table."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))

    def only(kind: str) -> Column:
        return F.filter("found", lambda x: x["kind"] == kind)

    def spans(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda x: F.concat_ws(
            ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    return found.select(
        "doc_id", *[F.size(only(kind)).cast("bigint").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(spans(F.filter("found", lambda x: x["kind"] != "guess")), 256).alias("base_sha256"),
        spans(F.col("found")).alias("spans"))
