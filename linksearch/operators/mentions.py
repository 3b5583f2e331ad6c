"""Places where a page names another page without linking to it."""

from __future__ import annotations

import re
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksearch.session import stored

#: A word: a run of letters and digits of any script.
SIGN = r"[\p{L}\p{Nd}]"
#: Stands for a link in a text; XML cannot hold it, so no title does.
GAP = "\x00"
LETTERS_AND_NUMBERS = re.compile(r"[^\W_]+")


def without_links(text: Column) -> Column:
    """``text`` with each stretch from '[[' to the next ']]', without another '[[' between, as one :data:`GAP`."""
    parts = F.split(text, r"\[\[", -1)

    def rest(part: Column) -> Column:
        end = F.instr(part, "]]")
        return F.when(end > 0, F.concat(F.lit(GAP), F.substring(part, end + 2, F.length(part)))).otherwise(
            F.concat(F.lit("[["), part))

    return F.concat(parts[0], F.array_join(F.transform(F.slice(parts, F.lit(2), F.size(parts)), rest), ""))


def _lower_first(c: Column) -> Column:
    """``c`` with its first character in lower case, if that is one character."""
    low = F.lower(F.substring(c, 1, 1))
    return F.when(F.length(low) == 1, F.concat(low, F.substring(c, F.lit(2), F.length(c)))).otherwise(c)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{SIGN}+"), F.lit(0))


def _pairs(words: Column) -> Column:
    """Each word with the next one, parted by a space."""
    following = F.slice(words, F.lit(2), F.size(words))
    return F.filter(F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b)), lambda p: p.isNotNull())


def is_sign(c: str) -> bool:
    """True for what :data:`SIGN` matches."""
    return c.isalpha() or c.isdecimal()


def placed_words(text: str) -> list[tuple[int, str]]:
    """The words of ``text``, each with the place of its first character."""
    found = []
    for m in LETTERS_AND_NUMBERS.finditer(text):
        at, run = m.start(), m.group()
        if run.isascii():
            found.append((at, run))
            continue
        for inside, signs in groupby(run, is_sign):  # other numbers, such as raised ones, part words
            word = "".join(signs)
            if inside:
                found.append((at, word))
            at += len(word)
    return found


def count_mentions(text: str, forms: list[str]) -> list[int]:
    """How often each of ``forms`` stands in ``text`` with no letter or digit directly before or after.

    The text is read once: a form is compared only where its first two words stand.
    """
    counts = [0] * len(forms)
    sought: dict[tuple[str, ...], list[tuple[int, int]]] = {}
    for i, form in enumerate(forms):
        words = placed_words(form)
        sought.setdefault(tuple(w for _, w in words[:2]), []).append((i, words[0][0]))
    words = placed_words(text)
    for (at, word), (_, following) in zip(words, [*words[1:], (0, "")]):
        for key in ((word,), (word, following)):
            for i, lead in sought.get(key, ()):
                start, end = at - lead, at - lead + len(forms[i])
                if start >= 0 and text.startswith(forms[i], start) and not (
                        start and is_sign(text[start - 1])) and not is_sign(text[end:end + 1]):
                    counts[i] += 1
    return counts


def _mention_counts(text: Column, forms: Column) -> Column:
    @F.pandas_udf("array<int>")
    def counts(texts: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([count_mentions(t, list(f)) for t, f in zip(texts, forms)])

    return counts(text, forms)


def unlinked_mentions(pages: DataFrame, links: DataFrame) -> DataFrame:
    """``(title, mentioned, n_mentions)`` for ``pages`` (doc_id, title, text) and ``links`` (src, dst).

    A mention is a title, exactly or with its first character in lower case, with
    no letter or digit directly before or after it, outside links.  Overlapping
    mentions all count.  Pairs that are linked are left out.

    A title is looked for only in records that hold its rarest pair of neighbouring
    words side by side (or its only word), so titles made of frequent words are
    looked for in few records.
    Texts stay with their record: the titles to look for are sent to them.
    """
    texts = stored(pages.select("doc_id", "title", without_links(F.col("text")).alias("text")), "unlinked-texts")
    titles = pages.select(F.col("title").alias("mentioned")).distinct()
    forms = titles.select("mentioned", F.explode(F.array_distinct(F.array(
        F.col("mentioned"), _lower_first(F.col("mentioned"))))).alias("form")).withColumn("words", _words(F.col("form")))
    keys = F.array_distinct(F.when(F.size("words") == 1, F.col("words")).otherwise(_pairs(F.col("words"))))
    forms = stored(forms.select("form", "mentioned", F.size(keys).alias("n"), F.explode(keys).alias("key")), "title-words")
    words = texts.select("doc_id", _words(F.col("text")).alias("words"))
    held = stored(words.select("doc_id", F.explode(F.array_distinct(F.concat("words", _pairs(F.col("words"))))).alias("key")).join(
        forms.select("key").distinct(), "key", "left_semi"), "record-words")
    common = held.groupBy("key").agg(F.count(F.lit(1)).alias("df"))
    # A form with a pair of words that no record holds is nowhere mentioned.
    rarest = forms.join(common, "key").groupBy("mentioned", "form", "n").agg(
        F.min_by("key", F.struct("df", "key")).alias("key"), F.count(F.lit(1)).alias("known")).where("known = n")
    wanted = held.join(rarest.select("key", "mentioned", "form"), "key").groupBy("doc_id").agg(
        F.collect_list(F.struct("mentioned", "form")).alias("wanted"))

    counted = texts.join(wanted, "doc_id").select(
        "title", F.col("wanted.mentioned").alias("mentioned"), _mention_counts(F.col("text"), F.col("wanted.form")).alias("n"))
    found = counted.select("title", F.explode(F.arrays_zip("mentioned", "n")).alias("w")).select("title", "w.*").where(
        "n > 0 AND mentioned != title")
    linked = links.select(F.col("src").alias("title"), F.col("dst").alias("mentioned"))
    return found.groupBy("title", "mentioned").agg(F.sum("n").alias("n_mentions")).join(
        linked, ["title", "mentioned"], "left_anti")
