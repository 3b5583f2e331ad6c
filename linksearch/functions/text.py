"""Tokenizers, id parsing, link targets and character offsets as Spark columns.

Every function returns a Column built from built-in expressions, so callers stay
inside whole-stage code generation.  Regular expressions are Java patterns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Index tokens: maximal runs of ASCII letters, case kept ("café" -> "caf").
WORD = r"[A-Za-z]+"
# File-index tokens: runs of anything but space, tab, LF, CR and form feed.
NONSPACE = r"[^ \t\n\r\f]+"
# A wiki link: '[[' then the shortest run of non-line-break characters up to
# the first '|', '#' or ']]'.
LINK = r"\[\[(.+?)([|#]|\]\])"
# The part of a link target before any alias ('|') or anchor ('#').
TARGET = r"^[^|#]*"
# A decimal id: optional sign and digits, nothing else.
DECIMAL_ID = r"^[+-]?[0-9]+$"
# Plain unsigned decimal digits, as the index text format writes numbers.
DIGITS = r"^[0-9]+$"
# White space trimmed from an id before it is parsed.
EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def letter_tokens(text: Column | str) -> Column:
    """Array of the ASCII letter runs of ``text``, in order."""
    return F.regexp_extract_all(_col(text), F.lit(WORD), 0)


def space_tokens(line: Column | str) -> Column:
    """Array of the whitespace-separated tokens of ``line`` (case and punctuation kept)."""
    return F.regexp_extract_all(_col(line), F.lit(NONSPACE), 0)


def parse_decimal_id(raw: Column | str) -> Column:
    """64-bit id from text: trimmed, optional sign and decimal digits, else NULL."""
    trimmed = F.regexp_replace(_col(raw), EDGE_SPACE, "")
    return F.when(trimmed.rlike(DECIMAL_ID), trimmed.try_cast("bigint"))


def parse_digits(raw: Column | str, to: str = "bigint") -> Column:
    """Unsigned decimal number from text, NULL when it is not plain digits or does not fit."""
    c = _col(raw)
    return F.when(c.rlike(DIGITS), c.try_cast(to))


def before_first_tab(line: Column | str) -> Column:
    """Everything before the first tab; the whole line when it has none."""
    return F.substring_index(_col(line), "\t", 1)


def after_first_tab(line: Column | str) -> Column:
    """Everything after the first tab, further tabs kept; '' when there is none."""
    c = _col(line)
    pos = F.instr(c, "\t")
    return F.when(pos > 0, F.substring(c, pos + 1, F.length(c))).otherwise(F.lit(""))


def escape_breaks(s: Column | str) -> Column:
    """The text with tabs, line breaks and backslashes as ``\\t``, ``\\n``, ``\\r`` and two backslashes."""
    c = F.replace(_col(s), F.lit("\\"), F.lit("\\\\"))
    for char, name in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        c = F.replace(c, F.lit(char), F.lit(name))
    return c


def unescape_breaks(s: Column | str) -> Column:
    """The text that :func:`escape_breaks` was given."""
    def plain(part: Column) -> Column:
        for char, name in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
            part = F.replace(part, F.lit(name), F.lit(char))
        return part

    return F.array_join(F.transform(F.split(_col(s), r"\\\\", -1), plain), "\\")


def capitalize_first(s: Column | str) -> Column:
    """Upper-case the first character when its upper case is one character."""
    c = _col(s)
    up = F.upper(F.substring(c, 1, 1))
    return F.when(F.length(up) == 1, F.concat(up, F.substring(c, F.lit(2), F.length(c)))).otherwise(c)


def link_targets(all_text: Column | str) -> Column:
    """Array of normalised link targets found in ``all_text``, empty ones dropped.

    Each match has its brackets removed, is cut at the first '|' or '#', and
    gets its first character upper-cased.  Targets are not trimmed.
    """
    matches = F.regexp_extract_all(_col(all_text), F.lit(LINK), 0)
    cut = F.transform(
        matches,
        lambda m: F.regexp_extract(F.translate(m, "[]", ""), TARGET, 0),
    )
    cap = F.transform(cut, capitalize_first)
    return F.filter(cap, lambda t: F.length(t) > 0)

