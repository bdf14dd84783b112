"""Text expressions shared by every job.

Spark's ``trim`` removes only spaces and Java's ``\\s`` is ASCII-only, while
captured marketplace text carries tabs, no-break and ideographic spaces. The
class below is the set of characters that count as white space for trimming
and collapsing: the Unicode white-space characters plus the ASCII separators
U+001C..U+001F. The zero-width space U+200B and the BOM U+FEFF are *not* white
space, so a title made only of U+200B is not blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters, as a Java regex character class body.
WS_CLASS = (
    r"\t\n\u000B\f\r\u001C-\u001F \u0085\u00A0\u1680\u2000-\u200A"
    r"\u2028\u2029\u202F\u205F\u3000"
)
WS = f"[{WS_CLASS}]"
_EDGE_WS = f"^{WS}+|{WS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Trim Unicode white space from both ends (NULL stays NULL)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def strip_or_empty(c: Column | str) -> Column:
    """``strip`` with NULL read as ''."""
    return strip(F.coalesce(_col(c), F.lit("")))


def is_blank(c: Column | str) -> Column:
    """True for NULL, '' and white-space-only text."""
    return strip_or_empty(c) == ""


def empty_if_null(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def collapse_ws(c: Column | str) -> Column:
    """Replace each run of white space by one space and trim."""
    return strip(F.regexp_replace(_col(c), f"{WS}+", " "))


def normalize_title(c: Column | str) -> Column:
    """Title form used for classification: lower case, unit words rewritten
    ('기가' -> 'gb', '만원' -> '0000'), white space collapsed and trimmed.
    Idempotent; NULL gives NULL."""
    t = F.lower(_col(c))
    t = F.replace(t, F.lit("기가"), F.lit("gb"))
    t = F.replace(t, F.lit("만원"), F.lit("0000"))
    return collapse_ws(t)


def ws_tokens(c: Column | str) -> Column:
    """Array of the non-empty white-space separated tokens of a text."""
    parts = F.split(strip_or_empty(c), f"{WS}+")
    return F.filter(parts, lambda t: t != "")


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units (characters above U+FFFF count twice)."""
    col = _col(c)
    return F.length(col) + F.length(F.regexp_replace(col, r"[^\x{10000}-\x{10FFFF}]", ""))
