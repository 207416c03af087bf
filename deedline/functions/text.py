"""Column expressions for cleaning scraped text, built from Spark's own functions only.

Python's ``str.strip`` treats NBSP as white space and Spark's ``trim`` does not, so the
patterns here use Java's Unicode white-space class ``(?U)\\s``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"(?U)\s"
OUTER_WS = r"(?U)^\s+|\s+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, NBSP and line breaks included."""
    return F.regexp_replace(col_(c), OUTER_WS, "")


def squash(c: Column | str) -> Column:
    """Trim, and collapse every inner run of white space (NBSP included) to one space."""
    return strip_ws(F.regexp_replace(col_(c), r"(?U)\s+", " "))


def clean_text(c: Column | str) -> Column:
    """Roll text: literal ``&nbsp`` removed, trimmed, runs collapsed, missing as ''."""
    no_entity = F.regexp_replace(col_(c), "&nbsp", "")
    return F.coalesce(squash(no_entity), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for null text and text made only of white space."""
    return F.coalesce(F.length(strip_ws(c)) == 0, F.lit(True))


def clean_items(items: Column | str, keep_nbsp: bool = False) -> Column:
    """Trim every item of an array of strings and drop the blank ones.

    With ``keep_nbsp`` an item that is exactly one NBSP stays, as ''.
    """
    arr = col_(items)
    if keep_nbsp:
        arr = F.transform(arr, lambda x: F.when(x == " ", F.lit("\u0001")).otherwise(x))
    trimmed = F.transform(arr, lambda x: strip_ws(x))
    kept = F.filter(trimmed, lambda x: F.length(x) > 0)
    if keep_nbsp:
        kept = F.transform(kept, lambda x: F.when(x == "\u0001", F.lit("")).otherwise(x))
    return kept


def join_fragments(items: Column | str, sep: str = " ") -> Column:
    """Clean an array of text fragments and join them into one squashed string."""
    return squash(F.array_join(clean_items(items), sep))


def scrub(c: Column | str, extra_allowed: str = "") -> Column:
    """Replace every run of characters other than letters, digits and ``-_,#`` (plus
    ``extra_allowed``) with one space, without trimming."""
    allowed = "-_,#" + extra_allowed
    escaped = "".join("\\" + ch if ch in r"\^-[]" else ch for ch in allowed)
    return F.regexp_replace(col_(c), f"[^\\p{{L}}\\p{{N}}{escaped}]+", " ")


def normalize_key(c: Column | str, drop_dots: bool = True) -> Column:
    """Field-name normal form: lower case, dots removed, spaces to ``_``, then stripped.

    Outer spaces therefore become ``_`` and hyphens stay (``" Use "`` gives ``_use_``).
    """
    k = F.lower(col_(c))
    if drop_dots:
        k = F.regexp_replace(k, r"\.", "")
    k = F.regexp_replace(k, " ", "_")
    return strip_ws(k)
