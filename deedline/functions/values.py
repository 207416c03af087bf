"""Typed values from display text: money, millage, rates, dates and epoch stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedline.functions.text import col_

# Formats of clerk record dates: month/day/year with a 12-hour clock, or a bare date.
RECORD_DATE_FORMATS = ("M/d/yyyy h:mm:ss a", "MM/dd/yyyy")


def to_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """``$2,785.51``, `` 66,056 `` or ``@ 484.0000`` as a decimal; anything else NULL.

    Dollar signs, commas, ``@`` and white space are removed, then the text is cast with
    ``try_cast`` so bad text gives NULL instead of an error.
    """
    bare = F.regexp_replace(col_(c), r"(?U)[$,@\s]", "")
    ok = bare.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$")
    return F.when(ok, bare.try_cast(f"decimal({precision},{scale})"))


def money(c: Column | str) -> Column:
    return to_decimal(c, 18, 2)


def millage(c: Column | str) -> Column:
    return to_decimal(c, 12, 5)


def rate(c: Column | str) -> Column:
    return to_decimal(c, 14, 4)


def record_timestamp(c: Column | str) -> Column:
    """Parse a clerk record date: ``M/d/yyyy h:mm:ss a`` or ``MM/dd/yyyy``.

    The result is a ``TIMESTAMP_NTZ``; text matching none of the formats is NULL.
    """
    text = F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")
    parsed = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in RECORD_DATE_FORMATS]
    full = text.rlike(r"^(\d{2}/\d{2}/\d{4}|\d{1,2}/\d{1,2}/\d{4} +\d{1,2}:\d{2}:\d{2} +[AaPp][Mm])$")
    return F.when(full, F.coalesce(*parsed).cast("timestamp_ntz"))


def epoch_millis(c: Column | str) -> Column:
    """Milliseconds of a ``/Date(ms)/`` stamp, sign kept; NULL if it has none."""
    digits = F.regexp_extract(col_(c), r"/Date\((-?\d+)", 1)
    return F.when(F.length(digits) > 0, digits.try_cast("bigint"))


def epoch_date(c: Column | str) -> Column:
    """The UTC calendar date of a ``/Date(ms)/`` stamp (negative stamps are before 1970)."""
    days = F.floor(epoch_millis(c) / F.lit(86_400_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def epoch_display_date(c: Column | str) -> Column:
    """A ``/Date(ms)/`` stamp as ``MM/dd/yyyy`` in UTC."""
    return F.date_format(epoch_date(c), "MM/dd/yyyy")
