"""Jobs over the official record store: object keys, searches, lookups, window
assignment, scans and per-year exports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.functions.names import object_key, year_prefix
from deedline.functions.text import strip_ws
from deedline.operators.manifests import windows_containing
from deedline.sinks.files import export_years
from deedline.sources.tables import Tables


def object_keys_of(records: DataFrame) -> DataFrame:
    """``county/year/filename``, the year being the file name up to its first ``-``."""
    return records.select("filename", object_key("county", year_prefix("filename"), "filename").alias("object_key"))


def object_keys(spark: SparkSession, root: str) -> DataFrame:
    """Storage object key of each stored record's document."""
    return object_keys_of(Tables(spark, root).stored_records)


def search_records(
    records: DataFrame,
    doc_types: Iterable[str],
    date_from: str | dt.date | None = None,
    date_to: str | dt.date | None = None,
    as_of: str | dt.date | None = None,
    days: int | None = None,
) -> DataFrame:
    """Records whose record date falls in an inclusive range and whose type is in a set.

    Either ``date_from``/``date_to`` or ``as_of`` with ``days`` (from = as_of - days,
    to = as_of); the as-of date is a parameter, never "today". Null dates never match.
    """
    if as_of is not None:
        a = F.lit(as_of).cast("date")
        lo, hi = F.date_sub(a, int(days or 0)), a
    else:
        lo = F.lit(date_from).cast("date") if date_from is not None else None
        hi = F.lit(date_to).cast("date") if date_to is not None else None
    d = F.to_date("record_date")
    cond = F.col("doc_type").isin(list(doc_types)) & d.isNotNull()
    if lo is not None:
        cond = cond & (d >= lo)
    if hi is not None:
        cond = cond & (d <= hi)
    return records.filter(cond)


def record_search(
    spark: SparkSession,
    root: str,
    doc_types: Iterable[str] = ("LIS PENDENS",),
    date_from: str | None = "1900-01-01",
    date_to: str | None = "2024-06-30",
    as_of: str | None = None,
    days: int | None = None,
) -> DataFrame:
    """Stored records in a date range and set of document types (lis pendens by default)."""
    r = search_records(Tables(spark, root).stored_records, doc_types, date_from, date_to, as_of, days)
    return r.select("filename", "county", "doc_type", "record_date")


def wildcard_regex(pattern: str) -> str:
    """A ``*`` wildcard pattern as an anchored, case-insensitive Java regex."""
    import re

    parts = [re.escape(p) for p in pattern.strip().split("*")]
    return "(?is)^" + ".*".join(parts) + "$"


def lookup_records(
    records: DataFrame,
    year: int | None = None,
    instrument: str | None = None,
    book_page: str | None = None,
    party: str | None = None,
) -> DataFrame:
    """Records matching all given criteria: year, exact instrument, exact book/page,
    and a party pattern (``*`` any run, case and outer white space ignored) tested
    against the grantor field. No criteria returns every record."""
    cond = F.lit(True)
    if year is not None:
        cond = cond & (F.col("year") == F.lit(year))
    if instrument is not None:
        cond = cond & (F.col("instrument") == F.lit(instrument))
    if book_page is not None:
        cond = cond & (F.col("fields")["Book/Page"] == F.lit(book_page))
    if party is not None:
        cond = cond & F.coalesce(strip_ws(F.col("fields")["Grantor(s)"]).rlike(wildcard_regex(party)), F.lit(False))
    return records.filter(cond)


def record_lookup(
    spark: SparkSession,
    root: str,
    year: int | None = None,
    instrument: str | None = None,
    book_page: str | None = None,
    party: str | None = None,
) -> DataFrame:
    """Stored records by year and instrument, book/page or party pattern."""
    r = lookup_records(Tables(spark, root).stored_records, year, instrument, book_page, party)
    return r.select("filename", "year", "instrument")


def assign_windows(
    spark: SparkSession,
    root: str,
    origin: str = "1921-01-01",
    until: str = "2024-06-30",
    step: int = 8,
    span: int = 7,
) -> DataFrame:
    """Every search window that contains each stored record's date (two where windows overlap)."""
    r = Tables(spark, root).stored_records.select("filename", F.to_date("record_date").alias("d"))
    return windows_containing(r, "d", origin, until, step, span).select("filename", "window_start")


def stored_records_scan(
    spark: SparkSession, root: str, county: str = "maplewood", first_year: int = 1900, last_year: int = 2100
) -> DataFrame:
    """Stored records of one county and an inclusive range of years, without the field map."""
    r = Tables(spark, root).stored_records
    r = r.filter((F.col("county") == F.lit(county)) & F.col("year").between(first_year, last_year))
    return r.select("filename", "county", "instrument", "year", "record_date", "doc_type", "stored_at")


def records_long(records: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """One row per record and field of its map: ``filename, year, field, value``."""
    r = records if years is None else records.filter(F.col("year").isin(list(years)))
    return r.select("filename", "year", F.explode("fields").alias("field", "value"))


def records_year_export(spark: SparkSession, root: str, years: Iterable[int] | None = None) -> DataFrame:
    """The record store in long form, as exported per year with one column per field name."""
    return records_long(Tables(spark, root).stored_records, years)


def export_records_by_year(spark: SparkSession, root: str, path: str, years: Iterable[int] | None = None) -> list[str]:
    """Write one gzip CSV folder per year, columns aligned by field name."""
    return export_years(Tables(spark, root).stored_records, path, years)
