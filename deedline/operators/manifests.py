"""Backfill manifests generated as DataFrames: id ranges, (year, sequence) grids, date
windows, search grids, result pages, document pages and request URLs.

Generated tables come from ``spark.range`` and ``sequence`` over parameters, never
from driver-side loops, so a 28-million-item grid is built by the executors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedline.functions.text import strip_ws

ISO = "%Y-%m-%d"


def match_county(counties: DataFrame, county: str) -> str | None:
    """The counties name matching ``county`` (case and outer white space ignored),
    lower-cased; ``None`` when unknown. Reads at most one row of the 67-row list."""
    wanted = county.strip().lower()
    row = counties.filter(F.lower(strip_ws("county")) == F.lit(wanted)).select(F.lower(strip_ws("county"))).first()
    return None if row is None else row[0]


def id_range(spark: SparkSession, county: str | None, lo: int, hi: int) -> DataFrame:
    """Half-open range of candidate document ids ``lo <= id < hi``."""
    if county is None or hi <= lo:
        return spark.createDataFrame([], "county string, doc_id bigint")
    return spark.range(lo, hi).select(F.lit(county).alias("county"), F.col("id").alias("doc_id"))


def year_sequence_grid(
    spark: SparkSession, county: str | None, first_year: int = 1951, last_year: int = 1978, max_seq: int = 1_000_000
) -> DataFrame:
    """Every (year, sequence) work item, ``seq`` from 1 to ``max_seq``.

    One ``spark.range`` over ``years × max_seq`` ids; year and sequence are derived by
    integer arithmetic, so no cross join is needed.
    """
    n_years = last_year - first_year + 1
    if county is None or n_years <= 0 or max_seq <= 0:
        return spark.createDataFrame([], "county string, year int, seq bigint, key string")
    ids = spark.range(0, n_years * max_seq)
    year = (F.lit(first_year) + F.floor(F.col("id") / F.lit(max_seq))).cast("int")
    seq = (F.col("id") % F.lit(max_seq) + F.lit(1)).cast("bigint")
    return ids.select(
        F.lit(county).alias("county"),
        year.alias("year"),
        seq.alias("seq"),
    ).withColumn("key", F.concat_ws(":", F.col("year").cast("string"), F.col("seq").cast("string")))


def _to_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.datetime.strptime(d, ISO).date()


def window_count(origin: str | dt.date, until: str | dt.date, step: int) -> int:
    """Number of window starts: every ``origin + k*step`` up to and including the first
    start after ``until``."""
    o, u = _to_date(origin), _to_date(until)
    if u < o:
        return 1
    return (u - o).days // step + 2


def date_windows(
    spark: SparkSession,
    county: str | None,
    origin: str | dt.date = "1921-01-01",
    until: str | dt.date = "2024-06-30",
    step: int = 8,
    span: int = 7,
) -> DataFrame:
    """Windows ``[start, start + span]`` from ``origin`` every ``step`` days."""
    if county is None:
        return spark.createDataFrame([], "county string, window_start date, window_end date")
    o = _to_date(origin)
    n = window_count(o, until, step)
    start = F.date_add(F.lit(o), (F.col("id") * F.lit(step)).cast("int"))
    return spark.range(0, n).select(
        F.lit(county).alias("county"),
        start.alias("window_start"),
        F.date_add(start, F.lit(span)).alias("window_end"),
    )


def search_grid(windows: DataFrame, doc_types: Iterable[str] = ("LP", "AFF")) -> DataFrame:
    """One search per window and document type, keyed ``start:end:type``."""
    types = F.array(*[F.lit(t) for t in doc_types])
    out = windows.select("county", "window_start", "window_end", F.explode(types).alias("doc_type"))
    key = F.concat_ws(
        ":",
        F.date_format("window_start", "yyyy-MM-dd"),
        F.date_format("window_end", "yyyy-MM-dd"),
        F.col("doc_type"),
    )
    return out.withColumn("search_key", key)


def windows_containing(
    dates: DataFrame,
    date_col: str,
    origin: str | dt.date,
    until: str | dt.date,
    step: int,
    span: int,
) -> DataFrame:
    """Every window start whose window contains the row's date.

    An interval join without a join: the candidate starts of a date are the bucket
    ``floor((d - origin) / step)`` and the ``floor(span / step)`` buckets before it.
    Null dates match nothing.
    """
    o = _to_date(origin)
    last_k = window_count(o, until, step) - 1
    d = F.col(date_col)
    k = F.floor(F.datediff(d, F.lit(o)) / F.lit(step)).cast("int")
    back = span // step
    cand = dates.withColumn("_k", F.explode(F.sequence(k - F.lit(back), k)))
    start = F.date_add(F.lit(o), F.col("_k") * F.lit(step))
    cand = cand.withColumn("window_start", start)
    ok = (
        (F.col("_k") >= 0)
        & (F.col("_k") <= last_k)
        & (F.col("window_start") <= d)
        & (d <= F.date_add(F.col("window_start"), F.lit(span)))
    )
    return cand.filter(d.isNotNull() & ok).drop("_k")


def result_pages(searches: DataFrame, total: str = "total", page_size: int = 50) -> DataFrame:
    """Pages 2 to ``ceil(total / page_size)`` of searches with more than one page.

    The filter guards ``sequence``, which would count down for a one-page result.
    """
    last = F.ceil(F.col(total) / F.lit(page_size)).cast("int")
    many = searches.filter(F.col(total) > F.lit(page_size))
    return many.withColumn("page", F.explode(F.sequence(F.lit(2), last)))


def document_pages(docs: DataFrame, count: str = "page_count", base: int = 0) -> DataFrame:
    """One row per page of a document, numbered from ``base``; empty documents give none."""
    n = F.col(count)
    return docs.filter(n > 0).withColumn("page", F.explode(F.sequence(F.lit(base), F.lit(base) + n - 1)))


def percent_encode(c: Column | str) -> Column:
    """RFC 3986 percent-encoding keeping only unreserved characters (``A-Z a-z 0-9 - . _ ~``).

    Spark's ``url_encode`` is form encoding: it writes a space as ``+``, keeps ``*`` and
    encodes ``~``; those three are put right.
    """
    e = F.url_encode(F.col(c) if isinstance(c, str) else c)
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    return F.replace(e, F.lit("%7E"), F.lit("~"))


def request_urls(keys: DataFrame, prefix: Column, key_col: str) -> DataFrame:
    """Source URL of each key: ``prefix`` followed by the percent-encoded key."""
    return keys.withColumn("url", F.concat(prefix, percent_encode(key_col)))


KEY_SCHEMA = T.StructType([T.StructField("key", T.StringType())])
