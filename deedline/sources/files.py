"""Readers for the files a crawl leaves behind: parcel rolls, key lists, manifests,
JSON result files, stored responses, blob folders and the partitioned record store.

Every reader returns a lazy DataFrame; ids are always read as strings so leading zeros
survive.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_LIST_SCHEMA = T.StructType([T.StructField("key", T.StringType(), False)])


def read_parcel_roll(spark: SparkSession, path: str) -> DataFrame:
    """Parcel roll CSV files (``NALccFyyyynn.csv``): the ``PARCEL_ID`` column and the file name.

    Every column is read as a string and duplicates are kept; the file name carries the
    county code used by :func:`deedline.operators.counties.with_county`.
    """
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return df.select(
        F.col("_metadata.file_name").alias("roll_file"),
        F.col("PARCEL_ID").cast("string").alias("parcel_id"),
    )


def read_key_list(spark: SparkSession, path: str) -> DataFrame:
    """One key per line, trimmed (``\\r`` too), blank lines dropped.

    A ledger that does not exist yet is an empty set, not an error.
    """
    try:
        lines = spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], KEY_LIST_SCHEMA)
    key = F.regexp_replace(F.col("value"), r"(?U)^\s+|\s+$", "")
    return lines.select(key.alias("key")).filter(F.length("key") > 0)


def read_manifest(spark: SparkSession, path: str, column: str | int | None = None) -> DataFrame:
    """An asset manifest CSV.

    With a column name (or ``None``, meaning all columns), the header names the fields
    and leading spaces are ignored. With an integer, the file is read by position and
    that field (0-based) is returned as ``value``, without the header line's value.
    """
    reader = spark.read.option("ignoreLeadingWhiteSpace", True).option("inferSchema", False)
    df = reader.option("header", True).csv(path)
    if isinstance(column, int):
        # The header line of every file is skipped by the reader, however many files
        # the path names; the field is then taken by position.
        return df.select(df[df.columns[column]].alias("value"))
    return df if column is None else df.select(column)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A file holding one JSON array of records (multi-line JSON)."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Stored responses, in place of live requests: one row per captured response."""
    return spark.read.parquet(path)


def read_blobs(spark: SparkSession, directory: str, glob: str = "*") -> DataFrame:
    """Files of a folder (recursively) as ``path, modificationTime, length, content``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(directory)
    )


def read_records(
    spark: SparkSession,
    path: str,
    county: str | None = None,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """The record store written partitioned by ``county`` and ``year``.

    The county and year filters are on partition columns, so Spark lists only the
    matching folders.
    """
    df = spark.read.parquet(path)
    if county is not None:
        df = df.filter(F.col("county") == county)
    if years is not None:
        df = df.filter(F.col("year").isin(list(years)))
    return df
