"""Plain sinks: appends, the batches of streaming jobs, CSV and JSON exports, and ledgers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _read_or_none(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or ``None`` if nothing was written there yet.

    Any other error is raised: a damaged store must not pass for an empty one.
    """
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def append_records(df: DataFrame, path: str, partition_by: Iterable[str] = ("county",)) -> None:
    """Plain insert: a rerun appends the same rows again."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def write_batch(rows: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``base/batch=<id>``.

    The folder is overwritten, so a replayed batch replaces its own rows and nothing
    else; the cost of a batch is the size of the batch, not of the store.
    """
    rows.write.mode("overwrite").parquet(f"{base}/batch={batch_id}")


def read_batches(spark: SparkSession, base: str) -> DataFrame | None:
    """All batch folders of a store written by :func:`write_batch` (``batch_id`` column)."""
    df = _read_or_none(spark, base)
    return None if df is None else df.withColumnRenamed("batch", "batch_id")


def _csv_writer(df: DataFrame):
    """CSV with a header that writes values as they are (Spark trims outer spaces by
    default)."""
    return (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def export_csv(df: DataFrame, path: str, mark_empty: bool = True) -> int:
    """CSV with one header line. With no rows, an ``_EMPTY`` marker is written too.

    Returns the number of rows written.
    """
    _csv_writer(df).csv(path)
    n = df.sparkSession.read.option("header", True).csv(path).count()
    if n == 0 and mark_empty:
        df.sparkSession.createDataFrame([("no rows",)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{path}/_EMPTY"
        )
    return n


def export_json(df: DataFrame, path: str) -> None:
    """Records as JSON lines."""
    df.write.mode("overwrite").json(path)


def export_years(records: DataFrame, path: str, years: Iterable[int] | None = None) -> list[str]:
    """One gzip CSV folder per year; the columns are the union of all field names.

    The field names are found with a distinct over the map keys (a small result), then
    every record is written with one column per name, aligned by name.
    """
    df = records if years is None else records.filter(F.col("year").isin(list(years)))
    names = [r[0] for r in df.select(F.explode(F.map_keys("fields"))).distinct().orderBy(F.col("col")).collect()]
    cols = [F.col("fields").getItem(n).alias(n) for n in names]
    wide = df.select("filename", "year", *cols)
    _csv_writer(wide).partitionBy("year").option("compression", "gzip").csv(path)
    return names


def write_ledger(keys: DataFrame, path: str, column: str | None = None) -> None:
    """Finished or failed keys, one per line. Call only after the data is committed."""
    c = column or keys.columns[0]
    keys.select(F.col(c).cast("string").alias("value")).distinct().write.mode("overwrite").text(path)
