"""Selecting captures: usable responses, exact copies once, the latest capture per key.

Arrival order is ``(fetched_at, capture_id)``. The latest capture per key is found on
the light columns with a partially aggregated ``max(struct(...))`` (a hot key that
holds a tenth of all rows is combined map-side, never gathered into one task), and the
winning ids are then semi-joined back to the rows with bodies. Spark's adaptive
execution broadcasts the id list when its measured size is small and shuffles on
``capture_id`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_flag(status: Column | str = "status", body: Column | str = "body") -> Column:
    """HTTP 200 with a non-empty body."""
    s = F.col(status) if isinstance(status, str) else status
    b = F.col(body) if isinstance(body, str) else body
    return (s == 200) & F.coalesce(F.length(b) > 0, F.lit(False))


def of_kind(captures: DataFrame, *kinds: str) -> DataFrame:
    """Captures of the given kinds (the filter reaches the Parquet scan)."""
    return captures.filter(F.col("kind").isin(list(kinds)))


def usable(captures: DataFrame, *kinds: str) -> DataFrame:
    df = of_kind(captures, *kinds) if kinds else captures
    return df.filter(usable_flag())


def parse_parallelism(df: DataFrame) -> int:
    """Partitions for the body shuffle that feeds HTML parsing.

    Parsing is CPU-bound Python, so its input must not be packed into a few large
    partitions by adaptive coalescing (which sizes by bytes); an explicit count keeps
    every core busy. It is the larger of the shuffle partitions and the cluster's
    default parallelism.
    """
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def distinct_captures(captures: DataFrame) -> DataFrame:
    """Exact copies of a delivery share their ``capture_id``; keep one row of each.

    The rows are hash-partitioned on ``capture_id`` into :func:`parse_parallelism`
    partitions; the de-duplication then needs no further shuffle. Copies are equal in
    every column, so a plain ``distinct`` keeps one of each: it runs as a hash
    aggregate without buffers (combined map-side too), where keeping "any row per id"
    would sort the bodies.
    """
    return captures.repartition(parse_parallelism(captures), "capture_id").distinct()


def latest_ids(captures: DataFrame, by: list[str] | tuple[str, ...] = ("kind", "key")) -> DataFrame:
    """``capture_id`` of the greatest ``(fetched_at, capture_id)`` per group ``by``."""
    light = captures.select(*by, "fetched_at", "capture_id")
    win = light.groupBy(*by).agg(F.max(F.struct("fetched_at", "capture_id")).alias("w"))
    return win.select(F.col("w.capture_id").alias("capture_id"))


def latest_per_key(captures: DataFrame, by: list[str] | tuple[str, ...] = ("kind", "key")) -> DataFrame:
    """One row (with its body) per group: the latest capture, copies removed."""
    winners = latest_ids(captures, by)
    spread = captures.repartition(parse_parallelism(captures), "capture_id")
    return spread.join(winners, "capture_id", "left_semi").distinct()


def latest_usable(captures: DataFrame, kind: str) -> DataFrame:
    """The latest usable capture of ``kind`` per key."""
    return latest_per_key(usable(captures, kind))
