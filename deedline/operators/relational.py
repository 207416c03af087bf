"""Relational building blocks: ordered positions, contiguous batches, pending work,
shard unions, ledger merges, latest-status consensus and run-until-failure scans."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedline.session import checkpoint_dir

_LOW33 = (1 << 33) - 1


def with_position(
    df: DataFrame, order: list[str], name: str = "position", total_name: str | None = None
) -> DataFrame:
    """Add the 1-based position of every row in ``order`` without a single-task window.

    Rows are range-partitioned on the order keys and sorted within partitions;
    ``monotonically_increasing_id`` then numbers rows consecutively inside each
    partition (partition id in the upper bits). A small table of per-partition counts
    (one row per partition) turns those into global positions.

    The numbered rows are checkpointed to the shared checkpoint folder: the counts and
    the rows must come from one and the same partitioning, and a second evaluation
    could sample other range bounds (or lose an executor and recompute differently).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_ = (
        df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order])
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
    )
    counts = sorted_.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_n").over(Window.partitionBy(F.lit(0))).alias("_total"),
    ).fillna(0, ["_off"])
    # One row per partition: the offsets table is bounded by the partition count.
    out = sorted_.join(F.broadcast(offsets), "_pid")
    pos = F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW33)) + F.lit(1)
    out = out.withColumn(name, pos.cast("bigint"))
    if total_name:
        out = out.withColumnRenamed("_total", total_name)
    return out.drop("_mid", "_pid", "_off", "_total")


def resume_from(df: DataFrame, order: list[str], offset: int) -> DataFrame:
    """Rows whose 1-based position in ``order`` exceeds ``offset``."""
    return with_position(df, order).filter(F.col("position") > F.lit(offset))


def balanced_batches(df: DataFrame, n: int, order: list[str], name: str = "batch") -> DataFrame:
    """Cut rows in ``order`` into ``n`` contiguous batches whose sizes differ by at most
    one, the larger ones first, numbered from 1."""
    joined = with_position(df, order, "_p", total_name="_count")
    q = F.floor(F.col("_count") / F.lit(n))
    r = F.col("_count") - q * F.lit(n)
    p = F.col("_p") - 1
    big = r * (q + 1)
    batch = F.when(p < big, F.floor(p / (q + 1)) + 1).otherwise(r + F.floor((p - big) / q) + 1)
    return joined.withColumn(name, batch.cast("int")).drop("_p", "_count")


def pending_work(items: DataFrame, finished: DataFrame, item_key: str, finished_key: str | None = None) -> DataFrame:
    """Work items whose key is not in the finished set, compared as text."""
    fk = finished_key or item_key
    done = finished.select(F.col(fk).cast("string").alias("_done")).distinct()
    return items.join(done, F.col(item_key).cast("string") == F.col("_done"), "left_anti")


def union_shards(*tables: DataFrame) -> DataFrame:
    """Concatenate tables with different fields, aligned by name, keeping duplicates."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def merge_ledger(*ledgers: DataFrame, column: str = "entry") -> DataFrame:
    """Set union of finished keys."""
    return union_shards(*[t.select(F.col(t.columns[0]).cast("string").alias(column)) for t in ledgers]).distinct()


def trimmed_entries(lines: DataFrame, column: str = "entry") -> DataFrame:
    """Ledger lines trimmed of white space (``\\r`` included), blank ones dropped."""
    e = F.regexp_replace(F.col(column), r"(?U)^\s+|\s+$", "")
    return lines.withColumn(column, e).filter(F.length(column) > 0)


def status_consensus(log: DataFrame, by: str = "county", worker: str = "worker") -> DataFrame:
    """Per group, each worker's latest status, counts by status and the common status.

    The latest row per worker is the greatest ``(logged_at, seq)``; ``common`` is the
    status when all workers agree, else ''. ``exhausted`` means every worker reports
    ``none``.
    """
    clean = log.dropDuplicates().withColumn("status", F.lower(F.regexp_replace("status", r"(?U)^\s+|\s+$", "")))
    latest = clean.groupBy(by, worker).agg(F.max_by("status", F.struct("logged_at", "seq")).alias("status"))
    per = latest.groupBy(by).agg(
        F.count(F.lit(1)).alias("workers"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("status") == "none").alias("n_none"),
        F.count_if(F.col("status") == "error").alias("n_error"),
        F.count_if(F.col("status") == "active").alias("n_active"),
        F.count_distinct("status").alias("_distinct"),
        F.min("status").alias("_any"),
    )
    common = F.when(F.col("_distinct") == 1, F.col("_any")).otherwise(F.lit(""))
    return per.select(
        by,
        "workers",
        "n_ok",
        "n_none",
        "n_error",
        "n_active",
        common.alias("common"),
        (common == "none").alias("exhausted"),
    )


def until_failure(
    log: DataFrame,
    is_ok: Column,
    by: Iterable[str],
    order: list[str],
    tolerated: int = 10,
    block: int = 65_536,
) -> DataFrame:
    """Rows of each run before it stops at the ``tolerated + 1``-th failure in a row.

    A success resets the count. ``order[0]`` is the run's integer position (the id
    tried); the other order columns break ties.

    One worker may hold a large share of the log, so no window spans a whole run. The
    rows are cut into blocks of ``block`` consecutive positions and the failures in a
    row are counted by windows within each block. A table with one row per block then
    carries the failure run across block boundaries. It is ordered per run but is
    ``block`` times smaller than the log. The first stopping row of each run (one row
    per run) is joined back to keep the rows before it.
    """
    by = list(by)
    pos = order[0]
    rows = log.withColumn("_ok", is_ok).withColumn("_blk", F.floor(F.col(pos) / F.lit(block)))
    inb = Window.partitionBy(*by, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_streak", F.sum(F.col("_ok").cast("int")).over(inb))
    run = Window.partitionBy(*by, "_blk", "_streak").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_fails", F.sum((~F.col("_ok")).cast("int")).over(run))

    # Per block: rows, successes and the failures after its last success.
    blocks = rows.groupBy(*by, "_blk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("_streak").alias("_oks"),
        F.max_by("_fails", F.struct(*order)).alias("_tail"),
    )
    before = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = blocks.withColumn("_cum", F.sum("_n").over(upto))
    last_ok = F.last(F.when(F.col("_oks") > 0, F.struct("_tail", "_cum")), ignorenulls=True).over(before)
    prev_cum = F.coalesce(F.sum("_n").over(before), F.lit(0))
    carry = F.coalesce(last_ok["_tail"], F.lit(0)) + prev_cum - F.coalesce(last_ok["_cum"], F.lit(0))
    blocks = blocks.select(*by, "_blk", carry.alias("_carry"))

    # A failure row's place in its run of failures, counting the runs carried in.
    counted = rows.join(blocks, [*by, "_blk"])
    in_run = F.col("_fails") + F.when(F.col("_streak") == 0, F.col("_carry")).otherwise(F.lit(0))
    counted = counted.withColumn("_stop", ~F.col("_ok") & (in_run > F.lit(tolerated)))
    stops = counted.filter("_stop").groupBy(*by).agg(F.min(F.struct(*order)).alias("_first_stop"))
    kept = counted.join(stops, by, "left").filter(
        F.col("_first_stop").isNull() | (F.struct(*order) < F.col("_first_stop"))
    )
    return kept.drop("_ok", "_blk", "_streak", "_fails", "_carry", "_stop", "_first_stop")


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, via a partial aggregate (no window)."""
    cols = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    return agg.select(*keys, *[F.col("_r")[c].alias(c) for c in cols])


def earliest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the smallest ``order`` per key, via a partial aggregate (no window)."""
    cols = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    return agg.select(*keys, *[F.col("_r")[c].alias(c) for c in cols])
