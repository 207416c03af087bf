"""Stores that grow by appending: inserts of unseen keys, and keyed stores of versions.

Plain Parquet has no ``MERGE``, and rewriting a store for every load would cost more each
time. So a load only adds rows. Which row of a key counts is decided when reading, and now
and then the current rows are written together in one folder, to keep reading cheap. All of
this assumes one writer per store.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedline.operators.relational import earliest_by
from deedline.session import checkpoint_dir


def _glob(spark: SparkSession, pattern: str) -> list:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return list(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or [])


def insert_new_records(
    df: DataFrame, path: str, key: str, partition_by: Iterable[str], within: Iterable[str] = ("year",), order: Iterable[str] = ("capture_id",)
) -> DataFrame:
    """Append the rows whose key is not yet in the store at ``path``, the first of each key.

    ``within`` names partition columns that follow from the key, as the year does from a
    file name: only the partitions that the new rows belong to are read, and of them only the
    keys. Returns the rows inserted; a rerun inserts nothing.
    """
    spark, within = df.sparkSession, list(within)
    new = earliest_by(df, [key], list(order))
    if _glob(spark, path):
        text = F.concat_ws("/", *[F.col(c).cast("string") for c in within])
        touched = [r[0] for r in new.select(text).distinct().collect()]  # at most one per partition
        new = new.join(spark.read.parquet(path).where(text.isin(touched)).select(key), key, "left_anti")
    # Cut the lineage to the store before appending to it, so the returned rows are
    # the ones inserted and not a re-evaluation against the grown store.
    checkpoint_dir(spark)
    new = new.checkpoint(eager=True)
    new.write.mode("append").partitionBy(*partition_by).parquet(path)
    return new


# -- keyed stores ----------------------------------------------------------------------
#
# ``base/change=N`` holds the rows that load N added, ``base/whole=N`` the current rows after
# load N. Spark marks a folder with ``_SUCCESS`` once all of it is written; folders without
# the mark are left by interrupted runs and are not read.

def _complete(spark: SparkSession, base: str) -> tuple[int, list[int]]:
    """The newest ``whole`` folder (0 if there is none) and the changes after it."""
    numbers = lambda kind: [int(f.getPath().getParent().getName().partition("=")[2]) for f in _glob(spark, f"{base}/{kind}=*/_SUCCESS")]
    whole = max(numbers("whole"), default=0)
    return whole, sorted(n for n in numbers("change") if n > whole)


def _versions(spark: SparkSession, base: str) -> DataFrame | None:
    whole, changes = _complete(spark, base)
    paths = [f"{base}/whole={whole}"] * bool(whole) + [f"{base}/change={n}" for n in changes]
    return spark.read.option("mergeSchema", True).parquet(*paths) if paths else None


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    same = F.lit(True)
    for c in columns:
        same = same & left[c].eqNullSafe(right[c])
    return same


def read_current(spark: SparkSession, base: str, key: str, order: list[str]) -> DataFrame | None:
    """The newest row per key (greatest ``order``), or ``None`` for a store without any load.

    The newest are found on the key and order columns alone; large columns such as file
    contents are only read for the rows that count.
    """
    rows = _versions(spark, base)
    if rows is None:
        return None
    newest = rows.groupBy(key).agg(F.max(F.struct(*order)).alias("o")).select(key, "o.*")
    return rows.join(newest, _same(rows, newest, [key, *order]), "left_semi")


def upsert_records(updates: DataFrame, base: str, key: str, order: list[str], whole_after: int = 16) -> DataFrame:
    """Add new versions of keyed records; the whole record with the greatest ``order`` counts.

    Versions that the store has already are not added again, so a rerun changes nothing, and
    an older version that arrives late never replaces a newer one. After ``whole_after``
    loads the current rows are written together. Returns the current rows.
    """
    spark = updates.sparkSession
    if spark.sparkContext._jsc.hadoopConfiguration().get("mapreduce.fileoutputcommitter.marksuccessfuljobs") == "false":
        raise RuntimeError("keyed stores need the _SUCCESS marks that mapreduce.fileoutputcommitter.marksuccessfuljobs turns off")
    best = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    new = updates.withColumn("_rank", F.row_number().over(best)).where("_rank = 1").drop("_rank")
    stored = _versions(spark, base)
    if stored is not None:
        known = stored.select(key, *order)
        new = new.join(known, _same(new, known, [key, *order]), "left_anti")
    whole, changes = _complete(spark, base)
    number = max([whole, *changes]) + 1
    new.write.mode("overwrite").parquet(f"{base}/change={number}")
    if len(changes) + 1 >= whole_after:
        read_current(spark, base, key, order).write.mode("overwrite").parquet(f"{base}/whole={number}")
    return read_current(spark, base, key, order)


def write_blobs(blobs: DataFrame, base: str) -> DataFrame:
    """Store files under their object keys; a newer capture of a key replaces the older one.

    ``blobs`` has ``object_key``, ``content``, ``fetched_at`` and ``capture_id``; a SHA-256
    digest is added. Only files of captures that the store lacks are written.
    """
    return upsert_records(blobs.withColumn("sha256", F.sha2("content", 256)), base, "object_key", ["fetched_at", "capture_id"])
