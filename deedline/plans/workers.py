"""Jobs over the status log of range-scanning workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.operators import relational as R
from deedline.sources.tables import Tables


def status_consensus(spark: SparkSession, root: str) -> DataFrame:
    """Per county, workers' latest statuses, counts by status and the common status."""
    return R.status_consensus(Tables(spark, root).worker_log)


def until_failure(spark: SparkSession, root: str, tolerated: int = 10) -> DataFrame:
    """Rows of each worker's scan before it stops after more than ``tolerated`` failures in a row."""
    log = Tables(spark, root).worker_log.dropDuplicates()  # a line delivered twice counts once
    ok = F.lower(F.regexp_replace("status", r"(?U)^\s+|\s+$", "")) == "ok"
    rows = R.until_failure(log, ok, ["county", "worker"], ["seq", "logged_at"], tolerated)
    return rows.select("county", "worker", "seq", "status")
