"""Access to the capture store: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "counties",
    "captures",
    "site_captures",
    "roll_rows",
    "ledger_lines",
    "asset_rows",
    "worker_log",
    "parcel_points",
    "stored_records",
)


class Tables:
    """Lazily opened tables of one store folder.

    ``Tables(spark, root).captures`` reads ``root/captures.parquet``. Nothing is read
    until Spark runs a plan, so filters and column choices reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def all_captures(self) -> DataFrame:
        """The responses of all sites: ``captures`` and ``site_captures``."""
        return self.captures.unionByName(self.site_captures)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)
