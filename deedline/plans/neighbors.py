"""Neighbour jobs over geocoded parcels and the sales grids of their appraiser pages,
and the per-parcel property report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.functions.text import strip_ws
from deedline.operators import spatial as S
from deedline.operators.captures import usable
from deedline.operators.parcels import parcel_pages, sale_rows
from deedline.plans.roll import roll_code
from deedline.sources.tables import Tables


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return sale_rows(parcel_pages(Tables(spark, root).captures))


def sales_within_radius(
    spark: SparkSession, root: str, distance: float = 1500.0, as_of: str = "2024-01-01"
) -> DataFrame:
    """Per parcel, the sales of parcels within ``distance`` feet over the last three years."""
    return S.sales_within_radius(Tables(spark, root).parcel_points, _sales(spark, root), distance, as_of)


def sales_in_neighborhood(spark: SparkSession, root: str, as_of: str = "2024-01-01") -> DataFrame:
    """Per parcel, the sales in its neighbourhood over the last three years."""
    return S.sales_in_neighborhood(Tables(spark, root).parcel_points, _sales(spark, root), as_of)


def owners_within_radius(spark: SparkSession, root: str, distance: float = 100.0) -> DataFrame:
    """Owners of all parcels within ``distance`` feet of each parcel."""
    return S.owners_within_radius(Tables(spark, root).parcel_points, distance)


def property_report_of(roll: DataFrame, captures: DataFrame, points: DataFrame, counties: DataFrame) -> DataFrame:
    """One row per roll parcel with its latest appraisal and tax captures, whether it
    has a point, and how many captures name it.

    Each side is aggregated to one row per key before the left joins, so a parcel with
    many captures (one holds a tenth of all rows) never multiplies the report.
    """
    pid = F.regexp_replace(strip_ws("parcel_id"), "-", "")
    parcels = roll.select(pid.alias("parcel_id"), roll_code(F.col("roll_file")).alias("code")).filter(
        F.col("parcel_id").isNotNull() & (F.length("parcel_id") > 0)
    )
    names = counties.select(F.col("county_code").alias("code"), "county")
    parcels = parcels.join(F.broadcast(names), "code", "left").groupBy("parcel_id").agg(
        F.min_by("county", F.struct(F.col("county").isNull(), F.col("code"))).alias("county")
    )
    light = captures.select("capture_id", "kind", "key", "status", "body", "fetched_at")

    def latest(kind: str, name: str) -> DataFrame:
        u = usable(light, kind).select("key", "fetched_at", "capture_id")
        w = u.groupBy("key").agg(F.max(F.struct("fetched_at", "capture_id")).alias("w"))
        return w.select(F.col("key").alias("parcel_id"), F.col("w.capture_id").alias(name))

    counts = light.select("capture_id", "key").dropDuplicates(["capture_id"]).groupBy(F.col("key").alias("parcel_id")).agg(
        F.count(F.lit(1)).alias("capture_count")
    )
    pts = points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("parcel_id").distinct().withColumn(
        "has_point", F.lit(True)
    )
    out = (
        parcels.join(latest("parcel_page", "appraisal_capture_id"), "parcel_id", "left")
        .join(latest("tax_detail", "tax_capture_id"), "parcel_id", "left")
        .join(pts, "parcel_id", "left")
        .join(counts, "parcel_id", "left")
    )
    return out.select(
        "parcel_id",
        "county",
        "appraisal_capture_id",
        "tax_capture_id",
        F.coalesce("has_point", F.lit(False)).alias("has_point"),
        F.coalesce("capture_count", F.lit(0)).cast("bigint").alias("capture_count"),
    )


def property_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per roll parcel with its appraisal page, tax snapshot, point and capture count."""
    t = Tables(spark, root)
    return property_report_of(t.roll_rows, t.captures, t.parcel_points, t.counties)
