"""Jobs over the parcel roll: id display forms, counties, owner names, request URLs,
resumable work lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.functions.names import account_label, dashed_folio, parcel_digits, parent_group, underscored
from deedline.functions.text import clean_text, strip_ws
from deedline.operators.manifests import request_urls
from deedline.operators.relational import resume_from as resume_rows
from deedline.sources.tables import Tables


def roll_code(roll_file) -> F.Column:
    """County code: the two digits after ``NAL`` at the start of a roll file name."""
    code = F.regexp_extract(roll_file, r"(?i)^NAL(\d{2})", 1)
    return F.when(F.length(code) == 2, code.cast("int"))


def with_county(roll: DataFrame, counties: DataFrame, file_col: str = "roll_file") -> DataFrame:
    """Roll file name → two-digit code → county name.

    The county list has a fixed, small size (67 rows), so it is broadcast.
    """
    names = counties.select(F.col("county_code").alias("code"), F.col("county").alias("county"))
    coded = roll.withColumn("code", roll_code(F.col(file_col)))
    return coded.join(F.broadcast(names), "code", "left")


def parcel_id_formats_of(roll: DataFrame) -> DataFrame:
    """Display forms of each distinct 13-digit parcel id of the roll."""
    digits = roll.select(parcel_digits("parcel_id").alias("digits")).filter(F.col("digits").isNotNull()).distinct()
    dashed = dashed_folio("digits")
    return digits.select(
        "digits",
        dashed.alias("dashed"),
        account_label(dashed).alias("label"),
        underscored(dashed).alias("underscored"),
        parent_group(dashed).alias("group"),
    )


def parcel_id_formats(spark: SparkSession, root: str) -> DataFrame:
    """Dashed folio, account label, underscore form and parent group of every roll parcel id."""
    return parcel_id_formats_of(Tables(spark, root).roll_rows)


def roll_counties(spark: SparkSession, root: str) -> DataFrame:
    """Every roll line with its county code and county name."""
    t = Tables(spark, root)
    out = with_county(t.roll_rows, t.counties)
    return out.select("roll_file", "line_no", "parcel_id", "code", "county")


def owner_names_clean(spark: SparkSession, root: str) -> DataFrame:
    """Owner names of the roll trimmed, white space collapsed, ``&nbsp`` removed, missing as ''."""
    roll = Tables(spark, root).roll_rows
    return roll.select("roll_file", "line_no", clean_text("owner_name").alias("owner"))


def request_url_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Appraiser request URL of every distinct (county, parcel) of the roll."""
    t = Tables(spark, root)
    roll = t.roll_rows.select("roll_file", strip_ws("parcel_id").alias("parcel_id")).filter(
        F.col("parcel_id").isNotNull() & (F.length("parcel_id") > 0)
    )
    named = with_county(roll, t.counties).filter(F.col("county").isNotNull())
    keys = named.select(F.lower("county").alias("county"), "parcel_id").distinct()
    prefix = F.concat(F.lit("https://appraiser."), F.col("county"), F.lit(".example/Application.aspx?KeyValue="))
    return request_urls(keys, prefix, "parcel_id").select("county", "parcel_id", "url")


def resume_from(spark: SparkSession, root: str, offset: int = 4500) -> DataFrame:
    """Roll rows after the first ``offset`` in (roll_file, line_no) order, with positions."""
    roll = Tables(spark, root).roll_rows.select("roll_file", "line_no", "parcel_id")
    return resume_rows(roll, ["roll_file", "line_no"], offset).select("position", "roll_file", "line_no", "parcel_id")
