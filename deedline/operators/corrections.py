"""Stored official records compared with the clerk's current pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.functions.text import squash
from deedline.operators.captures import distinct_captures, usable
from deedline.operators.official import clerk_detail_pairs, page_records
from deedline.operators.relational import latest_by

DATE_LABEL = "Record Date"
DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"


def record_corrections(stored: DataFrame, captures: DataFrame) -> DataFrame:
    """Every value of a stored record that the clerk's latest page of its instrument has
    otherwise: ``filename, label, stored_value, page_value, capture_id``.

    Runs of white space equal one space. A record date without a time agrees with any time of
    its day. Blank values on the page correct nothing.
    """
    pages = distinct_captures(usable(captures, "clerk_detail").where(F.instr(F.col("body").cast("string"), "docDetailRow") > 0))
    found = page_records(pages).where(F.length("instrument") > 0)
    written = F.try_element_at("fields", F.lit(DATE_LABEL))
    found = found.select("county", "instrument", "capture_id", "fetched_at", "record_date", written.contains(":").alias("timed"))
    latest = latest_by(found, ["county", "instrument"], ["fetched_at", "capture_id"])
    both = stored.select("filename", "county", "instrument", "fields", F.col("record_date").alias("stored_date")).join(latest, ["county", "instrument"])

    values = clerk_detail_pairs(pages).where(F.col("label") != DATE_LABEL)
    texts = both.join(values, "capture_id").select("filename", "label", F.try_element_at("fields", F.col("label")).alias("stored_value"), F.col("value").alias("page_value"), "capture_id")
    texts = texts.where((F.length(squash("page_value")) > 0) & ~squash("page_value").eqNullSafe(squash("stored_value")))
    same = F.when(F.col("timed"), F.col("record_date").eqNullSafe(F.col("stored_date"))).otherwise(F.to_date("record_date").eqNullSafe(F.to_date("stored_date")))
    text = lambda c: F.date_format(c, DATE_FORMAT)
    dates = both.where(F.col("record_date").isNotNull() & ~same).select("filename", F.lit(DATE_LABEL).alias("label"), text("stored_date").alias("stored_value"), text("record_date").alias("page_value"), "capture_id")
    return texts.unionByName(dates)


def corrected_records(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """The stored records that have corrections, with these applied, and the page they come from."""
    values = F.map_from_entries(F.collect_list(F.struct("label", "page_value")))
    found = corrections.groupBy("filename").agg(values.alias("new"), F.max("capture_id").alias("capture_id"))
    date = F.try_to_timestamp(F.try_element_at("new", F.lit(DATE_LABEL)), F.lit(DATE_FORMAT)).cast("timestamp_ntz")
    fresh = F.map_filter("new", lambda k, v: k != DATE_LABEL)
    kept = F.map_filter("fields", lambda k, v: ~F.array_contains(F.map_keys("new"), k) | (k == DATE_LABEL))
    both = stored.join(found, "filename")
    return both.withColumn("record_date", F.coalesce(date, "record_date")).withColumn("fields", F.map_concat(kept, fresh)).withColumn(
        "doc_type", F.coalesce(F.try_element_at("new", F.lit("Doc Type")), "doc_type")
    ).drop("new")
