"""Jobs over all captured HTML: the node table itself and the sales summary built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.operators.captures import distinct_captures
from deedline.operators.parcels import parcel_pages, sale_rows
from deedline.operators.shred import shred_pages as shred
from deedline.sources.tables import Tables

# Capture kinds whose bodies are HTML pages.
HTML_KINDS = ("parcel_page", "tax_history", "tax_detail", "clerk_detail", "clerk_file", "search_html", "permit_page")


def html_captures(captures: DataFrame) -> DataFrame:
    """Captures with an HTML body: declared ``text/html``, or an HTML kind with no
    declared type; copies once."""
    ctype = F.lower(F.coalesce(F.col("content_type"), F.lit("")))
    html = ctype.contains("html") | ((ctype == "") & F.col("kind").isin(*HTML_KINDS))
    has_body = F.coalesce(F.length("body") > 0, F.lit(False))
    return distinct_captures(captures.filter(html & has_body))


def shred_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every captured HTML body as DOM nodes in flat columns.

    ``attrs`` is rendered as JSON and ``path`` lists the ancestor tags from the root, so
    the table can be compared and exported as plain rows.
    """
    # The node table is the result: no later step groups it, so the shuffle that tells
    # Spark it is clustered by capture is left out (each page's nodes already sit in
    # one partition, the one its body was shuffled to).
    nodes = shred(html_captures(Tables(spark, root).captures), cluster=False, path=True)
    return nodes.select(
        "capture_id",
        "node_id",
        "parent_id",
        "depth",
        "tag",
        "id",
        "class",
        F.to_json("attrs").alias("attrs"),
        "text",
        "is_leaf",
        "path",
    )


def sales_by_county_year_of(captures: DataFrame) -> DataFrame:
    """Number and total price of the sales on the latest parcel pages, per county and sale year."""
    pages = parcel_pages(captures)
    sales = sale_rows(pages).join(pages.select(F.col("key").alias("folio"), "county"), "folio")
    return sales.groupBy("county", F.year("sale_date").alias("year")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").cast("decimal(18,2)").alias("total_price")
    )


def sales_by_county_year(spark: SparkSession, root: str) -> DataFrame:
    """How many sales, and for how much, per county and year, by the captured parcel pages."""
    return sales_by_county_year_of(Tables(spark, root).captures)
