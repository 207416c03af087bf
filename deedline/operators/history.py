"""Captures over time: the versions of a page, how current each page is, and how far the
capture of each county has come.

Everything here works on narrow rows: digests, times and flags, never bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedline.operators.captures import of_kind, usable, usable_flag
from deedline.operators.parts import joined, named, read_parts
from deedline.operators.sections import SECTION_SCOPES

REFRESHED = ("parcel_page", "site_tax_page", "tax_history", "tax_detail", "permit_page")
PAGE = ("county", "kind", "key")


def page_versions(captures: DataFrame) -> DataFrame:
    """One row per version of a page: a longest run of captures with the same body.

    ``county, kind, key, version`` (from 1), ``capture_id`` of the first capture, ``sha256``,
    ``first_seen``, ``last_seen``, ``fetches`` and ``current``. Runs are found within each day
    first; only these then meet those of other days, so a page that is fetched very often is
    spread over its days.
    """
    seen = usable(captures).select(*PAGE, "fetched_at", "capture_id", F.sha2("body", 256).alias("sha256")).distinct()
    rows = seen.select(*PAGE, "sha256", F.struct("fetched_at", "capture_id").alias("first"), F.col("fetched_at").alias("last_seen"), F.lit(1).alias("fetches"))

    def joined_runs(rows: DataFrame, within: list, name: str) -> DataFrame:
        order = Window.partitionBy(*PAGE, *within).orderBy("first")
        changed = ~F.lag("sha256").over(order).eqNullSafe(F.col("sha256"))
        numbered = rows.withColumn("changed", changed.cast("int")).withColumn(name, F.sum("changed").over(order))
        return numbered.groupBy(*PAGE, *within, name).agg(
            F.min("sha256").alias("sha256"), F.min("first").alias("first"), F.max("last_seen").alias("last_seen"), F.sum("fetches").alias("fetches")
        )

    daily = joined_runs(rows.withColumn("day", F.to_date("last_seen")), ["day"], "run")
    versions = joined_runs(daily.drop("day", "run"), [], "version")
    later = F.lead("version").over(Window.partitionBy(*PAGE).orderBy("version"))
    return versions.select(
        *PAGE, F.col("version").cast("int").alias("version"), "first.capture_id", "sha256", F.col("first.fetched_at").alias("first_seen"), "last_seen", "fetches",
        later.isNull().alias("current"),
    )


def due_pages(captures: DataFrame, parcels: DataFrame, as_of: Column, fresh_for: str = "1 hour") -> DataFrame:
    """Pages to request at ``as_of``: never fetched, failed, or older than ``fresh_for``.

    ``parcels`` has the ``county`` and ``key`` of every parcel that should have an appraiser
    page. Output: ``county, kind, key, url`` (null for pages never requested), ``last_good``
    and ``failures``, the number of captures since.
    """
    seen = of_kind(captures, *REFRESHED).where(F.col("fetched_at") <= as_of)
    seen = seen.select(*PAGE, F.struct("fetched_at", "capture_id").alias("at"), usable_flag().alias("good"), "url").distinct()
    pages = seen.groupBy(*PAGE).agg(F.max(F.when(F.col("good"), F.col("at"))).alias("good_at"), F.max_by("url", "at").alias("url"))
    after = F.col("good_at").isNull() | (F.col("at") > F.col("good_at"))
    failures = seen.where("not good").drop("url").join(pages, list(PAGE)).where(after).groupBy(*PAGE).agg(F.count("*").alias("failures"))
    known = pages.join(failures, list(PAGE), "left").select(*PAGE, "url", F.col("good_at.fetched_at").alias("last_good"), F.coalesce("failures", F.lit(0)).cast("long").alias("failures"))
    stale = F.col("last_good").isNull() | (F.col("last_good") <= as_of - F.expr(f"interval {fresh_for}"))
    missing = parcels.join(pages.where("kind = 'parcel_page'"), ["county", "key"], "left_anti")
    never = missing.select("county", F.lit("parcel_page").alias("kind"), "key", F.lit(None).cast("string").alias("url"), F.lit(None).cast("timestamp_ntz").alias("last_good"), F.lit(0).cast("long").alias("failures"))
    return known.where(stale).unionByName(never)


def layout_profile(captures: DataFrame) -> DataFrame:
    """The sections of each county's appraiser pages: ``county, section, number, pages,
    first_seen, last_seen, headers``.

    A section that moves or is renamed gives a new row, so a changed site shows.
    """
    pages = read_parts(usable(captures, "parcel_page"), SECTION_SCOPES, ("capture_id", "county", "fetched_at"))
    number = lambda p: F.regexp_extract(p["id"], r"_ctl(\d+)_", 1).cast("int")
    rows = lambda s: F.filter(F.flatten(F.transform(s["tables"], lambda t: t["rows"])), lambda r: r["section"] == "thead")
    heads = lambda s: F.transform(F.filter(F.flatten(F.transform(rows(s), lambda r: r["cells"])), lambda c: c["tag"] == "th"), lambda c: joined(c["texts"]))
    own = lambda h: F.flatten(F.transform(F.filter("parts", lambda s: (s["name"] == "section") & (number(s) == number(h))), heads))
    found = F.transform(named("parts", "heading"), lambda h: F.struct(joined(h["texts"]).alias("section"), number(h).alias("number"), own(h).alias("headers")))
    each = pages.select("capture_id", "county", "fetched_at", F.explode(found).alias("s")).select("capture_id", "county", "fetched_at", "s.*").where("section <> ''").distinct()
    profile = each.groupBy("county", "section", "number").agg(
        F.count("*").alias("pages"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.collect_set("headers").alias("headers")
    )
    texts = F.array_sort(F.array_distinct(F.filter(F.flatten("headers"), lambda h: F.length(h) > 0)))
    return profile.withColumn("headers", texts)


def coverage(counties: DataFrame, captures: DataFrame, parcels: DataFrame, records: DataFrame) -> DataFrame:
    """How much of each county is captured: one row per county, with counts of 0 where there is
    nothing.

    ``parcels`` has the ``county`` and ``key`` of the parcels on the roll, ``records`` the
    ``county, instrument, record_date`` of all official records known.
    """
    pages = usable(captures).select("county", "kind", "key", "fetched_at")
    kinds = F.when(F.col("kind") == "parcel_page", "parcels").when(F.col("kind").isin("tax_history", "tax_detail", "site_tax_page"), "tax_parcels")
    kept = pages.select("county", kinds.alias("what"), "key").where("what is not null").distinct()
    roll = parcels.select("county", "key").distinct()
    missing = roll.join(kept.where("what = 'parcels'"), ["county", "key"], "left_anti")
    instruments = records.select("county", F.lit("records").alias("what"), F.col("instrument").alias("key")).distinct()
    listed = kept.unionByName(instruments).unionByName(roll.withColumn("what", F.lit("roll_parcels"))).unionByName(missing.withColumn("what", F.lit("missing_parcels")))
    names = ["roll_parcels", "missing_parcels", "parcels", "tax_parcels", "records"]
    counts = listed.groupBy("county").agg(*[F.count_if(F.col("what") == n).alias(n) for n in names])
    dates = records.groupBy("county").agg(F.min("record_date").alias("first_record"), F.max("record_date").alias("last_record"))
    fetched = pages.groupBy("county").agg(F.max("fetched_at").alias("last_fetched"))
    found = counties.select(F.lower("county").alias("county"))
    for part in (counts, dates, fetched):
        found = found.join(part, "county", "left")
    return found.fillna(0, names)
