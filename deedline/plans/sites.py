"""Jobs over the pages of all sites, whatever the layout of a county's pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.operators import frontier, history, sections
from deedline.operators.captures import latest_usable, latest_per_key, usable
from deedline.operators import site_records as R
from deedline.operators.corrections import corrected_records, record_corrections
from deedline.operators.dossiers import property_dossiers
from deedline.operators.manifests import percent_encode
from deedline.plans.roll import with_county
from deedline.sinks.files import append_records, write_ledger
from deedline.sinks.stores import insert_new_records, upsert_records
from deedline.sources.tables import Tables

PARCEL_COLUMNS = ("folio", "county", "capture_id", "owner_name", "owner_address", "summary", "land", "sales", "permits", "extra_features")


def _all(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).all_captures


def _site_pages(spark: SparkSession, root: str) -> DataFrame:
    return latest_usable(Tables(spark, root).site_captures, "parcel_page")


def county_parcel_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One parcel record per folio from its latest appraiser page, in any county's layout."""
    return sections.parcel_records(latest_usable(_all(spark, root), "parcel_page")).select(*PARCEL_COLUMNS)


def store_county_parcels(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Append the full parcel records, valuation, building, condo and sub-area sections
    included, to the parcel store, by county."""
    records = sections.parcel_records(latest_usable(_all(spark, root), "parcel_page"))
    append_records(records, store, partition_by=("county",))
    return records


def parcel_condo_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Label and value pairs of the condo and building sections of appraiser pages."""
    return sections.condo_pairs(_site_pages(spark, root))


def parcel_sub_areas(spark: SparkSession, root: str) -> DataFrame:
    """The sub-area grid of each building on the appraiser pages."""
    return sections.sub_areas(_site_pages(spark, root))


def parcel_notice_files(spark: SparkSession, root: str) -> DataFrame:
    """Tax notices, assessment notices and card views that appraiser pages link to."""
    return sections.notice_files(_site_pages(spark, root))


def parcel_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every field that changed on a parcel's appraiser page from one capture to the next."""
    return sections.field_changes(sections.summary_fields(_all(spark, root)))


def _deeds(captures: DataFrame) -> DataFrame:
    details = usable(captures, "clerk_detail").where(F.instr(F.col("body").cast("string"), "docDetailRow") > 0)
    return sections.deeds_by_page(latest_per_key(details, ("county", "key")))


def sale_deed_match(spark: SparkSession, root: str) -> DataFrame:
    """Every sale on the latest appraiser pages with the clerk's records of its book and page."""
    captures = _all(spark, root)
    return sections.match_deeds(sections.listed_sales(latest_usable(captures, "parcel_page")), _deeds(captures))


def unpaid_tax_list(spark: SparkSession, root: str) -> DataFrame:
    """Parcels with unpaid tax bills: what they owe, and whom to write to."""
    owed = sections.unpaid_bills(latest_usable(Tables(spark, root).site_captures, "site_tax_page"))
    return owed.join(sections.owners(_site_pages(spark, root)), "folio", "left")


def party_index(spark: SparkSession, root: str) -> DataFrame:
    """Grantors and grantees of the official records of all clerk sites."""
    return R.party_index(_all(spark, root))


def store_party_index(spark: SparkSession, root: str, store: str) -> None:
    """Write the index ordered by name, so that a search reads only the files and row groups
    whose range of names holds it."""
    party_index(spark, root).repartitionByRange("name").sortWithinPartitions("name", "county", "instrument").write.mode("overwrite").parquet(store)


def find_party(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The records of a person or company in a stored index; a last ``*`` stands for any rest."""
    wanted = " ".join(name.upper().split())
    found = F.col("name").startswith(wanted[:-1]) if wanted.endswith("*") else F.col("name") == wanted
    return spark.read.parquet(store).where(found)


def permit_crawl_plan(spark: SparkSession, root: str, site: str = "https://permits.harbor-isle.example") -> DataFrame:
    """Permits that captured pages link to and whose own page is still to be fetched."""
    url = F.concat(F.lit(f"{site}/Permit/"), "permit")
    return frontier.linked_permits(_all(spark, root)).select("permit", url.alias("url"), "first_seen")


def page_list_plan(spark: SparkSession, root: str) -> DataFrame:
    """Clerk result pages that the page lists name and that are still to be fetched."""
    url = F.concat(F.lit("https://records."), "county", F.lit(".example/RealEstate/SearchResults.aspx?pg="), "page")
    return frontier.listed_result_pages(Tables(spark, root).site_captures).select("search", "page", url.alias("url"))


def document_request_plan(spark: SparkSession, root: str) -> DataFrame:
    """The next requests for every document that the JSON searches found."""
    return frontier.next_requests(Tables(spark, root).site_captures)


def write_complete_documents(spark: SparkSession, root: str, ledger: str) -> None:
    """Write the ledger of the documents of which every page is stored."""
    write_ledger(frontier.complete_documents(Tables(spark, root).site_captures), ledger, "document_id")


def county_record_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The official records of all clerk sites in one table, each as it was first seen."""
    return R.site_records(_all(spark, root))


def store_county_records(spark: SparkSession, root: str, store: str, rejects: str) -> DataFrame:
    """Insert the records that the store lacks, by county, and write the entries without an
    instrument to ``rejects``. Returns the rows inserted."""
    R.nameless_mentions(_all(spark, root)).write.mode("overwrite").parquet(rejects)
    records = county_record_ingest(spark, root).withColumn("id", F.concat_ws("/", "county", "instrument"))
    return insert_new_records(records, store, "id", ("county",), within=("county",))


def stored_record_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Every value of the stored official records that the clerk's current pages have otherwise."""
    tables = Tables(spark, root)
    return record_corrections(tables.stored_records, tables.all_captures)


def store_record_corrections(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Add the corrected records to the keyed store at ``store``; a rerun changes nothing.
    Returns the current state of all records ever corrected."""
    corrected = corrected_records(Tables(spark, root).stored_records, stored_record_corrections(spark, root))
    return upsert_records(corrected, store, "filename", ["capture_id"])


# -- captures over time ----------------------------------------------------------------

def _roll_parcels(tables: Tables) -> DataFrame:
    """``county`` and ``key`` of each distinct parcel of the roll."""
    roll = with_county(tables.roll_rows, tables.counties).where("county is not null")
    return roll.select(F.lower("county").alias("county"), F.regexp_replace("parcel_id", r"(?U)[\s-]", "").alias("key")).where(F.length("key") > 0).distinct()


def page_version_store(spark: SparkSession, root: str) -> DataFrame:
    """The versions of every captured page and file."""
    return history.page_versions(_all(spark, root))


def store_page_versions(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Store each distinct body once, under its digest; bodies stored before are not written
    again. Returns the bodies added. With :func:`page_version_store` any past state can be
    read back."""
    bodies = usable(_all(spark, root)).select(F.sha2("body", 256).alias("sha256"), "body", "capture_id")
    return insert_new_records(bodies.withColumn("prefix", F.substring("sha256", 1, 2)), store, "sha256", ("prefix",), within=("prefix",))


def hourly_refresh_plan(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Property, tax and permit pages to request in the next hourly run.

    ``as_of`` is the time of the run, by default that of the latest capture.
    """
    tables = Tables(spark, root)
    captures = tables.all_captures
    time = F.lit(as_of or captures.agg(F.max("fetched_at")).first()[0]).cast("timestamp_ntz")
    due = history.due_pages(captures, _roll_parcels(tables), time)
    first = F.concat(F.lit("https://appraiser."), "county", F.lit(".example/Application.aspx?KeyValue="), percent_encode("key"))
    return due.withColumn("url", F.coalesce("url", first))


def county_layout_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which sections each county's appraiser pages have, where, with which columns, and since when."""
    return history.layout_profile(_all(spark, root))


def county_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of each county's property, tax and official-record data is captured."""
    tables = Tables(spark, root)
    stored = tables.stored_records.select("county", "instrument", F.col("record_date").cast("date").alias("record_date"))
    records = stored.unionByName(county_record_ingest(spark, root).select("county", "instrument", "record_date"))
    return history.coverage(tables.counties, tables.all_captures, _roll_parcels(tables), records)


def property_dossier(spark: SparkSession, root: str) -> DataFrame:
    """What all sites hold on each property, in one nested record."""
    captures = _all(spark, root)
    return property_dossiers(captures, _deeds(captures))


def store_property_dossiers(spark: SparkSession, root: str, store: str) -> None:
    """Write the records as the next state of the store, by county."""
    property_dossier(spark, root).write.mode("overwrite").partitionBy("county").parquet(store)
