"""Jobs over captured official-record responses: clerk detail and file-number pages,
JSON and XML date-window searches, HTML search results, page images and embedded PDFs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.operators import official as O
from deedline.operators.captures import distinct_captures, of_kind, usable
from deedline.operators.manifests import document_pages, result_pages
from deedline.operators.relational import earliest_by
from deedline.sinks.files import export_csv, export_json, write_ledger
from deedline.sinks.stores import insert_new_records, write_blobs
from deedline.sources.tables import Tables


def _captures(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).captures


# -- clerk detail pages ------------------------------------------------------------

def clerk_detail_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned label/value pairs of every usable clerk detail page."""
    pages = O.clerk_pages(_captures(spark, root))
    return O.clerk_detail_pairs(pages, drop_colons=True).select("capture_id", "label", "value")


def new_official_records(captures: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of the clerk pages, first capture per file name, not yet in the store."""
    records, rejects = O.official_records(captures)
    cols = ["filename", "county", "instrument", "year", "record_date", "doc_type", "capture_id", "fetched_at", "key", "fields"]
    first = earliest_by(records.select(*cols), ["filename"], ["fetched_at", "capture_id"])
    new = first.join(stored.select("filename"), "filename", "left_anti")
    return new, rejects


def official_record_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Official records of the clerk pages whose file name is not yet in the store."""
    t = Tables(spark, root)
    new, _ = new_official_records(t.captures, t.stored_records)
    return new.select("filename", "county", "instrument", "year", "record_date", "doc_type", "capture_id")


def ingest_official_records(spark: SparkSession, root: str, store: str, out: str) -> DataFrame:
    """Insert the new records into ``store`` (partitioned by county and year), then write
    the ledger of finished document ids and the rejected pages under ``out``.

    The store starts from the existing record file names, so a rerun inserts nothing.
    """
    t = Tables(spark, root)
    new, rejects = new_official_records(t.captures, t.stored_records)
    rows = new.select("filename", "county", "instrument", "year", "record_date", "doc_type", "fields", "capture_id", "key")
    inserted = insert_new_records(rows, store, "filename", ("county", "year"))
    finished = O.clerk_pages(t.captures).filter(
        (F.instr(F.col("body").cast("string"), "docDetailRow") > 0) | (F.instr(F.col("body").cast("string"), "2002-302") > 0)
    )
    write_ledger(finished.select("key"), f"{out}/ledger")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return inserted


def record_file_attach(spark: SparkSession, root: str) -> DataFrame:
    """Each clerk record with its captured PDF and storage path; records without a file are
    not accepted."""
    return O.attach_pdfs(_captures(spark, root)).drop("reason")


def store_record_files(spark: SparkSession, root: str, blob_store: str, out: str) -> DataFrame:
    """Write the accepted PDFs under their paths (a later version replaces the earlier one)
    and the records without a file, with the reason, under ``out``."""
    captures = _captures(spark, root)
    attached = O.attach_pdfs(captures)
    bodies = of_kind(captures, "document_pdf").select(F.col("capture_id").alias("pdf_capture_id"), "fetched_at", F.col("body").alias("content"))
    files = attached.filter("accepted").join(bodies, "pdf_capture_id")
    stored = write_blobs(files.select(F.col("path").alias("object_key"), "content", F.col("pdf_capture_id").alias("capture_id"), "fetched_at"), blob_store)
    attached.filter(~F.col("accepted")).select("county", "document_id", "reason").write.mode("overwrite").parquet(f"{out}/rejects")
    return stored


def clerk_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clerk file-number pages as flat records with their file number, or a failure class."""
    return O.clerk_file_pages(_captures(spark, root))


def clerk_file_attributes(spark: SparkSession, root: str) -> DataFrame:
    """File number, form action and session token of each clerk file-number page: what
    a follow-up request for the record's details needs."""
    return O.clerk_file_attributes(_captures(spark, root))


def ingest_clerk_files(spark: SparkSession, root: str, store: str, out: str) -> DataFrame:
    """Insert records with unseen file numbers into ``store`` and write the ledger of
    finished ``year:seq`` keys (records and no-record pages) under ``out``."""
    pages = clerk_file_ingest(spark, root)
    records = pages.filter(F.col("outcome") == "record").withColumn("year", F.substring_index("key", ":", 1))
    inserted = insert_new_records(records, store, "cfn", ("year",))
    finished = pages.filter(F.col("outcome").isin("record", "no_records")).select("key")
    write_ledger(finished, f"{out}/ledger")
    return inserted


# -- JSON searches ---------------------------------------------------------------------

def json_window_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every document hit of the JSON date-window searches with its window and page."""
    hits = O.window_hits(_captures(spark, root))
    return hits.select("search_key", "page", "document_id", "clerk_file_number", "doc_type", "record_date")


def missing_result_pages(captures: DataFrame) -> DataFrame:
    """Result pages 2..ceil(Total/50) of each search not yet captured: pending work."""
    totals = O.first_page_totals(captures)
    pages = result_pages(totals, "total", O.PAGE_SIZE)
    have = usable(captures, "search_json").select("key").distinct()
    wanted = pages.withColumn("key", F.concat("search", F.lit(":p"), F.col("page").cast("string")))
    return wanted.join(have, "key", "left_anti").select("search", "page", "key")


def run_json_window_backfill(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the hits table, the pending result pages and the ledger of finished ids."""
    caps = _captures(spark, root)
    hits = json_window_backfill(spark, root)
    hits.write.mode("overwrite").parquet(f"{out}/hits")
    missing_result_pages(caps).write.mode("overwrite").parquet(f"{out}/pending_pages")
    write_ledger(hits.select("document_id"), f"{out}/ledger")
    return hits


def result_page_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Further result pages to request, from the first pages of the JSON searches."""
    totals = O.first_page_totals(_captures(spark, root))
    return result_pages(totals, "total", O.PAGE_SIZE).select("search", "total", "page")


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Search hits joined to their document page count and viewer path."""
    return O.link_documents(_captures(spark, root))


def document_download_plan(
    spark: SparkSession, root: str, template: str = "https://clerk.{county}.example/Document/{id}"
) -> DataFrame:
    """PDFs still to download: every document the JSON searches found, per county,
    whose PDF is not stored yet (no status-200 capture that starts with ``%PDF``),
    with its request URL."""
    from deedline.operators.classify import asset_outcomes

    caps = _captures(spark, root)
    hits = O.search_hits(caps, latest=False).select("county", F.col("hit.DocumentId").alias("document_id"))
    hits = hits.filter(F.col("document_id").isNotNull()).distinct()
    stored = asset_outcomes(of_kind(caps, "document_pdf")).filter(F.col("outcome") == "stored").select(
        F.col("key").alias("document_id")
    )
    pending = hits.join(stored, "document_id", "left_anti")
    head, _, tail = template.partition("{id}")
    county_head, _, county_tail = head.partition("{county}")
    url = F.concat(F.lit(county_head), F.col("county"), F.lit(county_tail), F.col("document_id"), F.lit(tail))
    return pending.select("county", "document_id", url.alias("url"))


def document_page_manifest(spark: SparkSession, root: str, base: int = 0) -> DataFrame:
    """One work item per page image of each document."""
    docs = O.document_page_counts(_captures(spark, root))
    pages = document_pages(docs, "page_count", base)
    return pages.select(
        "document_id",
        F.col("page").cast("int").alias("page"),
        F.concat_ws(":", "document_id", F.col("page").cast("string")).alias("page_key"),
    )


def top_per_search(spark: SparkSession, root: str, n: int = 50, p: int = 1) -> DataFrame:
    """Page ``p`` of at most ``n`` hits per search in record-time order."""
    return O.top_per_search(_captures(spark, root), n, p)


def bundle_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's captured page images in order, with the pages still missing."""
    return O.bundle_pages(_captures(spark, root)).select("document_id", "page_count", "pages", "missing", "complete")


def embedded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Decoded base64 PDFs of JSON responses with object keys, sizes and digests."""
    blobs, _ = O.embedded_documents(_captures(spark, root))
    return blobs.select("capture_id", "object_key", "size", "sha256")


def store_embedded_documents(spark: SparkSession, root: str, blob_store: str, out: str) -> DataFrame:
    """Write the decoded PDFs under their object keys (same key overwrites) and the rejects."""
    blobs, rejects = O.embedded_documents(_captures(spark, root))
    stored = write_blobs(blobs.select("object_key", "content", "capture_id", "fetched_at", "size"), blob_store)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return stored


# -- XML searches ------------------------------------------------------------------------

def instrument_parties(spark: SparkSession, root: str) -> DataFrame:
    """One row per party element of the XML instrument searches."""
    p = O.instrument_parties(_captures(spark, root))
    return p.select(
        "capture_id",
        "position",
        F.col("InstrumentID").alias("instrument_id"),
        F.col("PartyType").alias("party_type"),
        F.col("FullName").alias("full_name"),
        F.col("DateFiled").alias("date_filed"),
    )


def xml_window_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Instruments rolled up from their party elements, with ordered grantor/grantee lists."""
    rolled = O.roll_up_parties(O.instrument_parties(_captures(spark, root)))
    return rolled.drop("key")


def run_xml_window_backfill(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Export the instruments as JSON lines and flag windows with 50 or more instruments."""
    rolled = O.roll_up_parties(O.instrument_parties(_captures(spark, root)))
    export_json(rolled.drop("key"), f"{out}/instruments")
    O.full_windows(rolled).write.mode("overwrite").parquet(f"{out}/full_windows")
    return rolled


# -- HTML search results -------------------------------------------------------------------

def _search_pages(spark: SparkSession, root: str) -> DataFrame:
    return distinct_captures(usable(_captures(spark, root), "search_html"))


def html_window_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the HTML search result pages as a flat instrument list."""
    return O.search_result_rows(_search_pages(spark, root))


def export_html_window_backfill(spark: SparkSession, root: str, path: str) -> int:
    """Export the instrument list as CSV with one header; a marker is written when empty."""
    return export_csv(html_window_backfill(spark, root), path)


def next_page_links(spark: SparkSession, root: str) -> DataFrame:
    """Further result pages named by ``Next`` links."""
    return O.next_page_links(_search_pages(spark, root))


def resolve_links(spark: SparkSession, root: str) -> DataFrame:
    """Result links made absolute against the page URL, with their document id."""
    pages = distinct_captures(of_kind(_captures(spark, root), "search_html").filter(
        (F.col("status") == 200) & F.col("body").isNotNull()
    ))
    return O.result_links(pages)


# -- permits -----------------------------------------------------------------------------

def permit_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The latest capture of each permit page as one flat permit record."""
    from deedline.operators.permits import permit_records

    return permit_records(_captures(spark, root))
