"""Every job of the library by name, for the command line and the tests.

Each job is a function ``(spark, root)`` that reads the store folder ``root`` and
returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deedline.plans import assets, backfill, intake, neighbors, official, pages, parcels, records, roll, sites, tax, workers
from deedline.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # parcel roll
    "parcel_id_formats": roll.parcel_id_formats,
    "roll_counties": roll.roll_counties,
    "owner_names_clean": roll.owner_names_clean,
    "request_url_manifest": roll.request_url_manifest,
    "resume_from": roll.resume_from,
    # official record store
    "object_keys": records.object_keys,
    "record_search": records.record_search,
    "record_lookup": records.record_lookup,
    "assign_windows": records.assign_windows,
    "stored_records_scan": records.stored_records_scan,
    "records_year_export": records.records_year_export,
    # backfill planning
    "id_range_manifest": backfill.id_range_manifest,
    "year_sequence_manifest": backfill.year_sequence_manifest,
    "date_window_manifest": backfill.date_window_manifest,
    "search_grid_manifest": backfill.search_grid_manifest,
    "official_backfill_plan": backfill.official_backfill_plan,
    "merge_ledger": backfill.merge_ledger,
    # workers and capture accounting
    "status_consensus": workers.status_consensus,
    "until_failure": workers.until_failure,
    "capture_outcomes": intake.capture_outcomes,
    "asset_signature_check": intake.asset_signature_check,
    "ingest_progress": intake.ingest_progress,
    "attempt_outcomes": intake.attempt_outcomes,
    "captures_text": intake.captures_text,
    "asset_download_plan": assets.asset_download_plan,
    # HTML pages
    "shred_pages": pages.shred_pages,
    "sales_by_county_year": pages.sales_by_county_year,
    "section_presence": parcels.section_presence,
    "parcel_summary_pairs": parcels.parcel_summary_pairs,
    "parcel_valuations": parcels.parcel_valuations,
    "parcel_land_rows": parcels.parcel_land_rows,
    "parcel_sales_rows": parcels.parcel_sales_rows,
    "parcel_permit_rows": parcels.parcel_permit_rows,
    "parcel_buildings": parcels.parcel_buildings,
    "parcel_owners": parcels.parcel_owners,
    "parcel_links": parcels.parcel_links,
    "parcel_record_build": parcels.parcel_record_build,
    "parcel_site_tax_pages": tax.parcel_site_tax_pages,
    # pages of all sites
    "county_parcel_ingest": sites.county_parcel_ingest,
    "parcel_change_log": sites.parcel_change_log,
    "parcel_condo_pairs": sites.parcel_condo_pairs,
    "parcel_sub_areas": sites.parcel_sub_areas,
    "parcel_notice_files": sites.parcel_notice_files,
    "sale_deed_match": sites.sale_deed_match,
    "unpaid_tax_list": sites.unpaid_tax_list,
    "party_index": sites.party_index,
    "permit_crawl_plan": sites.permit_crawl_plan,
    "page_list_plan": sites.page_list_plan,
    "document_request_plan": sites.document_request_plan,
    "county_record_ingest": sites.county_record_ingest,
    "stored_record_corrections": sites.stored_record_corrections,
    "page_version_store": sites.page_version_store,
    "hourly_refresh_plan": sites.hourly_refresh_plan,
    "county_layout_profile": sites.county_layout_profile,
    "county_coverage": sites.county_coverage,
    "property_dossier": sites.property_dossier,
    # tax collector pages
    "ad_valorem_lines": tax.ad_valorem_lines,
    "non_ad_valorem_lines": tax.non_ad_valorem_lines,
    "tax_owner_details": tax.tax_owner_details,
    "tax_totals_check": tax.tax_totals_check,
    "district_tax_totals": tax.district_tax_totals,
    "bill_payments": tax.bill_payments,
    "latest_bills": tax.latest_bills,
    "tax_record_upsert": tax.tax_record_upsert,
    # clerk and official-record searches
    "clerk_detail_pairs": official.clerk_detail_pairs,
    "official_record_ingest": official.official_record_ingest,
    "record_file_attach": official.record_file_attach,
    "clerk_file_ingest": official.clerk_file_ingest,
    "clerk_file_attributes": official.clerk_file_attributes,
    "json_window_backfill": official.json_window_backfill,
    "result_page_manifest": official.result_page_manifest,
    "document_links": official.document_links,
    "document_page_manifest": official.document_page_manifest,
    "document_download_plan": official.document_download_plan,
    "top_per_search": official.top_per_search,
    "bundle_pages": official.bundle_pages,
    "embedded_documents": official.embedded_documents,
    "instrument_parties": official.instrument_parties,
    "xml_window_backfill": official.xml_window_backfill,
    "html_window_backfill": official.html_window_backfill,
    "next_page_links": official.next_page_links,
    "resolve_links": official.resolve_links,
    "permit_ingest": official.permit_ingest,
    # neighbours and reports
    "sales_within_radius": neighbors.sales_within_radius,
    "sales_in_neighborhood": neighbors.sales_in_neighborhood,
    "owners_within_radius": neighbors.owners_within_radius,
    "property_report": neighbors.property_report,
    # Structured Streaming
    "capture_stream_ingest": streams.capture_stream_ingest,
    "record_stream_first_wins": streams.record_stream_first_wins,
    "tax_stream_upsert": streams.tax_stream_upsert,
    "capture_stream_progress": streams.capture_stream_progress,
}
