"""Readers of the crawler's plain files, on small files the tests write (blank lines,
padding, carriage returns, repeated rows and a missing ledger included)."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from deedline.sources import (
    read_blobs,
    read_json_records,
    read_key_list,
    read_manifest,
    read_parcel_roll,
    read_records,
)


def folder() -> str:
    return tempfile.mkdtemp(prefix="deedline-src-")


def test_parcel_roll_keeps_ids_as_text_and_repeats(spark):
    d = folder()
    with open(f"{d}/NAL11F202401.csv", "w") as f:
        f.write("CO_NO,PARCEL_ID,JV\n11,0100000000001,5\n11,0100000000001,5\n11, 0100000000002 ,N/A\n11,,7\n")
    rows = read_parcel_roll(spark, f"{d}/*.csv").collect()
    assert [r.parcel_id for r in rows] == ["0100000000001", "0100000000001", " 0100000000002 ", None]
    assert {r.roll_file for r in rows} == {"NAL11F202401.csv"}


def test_key_list_trims_and_drops_blanks(spark):
    d = folder()
    with open(f"{d}/finished.txt", "w", newline="") as f:
        f.write("101\r\n  102 \n\n   \n101\n")
    keys = sorted(r.key for r in read_key_list(spark, f"{d}/finished.txt").collect())
    assert keys == ["101", "101", "102"]
    assert read_key_list(spark, f"{d}/no_such_ledger.txt").count() == 0


def test_manifest_by_header_and_by_position(spark):
    d = folder()
    with open(f"{d}/manifest.csv", "w") as f:
        f.write("name, url\na.jpg, https://x.example/a.jpg\nb.jpg,   https://x.example/b.jpg\n")
    by_name = sorted(r.url for r in read_manifest(spark, f"{d}/manifest.csv", "url").collect())
    assert by_name == ["https://x.example/a.jpg", "https://x.example/b.jpg"]
    by_pos = sorted(r.value for r in read_manifest(spark, f"{d}/manifest.csv", 1).collect())
    assert by_pos == ["https://x.example/a.jpg", "https://x.example/b.jpg"]
    # A second manifest file: its header line must not show up as a value either.
    with open(f"{d}/manifest2.csv", "w") as f:
        f.write("name,url\nc.jpg,https://x.example/c.jpg\n")
    both = sorted(r.value for r in read_manifest(spark, f"{d}/*.csv", 1).collect())
    assert both == ["https://x.example/a.jpg", "https://x.example/b.jpg", "https://x.example/c.jpg"]


def test_json_records_file(spark):
    d = folder()
    with open(f"{d}/hits.json", "w") as f:
        json.dump([{"InstrumentID": "7", "Pages": 2}, {"InstrumentID": "8"}], f, indent=2)
    rows = read_json_records(spark, f"{d}/hits.json", "InstrumentID string, Pages int").collect()
    assert [(r.InstrumentID, r.Pages) for r in rows] == [("7", 2), ("8", None)]


def test_blob_folder(spark):
    d = folder()
    os.makedirs(f"{d}/2024/01")
    with open(f"{d}/2024/01/a.pdf", "wb") as f:
        f.write(b"%PDF-1.4 test")
    with open(f"{d}/2024/b.txt", "w") as f:
        f.write("not a pdf")
    blobs = read_blobs(spark, d, "*.pdf").collect()
    assert len(blobs) == 1 and bytes(blobs[0].content).startswith(b"%PDF")


def test_partitioned_record_store_prunes_folders(spark):
    d = folder()
    rows = [("2001-1.pdf", "maplewood", 2001), ("2002-2.pdf", "maplewood", 2002), ("2002-3.pdf", "oakmere", 2002)]
    spark.createDataFrame(rows, "filename string, county string, year int").write.partitionBy("county", "year").parquet(f"{d}/store")
    got = read_records(spark, f"{d}/store", county="maplewood", years=[2002])
    assert [r.filename for r in got.collect()] == ["2002-2.pdf"]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "county" in plan
    assert read_records(spark, f"{d}/store").filter(F.col("year") == 2001).count() == 1
