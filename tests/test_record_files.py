"""Clerk records and their PDFs. All pages and files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib

import pyarrow as pa
from pyspark.sql.types import StructType

from deedline.operators import shred
from deedline.plans import official

COLUMNS = "capture_id bigint, kind string, county string, key string, status int, content_type string, body binary, fetched_at timestamp_ntz"


def _page(instrument: str, date: str) -> bytes:
    rows = [("Instrument #:", instrument), ("Record Date:", date)]
    return "".join(f"<div class='docDetailRow'><div class='detailLabel'>{a}</div><div class='formInput'>{b}</div></div>" for a, b in rows).encode()


def _captures(spark):
    pages = [
        ("clerk_detail", "1", _page("77", "01/05/2017")),
        ("clerk_detail", "2", _page("78", "1/25/2002 3:16:39 PM")),
        ("clerk_detail", "3", _page("", "01/05/2017")),
        ("clerk_detail", "4", _page("80", "2017-01-05")),
        ("clerk_detail", "5", b"<div class='docDetailRow'><div class='detailLabel'> </div></div>"),
        ("document_pdf", "1", b"%PDF old"),
        ("document_pdf", "1", b"%PDF new"),
        ("document_pdf", "1", b"<html>error</html>"),
        ("document_pdf", "2", b"<html>error</html>"),
        ("document_pdf", "3", b"%PDF c"),
        ("document_pdf", "9", b"%PDF without a record"),
    ]
    rows = [(i, k, "pineford", key, 200, "text/html", bytearray(b), dt.datetime(2024, 1, 1, i)) for i, (k, key, b) in enumerate(pages)]
    return spark.createDataFrame([*rows, rows[0], rows[6]], COLUMNS)


def test_records_get_their_latest_pdf(spark, tmp_path):
    _captures(spark).write.parquet(f"{tmp_path}/captures.parquet")
    found = {r["document_id"]: r for r in official.record_file_attach(spark, str(tmp_path)).collect()}
    assert {d: r["accepted"] for d, r in found.items()} == {"1": True, "2": False, "3": False, "4": False, "5": False}
    digest = hashlib.sha256(b"%PDF new").hexdigest()
    assert tuple(found["1"])[2:] == ("2017-77.pdf", True, "pineford/2017/2017-77.pdf", 6, digest)
    assert tuple(found["2"])[2:] == ("2002-78.pdf", False, None, None, None)

    stored = official.store_record_files(spark, str(tmp_path), f"{tmp_path}/blobs", f"{tmp_path}/out")
    assert [(r["object_key"], bytes(r["content"])) for r in stored.collect()] == [("pineford/2017/2017-77.pdf", b"%PDF new")]
    reasons = {r["document_id"]: r["reason"] for r in spark.read.parquet(f"{tmp_path}/out/rejects").collect()}
    assert reasons == {"2": "no file", "3": "no instrument", "4": "unparsable record date", "5": "no instrument"}


def test_a_page_the_parser_gives_up_on_says_so(monkeypatch):
    def give_up(self):
        raise AssertionError("unknown declaration")

    monkeypatch.setattr(shred._TreeBuilder, "close", give_up)
    nodes = shred.shred_document(1, b"<div><p>kept</p></div>", "text/html", (shred.Scope("all", "div"),)).to_pandas()
    assert nodes["tag"].tolist() == ["div", "p", "#text", "#error"]
    assert nodes["text"].iloc[-1] == "AssertionError: unknown declaration"
