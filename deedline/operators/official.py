"""Official-record extraction: JSON and XML search responses, clerk detail pages,
clerk file-number pages and HTML search result pages.

JSON and XML are parsed by Spark itself (``from_json``, ``from_xml``); only HTML goes
through the node table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedline.functions.names import query_param, resolve_url
from deedline.functions.text import squash, strip_ws
from deedline.functions.values import epoch_date, epoch_millis, record_timestamp
from deedline.operators.captures import distinct_captures, latest_per_key, of_kind, usable
from deedline.operators.classify import PDF_MAGIC, starts_with_bytes
from deedline.operators.extract import element_texts, tag_in
from deedline.operators.shred import Scope, has_class, nearest, shred_pages

SEARCH_JSON = (
    "Total BIGINT, Data ARRAY<STRUCT<DocumentId: STRING, Status: STRING, DirectReverse: STRING, Reverse: STRING,"
    " BookNumber: STRING, PageNumber: STRING, ClerkFileNumber: STRING, RecordDate: STRING,"
    " DocTypeDescription: STRING, Legal: STRING>>"
)
DETAIL_JSON = "DocumentId STRING, PageCount INT, Status STRING"
VIEWER_JSON = "returnPath STRING"
PDF_JSON = "d STRING"
INSTRUMENT_FIELDS = (
    "InstrumentID",
    "InstrumentNumber",
    "InstrumentType",
    "DateFiled",
    "NumberOfPages",
    "Amount",
    "CurrentStatus",
    "LegalDescription",
    "PartyType",
    "FullName",
)
INSTRUMENT_XML = (
    "InstrumentCollection STRUCT<Instrument: ARRAY<STRUCT<"
    + ", ".join(f"{f}: STRING" for f in INSTRUMENT_FIELDS)
    + ">>>"
)
PAGE_SIZE = 50


def body_text(body: Column | str = "body") -> Column:
    b = F.col(body) if isinstance(body, str) else body
    return F.make_valid_utf8(b.cast("string"))


def parsed_json(captures: DataFrame, schema: str) -> DataFrame:
    return captures.withColumn("j", F.from_json(body_text(), schema))


# -- JSON searches ------------------------------------------------------------------

def search_hits(captures: DataFrame, latest: bool = True) -> DataFrame:
    """Hits of usable JSON search pages: one row per ``Data`` element.

    Output: ``capture_id, county, key, search, page, fetched_at, position, hit``. With
    ``latest`` only the latest capture of each key counts.
    """
    pages = usable(captures, "search_json")
    pages = latest_per_key(pages) if latest else distinct_captures(pages)
    j = parsed_json(pages.select("capture_id", "county", "key", "fetched_at", "body"), SEARCH_JSON)
    hits = j.select(
        "capture_id",
        "county",
        "key",
        "fetched_at",
        F.posexplode("j.Data").alias("position", "hit"),
    )
    return hits.withColumn("search", F.regexp_extract("key", r"^([^:]*:[^:]*:[^:]*)", 1)).withColumn(
        "page", F.regexp_extract("key", r":p(\d+)$", 1).try_cast("int")
    )


def window_hits(captures: DataFrame) -> DataFrame:
    """Each document hit of a JSON date-window search with its window, type and page."""
    hits = search_hits(captures)
    rows = hits.select(
        F.col("key").alias("search_key"),
        "page",
        F.col("hit.DocumentId").alias("document_id"),
        F.col("hit.ClerkFileNumber").alias("clerk_file_number"),
        F.col("hit.DocTypeDescription").alias("doc_type"),
        epoch_date(F.col("hit.RecordDate")).alias("record_date"),
        F.split("key", ":").getItem(0).alias("window_from"),
        F.split("key", ":").getItem(1).alias("window_to"),
        F.split("key", ":").getItem(2).alias("search_type"),
        "position",
    ).filter(F.col("document_id").isNotNull())
    first = rows.groupBy("search_key", "document_id").agg(F.min_by(F.struct(*[c for c in rows.columns if c not in ("search_key", "document_id")]), F.col("position")).alias("r"))
    return first.select("search_key", "document_id", "r.*").drop("position")


def first_page_totals(captures: DataFrame) -> DataFrame:
    """Latest first page (``:p1``) of every JSON search with an integer ``Total``."""
    pages = usable(captures, "search_json").filter(F.col("key").endswith(":p1"))
    j = parsed_json(pages, SEARCH_JSON).filter(F.col("j.Total").isNotNull())
    latest = latest_per_key(j.drop("j"))
    return parsed_json(latest, SEARCH_JSON).select(
        F.regexp_replace("key", r":p1$", "").alias("search"), F.col("j.Total").alias("total"), "county", "key"
    )


def top_per_search(captures: DataFrame, n: int = 50, p: int = 1) -> DataFrame:
    """Page ``p`` of at most ``n`` hits per search, ordered by record time, document id
    and capture. A document keeps its first hit in that order."""
    from pyspark.sql import Window

    pages = distinct_captures(of_kind(captures, "search_json").filter(F.col("status") == 200))
    j = parsed_json(pages.select("capture_id", "key", "body"), SEARCH_JSON)
    hits = j.select(
        F.regexp_extract("key", r"^([^:]*:[^:]*:[^:]*)", 1).alias("search"),
        "capture_id",
        F.explode("j.Data").alias("hit"),
    ).select(
        "search",
        "capture_id",
        F.col("hit.DocumentId").alias("document_id"),
        epoch_millis(F.col("hit.RecordDate")).alias("record_ms"),
    ).filter(F.col("document_id").isNotNull())
    order = F.struct(F.col("record_ms").isNull().alias("n"), "record_ms", "document_id", "capture_id")
    first = hits.groupBy("search", "document_id").agg(F.min(order).alias("o"))
    w = Window.partitionBy("search").orderBy(F.col("o"))
    ranked = first.withColumn("rank", F.row_number().over(w).cast("int"))
    lo, hi = (p - 1) * n + 1, p * n
    return ranked.filter((F.col("rank") >= lo) & (F.col("rank") <= hi)).select(
        "search", "rank", "document_id", F.col("o.record_ms").alias("record_ms")
    )


def latest_json(captures: DataFrame, kind: str, schema: str, field: str, require_ok: bool = True) -> DataFrame:
    """Latest capture per key of a JSON kind whose ``field`` parses (text keys)."""
    df = of_kind(captures, kind)
    if require_ok:
        df = df.filter(F.col("status") == 200)
    j = parsed_json(df, schema).filter(F.col(f"j.{field}").isNotNull())
    latest = latest_per_key(j.drop("j"))
    return parsed_json(latest, schema)


def document_page_counts(captures: DataFrame) -> DataFrame:
    """Page count of each document from its latest detail response with an integer count."""
    d = latest_json(captures, "detail_json", DETAIL_JSON, "PageCount")
    return d.select(F.col("key").alias("document_id"), F.col("j.PageCount").alias("page_count"), "capture_id")


def link_documents(captures: DataFrame) -> DataFrame:
    """Search hits joined to their document detail and viewer path on the document id."""
    hits = distinct_captures(of_kind(captures, "search_json").filter(F.col("status") == 200))
    ids = parsed_json(hits.select("capture_id", "body"), SEARCH_JSON).select(
        F.explode("j.Data.DocumentId").alias("document_id")
    ).filter(F.col("document_id").isNotNull()).distinct()
    details = latest_json(captures, "detail_json", DETAIL_JSON, "PageCount", require_ok=False).select(
        F.col("key").alias("document_id"), F.col("j.PageCount").alias("page_count")
    )
    viewers = latest_json(captures, "viewer_json", VIEWER_JSON, "returnPath", require_ok=False).select(
        F.col("key").alias("document_id"), F.col("j.returnPath").alias("return_path")
    )
    return ids.join(details, "document_id").join(viewers, "document_id")


# -- page images and embedded PDFs ----------------------------------------------------

def bundle_pages(captures: DataFrame) -> DataFrame:
    """Captured page images of each document in page order, with the missing pages."""
    from deedline.operators.classify import JPEG_MAGIC, starts_with_bytes
    from deedline.operators.manifests import document_pages

    imgs = of_kind(captures, "page_image").filter((F.col("status") == 200) & starts_with_bytes("body", JPEG_MAGIC))
    got = imgs.select(
        F.substring_index("key", ":", 1).alias("document_id"),
        F.substring_index("key", ":", -1).try_cast("int").alias("page"),
    ).filter(F.col("page").isNotNull()).distinct().withColumn("got", F.lit(True))
    expected = document_pages(document_page_counts(captures), "page_count", 0).select("document_id", "page_count", "page")
    joined = expected.join(got, ["document_id", "page"], "left")
    agg = joined.groupBy("document_id", "page_count").agg(
        F.sort_array(F.collect_list(F.when(F.col("got"), F.col("page")))).alias("pages"),
        F.sort_array(F.collect_list(F.when(F.col("got").isNull(), F.col("page")))).alias("missing"),
    )
    return agg.withColumn("complete", F.size("missing") == 0)


def strict_base64(c: Column) -> Column:
    """Text that is valid padded base64 (white space allowed between groups)."""
    bare = F.regexp_replace(c, r"\s", "")
    return bare.rlike(r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")


def embedded_documents(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Base64 PDFs of JSON responses decoded into blobs with object keys.

    Returns ``(blobs, rejects)``: blobs have ``capture_id, fetched_at, object_key, content, size,
    sha256``; rejects are the captures whose ``d`` is missing or not valid base64.
    """
    pdfs = distinct_captures(of_kind(captures, "pdf_json").filter(F.col("status") == 200))
    j = parsed_json(pdfs.select("capture_id", "county", "key", "fetched_at", "body"), PDF_JSON)
    d = F.col("j.d")
    ok = d.isNotNull() & strict_base64(d)
    year = F.substring_index("key", ":", 1)
    seq = F.substring_index("key", ":", -1)
    blobs = j.filter(ok).select(
        "capture_id",
        "fetched_at",
        F.concat_ws("/", "county", year, F.concat(year, F.lit("-"), seq, F.lit(".pdf"))).alias("object_key"),
        F.try_to_binary(F.regexp_replace(d, r"\s", ""), F.lit("base64")).alias("content"),
    ).filter(F.col("content").isNotNull())
    blobs = blobs.withColumn("size", F.length("content").cast("bigint")).withColumn("sha256", F.sha2("content", 256))
    rejects = j.join(blobs.select("capture_id"), "capture_id", "left_anti").select(
        "capture_id", "key", F.when(d.isNull(), "missing d").otherwise("invalid base64").alias("reason")
    )
    return blobs, rejects


# -- XML instrument searches -----------------------------------------------------------

def instrument_parties(captures: DataFrame) -> DataFrame:
    """One row per ``Instrument`` element (one party of one instrument) in document order.

    The schema declares ``Instrument`` as an array, so a one-element collection is a
    one-row array and an empty collection gives nothing.
    """
    xml = distinct_captures(usable(captures, "instrument_xml"))
    parsed = xml.select(
        "capture_id",
        "key",
        F.from_xml(body_text(), INSTRUMENT_XML, {"ignoreSurroundingSpaces": "false"}).alias("x"),
    )
    return parsed.select(
        "capture_id", "key", F.posexplode("x.InstrumentCollection.Instrument").alias("pos", "i")
    ).select("capture_id", "key", (F.col("pos") + 1).cast("int").alias("position"), "i.*")


def roll_up_parties(parties: DataFrame) -> DataFrame:
    """Group party rows into instruments: scalars from the first element,
    ``FROM_PARTY`` names to ``from_parties``, every other party type to ``to_parties``,
    both in document order with duplicates."""
    scal = F.struct("InstrumentNumber", "InstrumentType", "DateFiled", "NumberOfPages")
    is_from = F.col("PartyType") == "FROM_PARTY"
    agg = parties.groupBy("capture_id", "key", F.col("InstrumentID").alias("instrument_id")).agg(
        F.min_by(scal, F.col("position")).alias("s"),
        F.sort_array(F.collect_list(F.when(is_from, F.struct("position", "FullName")))).alias("_f"),
        F.sort_array(F.collect_list(F.when(~is_from | F.col("PartyType").isNull(), F.struct("position", "FullName")))).alias("_t"),
    )
    return agg.select(
        "capture_id",
        "key",
        "instrument_id",
        F.col("s.InstrumentNumber").alias("instrument_number"),
        F.col("s.InstrumentType").alias("instrument_type"),
        F.col("s.DateFiled").alias("date_filed"),
        strip_ws(F.col("s.NumberOfPages")).try_cast("int").alias("pages"),
        F.transform("_f", lambda x: x["FullName"]).alias("from_parties"),
        F.transform("_t", lambda x: x["FullName"]).alias("to_parties"),
        F.concat(F.col("instrument_id"), F.lit(".pdf")).alias("pdf_name"),
    )


def full_windows(instruments: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Searches that returned ``limit`` or more instruments: the site may have cut them."""
    per = instruments.groupBy("capture_id", "key").agg(F.count_distinct("instrument_id").alias("instruments"))
    return per.filter(F.col("instruments") >= limit)


# -- clerk detail pages ---------------------------------------------------------------

def _split_lines(texts: Column) -> Column:
    """Text nodes split into lines, in order."""
    return F.flatten(F.transform(texts, lambda t: F.split(t, r"\r?\n|\r")))


def clean_value_lines(texts: Column, sep: str = " \n", drop_colons: bool = False) -> Column:
    """Lines trimmed (NBSP included), optionally without ``:``, blanks dropped, joined."""
    lines = F.transform(_split_lines(texts), lambda s: strip_ws(F.regexp_replace(s, ":", "") if drop_colons else s))
    return F.array_join(F.filter(lines, lambda s: F.length(s) > 0), sep)


def clean_label(texts: Column) -> Column:
    """Label with ``:``, ``.`` and ``#`` removed, first non-empty line, trimmed."""
    lines = F.transform(_split_lines(texts), lambda s: strip_ws(F.translate(s, ":.#", "")))
    return F.get(F.filter(lines, lambda s: F.length(s) > 0), 0)


def clerk_detail_pairs(pages: DataFrame, drop_colons: bool = True) -> DataFrame:
    """Label/value pairs of clerk detail pages, one per ``div.docDetailRow``.

    The value is the first non-empty of: link text, span text, the text of
    ``div.formInput``, then of ``div.listDocDetails``. ``Book Type`` lines are joined
    by a space, other values by space + newline. Blank labels are skipped and a
    repeated label keeps its last value.
    """
    nodes = shred_pages(pages, [Scope("row", "div", cls="docDetailRow")])
    parts = ("a", "span", "div")
    in_label = F.exists("ancestors", lambda a: (a["tag"] == "div") & has_class(a["class"], "detailLabel"))
    kind = (
        F.when((F.col("tag") == "a") & ~in_label, F.lit(1))
        .when((F.col("tag") == "span") & ~in_label, F.lit(2))
        .when((F.col("tag") == "div") & has_class("class", "formInput"), F.lit(3))
        .when((F.col("tag") == "div") & has_class("class", "listDocDetails"), F.lit(4))
        .when((F.col("tag") == "div") & has_class("class", "detailLabel"), F.lit(0))
    )
    els = nodes.filter(F.col("tag").isin(*parts)).select(
        "capture_id", F.col("node_id").alias("el_id"), "scope_root", kind.alias("kind")
    ).filter(F.col("kind").isNotNull())
    # A part's text is every text node below it (an <a> inside formInput counts for both).
    desc = nodes.filter(F.col("tag") == "#text").select(
        "capture_id",
        "node_id",
        "text",
        F.explode(F.transform(F.filter("ancestors", lambda a: a["tag"].isin(*parts)), lambda a: a["node_id"])).alias("el_id"),
    )
    texts = desc.groupBy("capture_id", "el_id").agg(F.sort_array(F.collect_list(F.struct("node_id", "text"))).alias("_t"))
    parts_df = els.join(texts, ["capture_id", "el_id"], "left").withColumn(
        "texts", F.coalesce(F.transform("_t", lambda x: x["text"]), F.array().cast("array<string>"))
    )
    rows = parts_df.groupBy("capture_id", "scope_root").agg(
        F.sort_array(F.collect_list(F.struct("kind", "el_id", "texts"))).alias("parts")
    )
    label = clean_label(F.flatten(F.transform(F.filter("parts", lambda p: p["kind"] == 0), lambda p: p["texts"])))
    rows = rows.withColumn("label", label)
    cands = F.filter("parts", lambda p: p["kind"] > 0)
    spaced = F.get(F.filter(F.transform(cands, lambda p: _join_lines(p["texts"], " ", drop_colons)), lambda v: F.length(v) > 0), 0)
    lined = F.get(F.filter(F.transform(cands, lambda p: _join_lines(p["texts"], " \n", drop_colons)), lambda v: F.length(v) > 0), 0)
    value = F.when(F.col("label") == "Book Type", spaced).otherwise(lined)
    pairs = rows.select("capture_id", "scope_root", "label", F.coalesce(value, F.lit("")).alias("value"))
    pairs = pairs.filter(F.col("label").isNotNull() & (F.length("label") > 0))
    last = pairs.groupBy("capture_id", "label").agg(F.max_by("value", "scope_root").alias("value"))
    return last


def _join_lines(texts: Column, sep: str, drop_colons: bool) -> Column:
    lines = F.transform(_split_lines(texts), lambda s: strip_ws(F.regexp_replace(s, ":", "") if drop_colons else s))
    return F.array_join(F.filter(lines, lambda s: F.length(s) > 0), sep)


def clerk_pages(captures: DataFrame) -> DataFrame:
    """Usable clerk detail captures, exact copies once."""
    return distinct_captures(usable(captures, "clerk_detail"))


def official_records(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Official records of clerk detail pages.

    Returns ``(records, rejects)``. A record has ``filename = year-instrument.pdf``;
    pages without an instrument or a parsable record date are rejected with a reason.
    """
    recs = page_records(clerk_pages(captures).filter(F.instr(F.col("body").cast("string"), "docDetailRow") > 0))
    records = recs.filter(F.col("filename").isNotNull())
    rejects = recs.filter(F.col("filename").isNull()).select("capture_id", "key", missing_name().alias("reason"))
    return records, rejects


def missing_name() -> Column:
    """Why a record of :func:`page_records` has no file name."""
    return F.when(F.coalesce("instrument", F.lit("")) == "", "no instrument").otherwise("unparsable record date")


def page_records(pages: DataFrame) -> DataFrame:
    """The record on each clerk detail page, with ``filename = year-instrument.pdf``, null
    if the instrument or a readable record date is missing. One row per page."""
    pairs = clerk_detail_pairs(pages, drop_colons=False)
    fields = pairs.groupBy("capture_id").agg(F.map_from_entries(F.collect_list(F.struct("label", "value"))).alias("fields"))
    recs = pages.select("capture_id", "county", "key", "fetched_at").join(fields, "capture_id", "left")
    instrument = F.try_element_at("fields", F.lit("Instrument"))
    rdate = record_timestamp(F.try_element_at("fields", F.lit("Record Date")))
    recs = recs.select(
        "capture_id",
        "county",
        "key",
        "fetched_at",
        "fields",
        strip_ws(instrument).alias("instrument"),
        rdate.alias("record_date"),
        F.try_element_at("fields", F.lit("Doc Type")).alias("doc_type"),
    ).withColumn("year", F.year("record_date"))
    name = F.concat(F.col("year").cast("string"), F.lit("-"), F.col("instrument"), F.lit(".pdf"))
    return recs.withColumn("filename", F.when(F.length("instrument") > 0, name))


def attach_pdfs(captures: DataFrame) -> DataFrame:
    """The latest record of each clerk document with its latest stored PDF.

    One row per county and document: ``accepted`` if the record has a file name and a PDF
    was captured; then ``path`` is where it belongs, ``pdf_capture_id`` the capture that
    holds it and ``sha256`` its digest. Otherwise ``reason`` says what is missing. Files are
    reduced to their digests before they meet the records, so no PDF is shuffled.
    """
    detail = usable(captures, "clerk_detail").filter(F.instr(F.col("body").cast("string"), "docDetailRow") > 0)
    records = page_records(latest_per_key(detail, ("county", "key")))
    pdfs = usable(captures, "document_pdf").filter(starts_with_bytes("body", PDF_MAGIC))
    newest = F.max(F.struct("fetched_at", "capture_id", F.sha2("body", 256).alias("sha256")))
    files = pdfs.groupBy("county", "key").agg(newest.alias("file"))
    both = records.join(files, ["county", "key"], "left")
    accepted = F.col("filename").isNotNull() & F.col("file").isNotNull()
    return both.select(
        "county",
        F.col("key").alias("document_id"),
        "filename",
        accepted.alias("accepted"),
        F.when(accepted, F.concat_ws("/", "county", "year", "filename")).alias("path"),
        F.when(accepted, F.col("file.capture_id")).alias("pdf_capture_id"),
        F.when(accepted, F.col("file.sha256")).alias("sha256"),
        F.when(F.col("filename").isNull(), missing_name()).when(~accepted, "no file").alias("reason"),
    )


def page_instruments(captures: DataFrame) -> DataFrame:
    """``Instrument #`` value of each usable clerk detail page that has one."""
    pages = clerk_pages(captures).filter(F.instr(F.col("body").cast("string"), "docDetailRow") > 0)
    pairs = clerk_detail_pairs(pages, drop_colons=False).filter(F.col("label") == "Instrument")
    meta = pages.select("capture_id", "key", "county")
    return pairs.join(meta, "capture_id").select(
        "capture_id", "key", "county", strip_ws("value").alias("instrument")
    ).filter(F.length("instrument") > 0)


# -- clerk file-number pages ------------------------------------------------------------

CLERK_FILE_LABELS = {"Rec Date:": "rec_date", "Doc Type:": "doc_type", "Book/Page:": "book_page", "Pages:": "pages"}


def clerk_file_pages(captures: DataFrame) -> DataFrame:
    """Latest usable clerk file-number page per ``year:seq`` key, classified.

    ``cfn`` is the value of ``input#hfCfn``; pages without it are ``session_expired``,
    ``no_records`` or ``error`` by the text of ``span#lblError``. Record fields are the
    cells following the ``strong`` labels in rows of exactly 6 or 8 cells.
    """
    pages = latest_per_key(usable(captures, "clerk_file"))
    nodes = shred_pages(
        pages,
        [Scope("cfn", "input", id="hfCfn"), Scope("error", "span", id="lblError"), Scope("table", "table")],
    )
    cfn = nodes.filter((F.col("tag") == "input") & (F.col("id") == "hfCfn")).groupBy("capture_id").agg(
        F.min_by(F.col("attrs")["value"], F.col("node_id")).alias("cfn")
    )
    err = nodes.filter((F.col("scope") == "error") & (F.col("tag") == "#text")).groupBy("capture_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("node_id", "text"))), lambda x: x["text"]), "").alias("error")
    )
    first_table = nodes.filter((F.col("tag") == "table") & (F.col("scope") == "table")).groupBy("capture_id").agg(
        F.min("node_id").alias("table_id")
    )
    cells = element_texts(nodes.filter(F.col("scope") == "table"), F.col("tag").isin("td", "th"), tag_in(("td", "th")))
    cells = cells.select(
        "capture_id",
        "el_id",
        "texts",
        "scope_root",
        nearest(F.col("ancestors"), lambda a: a["tag"] == "tr").alias("tr"),
        nearest(F.col("ancestors"), lambda a: a["tag"] == "table")["node_id"].alias("in_table"),
    )
    # Rows that are direct children of the first table (no tbody in the markup).
    cells = cells.join(first_table, "capture_id").filter(F.col("in_table") == F.col("table_id"))
    rows = cells.groupBy("capture_id", F.col("tr.node_id").alias("row_id")).agg(
        F.sort_array(F.collect_list(F.struct("el_id", "texts"))).alias("cells")
    ).filter(F.size("cells").isin(6, 8))
    texts = F.transform("cells", lambda c: squash(F.array_join(c["texts"], "")))
    pairs = rows.select("capture_id", "row_id", texts.alias("t")).select(
        "capture_id", "row_id", F.posexplode("t").alias("i", "label"), "t"
    ).filter(F.col("i") % 2 == 0).select(
        "capture_id", "row_id", "label", F.get(F.col("t"), F.col("i") + 1).alias("value")
    )
    wanted = pairs.filter(F.col("label").isin(list(CLERK_FILE_LABELS)))
    fields = wanted.groupBy("capture_id").agg(
        *[F.min_by(F.when(F.col("label") == k, strip_ws("value")), F.when(F.col("label") == k, F.col("row_id"))).alias(v) for k, v in CLERK_FILE_LABELS.items()]
    )
    base = pages.select("key", "capture_id")
    out = base.join(cfn, "capture_id", "left").join(err, "capture_id", "left").join(fields, "capture_id", "left")
    e = F.lower(F.coalesce(F.col("error"), F.lit("")))
    outcome = (
        F.when(F.col("cfn").isNotNull(), "record")
        .when(e.contains("session has expired"), "session_expired")
        .when(F.coalesce(F.col("error"), F.lit("")).contains("No records"), "no_records")
        .otherwise("error")
    )
    rec = F.col("cfn").isNotNull()
    return out.select(
        "key",
        "capture_id",
        outcome.alias("outcome"),
        "cfn",
        *[F.when(rec, F.col(v)).alias(v) for v in CLERK_FILE_LABELS.values()],
    )


# -- HTML search result pages -----------------------------------------------------------

SEARCH_LABELS = {"Rec Date:": "rec_date", "Grantor:": "grantor", "Grantee:": "grantee", "Legal:": "legal"}


def search_result_rows(pages: DataFrame) -> DataFrame:
    """Rows of ``table#searchResultsTable > tbody > tr`` as instruments."""
    nodes = shred_pages(pages, [Scope("results", "table", id="searchResultsTable")])
    in_row = nodes.withColumn("tr", nearest(F.col("ancestors"), lambda a: a["tag"] == "tr"))
    # The row's parent must be a tbody whose parent is the results table.
    anc = F.col("ancestors")
    tr_idx = F.array_position(F.transform(anc, lambda a: a["node_id"]), F.col("tr.node_id"))
    parent = F.try_element_at(anc, (tr_idx - 1).cast("int"))
    grand = F.try_element_at(anc, (tr_idx - 2).cast("int"))
    direct = (parent["tag"] == "tbody") & (grand["node_id"] == F.col("scope_root"))
    rows_nodes = in_row.filter(F.col("tr").isNotNull() & (tr_idx > 2) & direct)
    strong = element_texts(rows_nodes, F.col("tag") == "strong", lambda a: a["tag"] == "strong").select(
        "capture_id", "el_id", "text", nearest(F.col("ancestors"), lambda a: a["tag"] == "tr")["node_id"].alias("row_id")
    )
    strongs = strong.groupBy("capture_id", "row_id").agg(
        F.sort_array(F.collect_list(F.struct("el_id", squash("text").alias("t")))).alias("s")
    )
    links = element_texts(rows_nodes, F.col("tag") == "a", lambda a: a["tag"] == "a").select(
        "capture_id",
        nearest(F.col("ancestors"), lambda a: a["tag"] == "tr")["node_id"].alias("row_id"),
        "el_id",
        strip_ws("text").alias("t"),
        F.col("attrs")["href"].alias("href"),
    )
    image = links.filter(F.col("t") == "View Image").groupBy("capture_id", "row_id").agg(
        F.min_by("href", "el_id").alias("image_link")
    )
    texts = rows_nodes.filter(F.col("tag") == "#text").select(
        "capture_id", F.col("tr.node_id").alias("row_id"), "node_id", strip_ws("text").alias("t")
    )
    agg_exprs = [
        F.min_by(
            squash(F.substring(F.col("t"), F.lit(len(label) + 1), F.length("t"))),
            F.when(F.col("t").startswith(label), F.col("node_id")),
        ).alias(name)
        for label, name in SEARCH_LABELS.items()
    ]
    fields = texts.groupBy("capture_id", "row_id").agg(*agg_exprs)
    rows = rows_nodes.filter(F.col("tag") == "tr").select("capture_id", F.col("node_id").alias("row_id"))
    rows = rows.unionByName(rows_nodes.select("capture_id", F.col("tr.node_id").alias("row_id"))).distinct()
    out = rows.join(strongs, ["capture_id", "row_id"], "left").join(fields, ["capture_id", "row_id"], "left").join(
        image, ["capture_id", "row_id"], "left"
    )
    from pyspark.sql import Window

    w = Window.partitionBy("capture_id").orderBy("row_id")
    return out.select(
        "capture_id",
        F.row_number().over(w).cast("int").alias("row_no"),
        F.get(F.col("s"), 0)["t"].alias("doc_type"),
        F.get(F.col("s"), 1)["t"].alias("instrument"),
        *SEARCH_LABELS.values(),
        "image_link",
    )


def next_page_links(pages: DataFrame) -> DataFrame:
    """``href`` of every link whose trimmed text is exactly ``Next``."""
    nodes = shred_pages(pages, [Scope("a", "a")])
    links = element_texts(nodes, F.col("tag") == "a", lambda a: a["tag"] == "a")
    nxt = links.filter((strip_ws("text") == "Next") & F.col("attrs")["href"].isNotNull())
    keyed = nxt.select("capture_id", F.col("attrs")["href"].alias("href")).distinct()
    return keyed.join(pages.select("capture_id", "key"), "capture_id").select("capture_id", "key", "href")


def result_links(pages: DataFrame) -> DataFrame:
    """Links inside the results table made absolute against the page URL, with the
    ``id`` query parameter."""
    nodes = shred_pages(pages, [Scope("results", "table", id="searchResultsTable")])
    hrefs = nodes.filter((F.col("tag") == "a") & F.col("attrs")["href"].isNotNull()).select(
        "capture_id", F.col("attrs")["href"].alias("href")
    ).distinct()
    with_base = hrefs.join(pages.select("capture_id", "url"), "capture_id")
    absolute = resolve_url(F.col("url"), F.col("href"))
    return with_base.select("capture_id", "href", absolute.alias("absolute")).withColumn(
        "doc_id", query_param("absolute", "id")
    )



def page_attributes(nodes: DataFrame, inputs: tuple[str, ...] = (), form_action: bool = True) -> DataFrame:
    """First value per page of each named ``input`` (matched by id, else by name) and
    the first form's ``action``: ``capture_id, name, value`` (``name`` is ``form.action``
    for the action)."""
    attrs = F.col("attrs")
    name = F.coalesce(attrs["id"], attrs["name"])
    found = nodes.filter((F.col("tag") == "input") & name.isin(list(inputs))).select(
        "capture_id", "node_id", name.alias("name"), attrs["value"].alias("value")
    )
    if form_action:
        forms = nodes.filter((F.col("tag") == "form") & attrs["action"].isNotNull()).select(
            "capture_id", "node_id", F.lit("form.action").alias("name"), attrs["action"].alias("value")
        )
        found = found.unionByName(forms)
    first = found.groupBy("capture_id", "name").agg(F.min_by("value", "node_id").alias("value"))
    return first


def clerk_file_attributes(captures: DataFrame) -> DataFrame:
    """File number, form action and its ``QS`` session token of each key's latest usable
    clerk file-number page."""
    pages = latest_per_key(usable(captures, "clerk_file"))
    nodes = shred_pages(pages, [Scope("input", "input"), Scope("form", "form")])
    found = page_attributes(nodes, ("hfCfn",))
    wide = found.groupBy("capture_id").agg(
        F.max(F.when(F.col("name") == "hfCfn", F.col("value"))).alias("cfn"),
        F.max(F.when(F.col("name") == "form.action", F.col("value"))).alias("form_action"),
    )
    out = pages.select("capture_id", "key").join(wide, "capture_id", "left")
    return out.select("key", "capture_id", "cfn", "form_action", query_param("form_action", "QS").alias("qs_token"))
