"""Plain-Python statements of the jobs over the pages of all sites.

Each takes the captures of a store, as a data frame, and walks the pages node by node.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import urllib.parse
import xml.etree.ElementTree as ET
from decimal import Decimal

import pandas as pd

from brute import Node, clerk_detail_pairs, decode, money, parse, squash


def good(captures: pd.DataFrame, *kinds: str) -> list:
    """Usable captures once each, oldest first."""
    own = captures[captures["kind"].isin(kinds) & (captures["status"] == 200) & captures["body"].map(lambda b: bool(b))]
    return list(own.drop_duplicates("capture_id").sort_values(["fetched_at", "capture_id"]).itertuples())


def latest(captures: pd.DataFrame, kind: str, key=lambda c: c.key) -> list:
    return list({key(c): c for c in good(captures, kind)}.values())


def page(c) -> Node:
    return parse(c.body, c.content_type)


def words(node: Node) -> list[str]:
    return [t for t in map(squash, node.texts()) if t]


def by_tag(node: Node, *tags: str) -> list[Node]:
    return node.find_all(lambda n: n.tag in tags)


def name(text: str) -> str:
    return text.lower().replace(".", "").replace(" ", "_")


def find_section(root: Node, heading: str) -> Node | None:
    for div in root.find_all(lambda n: n.tag == "div" and re.fullmatch(r"ctlBodyPane_ctl\d+_lblName", n.attrs.get("id", ""))):
        if " ".join(words(div)) == heading:
            return root.first(lambda n: n.attrs.get("id") == div.attrs["id"].replace("_lblName", "_mSection"))
    return None


def grid_rows(table: Node | None, key=name) -> list[dict]:
    if table is None:
        return []
    heads = [key(" ".join(words(th))) for part in by_tag(table, "thead") for th in by_tag(part, "th")]
    return [dict(zip(heads, (" ".join(words(c)) for c in by_tag(tr, "td", "th")))) for part in by_tag(table, "tbody") for tr in by_tag(part, "tr")]


def pairs(section: Node) -> dict[str, str]:
    labels, values = ([" ".join(words(c)) for c in by_tag(section, tag)] for tag in ("th", "td"))
    return {name(k): v for k, v in zip(labels, values) if k}


def county_parcel_ingest(captures):
    out = []
    for c in latest(captures, "parcel_page"):
        root = page(c)
        summary, owner = find_section(root, "Parcel Summary"), find_section(root, "Owner Information")
        texts = words(owner) if owner else []
        rows = [words(tr) for tr in by_tag(summary, "tr")] if summary else []
        grids = [find_section(root, h) for h in ("Land Information", "Sales", "Permits", "Extra Features")]
        out.append((
            c.key, c.county, c.capture_id, texts[0] if texts else None, " ".join(texts[1:]) if owner else None,
            {name(r[0]) if len(r) > 1 else "": " ".join(r[1:]) or r[0] for r in rows if r} if summary else None,
            *[grid_rows(next(iter(by_tag(s, "table")), None)) if s else None for s in grids],
        ))
    return pd.DataFrame(out, columns=["folio", "county", "capture_id", "owner_name", "owner_address", "summary", "land", "sales", "permits", "extra_features"])


def parcel_condo_pairs(captures):
    out = []
    for c in latest(captures, "parcel_page"):
        for heading in ("Condo Information", "Building Data"):
            if section := find_section(page(c), heading):
                out += [(c.key, name(heading), k, v) for k, v in pairs(section).items()]
    return pd.DataFrame(out, columns=["folio", "section", "label", "value"])


def parcel_sub_areas(captures):
    out = []
    for c in latest(captures, "parcel_page"):
        for table in by_tag(find_section(page(c), "Sub Area") or Node("none"), "table"):
            if m := re.search(r"lstSubAreaSqFt_ctl(\d+)_gvwSubAreaSqFtDetail$", table.attrs.get("id", "")):
                out.append((c.key, int(m[1]) + 1, grid_rows(table)))
    return pd.DataFrame(out, columns=["folio", "building", "rows"])


def parcel_notice_files(captures):
    out = set()
    for c in latest(captures, "parcel_page"):
        root, links = page(c), []
        for box in by_tag(find_section(root, "TRIM Notice") or Node("none"), "input"):
            links += [("trim_notice", u) for u in re.findall(r"window\.open\('([^']*)'", box.attrs.get("onclick", ""))]
        for kind, heading in (("card_view", "Card View"), ("assessment_notice", "Assessment Notice")):
            section = find_section(root, heading)
            first = section and section.first(lambda n: n.tag == "a" and "href" in n.attrs)
            links += [(kind, first.attrs["href"])] if first else []
        for kind, link in links:
            url = urllib.parse.urljoin(c.url, link)
            out.add((c.key, kind, url, f"{c.key}_0.pdf" if kind == "card_view" else urllib.parse.urlsplit(url).path.rpartition("/")[2]))
    return pd.DataFrame(sorted(out), columns=["folio", "kind", "url", "file_name"])


def parcel_change_log(captures):
    out, before = [], {}
    for c in good(captures, "parcel_page"):
        tables = page(c).find_all(lambda n: n.tag == "table" and "tabular-data-two-column" in n.classes)
        rows = [words(tr) for t in tables for tr in by_tag(t, "tr")]
        now = {name(r[0]): " ".join(r[1:]) for r in rows if len(r) > 1}
        old = before.get(c.key, now)
        out += [(c.key, c.capture_id, f, old.get(f), now.get(f), c.fetched_at) for f in old.keys() | now.keys() if old.get(f) != now.get(f)]
        before[c.key] = now
    return pd.DataFrame(out, columns=["folio", "capture_id", "field", "old_value", "new_value", "changed_at"])


def detail_values(root: Node) -> dict[str, list[str]]:
    rows = [words(d) for d in root.find_all(lambda n: "docDetailRow" in n.classes)]
    return {r[0]: r[1:] for r in rows if r}


def two_numbers(text: str | None):
    m = re.fullmatch(r"(\d+) ?/ ?(\d+)", text or "")
    return (int(m[1]), int(m[2])) if m else None


def sale_deed_match(captures):
    details = captures[captures["body"].map(lambda b: b"docDetailRow" in (b or b""))]
    deeds: dict[tuple, set] = {}
    for c in latest(details, "clerk_detail", lambda c: (c.county, c.key)):
        values = {k: " ".join(v) for k, v in detail_values(page(c)).items()}
        if values.get("Instrument #:"):
            deeds.setdefault((c.county, two_numbers(values.get("Book/Page:"))), set()).add(values["Instrument #:"])
    out = []
    for c in latest(captures, "parcel_page"):
        section = find_section(page(c), "Sales")
        for i, row in enumerate(grid_rows(section and next(iter(by_tag(section, "table")), None), key=str)):
            if row:
                place = two_numbers(row.get("Book/Page"))
                try:
                    day = dt.datetime.strptime(row.get("Sale Date", ""), "%m/%d/%Y").date()
                except ValueError:
                    day = None
                out.append((c.key, i + 1, c.county, day, money(row.get("Sale Price")), sorted(deeds.get((c.county, place), ())) if place else []))
    return pd.DataFrame(out, columns=["folio", "row_no", "county", "sale_date", "price", "instruments"])


def unpaid_tax_list(captures):
    owners = {}
    for c in latest(captures, "parcel_page"):
        if section := find_section(page(c), "Owner Information"):
            owners[c.key] = (words(section)[:1] or [None])[0], " ".join(words(section)[1:])
    out = []
    for c in latest(captures, "site_tax_page"):
        root, cells = page(c), []
        for div in root.find_all(lambda n: n.tag == "div" and "bills" in n.classes):
            cells += [d for tr in by_tag(div, "tr") if "regular" in tr.classes for d in by_tag(tr, "td") if "balance" in d.classes]
        for div in root.find_all(lambda n: n.attrs.get("id") == "filter-results-table"):
            head, *rows = by_tag(div, "tr") or [Node("none")]
            names = [" ".join(words(h)) for h in by_tag(head, "th")]
            cells += [by_tag(tr, "td", "th")[names.index("Amount Due")] for tr in rows if "Amount Due" in names and len(by_tag(tr, "td", "th")) > names.index("Amount Due")]
        due = [m for m in (money(" ".join(words(x))) for x in cells) if m and m > 0]
        if due:
            out.append((c.key, c.county, len(due), sum(due, Decimal(0)), *owners.get(c.key, (None, None))))
    return pd.DataFrame(out, columns=["folio", "county", "open_bills", "total_due", "owner_name", "owner_address"])


def party_index(captures):
    newest = {}
    for c in good(captures, "clerk_detail", "clerk_file", "search_html", "instrument_xml"):
        found: list[tuple] = []
        if c.kind == "instrument_xml":
            for i in ET.fromstring(decode(c.body, c.content_type).encode()).iter("Instrument"):
                found.append((i.findtext("InstrumentNumber"), "grantor" if i.findtext("PartyType") == "FROM_PARTY" else "grantee", i.findtext("FullName")))
        elif c.kind == "clerk_detail":
            values = detail_values(page(c))
            number = " ".join(values.get("Instrument #:", []))
            found = [(number, None, ""), *((number, "grantor", n) for n in values.get("Grantor(s):", [])), *((number, "grantee", n) for n in values.get("Grantee(s):", []))]
        elif c.kind == "clerk_file":
            root = page(c)
            box = root.first(lambda n: n.attrs.get("id") == "hfCfn")
            number = box.attrs.get("value") if box else None
            found = [(number, None, "")]
            for tr in by_tag(root, "tr"):
                cells = [" ".join(words(x)) for x in by_tag(tr, "td", "th")]
                found += [(number, role, b) for a, b in zip(cells, cells[1:]) for label, role in (("First Party:", "grantor"), ("Second Party:", "grantee")) if a == label]
        else:
            for table in page(c).find_all(lambda n: n.attrs.get("id") == "searchResultsTable"):
                for tr in [tr for part in by_tag(table, "tbody") for tr in by_tag(part, "tr")]:
                    strong = [squash(s.all_text()) for s in by_tag(tr, "strong")]
                    number = strong[1] if len(strong) > 1 else None
                    found.append((number, None, ""))
                    found += [(number, role, t[8:]) for t in words(tr) for label, role in (("Grantor:", "grantor"), ("Grantee:", "grantee")) if t.startswith(label)]
        if found := [f for f in found if squash(f[0] or "")]:
            newest[c.kind, c.county, c.key] = found
    rows = {(key[1], squash(i), role, squash(n or "").upper()) for key, found in newest.items() for i, role, n in found if squash(n or "")}
    return pd.DataFrame(sorted(rows), columns=["county", "instrument", "role", "name"])


def permit_crawl_plan(captures):
    first = {}
    for c in good(captures, "permit_list", "permit_page"):
        for a in by_tag(page(c), "a"):
            if quoted := re.findall(r"'([^']*)'", a.attrs.get("onclick", "")):
                if permit := quoted[-1].rpartition("$")[2].strip():
                    first.setdefault(permit, c.fetched_at)
    stored = {c.key for c in good(captures, "permit_page")}
    return pd.DataFrame([(p, f"https://permits.harbor-isle.example/Permit/{p}", t) for p, t in first.items() if p not in stored], columns=["permit", "url", "first_seen"])


def page_list_plan(captures):
    stored, out = {c.key for c in good(captures, "result_list")}, set()
    for c in good(captures, "result_list"):
        for select in page(c).find_all(lambda n: n.attrs.get("id") == "OptionsBar1_ItemList"):
            for o in by_tag(select, "option"):
                search, n = c.key.rpartition(":")[0], o.attrs.get("value", "")
                if n.isdigit() and int(n) != 1 and f"{search}:p{int(n)}" not in stored:
                    out.add((search, int(n), f"https://records.{c.county}.example/RealEstate/SearchResults.aspx?pg={int(n)}"))
    return pd.DataFrame(sorted(out), columns=["search", "page", "url"])


def document_request_plan(captures):
    def read(c):
        try:
            return json.loads(bytes(c.body).decode("utf-8", "replace"))
        except ValueError:
            return {}

    ids = {str(hit["DocumentId"]) for c in good(captures, "search_json") for hit in read(c).get("Data") or [] if hit.get("DocumentId") is not None}
    counts = {c.key: read(c)["PageCount"] for c in good(captures, "detail_json") if isinstance(read(c).get("PageCount"), int)}
    viewed = {c.key for c in good(captures, "viewer_json") if read(c).get("returnPath") is not None}
    images = {c.key for c in good(captures, "page_image") if bytes(c.body).startswith(b"\xff\xd8\xff")}
    out = []
    for d in ids:
        n = counts.get(d)
        requests = ["detail"] if n is None else [] if n < 1 else ["viewer"] if d not in viewed else [f"page:{i}" for i in range(n) if f"{d}:{i}" not in images]
        out += [(d, r, n) for r in requests]
    return pd.DataFrame(out, columns=["document_id", "request", "page_count"]).astype({"page_count": object})


def county_record_ingest(captures):
    def day(text):
        text = squash(text or "")
        if m := re.fullmatch(r"/Date\((-?\d+)\)/", text):
            return dt.date(1970, 1, 1) + dt.timedelta(days=int(m[1]) // 86_400_000)
        for form in ("%m/%d/%Y", "%m/%d/%Y %I:%M:%S %p", "%Y-%m-%dT%H:%M:%S"):
            try:
                return dt.datetime.strptime(text, form).date()
            except ValueError:
                pass
        return None

    out = {}
    for c in good(captures, "clerk_detail", "clerk_file", "search_html", "instrument_xml", "search_json"):
        found: list[tuple] = []
        if c.kind == "instrument_xml":
            for i in ET.fromstring(decode(c.body, c.content_type).encode()).iter("Instrument"):
                found.append((i.findtext("InstrumentNumber"), i.findtext("InstrumentType"), i.findtext("DateFiled"), None))
        elif c.kind == "search_json":
            for h in json.loads(bytes(c.body)).get("Data") or []:
                found.append((h.get("ClerkFileNumber"), h.get("DocTypeDescription"), h.get("RecordDate"), f"{h.get('BookNumber')}/{h.get('PageNumber')}"))
        elif c.kind == "clerk_detail":
            v = {k: " ".join(x) for k, x in detail_values(page(c)).items()}
            found = [tuple(map(v.get, ("Instrument #:", "Doc Type:", "Record Date:", "Book/Page:")))]
        elif c.kind == "clerk_file":
            root = page(c)
            box, v = root.first(lambda n: n.attrs.get("id") == "hfCfn"), {}
            for tr in by_tag(root, "tr"):
                cells = [" ".join(words(x)) for x in by_tag(tr, "td", "th")]
                for a, b in zip(cells, cells[1:]):
                    v.setdefault(a, b)
            found = [(box and box.attrs.get("value"), v.get("Doc Type:"), v.get("Rec Date:"), v.get("Book/Page:"))]
        else:
            for table in page(c).find_all(lambda n: n.attrs.get("id") == "searchResultsTable"):
                for tr in [tr for part in by_tag(table, "tbody") for tr in by_tag(part, "tr")]:
                    strong = [squash(s.all_text()) for s in by_tag(tr, "strong")] + [None, None]
                    after = lambda label: next((t[len(label):] for t in words(tr) if t.startswith(label)), None)
                    found.append((strong[1], strong[0], after("Rec Date:"), after("Book/Page:")))
        for number, kind, date, place in found:
            if number := squash(number or ""):
                place = two_numbers(squash(place or ""))
                out.setdefault((c.county, number), (squash(kind or "") or None, day(date), place and f"{place[0]}/{place[1]}", c.kind, c.capture_id))
    return pd.DataFrame([(*k, *v) for k, v in out.items()], columns=["county", "instrument", "doc_type", "record_date", "book_page", "kind", "capture_id"])


# -- captures over time; these also take the folder of the store -----------------------

def page_version_store(captures):
    out, kinds = [], captures["kind"].unique()
    runs: dict[tuple, list] = {}
    for c in good(captures, *kinds):
        own = runs.setdefault((c.county, c.kind, c.key), [])
        digest = hashlib.sha256(c.body).hexdigest()
        if own and own[-1][1] == digest:
            own[-1][3:] = c.fetched_at, own[-1][4] + 1
        else:
            own.append([c.capture_id, digest, c.fetched_at, c.fetched_at, 1])
    for page_key, own in runs.items():
        out += [(*page_key, n, *run, n == len(own)) for n, run in enumerate(own, start=1)]
    return pd.DataFrame(out, columns=["county", "kind", "key", "version", "capture_id", "sha256", "first_seen", "last_seen", "fetches", "current"])


def roll_parcels(root: str) -> set[tuple[str, str]]:
    names = {r.county_code: r.county.lower() for r in pd.read_parquet(f"{root}/counties.parquet").itertuples()}
    out = set()
    for r in pd.read_parquet(f"{root}/roll_rows.parquet").itertuples():
        code, key = re.match(r"NAL(\d\d)", r.roll_file), re.sub(r"[\s-]", "", r.parcel_id or "")
        if key and code and int(code[1]) in names:
            out.add((names[int(code[1])], key))
    return out


def hourly_refresh_plan(captures, root):
    as_of = captures["fetched_at"].max()
    own = captures[captures["kind"].isin(["parcel_page", "site_tax_page", "tax_history", "tax_detail", "permit_page"])]
    pages: dict[tuple, list] = {}
    for c in own.drop_duplicates("capture_id").sort_values(["fetched_at", "capture_id"]).itertuples():
        state = pages.setdefault((c.county, c.kind, c.key), [None, None, 0])
        state[0] = c.url
        state[1:] = (c.fetched_at, 0) if c.status == 200 and c.body else (state[1], state[2] + 1)
    out = [(*k, *v) for k, v in pages.items() if v[1] is None or as_of - v[1] >= pd.Timedelta("1h")]
    for county, key in roll_parcels(root):
        if (county, "parcel_page", key) not in pages:
            out.append((county, "parcel_page", key, f"https://appraiser.{county}.example/Application.aspx?KeyValue={urllib.parse.quote(key, safe='')}", None, 0))
    return pd.DataFrame(out, columns=["county", "kind", "key", "url", "last_good", "failures"])


def county_layout_profile(captures):
    found: dict[tuple, list] = {}
    for c in good(captures, "parcel_page"):
        root = page(c)
        for div in root.find_all(lambda n: n.tag == "div" and re.fullmatch(r"ctlBodyPane_ctl\d+_lblName", n.attrs.get("id", ""))):
            if heading := " ".join(words(div)):
                section = root.first(lambda n: n.attrs.get("id") == div.attrs["id"].replace("_lblName", "_mSection")) or Node("none")
                heads = {" ".join(words(th)) for part in by_tag(section, "thead") for th in by_tag(part, "th")} - {""}
                own = found.setdefault((c.county, heading, int(re.search(r"ctl(\d+)", div.attrs["id"])[1])), [0, c.fetched_at, None, set()])
                own[0], own[2] = own[0] + 1, c.fetched_at
                own[3] |= heads
    return pd.DataFrame([(*k, *v[:3], sorted(v[3])) for k, v in found.items()], columns=["county", "section", "number", "pages", "first_seen", "last_seen", "headers"])


def county_coverage(captures, root):
    stored = pd.read_parquet(f"{root}/stored_records.parquet")
    records = [(r.county, r.instrument, None if pd.isna(r.record_date) else r.record_date.date()) for r in stored.itertuples()]
    records += [(r.county, r.instrument, r.record_date) for r in county_record_ingest(captures).itertuples()]
    pages = good(captures, *captures["kind"].unique())
    roll, out = roll_parcels(root), []
    for county in pd.read_parquet(f"{root}/counties.parquet")["county"].str.lower():
        own = [c for c in pages if c.county == county]
        parcels, listed = {c.key for c in own if c.kind == "parcel_page"}, {k for name, k in roll if name == county}
        taxed = {c.key for c in own if c.kind in ("tax_history", "tax_detail", "site_tax_page")}
        dates = [d for name, _, d in records if name == county and isinstance(d, dt.date)]
        out.append((
            county, len(listed), len(listed - parcels), len(parcels), len(taxed), len({i for name, i, _ in records if name == county}),
            min(dates, default=None), max(dates, default=None), max((c.fetched_at for c in own), default=None),
        ))
    names = ["county", "roll_parcels", "missing_parcels", "parcels", "tax_parcels", "records", "first_record", "last_record", "last_fetched"]
    return pd.DataFrame(out, columns=names)


def property_dossier(captures):
    latest_of = {kind: {c.key: c for c in latest(captures, kind)} for kind in ("parcel_page", "site_tax_page", "tax_history", "tax_detail", "permit_page")}
    county, permits = {}, {}
    for c in good(captures, "parcel_page", "site_tax_page", "tax_history", "tax_detail"):
        county[c.key] = c.county
    for key, c in latest_of["permit_page"].items():
        for p in by_tag(page(c), "p"):
            text = " ".join(words(p))
            if text.startswith("Parcel Num:") and text[11:].strip():
                permits.setdefault(text[11:].strip(), []).append(key)
    records = {r.folio: r for r in county_parcel_ingest(captures).itertuples()}
    sales, files = {}, {}
    for r in sale_deed_match(captures).itertuples():
        sales.setdefault(r.folio, []).append({"sale_date": r.sale_date, "price": r.price, "instruments": r.instruments})
    for r in parcel_notice_files(captures).itertuples():
        files.setdefault(r.folio, set()).add(r.url)
    for key, c in latest_of["parcel_page"].items():
        for img in by_tag(find_section(page(c), "Sketches") or Node("none"), "img"):
            files.setdefault(key, set()).add(urllib.parse.urljoin(c.url, img.attrs["src"]))
    owed = {r.folio: r.total_due for r in unpaid_tax_list(captures).itertuples()}
    out = []
    for folio in county.keys() | permits.keys():
        due = owed.get(folio, Decimal(0)) if folio in latest_of["site_tax_page"] else None
        if due is None and folio in latest_of["tax_history"]:
            cells = [d for tr in by_tag(page(latest_of["tax_history"][folio]), "tr") if tr.attrs.get("class") == "regular" for d in by_tag(tr, "td") if "balance" in d.classes]
            due = sum((m for m in (money(" ".join(words(d))) for d in cells) if m and m > 0), Decimal(0))
        r = records.get(folio)
        out.append((folio, county.get(folio), r and r.owner_name, r and r.summary, sales.get(folio, []), sorted(permits.get(folio, [])), sorted(files.get(folio, [])), due))
    return pd.DataFrame(out, columns=["folio", "county", "owner_name", "summary", "sales", "permits", "files", "total_due"])


#: Statements that read more tables than the captures.
WITH_TABLES = {"hourly_refresh_plan", "county_coverage", "stored_record_corrections"}


def stored_record_corrections(captures, root):
    pairs: dict[int, dict] = {}
    for r in clerk_detail_pairs(captures).itertuples():
        pairs.setdefault(r.capture_id, {})[r.label] = r.value
    newest, raw = {}, {}
    for c in good(captures, "clerk_detail"):
        values = pairs.get(c.capture_id, {})
        if number := squash(values.get("Instrument", "")):
            newest[c.county, number] = c.capture_id
            raw[c.capture_id] = squash(" ".join(detail_values(page(c)).get("Record Date:", [])))
    out = []
    for r in pd.read_parquet(f"{root}/stored_records.parquet").itertuples():
        if (capture := newest.get((r.county, r.instrument))) is None:
            continue
        fields = dict(r.fields)
        for label, value in pairs[capture].items():
            if label != "Record Date" and squash(value) and squash(value) != squash(fields.get(label)):
                out.append((r.filename, label, fields.get(label), value, capture))
        for form in ("%m/%d/%Y %I:%M:%S %p", "%m/%d/%Y"):
            try:
                day = dt.datetime.strptime(raw[capture], form)
            except ValueError:
                continue
            own = None if pd.isna(r.record_date) else r.record_date.to_pydatetime()
            if own is None or (own != day if ":" in raw[capture] else own.date() != day.date()):
                out.append((r.filename, "Record Date", own and str(own), str(day), capture))
    return pd.DataFrame(out, columns=["filename", "label", "stored_value", "page_value", "capture_id"])
