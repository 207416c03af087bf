"""Plain-Python statements of the HTML, XML and text jobs, for comparison with Spark.

The pages are read with a small tree builder of its own (standard library
``html.parser``) and walked node by node; everything runs on the local machine over the
small store copies, so the tests can check the Spark jobs row for row.
"""

from __future__ import annotations

import json
import re
import urllib.parse
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from html.parser import HTMLParser

import pandas as pd

VOID = set("area base br col embed hr img input link meta param source track wbr keygen".split())
BLOCK = set(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr main menu nav ol p pre section table ul li dd dt".split()
)


class Node:
    def __init__(self, tag, attrs=None, parent=None, text=None):
        self.tag, self.attrs, self.parent, self.text = tag, dict(attrs or {}), parent, text
        self.children: list[Node] = []

    @property
    def classes(self):
        return (self.attrs.get("class") or "").split()

    def walk(self):
        yield self
        for c in self.children:
            yield from c.walk()

    def texts(self):
        return [n.text for n in self.walk() if n.tag == "#text"]

    def all_text(self):
        return "".join(self.texts())

    def direct_text(self):
        return "".join(c.text for c in self.children if c.tag == "#text")

    def find_all(self, pred):
        return [n for n in self.walk() if n.tag != "#text" and pred(n)]

    def first(self, pred):
        found = self.find_all(pred)
        return found[0] if found else None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root")
        self.stack = [self.root]

    def _close_to(self, tags, stop):
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in tags:
                del self.stack[i:]
                return
            if t in stop:
                return

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th"):
            self._close_to({"td", "th"}, {"tr", "table", "thead", "tbody", "tfoot"})
        elif tag == "tr":
            self._close_to({"tr", "td", "th"}, {"table", "thead", "tbody", "tfoot"})
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_to({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"})
        elif tag == "li":
            self._close_to({"li"}, {"ul", "ol", "table"})
        elif tag in ("dd", "dt"):
            self._close_to({"dd", "dt"}, {"dl", "table"})
        elif tag == "option":
            self._close_to({"option"}, {"select", "datalist"})
        if tag in BLOCK:
            self._close_to({"p"}, {"table", "td", "th", "button", "li"} - {tag})
        seen = {}
        for k, v in attrs:
            seen.setdefault(k, "" if v is None else v)
        node = Node(tag, seen, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        stop = {"table"} if tag in {"td", "th", "tr", "thead", "tbody", "tfoot"} else set()
        self._close_to({tag}, stop)

    def handle_data(self, data):
        if data:
            self.stack[-1].children.append(Node("#text", parent=self.stack[-1], text=data))


def charset(content_type):
    m = re.search(r"charset\s*=\s*[\"']?([A-Za-z0-9_.:-]+)", content_type or "", re.I)
    return m.group(1).lower() if m else "utf-8"


def decode(body, content_type):
    if not body:
        return ""
    try:
        return bytes(body).decode(charset(content_type), errors="replace")
    except LookupError:
        return bytes(body).decode("utf-8", errors="replace")


def parse(body, content_type) -> Node:
    b = _Builder()
    b.feed(decode(body, content_type))
    b.close()
    return b.root


# -- text helpers --------------------------------------------------------------------

def strip(s):
    return re.sub(r"^\s+|\s+$", "", s) if s is not None else None


def squash(s):
    return strip(re.sub(r"\s+", " ", s)) if s is not None else None


def money(s, scale="0.01"):
    if s is None:
        return None
    bare = re.sub(r"[$,@\s]", "", s)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", bare):
        return None
    try:
        return Decimal(bare).quantize(Decimal(scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def norm_key(s):
    return strip(s.lower().replace(".", "").replace(" ", "_"))


# -- capture selection ---------------------------------------------------------------

def usable(df: pd.DataFrame) -> pd.Series:
    return (df["status"] == 200) & df["body"].map(lambda b: b is not None and len(b) > 0)


def latest_usable(captures: pd.DataFrame, kind: str) -> pd.DataFrame:
    c = captures[(captures["kind"] == kind)]
    c = c[usable(c)].drop_duplicates("capture_id")
    c = c.sort_values(["fetched_at", "capture_id"]).groupby("key").tail(1)
    return c


def distinct_usable(captures: pd.DataFrame, kind: str) -> pd.DataFrame:
    c = captures[(captures["kind"] == kind)]
    return c[usable(c)].drop_duplicates("capture_id")


def frame(rows, columns):
    return pd.DataFrame(rows, columns=columns)


# -- parcel pages --------------------------------------------------------------------

def by_id(root, id_):
    return root.first(lambda n: n.attrs.get("id") == id_)


def section_presence(captures):
    rows = []
    for r in latest_usable(captures, "parcel_page").itertuples():
        root = parse(r.body, r.content_type)
        seen = {}
        for n in root.find_all(lambda n: n.tag == "div" and re.fullmatch(r"ctlBodyPane_ctl(\d\d)_lblName", n.attrs.get("id", ""))):
            no = re.fullmatch(r"ctlBodyPane_ctl(\d\d)_lblName", n.attrs["id"]).group(1)
            label = strip(n.direct_text())
            if label and no not in seen:
                seen[no] = label
        rows += [(r.key, no, label) for no, label in seen.items()]
    return frame(rows, ["folio", "section_no", "label"])


def parcel_owners(captures):
    rows = []
    for r in latest_usable(captures, "parcel_page").itertuples():
        t = by_id(parse(r.body, r.content_type), "ctlBodyPane_ctl01_ctl01_lstOwner")
        if t is None:
            continue
        texts = [squash(x) for x in t.texts()]
        texts = [x for x in texts if x]
        rows.append((r.key, texts[0] if texts else None, " ".join(texts[1:])))
    return frame(rows, ["folio", "name", "address"])


def _grid(table):
    head = [n for n in table.walk() if n.tag == "th" and any(a.tag == "thead" for a in _ancestors(n))]
    headers = [squash(h.all_text()) for h in head]
    out = []
    body_rows = [tr for tr in table.find_all(lambda n: n.tag == "tr") if any(a.tag == "tbody" for a in _ancestors(tr))]
    for i, tr in enumerate(body_rows, 1):
        cells = [squash(c.all_text()) for c in tr.children if c.tag in ("td", "th")]
        for j, h in enumerate(headers):
            out.append((i, h, cells[j] if j < len(cells) else None))
    return out


def _ancestors(n):
    p = n.parent
    while p is not None:
        yield p
        p = p.parent


def parcel_grid(captures, table_id):
    rows = []
    for r in latest_usable(captures, "parcel_page").itertuples():
        t = by_id(parse(r.body, r.content_type), table_id)
        if t is None:
            continue
        rows += [(r.key, i, norm_key(h), v) for i, h, v in _grid(t)]
    return frame(rows, ["folio", "row_no", "column", "value"])


def parcel_links(captures):
    rows = set()
    for r in latest_usable(captures, "parcel_page").itertuples():
        root = parse(r.body, r.content_type)
        for n in root.find_all(lambda n: "window.open('" in n.attrs.get("onclick", "")):
            for url in re.findall(r"window\.open\('([^']*)'", n.attrs["onclick"]):
                rows.add((r.key, "tax", url))
        sec = by_id(root, "ctlBodyPane_ctl12_mSection")
        if sec is not None:
            for img in sec.find_all(lambda n: n.tag == "img" and "src" in n.attrs):
                rows.add((r.key, "sketch", img.attrs["src"]))
    out = [(f, k, u, re.sub(r"[?#].*$", "", u).rsplit("/", 1)[-1]) for f, k, u in rows]
    return frame(out, ["folio", "kind", "url", "name"])


# -- tax pages -----------------------------------------------------------------------

def non_ad_valorem_lines(captures):
    rows = []
    for r in latest_usable(captures, "tax_detail").itertuples():
        root = parse(r.body, r.content_type)
        div = root.first(lambda n: n.tag == "div" and "row" in n.classes and "nonadvalorem" in n.classes)
        if div is None:
            continue
        pos = 0
        for tb in div.find_all(lambda n: n.tag == "tbody"):
            for tr in [c for c in tb.children if c.tag == "tr"]:
                cells = [c for c in tr.children if c.tag in ("td", "th")]
                texts = [c.all_text() for c in cells] + [None, None, None]
                pos += 1
                rate = money((texts[1] or "").replace("@", ""), "0.0001") if texts[1] is not None else None
                rows.append((r.key, pos, strip(texts[0]), rate, money(texts[2])))
    return frame(rows, ["folio", "position", "levying_authority", "rate", "amount"])


def tax_owner_details(captures):
    rows = []
    for r in latest_usable(captures, "tax_detail").itertuples():
        root = parse(r.body, r.content_type)
        owner = root.first(lambda n: n.tag == "div" and "owner" in n.classes)
        if owner is None:
            continue
        pairs = {}
        kids = [c for c in owner.walk() if c.tag == "div" and ("label" in c.classes or "value" in c.classes)]
        for i, k in enumerate(kids):
            if "label" in k.classes:
                label = strip(k.all_text().split(":", 1)[0])
                nxt = kids[i + 1] if i + 1 < len(kids) and "value" in kids[i + 1].classes else None
                if nxt is not None:
                    parts = [strip(t) for t in nxt.texts()]
                    pairs[label] = strip(" ".join(p for p in parts if p))
        rows += [(r.key, k, v) for k, v in pairs.items()]
    return frame(rows, ["folio", "label", "value"])


# -- clerk and search pages ------------------------------------------------------------

def next_page_links(captures):
    c = captures[(captures["kind"] == "search_html")]
    c = c[usable(c)].drop_duplicates("capture_id")
    rows = set()
    for r in c.itertuples():
        for a in parse(r.body, r.content_type).find_all(lambda n: n.tag == "a"):
            if strip(a.all_text()) == "Next" and "href" in a.attrs:
                rows.add((r.capture_id, r.key, a.attrs["href"]))
    return frame(sorted(rows), ["capture_id", "key", "href"])


def resolve_links(captures):
    c = captures[(captures["kind"] == "search_html") & (captures["status"] == 200) & captures["body"].notna()]
    rows = set()
    for r in c.drop_duplicates("capture_id").itertuples():
        t = by_id(parse(r.body, r.content_type), "searchResultsTable")
        if t is None:
            continue
        for a in t.find_all(lambda n: n.tag == "a" and "href" in n.attrs):
            href = a.attrs["href"]
            absolute = urllib.parse.urljoin(r.url, strip(href))
            q = urllib.parse.urlsplit(absolute).query
            ids = [v for k, v in urllib.parse.parse_qsl(q, keep_blank_values=True) if k == "id"]
            raw = re.search(r"[?&]id=([^&#]*)", "?" + q)
            rows.add((r.capture_id, href, absolute, raw.group(1) if raw else None))
            del ids
    return frame(sorted(rows, key=repr), ["capture_id", "href", "absolute", "doc_id"])


def clerk_file_ingest(captures):
    rows = []
    for r in latest_usable(captures, "clerk_file").itertuples():
        root = parse(r.body, r.content_type)
        inp = root.first(lambda n: n.tag == "input" and n.attrs.get("id") == "hfCfn")
        cfn = inp.attrs.get("value") if inp is not None else None
        fields = {"Rec Date:": None, "Doc Type:": None, "Book/Page:": None, "Pages:": None}
        if cfn is not None:
            outcome = "record"
            for tr in root.find_all(lambda n: n.tag == "tr"):
                cells = [c for c in tr.children if c.tag in ("td", "th")]
                if len(cells) not in (6, 8):
                    continue
                for i, cell in enumerate(cells):
                    strong = cell.first(lambda n: n.tag == "strong")
                    if strong is None:
                        continue
                    label = strip(strong.all_text())
                    if label in fields and fields[label] is None:
                        fields[label] = _after_label(cell, strong, cells, i)
        else:
            err = root.first(lambda n: n.tag == "span" and n.attrs.get("id") == "lblError")
            msg = err.all_text() if err is not None else ""
            if "session has expired" in msg.lower():
                outcome = "session_expired"
            elif "No records" in msg:
                outcome = "no_records"
            else:
                outcome = "error"
        rows.append((r.key, r.capture_id, outcome, cfn, fields["Rec Date:"], fields["Doc Type:"], fields["Book/Page:"], fields["Pages:"]))
    return frame(rows, ["key", "capture_id", "outcome", "cfn", "rec_date", "doc_type", "book_page", "pages"])


def _after_label(cell, strong, cells, i):
    rest = cell.all_text().replace(strong.all_text(), "", 1)
    if strip(rest):
        return strip(rest)
    return strip(cells[i + 1].all_text()) if i + 1 < len(cells) else None


# -- XML and text ---------------------------------------------------------------------

def instrument_parties(captures):
    rows = []
    for r in distinct_usable(captures, "instrument_xml").itertuples():
        try:
            root = ET.fromstring(decode(r.body, r.content_type).encode("utf-8"))
        except ET.ParseError:
            continue
        coll = root.find("InstrumentCollection")
        if coll is None:
            continue
        for i, el in enumerate(coll.findall("Instrument"), 1):
            def get(tag, el=el):
                x = el.find(tag)
                return None if x is None else (x.text or "")
            rows.append((r.capture_id, i, get("InstrumentID"), get("PartyType"), get("FullName"), get("DateFiled")))
    return frame(rows, ["capture_id", "position", "instrument_id", "party_type", "full_name", "date_filed"])


def captures_text(captures):
    ct = captures["content_type"].fillna("").str.lower()
    c = captures[captures["body"].notna() & (ct.str.startswith("text/") | ct.str.startswith("application/json"))]
    rows = []
    for r in c.drop_duplicates("capture_id").itertuples():
        cs = charset(r.content_type)
        rows.append((r.capture_id, cs, len(decode(r.body, r.content_type))))
    return frame(rows, ["capture_id", "charset", "n_chars"])



# -- more page jobs --------------------------------------------------------------------

def html_window_backfill(captures):
    rows = []
    labels = {"rec_date": "Rec Date: ", "grantor": "Grantor: ", "grantee": "Grantee: ", "legal": "Legal: "}
    for r in distinct_usable(captures, "search_html").itertuples():
        t = by_id(parse(r.body, r.content_type), "searchResultsTable")
        if t is None:
            continue
        trs = [tr for tb in t.children if tb.tag == "tbody" for tr in tb.children if tr.tag == "tr"]
        for i, tr in enumerate(trs, 1):
            strongs = [squash(s.all_text()) for s in tr.find_all(lambda n: n.tag == "strong")]
            lines, cur = [], []
            for n in tr.walk():
                if n.tag == "br":
                    lines.append("".join(cur))
                    cur = []
                elif n.tag == "#text":
                    cur.append(n.text)
            lines.append("".join(cur))
            found = {}
            for key, lab in labels.items():
                for line in lines:
                    if lab in line:
                        found[key] = squash(line.split(lab, 1)[1])
                        break
            img = [a.attrs.get("href") for a in tr.find_all(lambda n: n.tag == "a") if strip(a.all_text()) == "View Image"]
            rows.append((r.capture_id, i, strongs[0] if strongs else None, strongs[1] if len(strongs) > 1 else None,
                         found.get("rec_date"), found.get("grantor"), found.get("grantee"), found.get("legal"),
                         img[0] if img else None))
    return frame(rows, ["capture_id", "row_no", "doc_type", "instrument", "rec_date", "grantor", "grantee", "legal", "image_link"])


def permit_clean(s):
    if s is None:
        return ""
    out = re.sub(r"[^0-9A-Za-zÀ-￿\-_,#./:]+", " ", s)
    return strip(out)


def permit_ingest(captures):
    rows = []
    for r in latest_usable(captures, "permit_page").itertuples():
        root = parse(r.body, r.content_type)
        addr = [a for d in root.find_all(lambda n: n.tag == "div" and "span2" in n.classes)
                for a in d.find_all(lambda n: n.tag == "address")]
        address = permit_clean(" ".join(t for a in addr for t in a.texts())) if addr else ""
        status = [permit_clean(s.all_text())
                  for al in root.find_all(lambda n: n.tag == "div" and "alert" in n.classes)
                  for sp in al.find_all(lambda n: n.tag == "div" and "span1" in n.classes)
                  for s in sp.find_all(lambda n: n.tag == "span")]
        dc = root.first(lambda n: "permit-date-container" in n.classes)
        applied = permit_clean(dc.all_text().split("Applied:", 1)[1]) if dc is not None and "Applied:" in dc.all_text() else ""
        ic = root.first(lambda n: "permit-inspections-container" in n.classes)
        insp = [permit_clean(li.all_text()) for li in ic.find_all(lambda n: n.tag == "li")] if ic is not None else []
        s9 = root.first(lambda n: n.tag == "div" and "span9" in n.classes)
        parcel = ""
        if s9 is not None:
            hits = [t for t in s9.texts() if "Parcel Num:" in t]
            parcel = permit_clean(hits[0].split("Parcel Num:", 1)[1]) if hits else ""
        rows.append((r.key, r.capture_id, address, status, applied, insp, parcel))
    return frame(rows, ["permit", "capture_id", "address", "status", "applied", "inspections", "parcel_num"])


def parcel_summary_pairs(captures):
    rows = []
    for r in latest_usable(captures, "parcel_page").itertuples():
        sec = by_id(parse(r.body, r.content_type), "ctlBodyPane_ctl00_mSection")
        if sec is None:
            continue
        tab = sec.first(lambda n: n.tag == "table" and "tabular-data-two-column" in n.classes)
        if tab is None:
            continue
        pairs = {}
        for tr in tab.find_all(lambda n: n.tag == "tr"):
            texts = [squash(t) for t in tr.texts()]
            texts = [t for t in texts if t]
            if not texts:
                continue
            label, value = ("", texts[0]) if len(texts) == 1 else (texts[0], " ".join(texts[1:]))
            pairs[norm_key(label)] = value
        rows += [(r.key, k, v) for k, v in pairs.items()]
    return frame(rows, ["folio", "label", "value"])


def parcel_valuations(captures):
    rows = []
    for r in latest_usable(captures, "parcel_page").itertuples():
        t = by_id(parse(r.body, r.content_type), "ctlBodyPane_ctl02_ctl01_grdValuation")
        if t is None:
            continue
        head = [n for n in t.walk() if n.tag == "th" and any(a.tag == "thead" for a in _ancestors(n))]
        periods = [strip(h.all_text()) for h in head[1:]]
        for tr in t.find_all(lambda n: n.tag == "tr" and any(a.tag == "tbody" for a in _ancestors(n))):
            th = [c for c in tr.children if c.tag == "th"]
            tds = [c for c in tr.children if c.tag == "td"]
            if not th:
                continue
            metric = strip(th[0].all_text())
            for i, td in enumerate(tds):
                if i < len(periods):
                    raw = td.all_text()
                    rows.append((r.key, metric, periods[i], raw, money(raw)))
    return frame(rows, ["folio", "metric", "period", "raw", "value"])


def parcel_buildings(captures):
    rows = []
    for r in latest_usable(captures, "parcel_page").itertuples():
        root = parse(r.body, r.content_type)
        for b, block in enumerate(root.find_all(lambda n: n.tag == "div" and "block-row" in n.classes), 1):
            pairs = {}
            for row in block.find_all(lambda n: n.tag == "div" and "row" in n.classes):
                st = row.first(lambda n: n.tag == "strong")
                sp = row.first(lambda n: n.tag == "span")
                if st is None:
                    continue
                pairs[squash(st.all_text())] = squash(sp.all_text()) if sp is not None else None
            rows += [(r.key, b, k, v) for k, v in pairs.items()]
    return frame(rows, ["folio", "building", "label", "value"])


def ad_valorem_lines(captures):
    rows = []
    for r in latest_usable(captures, "tax_detail").itertuples():
        root = parse(r.body, r.content_type)
        div = root.first(lambda n: n.tag == "div" and "row" in n.classes and "advalorem" in n.classes)
        if div is None:
            continue
        district, pos = None, 0
        for tb in div.find_all(lambda n: n.tag == "tbody"):
            if "district-group" in tb.classes:
                th = tb.first(lambda n: n.tag == "th" and "name" in n.classes)
                district = strip(th.all_text()) if th is not None else None
            elif "taxing-authority" in tb.classes:
                for tr in [c for c in tb.children if c.tag == "tr"]:
                    cells = {}
                    for c in tr.children:
                        if c.tag in ("td", "th"):
                            for k in c.classes:
                                cells.setdefault(k, c.all_text())
                    pos += 1
                    rows.append((r.key, pos, district, strip(cells.get("name")), money(cells.get("millage"), "0.00001"),
                                 money(cells.get("assessed")), money(cells.get("exemption")), money(cells.get("taxable")),
                                 money(cells.get("tax"))))
    return frame(rows, ["folio", "position", "district", "taxing_authority", "millage", "assessed", "exemption", "taxable", "tax"])


def latest_bills(captures):
    rows = {}
    for r in latest_usable(captures, "tax_history").itertuples():
        root = parse(r.body, r.content_type)
        for tr in root.find_all(lambda n: n.tag == "tr" and n.attrs.get("class") is not None and strip(n.attrs["class"]) == "regular"):
            desc = tr.first(lambda n: n.tag == "th" and "description" in n.classes)
            bill = strip(desc.all_text()) if desc is not None else None
            bal = tr.first(lambda n: n.tag == "td" and "balance" in n.classes)
            prints = [a.attrs["href"] for a in tr.find_all(lambda n: n.tag == "a" and "href" in n.attrs) if "Print" in a.all_text()]
            href = prints[0] if prints else None
            url = urllib.parse.urljoin(f"https://taxcollector.{r.county}.example/", href) if href else None
            name = None
            if href:
                segs = [s for s in urllib.parse.urlsplit(href).path.split("/") if s]
                name = "_".join(segs[-4:-1]) + ".pdf" if len(segs) >= 4 else None
            rows.setdefault((r.key, bill), (r.key, bill, money(bal.all_text()) if bal is not None else None, url, name))
    return frame(list(rows.values()), ["folio", "bill", "amount_due", "pdf_url", "pdf_name"])


def xml_window_backfill(captures):
    parties = instrument_parties(captures)
    rows = []
    full = {}
    for r in distinct_usable(captures, "instrument_xml").itertuples():
        try:
            root = ET.fromstring(decode(r.body, r.content_type).encode("utf-8"))
        except ET.ParseError:
            continue
        coll = root.find("InstrumentCollection")
        for i, el in enumerate(coll.findall("Instrument") if coll is not None else [], 1):
            full[(r.capture_id, i)] = {c.tag: (c.text or "") for c in el}
    for (cid, iid), g in parties.groupby(["capture_id", "instrument_id"], sort=False, dropna=False):
        g = g.sort_values("position")
        first = full[(cid, int(g["position"].iloc[0]))]
        pages = first.get("NumberOfPages")
        try:
            pages = int(strip(pages)) if pages is not None else None
        except ValueError:
            pages = None
        rows.append((cid, iid, first.get("InstrumentNumber"), first.get("InstrumentType"), first.get("DateFiled"), pages,
                     list(g.loc[g["party_type"] == "FROM_PARTY", "full_name"]),
                     list(g.loc[g["party_type"] != "FROM_PARTY", "full_name"]) + list(g.loc[g["party_type"].isna(), "full_name"]),
                     f"{iid}.pdf"))
    return frame(rows, ["capture_id", "instrument_id", "instrument_number", "instrument_type", "date_filed", "pages",
                        "from_parties", "to_parties", "pdf_name"])


def bundle_pages(captures):
    det = captures[(captures["kind"] == "detail_json") & (captures["status"] == 200) & captures["body"].notna()]
    counts = {}
    for r in det.drop_duplicates("capture_id").sort_values(["fetched_at", "capture_id"]).itertuples():
        try:
            n = json.loads(decode(r.body, r.content_type)).get("PageCount")
        except (ValueError, AttributeError):
            continue
        if isinstance(n, int) and not isinstance(n, bool):
            counts[r.key] = n
    imgs = captures[(captures["kind"] == "page_image") & (captures["status"] == 200)]
    got = {}
    for r in imgs.itertuples():
        if r.body is not None and bytes(r.body[:3]) == b"\xff\xd8\xff":
            doc, _, page = r.key.rpartition(":")
            if re.fullmatch(r"[+-]?\d+", page.strip()):
                got.setdefault(r.key.split(":", 1)[0], set()).add(int(page))
    rows = []
    for doc, n in counts.items():
        if n <= 0:
            continue
        have = sorted(p for p in got.get(doc, set()) if 0 <= p < n)
        missing = [p for p in range(n) if p not in set(have)]
        rows.append((doc, n, have, missing, not missing))
    return frame(rows, ["document_id", "page_count", "pages", "missing", "complete"])


def _sales(captures):
    out = []
    for folio, i, col, val in parcel_grid(captures, "ctlBodyPane_ctl08_ctl01_grdSales").itertuples(index=False):
        out.append((folio, i, col, val))
    df = frame(out, ["folio", "row_no", "column", "value"])
    sales = []
    for (folio, i), g in df.groupby(["folio", "row_no"]):
        cells = dict(zip(g["column"], g["value"]))
        d = pd.to_datetime(cells.get("sale_date"), format="%m/%d/%Y", errors="coerce")
        p = money(re.sub(r"[$,]", "", cells.get("sale_price") or "x"))
        if pd.notna(d) and p is not None:
            sales.append((folio, d.date(), p))
    return frame(sales, ["folio", "sale_date", "price"])


def _window(sales, as_of="2024-01-01"):
    import datetime as dt

    hi = dt.date.fromisoformat(as_of)
    lo = hi.replace(year=hi.year - 3)
    return sales[(sales["sale_date"] > lo) & (sales["sale_date"] <= hi)]


def sales_within_radius(points, captures, distance=1500.0):
    import math

    pts = points.dropna(subset=["lat", "lon"]).groupby("parcel_id")[["lat", "lon"]].mean()
    s = _window(_sales(captures))
    per = s.groupby("folio")["price"].agg(["count", "sum"])
    rows = []
    for pid, a in pts.iterrows():
        n, tot = 0, Decimal("0")
        for oid, b in pts.iterrows():
            p1, p2 = math.radians(a.lat), math.radians(b.lat)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b.lon - a.lon) / 2) ** 2
            if 2 * 20902231.0 * math.asin(min(1.0, math.sqrt(h))) <= distance and oid in per.index:
                n += int(per.loc[oid, "count"])
                tot += per.loc[oid, "sum"]
        rows.append((pid, n, tot))
    return frame(rows, ["parcel_id", "n_sales", "total_price"])


def sales_in_neighborhood(points, captures):
    named = points.dropna(subset=["neighborhood"])
    counts = named.groupby(["parcel_id", "neighborhood"]).size().reset_index(name="n")
    counts = counts.sort_values(["parcel_id", "n", "neighborhood"], ascending=[True, False, True])
    hood = counts.groupby("parcel_id").head(1).set_index("parcel_id")["neighborhood"]
    s = _window(_sales(captures))
    s = s[s["folio"].isin(hood.index)]
    s = s.assign(h=s["folio"].map(hood))
    tot = s.groupby("h")["price"].agg(["count", "sum"])
    rows = []
    for pid, h in hood.items():
        if h in tot.index:
            rows.append((pid, h, int(tot.loc[h, "count"]), tot.loc[h, "sum"]))
        else:
            rows.append((pid, h, 0, Decimal("0")))
    return frame(rows, ["parcel_id", "neighborhood", "n_sales", "total_price"])


# -- clerk pairs and tax records ------------------------------------------------------

def _value_lines(text, sep, drop_colons):
    lines = [strip(x) for x in text.split("\n")]
    if drop_colons:
        lines = [x.replace(":", "") for x in lines]
    lines = [x for x in lines if x]
    return sep.join(lines)


def clerk_detail_pairs(captures):
    c = captures[(captures["kind"] == "clerk_detail") & (captures["status"] == 200) & captures["body"].notna()]
    rows = []
    for r in c.drop_duplicates("capture_id").itertuples():
        root = parse(r.body, r.content_type)
        pairs = {}
        for row in root.find_all(lambda n: n.tag == "div" and "docDetailRow" in n.classes):
            lab = row.first(lambda n: n.tag == "div" and "detailLabel" in n.classes)
            if lab is None:
                continue
            raw = re.sub(r"[:.#]", "", lab.all_text())
            first_line = next((strip(x) for x in raw.split("\n") if strip(x)), "")
            if not first_line:
                continue
            sep = " " if first_line == "Book Type" else " \n"
            value = None
            for pred in (lambda n: n.tag == "a", lambda n: n.tag == "span",
                         lambda n: n.tag == "div" and "formInput" in n.classes,
                         lambda n: n.tag == "div" and "listDocDetails" in n.classes):
                el = row.first(pred)
                if el is not None:
                    v = _value_lines(el.all_text(), sep, True)
                    if v:
                        value = v
                        break
            pairs[first_line] = value
        rows += [(r.capture_id, k, v) for k, v in pairs.items()]
    return frame(rows, ["capture_id", "label", "value"])


def _footers(root):
    adv = root.first(lambda n: n.tag == "div" and "row" in n.classes and "advalorem" in n.classes)
    foot_adv = None
    if adv is not None:
        tf = adv.first(lambda n: n.tag == "tfoot")
        td = tf.first(lambda n: n.tag == "td" and "tax" in n.classes) if tf is not None else None
        foot_adv = money(td.all_text()) if td is not None else None
    text = root.all_text()
    m = re.search(r"Combined taxes and assessments:([^\n<]*)", text)
    combined = money(m.group(1)) if m else None
    return foot_adv, combined


def tax_totals_check(captures):
    adv = ad_valorem_lines(captures)
    non = non_ad_valorem_lines(captures)
    rows = []
    for r in latest_usable(captures, "tax_detail").itertuples():
        root = parse(r.body, r.content_type)
        foot_adv, combined = _footers(root)
        a = adv[adv["folio"] == r.key]
        n = non[non["folio"] == r.key]
        line_tax = [
            (t * m / 1000).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            for t, m in zip(a["taxable"], a["millage"]) if t is not None and m is not None
        ]
        comp_adv = sum(line_tax, Decimal("0")) if line_tax else None
        millage_total = sum((m for m in a["millage"] if m is not None), Decimal("0")) if a["millage"].notna().any() else None
        amounts = [x for x in n["amount"] if x is not None]
        comp_assess = sum(amounts, Decimal("0"))
        if foot_adv is None or combined is None or comp_adv is None:
            matches = None
        else:
            matches = comp_adv == foot_adv and (comp_adv + (comp_assess or Decimal("0"))) == combined
        rows.append((r.key, millage_total, comp_adv, foot_adv, comp_assess, combined, matches))
    return frame(rows, ["folio", "millage_total", "computed_ad_valorem", "footer_ad_valorem", "computed_assessments",
                        "footer_combined", "matches"])


def bill_payments(captures):
    rows = []
    for r in latest_usable(captures, "tax_history").itertuples():
        root = parse(r.body, r.content_type)
        hist = root.first(lambda n: n.tag == "div" and "bill-history" in n.classes)
        if hist is None:
            continue
        bill, counters = None, {}
        for tr in hist.find_all(lambda n: n.tag == "tr"):
            cls = strip(tr.attrs.get("class") or "")
            if cls not in ("regular", "partial-payment", "refund"):
                continue
            if cls == "regular":
                desc = tr.first(lambda n: n.tag == "th" and "description" in n.classes)
                bill = (strip(desc.all_text()) if desc is not None else "", id(tr))
            if bill is None:
                continue
            kind = "refund" if cls == "refund" else "payment"
            st_el = tr.first(lambda n: n.tag == "td" and "status" in n.classes)
            st = st_el.all_text() if st_el is not None else ""
            tm = tr.first(lambda n: n.tag == "time")
            amount = None
            if kind == "payment":
                m = re.search(r"(?:Paid|Payment)\s*(\$?\s*[0-9][0-9,]*(?:\.[0-9]+)?)", st)
                amount = money(m.group(1)) if m else None
            receipt = strip(st.split("Receipt #", 1)[1]) if "Receipt #" in st else None
            m = re.search(r"Check #\s*(\S+)", st)
            check = m.group(1) if ("Check #" in st and m) else ("" if "Check #" in st else None)
            counters[(bill, kind)] = counters.get((bill, kind), 0) + 1
            rows.append((r.key, bill[0], kind, counters[(bill, kind)], amount, strip(tm.all_text()) if tm is not None else "",
                         receipt, check))
    return frame(rows, ["folio", "bill", "kind", "seq", "amount", "date", "receipt", "check_number"])


def tax_record_upsert(captures):
    hist = {r.key: r for r in latest_usable(captures, "tax_history").itertuples()}
    rows = []
    for d in latest_usable(captures, "tax_detail").itertuples():
        h = hist.get(d.key)
        if h is None:
            continue
        hroot = parse(h.body, h.content_type)
        bills = len(hroot.find_all(lambda n: n.tag == "tr" and (n.attrs.get("class") or "").strip() == "regular"))
        prints = {a.attrs["href"] for a in hroot.find_all(lambda n: n.tag == "a" and "href" in n.attrs) if "Print" in a.all_text()}
        droot = parse(d.body, d.content_type)
        foot_adv, combined = _footers(droot)
        non = droot.first(lambda n: n.tag == "div" and "row" in n.classes and "nonadvalorem" in n.classes)
        foot_non = None
        if non is not None:
            tf = non.first(lambda n: n.tag == "tfoot")
            td = tf.first(lambda n: n.tag == "td" and "amount" in n.classes) if tf is not None else None
            foot_non = money(td.all_text()) if td is not None else None
        rows.append((d.key, h.capture_id, d.capture_id, bills, foot_adv, foot_non, combined, len(prints)))
    return frame(rows, ["folio", "history_capture_id", "detail_capture_id", "bill_count", "ad_valorem_tax", "non_ad_valorem",
                        "combined", "pdf_count"])


def clerk_file_attributes(captures):
    rows = []
    for r in latest_usable(captures, "clerk_file").itertuples():
        root = parse(r.body, r.content_type)
        inp = root.first(lambda n: n.tag == "input" and (n.attrs.get("id") or n.attrs.get("name")) == "hfCfn")
        form = root.first(lambda n: n.tag == "form" and "action" in n.attrs)
        action = form.attrs["action"] if form is not None else None
        qs = None
        if action is not None and "?" in action:
            m = re.search(r"[?&]QS=([^&#]*)", "?" + action.split("?", 1)[1])
            qs = m.group(1) if m else None
        rows.append((r.key, r.capture_id, inp.attrs.get("value") if inp is not None else None, action, qs))
    return frame(rows, ["key", "capture_id", "cfn", "form_action", "qs_token"])


def district_tax_totals(captures):
    lines = ad_valorem_lines(captures)
    rows = []
    for (folio, district), g in lines.groupby(["folio", "district"], dropna=False):
        mill = [m for m in g["millage"] if m is not None]
        taxes = [t for t in g["tax"] if t is not None]
        comp = [(t * m / 1000).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                for t, m in zip(g["taxable"], g["millage"]) if t is not None and m is not None]
        page_tax = sum(taxes, Decimal("0")) if taxes else None
        computed = sum(comp, Decimal("0")) if comp else None
        rows.append((folio, None if district != district else district, len(g), sum(mill, Decimal("0")) if mill else None,
                     page_tax, computed, None if page_tax is None or computed is None else page_tax == computed))
    return frame(rows, ["folio", "district", "lines", "millage", "page_tax", "computed_tax", "matches"])
