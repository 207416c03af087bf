"""Turn captured HTML bodies into a table of DOM nodes.

This is the one step that runs Python on the executors: ``mapInArrow`` feeds Arrow
batches of ``(capture_id, content_type, body)`` to the standard library's
``html.parser`` and gets back Arrow batches of nodes. Every later extraction is a
filter, window or aggregation over the node table, so it stays in the JVM.

A node row is ``capture_id, node_id, parent_id, depth, tag, id, class, attrs, text,
is_leaf, scope, scope_root, ancestors``:

* ``node_id`` is document order (elements and text nodes share the numbering);
* text nodes have tag ``#text`` and carry the text, decoded from entities;
* a page that the parser gives up on ends with an ``#error`` node that says why;
* ``ancestors`` lists ``(node_id, tag, id, class)`` from the root down to the parent,
  so "inside this table" is an array filter and needs no self join;
* ``scope`` names the outermost :class:`Scope` that contains the node.

Captured pages are malformed: the tree builder closes void tags, implied ``p``, ``li``,
``td``, ``th``, ``tr`` and table sections itself, ignores stray end tags and never
inserts a ``tbody`` that is not in the markup.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ANCESTOR = T.StructType(
    [
        T.StructField("node_id", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("class", T.StringType()),
    ]
)

NODE_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("parent_id", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("class", T.StringType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("text", T.StringType()),
        T.StructField("is_leaf", T.BooleanType()),
        T.StructField("scope", T.StringType()),
        T.StructField("scope_root", T.IntegerType()),
        T.StructField("ancestors", T.ArrayType(ANCESTOR)),
    ]
)

# The node table with the tags of the ancestors as one string in place of ``ancestors``.
PATH_SCHEMA = T.StructType([*NODE_SCHEMA.fields[:-1], T.StructField("path", T.StringType())])

_ARROW_ANCESTOR = pa.struct(
    [("node_id", pa.int32()), ("tag", pa.string()), ("id", pa.string()), ("class", pa.string())]
)
_ARROW_SCHEMA = pa.schema(
    [
        ("capture_id", pa.int64()),
        ("node_id", pa.int32()),
        ("parent_id", pa.int32()),
        ("depth", pa.int32()),
        ("tag", pa.string()),
        ("id", pa.string()),
        ("class", pa.string()),
        ("attrs", pa.map_(pa.string(), pa.string())),
        ("text", pa.string()),
        ("is_leaf", pa.bool_()),
        ("scope", pa.string()),
        ("scope_root", pa.int32()),
        ("ancestors", pa.list_(_ARROW_ANCESTOR)),
    ]
)

# Elements that never have content (HTML void elements).
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)
# Elements whose start closes an open paragraph.
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul li dd dt".split()
)
TABLE_SECTIONS = frozenset(("thead", "tbody", "tfoot"))
CELLS = frozenset(("td", "th"))


@dataclass(frozen=True)
class Scope:
    """A subtree to keep: elements with this tag and, when given, this id and/or class token.

    Shredding only the subtrees a job reads keeps the node table small.
    """

    name: str
    tag: str | None = None
    id: str | None = None
    cls: str | None = None
    id_regex: str | None = None
    attr: str | None = None

    def matches(self, tag: str, id_: str | None, classes: list[str], attr_names=()) -> bool:
        if self.tag is not None and tag != self.tag:
            return False
        if self.id is not None and id_ != self.id:
            return False
        if self.cls is not None and self.cls not in classes:
            return False
        if self.id_regex is not None and (id_ is None or re.fullmatch(self.id_regex, id_) is None):
            return False
        if self.attr is not None and self.attr not in attr_names:
            return False
        return True


_CHARSET = re.compile(r"charset\s*=\s*[\"']?([A-Za-z0-9_.:-]+)", re.I)


def declared_charset(content_type: str | None) -> str:
    """The charset parameter of a content type, lower case; UTF-8 when absent."""
    if content_type:
        m = _CHARSET.search(content_type)
        if m:
            return m.group(1).lower()
    return "utf-8"


def decode_body(body: bytes | None, content_type: str | None) -> str:
    """Decode a body with its declared charset; undecodable bytes become U+FFFD."""
    if not body:
        return ""
    cs = declared_charset(content_type)
    try:
        return body.decode(cs, errors="replace")
    except LookupError:
        return body.decode("utf-8", errors="replace")


class _TreeBuilder(HTMLParser):
    """Collects nodes of one document into column lists."""

    def __init__(self, out: dict, capture_id: int, scopes: tuple[Scope, ...]):
        super().__init__(convert_charrefs=True)
        self.out = out
        self.capture_id = capture_id
        self.scopes = scopes
        # Stack entries: [node_id, tag, id, class, scope, scope_root, row_index, chain], the
        # last being the place of the ancestors that all its children have, -1 before the first.
        self.stack: list[list] = []
        self.next_id = 0

    # -- tree repair -------------------------------------------------------------
    def _open_index(self, tags: frozenset | set, stop: frozenset | set = frozenset()) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.stack[i][1]
            if t in tags:
                return i
            if t in stop:
                return -1
        return -1

    def _pop_to(self, index: int) -> None:
        del self.stack[index:]

    def _close_implied(self, tag: str) -> None:
        if tag in CELLS:
            i = self._open_index(CELLS, {"tr", "table", "thead", "tbody", "tfoot"})
            if i >= 0:
                self._pop_to(i)
        elif tag == "tr":
            i = self._open_index({"tr", "td", "th"}, {"table", "thead", "tbody", "tfoot"})
            if i >= 0:
                self._pop_to(i)
        elif tag in TABLE_SECTIONS:
            i = self._open_index(TABLE_SECTIONS | {"tr", "td", "th"}, {"table"})
            if i >= 0:
                self._pop_to(i)
        elif tag == "li":
            i = self._open_index({"li"}, {"ul", "ol", "table"})
            if i >= 0:
                self._pop_to(i)
        elif tag in ("dd", "dt"):
            i = self._open_index({"dd", "dt"}, {"dl", "table"})
            if i >= 0:
                self._pop_to(i)
        elif tag == "option":
            i = self._open_index({"option"}, {"select", "datalist"})
            if i >= 0:
                self._pop_to(i)
        if tag in CLOSES_P:
            i = self._open_index({"p"}, {"table", "td", "th", "button", "li"} - {tag})
            if i >= 0:
                self._pop_to(i)

    # -- node output -------------------------------------------------------------
    def _emit(self, tag: str, attrs: list, text: str | None) -> list:
        out = self.out
        parent = self.stack[-1] if self.stack else None
        node_id = self.next_id
        self.next_id += 1
        id_ = cls = None
        keys: list[str] = []
        vals: list[str] = []
        seen = set()
        for k, v in attrs:
            if k in seen:
                continue
            seen.add(k)
            keys.append(k)
            vals.append("" if v is None else v)
            if k == "id":
                id_ = vals[-1]
            elif k == "class":
                cls = vals[-1]
        scope, scope_root = (parent[4], parent[5]) if parent else (None, None)
        if scope is None and self.scopes and tag != "#text":
            classes = cls.split() if cls else []
            for s in self.scopes:
                if s.matches(tag, id_, classes, keys):
                    scope, scope_root = s.name, node_id
                    break
        row = -1
        if not self.scopes or scope is not None:
            row = len(out["node_id"])
            out["capture_id"].append(self.capture_id)
            out["node_id"].append(node_id)
            out["parent_id"].append(parent[0] if parent else None)
            out["depth"].append(len(self.stack))
            out["tag"].append(tag)
            out["id"].append(id_)
            out["class"].append(cls)
            if keys:
                out["attr_keys"].extend(keys)
                out["attr_vals"].extend(vals)
            out["attr_offsets"].append(len(out["attr_keys"]))
            out["text"].append(text)
            out["is_leaf"].append(True)
            out["scope"].append(scope)
            out["scope_root"].append(scope_root)
            if parent is not None and parent[7] < 0:
                if "paths" in out:
                    parent[7] = len(out["paths"])
                    out["paths"].append("/".join([e[1] for e in self.stack]))
                else:
                    parent[7] = len(out["anc_offsets"]) - 1
                    for column, values in zip(out["anc"], zip(*self.stack)):
                        column.extend(values)
                    out["anc_offsets"].append(len(out["anc"][0]))
            out["chain"].append(parent[7] if parent else 0)
            if parent is not None and parent[6] >= 0:
                out["is_leaf"][parent[6]] = False
        return [node_id, tag, id_, cls, scope, scope_root, row, -1]

    def report(self, message: str) -> None:
        """Add a top-level ``#error`` node: the page is read only up to here."""
        self.stack, self.scopes = [], ()
        self._emit("#error", [], message)

    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        entry = self._emit(tag, attrs, None)
        if tag not in VOID:
            self.stack.append(entry)

    def handle_startendtag(self, tag, attrs):
        self._close_implied(tag)
        entry = self._emit(tag, attrs, None)
        if tag not in VOID:
            # A self-closed non-void element has no content.
            pass
        del entry

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        stop = {"table"} if tag in CELLS | TABLE_SECTIONS | {"tr"} else set()
        i = self._open_index({tag}, stop)
        if i >= 0:
            self._pop_to(i)

    def handle_data(self, data):
        if data:
            self._emit("#text", [], data)


def _new_columns(path: bool = False) -> dict:
    cols = {k: [] for k in (
        "capture_id", "node_id", "parent_id", "depth", "tag", "id", "class",
        "attr_keys", "attr_vals", "text", "is_leaf", "scope", "scope_root", "chain",
    )}
    cols["attr_offsets"] = [0]
    # Each chain of ancestors once, the first one empty.
    if path:
        cols["paths"] = [""]
    else:
        cols["anc"] = ([], [], [], [])
        cols["anc_offsets"] = [0, 0]
    return cols


def _to_batch(cols: dict) -> pa.RecordBatch:
    n = len(cols["node_id"])
    attrs = pa.MapArray.from_arrays(
        pa.array(cols["attr_offsets"], pa.int32()), pa.array(cols["attr_keys"], pa.string()), pa.array(cols["attr_vals"], pa.string())
    )
    path = "paths" in cols
    if path:
        above = pa.array(cols["paths"], pa.string())
    else:
        anc = cols["anc"]
        anc_struct = pa.StructArray.from_arrays(
            [pa.array(anc[0], pa.int32()), pa.array(anc[1], pa.string()), pa.array(anc[2], pa.string()), pa.array(anc[3], pa.string())],
            fields=list(_ARROW_ANCESTOR),
        )
        above = pa.ListArray.from_arrays(pa.array(cols["anc_offsets"], pa.int32()), anc_struct)
    arrays = [
        pa.array(cols["capture_id"], pa.int64()),
        pa.array(cols["node_id"], pa.int32()),
        pa.array(cols["parent_id"], pa.int32()),
        pa.array(cols["depth"], pa.int32()),
        pa.array(cols["tag"], pa.string()),
        pa.array(cols["id"], pa.string()),
        pa.array(cols["class"], pa.string()),
        attrs,
        pa.array(cols["text"], pa.string()),
        pa.array(cols["is_leaf"], pa.bool_()),
        pa.array(cols["scope"], pa.string()),
        pa.array(cols["scope_root"], pa.int32()),
        above.take(pa.array(cols["chain"], pa.int32())),
    ]
    assert all(len(a) == n for a in arrays)
    schema = _ARROW_SCHEMA.set(len(arrays) - 1, pa.field("path", pa.string())) if path else _ARROW_SCHEMA
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def shred_document(capture_id: int, body: bytes | None, content_type: str | None, scopes: tuple[Scope, ...] = ()) -> pa.RecordBatch:
    """Nodes of one document as an Arrow batch (used by the tests and by ``shred_pages``)."""
    cols = _new_columns()
    _feed(cols, capture_id, body, content_type, scopes)
    return _to_batch(cols)


def _feed(cols: dict, capture_id: int, body, content_type, scopes) -> None:
    builder = _TreeBuilder(cols, capture_id, scopes)
    try:
        builder.feed(decode_body(body, content_type))
        builder.close()
    except (AssertionError, ValueError) as error:  # markup that html.parser gives up on
        builder.report(f"{type(error).__name__}: {error}")


def _shredder(scopes: tuple[Scope, ...], path: bool = False, max_nodes: int = 65_536):
    def run(batches):
        cols = _new_columns(path)
        for batch in batches:
            ids = batch.column("capture_id").to_pylist()
            types = batch.column("content_type").to_pylist()
            for cid, body, ctype in zip(ids, batch.column("body"), types):
                _feed(cols, cid, body.as_py(), ctype, scopes)
                if len(cols["node_id"]) >= max_nodes:
                    yield _to_batch(cols)
                    cols = _new_columns(path)
        if cols["node_id"]:
            yield _to_batch(cols)

    return run


def shred_pages(
    captures: DataFrame, scopes: list[Scope] | tuple[Scope, ...] = (), cluster: bool = True, path: bool = False
) -> DataFrame:
    """The node table of every capture in ``captures`` (columns ``capture_id``,
    ``content_type`` and ``body`` are read).

    Filter captures by kind, status and key *before* calling this: ``mapInArrow`` is
    opaque to the optimizer, so nothing is pushed through it. With ``scopes`` only the
    named subtrees are emitted. With ``path`` the tags of the ancestors come as one string,
    ``path``, joined by ``/``, in place of the much larger ``ancestors``.

    The result is hash-partitioned on ``capture_id`` (``cluster=True``): every later
    group or window keyed by the capture then runs without another shuffle.

    The clustered table is sealed: its columns pass through one struct behind a
    non-deterministic guard, so the optimizer cannot push a consumer's filter or column
    choice below the shuffle. Every branch of a plan that reads the same node table
    then has the same shuffle, which Spark runs once and reuses, so each page is parsed
    once however many extractions read it.
    """
    src = captures.select("capture_id", "content_type", "body")
    schema = PATH_SCHEMA if path else NODE_SCHEMA
    nodes = src.mapInArrow(_shredder(tuple(scopes), path), schema)
    if not cluster:
        return nodes
    clustered = nodes.repartition("capture_id")
    sealed = F.when(F.spark_partition_id() >= 0, F.struct(*[F.col(f.name) for f in schema.fields]))
    return clustered.select(sealed.alias("_node")).select("_node.*")


# -- helpers over the node table ---------------------------------------------------

def has_class(cls_col, token: str):
    """True when a space-separated class attribute holds ``token``."""
    return F.array_contains(F.split(F.coalesce(cls_col, F.lit("")), r"\s+"), token)


def nearest(ancestors_col, pred):
    """The nearest ancestor satisfying ``pred`` (a function of the ancestor struct)."""
    return F.try_element_at(F.filter(ancestors_col, pred), F.lit(-1))


def outermost(ancestors_col, pred):
    return F.try_element_at(F.filter(ancestors_col, pred), F.lit(1))


def inside(ancestors_col, pred):
    return F.exists(ancestors_col, pred)


def text_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.filter(F.col("tag") == "#text")


# The tree builder runs inside Python workers. Shipping this module by value means
# executors need only PySpark and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
