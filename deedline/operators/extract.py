"""Generic extractions over the node table: element texts, grids, label/value rows.

All functions take node tables produced by :func:`deedline.operators.shred.shred_pages`
(hash-partitioned on ``capture_id``) and group by keys that start with ``capture_id``,
so they add no shuffle of their own. Every collected list is bounded by one page.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from deedline.functions.text import normalize_key, squash, strip_ws
from deedline.operators.shred import has_class, nearest

TEXT = "#text"


def tag_in(tags: Iterable[str]) -> Callable[[Column], Column]:
    tags = list(tags)
    return lambda a: a["tag"].isin(tags)


def element_texts(
    nodes: DataFrame,
    is_element: Column,
    owner_pred: Callable[[Column], Column],
    keep: Iterable[str] = (),
) -> DataFrame:
    """One row per element selected by ``is_element`` with its text nodes in order.

    ``owner_pred`` recognises the same elements among a text node's ancestors; a text
    node belongs to its nearest such ancestor. Output: ``capture_id, el_id, tag, id,
    class, attrs, parent_id, ancestors`` of the element (plus columns in ``keep``),
    ``texts`` (raw text nodes in document order) and ``text`` (their concatenation).
    """
    owner = F.when(is_element, F.col("node_id")).otherwise(nearest(F.col("ancestors"), owner_pred)["node_id"])
    sub = nodes.filter(is_element | (F.col("tag") == TEXT)).withColumn("el_id", owner).filter(F.col("el_id").isNotNull())
    own = ["tag", "id", "class", "attrs", "parent_id", "ancestors", "scope", "scope_root", *keep]
    agg = sub.groupBy("capture_id", "el_id").agg(
        F.first(F.when(is_element, F.struct(*own)), ignorenulls=True).alias("el"),
        F.sort_array(F.collect_list(F.when(F.col("tag") == TEXT, F.struct("node_id", "text")))).alias("_t"),
    )
    return agg.filter(F.col("el").isNotNull()).select(
        "capture_id",
        "el_id",
        *[F.col("el")[c].alias(c) for c in own],
        F.transform("_t", lambda x: x["text"]).alias("texts"),
        F.array_join(F.transform("_t", lambda x: x["text"]), "").alias("text"),
    )


def nonblank_texts(texts: Column | str) -> Column:
    """Each text squashed (trimmed, runs collapsed), blank ones dropped."""
    arr = F.col(texts) if isinstance(texts, str) else texts
    return F.filter(F.transform(arr, lambda t: squash(t)), lambda t: F.length(t) > 0)


def grid_rows(nodes: DataFrame, align: str = "cell") -> DataFrame:
    """Zip a table's header texts with each body row's cells.

    ``nodes`` holds the nodes of the tables to read, each table being the scope root
    (``scope_root``). Headers are the ``th`` texts of ``thead`` in order; each ``tbody``
    row is a body row, numbered from 1, even one without cells. Cell ``i`` goes under header
    ``i``; cells past the last header are dropped and missing cells are NULL; an empty
    cell is ''. Texts are squashed. ``align="text"`` instead zips the row's non-blank
    texts, which shifts columns when a cell is empty or has two texts.

    Output: ``capture_id, table_id, row_no, position, header, value``.
    """
    cells = element_texts(nodes, F.col("tag").isin("td", "th"), tag_in(("td", "th")))
    cells = cells.select(
        "capture_id",
        F.col("scope_root").alias("table_id"),
        F.col("el_id").alias("cell_id"),
        F.col("tag").alias("cell_tag"),
        nearest(F.col("ancestors"), lambda a: a["tag"] == "tr")["node_id"].alias("row_id"),
        nearest(F.col("ancestors"), tag_in(("thead", "tbody", "tfoot")))["tag"].alias("section"),
        squash(F.col("text")).alias("cell"),
        nonblank_texts("texts").alias("cell_texts"),
    )
    own = ["capture_id", "table_id", "section", "row_id"]
    cells = cells.select(*own, F.struct("cell_id", "cell_tag", "cell", "cell_texts").alias("cell"))
    empty = nodes.filter(F.col("tag") == "tr").select(
        "capture_id",
        F.col("scope_root").alias("table_id"),
        nearest(F.col("ancestors"), tag_in(("thead", "tbody", "tfoot")))["tag"].alias("section"),
        F.col("node_id").alias("row_id"),
    )
    rows = cells.unionByName(empty, allowMissingColumns=True).groupBy(*own).agg(F.sort_array(F.collect_list("cell")).alias("cells"))
    tables = rows.groupBy("capture_id", "table_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("section") == "thead", F.struct("row_id", "cells")))).alias("head"),
        F.sort_array(
            F.collect_list(F.when(F.col("section") == "tbody", F.struct("row_id", "cells")))
        ).alias("body"),
    )
    headers = F.flatten(
        F.transform(
            "head",
            lambda r: F.transform(F.filter(r["cells"], lambda c: c["cell_tag"] == "th"), lambda c: c["cell"]),
        )
    )
    with_headers = tables.select("capture_id", "table_id", headers.alias("headers"), F.posexplode("body").alias("r", "row"))
    if align == "text":
        values = F.flatten(F.transform(F.col("row")["cells"], lambda c: c["cell_texts"]))
    else:
        values = F.transform(F.col("row")["cells"], lambda c: c["cell"])
    exploded = with_headers.select(
        "capture_id",
        "table_id",
        (F.col("r") + 1).alias("row_no"),
        values.alias("values"),
        F.posexplode("headers").alias("p", "header"),
    )
    return exploded.select(
        "capture_id",
        "table_id",
        F.col("row_no").cast("int"),
        (F.col("p") + 1).cast("int").alias("position"),
        "header",
        F.get(F.col("values"), F.col("p")).alias("value"),
    )


def grid_long(nodes: DataFrame, captures: DataFrame, key_name: str = "folio") -> DataFrame:
    """Grid cells as ``(key, row_no, column, value)`` with normalised column names."""
    g = grid_rows(nodes)
    keyed = g.join(captures.select("capture_id", F.col("key").alias(key_name)), "capture_id")
    return keyed.select(key_name, "row_no", normalize_key(F.col("header")).alias("column"), "value")


def row_texts(nodes: DataFrame, row_pred: Callable[[Column], Column] | None = None) -> DataFrame:
    """Non-blank squashed texts of every ``tr`` in the nodes, in document order.

    Output: ``capture_id, row_id, texts``.
    """
    pred = row_pred or (lambda a: a["tag"] == "tr")
    t = nodes.filter(F.col("tag") == TEXT).withColumn("row_id", nearest(F.col("ancestors"), pred)["node_id"])
    t = t.filter(F.col("row_id").isNotNull())
    agg = t.groupBy("capture_id", "row_id").agg(F.sort_array(F.collect_list(F.struct("node_id", "text"))).alias("_t"))
    return agg.select("capture_id", "row_id", nonblank_texts(F.transform("_t", lambda x: x["text"])).alias("texts"))


def last_per_label(df: DataFrame, keys: list[str], label: str, order: str, value_cols: list[str]) -> DataFrame:
    """Keep, per ``keys + [label]``, the values of the row with the greatest ``order``."""
    agg = df.groupBy(*keys, label).agg(F.max_by(F.struct(*value_cols), F.col(order)).alias("_v"))
    return agg.select(*keys, label, *[F.col("_v")[c].alias(c) for c in value_cols])


def capture_keys(captures: DataFrame, name: str = "folio") -> DataFrame:
    return captures.select("capture_id", F.col("key").alias(name))


__all__ = [
    "element_texts",
    "grid_rows",
    "grid_long",
    "row_texts",
    "nonblank_texts",
    "last_per_label",
    "capture_keys",
    "has_class",
    "strip_ws",
    "squash",
]
