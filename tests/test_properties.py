"""Properties on random input: the HTML shredder on often malformed markup loses or
reorders no text, numbers parents before children and agrees with an independent tree
builder; the neighbour pair finder equals the all-pairs distance test."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

import brute as B
from deedline.operators.shred import shred_document

TAGS = ["div", "p", "span", "table", "thead", "tbody", "tr", "td", "th", "a", "strong", "ul", "li", "br", "img", "section"]
words = st.text(alphabet=st.sampled_from(list("ab c \n&<;")), min_size=0, max_size=6)


@st.composite
def markup(draw):
    parts = []
    for _ in range(draw(st.integers(0, 40))):
        kind = draw(st.sampled_from(["open", "close", "text"]))
        tag = draw(st.sampled_from(TAGS))
        if kind == "open":
            parts.append(f"<{tag} class='c{draw(st.integers(0, 3))}'>")
        elif kind == "close":
            parts.append(f"</{tag}>")
        else:
            parts.append(draw(words).replace("<", "&lt;"))
    return "".join(parts)


def _texts(node):
    return [n.text for n in node.walk() if n.tag == "#text"]


@settings(max_examples=150, deadline=None)
@given(markup())
def test_text_is_kept_in_order_and_tree_matches(html):
    batch = shred_document(1, html.encode("utf-8"), "text/html").to_pandas()
    texts = batch.loc[batch["tag"] == "#text", "text"].tolist()
    root = B.parse(html.encode("utf-8"), "text/html")
    assert "".join(texts) == "".join(_texts(root))
    ids = batch["node_id"].tolist()
    assert ids == sorted(ids)
    parents = batch["parent_id"].dropna().astype(int).tolist()
    assert all(p in set(ids) for p in parents)
    assert all(p < c for p, c in zip(batch["parent_id"], batch["node_id"]) if p == p and p is not None)
    # Same element tags in document order, same parent tag for every node.
    elements = [n for n in root.walk() if n.tag not in ("#root",)]
    assert batch["tag"].tolist() == [n.tag for n in elements]
    by_id = dict(zip(batch["node_id"], batch["tag"]))
    got_parents = [by_id.get(p) if p == p and p is not None else None for p in batch["parent_id"]]
    want_parents = [n.parent.tag if n.parent is not None and n.parent.tag != "#root" else None for n in elements]
    assert got_parents == want_parents


def test_pairs_within_equal_brute_force(spark):
    """Grid-cell pairs equal the all-pairs great-circle test on dense random points,
    many lying near cube boundaries."""
    import math
    import random

    from deedline.operators.spatial import EARTH_RADIUS_FT, pairs_within

    rnd = random.Random(11)
    pts = []
    for i in range(400):
        # Clusters a few hundred feet wide at three places, one at a high latitude.
        lat0, lon0 = rnd.choice([(27.95, -82.45), (27.9502, -82.4498), (64.1, -21.9)])
        pts.append((f"p{i}", lat0 + rnd.uniform(-0.002, 0.002), lon0 + rnd.uniform(-0.002, 0.002)))
    df = spark.createDataFrame(pts, "parcel_id string, lat double, lon double")
    for distance in (50.0, 300.0, 1500.0):
        got = {(r.parcel_id, r.other_id) for r in pairs_within(df, distance).collect()}
        want = set()
        for a, la, oa in pts:
            for b, lb, ob in pts:
                p1, p2 = math.radians(la), math.radians(lb)
                h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(ob - oa) / 2) ** 2
                if 2 * EARTH_RADIUS_FT * math.asin(min(1.0, math.sqrt(h))) <= distance:
                    want.add((a, b))
        assert got == want, distance


@settings(max_examples=12, deadline=None)
@given(st.integers(0, 120), st.integers(1, 25), st.integers(1, 9))
def test_batches_are_contiguous_and_balanced(spark, n_rows, n_batches, partitions):
    from deedline.operators.relational import balanced_batches

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        df = spark.createDataFrame([(f"u{i:04d}",) for i in range(n_rows)], "url string")
        got = sorted((r.url, r.batch) for r in balanced_batches(df, n_batches, ["url"]).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [u for u, _ in got] == [f"u{i:04d}" for i in range(n_rows)]
    batches = [b for _, b in got]
    assert batches == sorted(batches)
    sizes = [batches.count(b) for b in sorted(set(batches))]
    assert sizes == sorted(sizes, reverse=True)
    assert not sizes or max(sizes) - min(sizes) <= 1
    assert set(batches) <= set(range(1, n_batches + 1))
    assert len(set(batches)) == min(n_rows, n_batches)
