"""Prefix trees, periodic runs and exact copies against plain-Python statements of their results.

All turns and texts are made up by the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from deedline.llm import exactdup, periodic, prefixtree, queries
from deedline.llm.hashing import mix


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# -- conversations -------------------------------------------------------------------

TURNS = "conv_id long, turn long, role string, text string, node int, depth string"


def tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for opening in members:
        if opening:
            children[opening[:-1]] += 1
    for opening, own in members.items():
        again = (len(own) - 1) * len(opening[-1][1].encode()) if opening else 0
        for d in range(len(opening) + 1):
            saved[opening[:d]] += again
            leaves[opening[:d]] += opening not in children
    return {
        (
            min(own), len(o), min(members[o[:-1]]) if o else None, len(own), children[o], leaves[o], saved[o],
            sha(",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(o))),
        )
        for o, own in members.items()
    }


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    r = random.Random(3)
    said = [(role, text) for role in ("user", "assistant", "") for text in ("Yes.", "Nö", "", "Go on")]
    long = [r.choice(said) for _ in range(70)]
    found = {c: r.choices(said, k=r.randrange(5)) for c in range(60)}
    found |= {100 + c: long[:r.randint(1, 70)] + r.choices(said, k=2) for c in range(12)}
    return found | {c: long[:4] for c in (7, 200_000, 70_000, 999, 1_000_000)}


def test_prefix_tree(spark, conversations):
    rows = [(c, i or None, role or None, text or None, 1, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "No conversation", 1, "x")], TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    want = tree(conversations)
    assert {tuple(r) for r in queries.shared_openings(turns, ids).collect()} == want
    steps = prefixtree.conversation_steps(turns, ids)
    shape = lambda rows: sorted((r["conv_id"], r["depth"], r["n_leaves"], r["saved_bytes"]) for r in rows.collect())
    assert shape(prefixtree.tree_nodes(steps, band=3)) == sorted((w[0], w[1], w[5], w[6]) for w in want)


def test_prefix_tree_of_odd_turns(spark):
    nothing = spark.createDataFrame([], TURNS)
    ids = nothing.select("conv_id")
    assert queries.shared_openings(nothing, ids).count() == 0
    only = queries.shared_openings(nothing, spark.createDataFrame([(5,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 2, 0, 1, 0, sha("3,5"))]
    ties = [(1, 0, "b", "x", 0, ""), (1, 0, "a", "y", 0, ""), (1, 0, "a", "x", 0, ""), (1, 0, "a", "x", 0, ""), (2, 0, "a", "x", 0, ""), (2, 3, "a", "x", 0, "")]
    found = queries.shared_openings(spark.createDataFrame(ties, TURNS), ids).collect()
    assert {tuple(r) for r in found} == tree({1: [("a", "x"), ("a", "x"), ("a", "y"), ("b", "x")], 2: [("a", "x"), ("a", "x")]})


# -- periodic runs -------------------------------------------------------------------

def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, end and smallest period of every run, by trying all periods."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= 3 * q:
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((b, e, q) for (b, e), q in found.items())


def looped(r: random.Random) -> list[int]:
    """A sequence with loops, some with smaller loops inside."""
    out: list[int] = []
    letters = r.choice([2, 3, 6])
    for _ in range(r.randint(1, 5)):
        unit = [r.randrange(letters) for _ in range(r.randint(1, 50))]
        if r.random() < 0.4:
            unit = unit[:r.randint(1, 3)] * r.randint(5, 25) + unit[:r.randint(1, 5)]
        out += (unit * 5)[:r.randint(len(unit), 4 * len(unit) + 3)]
    return out


def test_every_run_is_found():
    r = random.Random(11)
    for _ in range(1500):
        words = looped(r)
        found = periodic.periodic_runs(mix(np.array(words, np.uint64) + np.uint64(9)))
        assert [tuple(x) for x in found.tolist()] == all_runs(words)


def test_periodic_documents(spark, monkeypatch):
    monkeypatch.setattr(periodic, "BATCH_BYTES", 4000)
    r = random.Random(12)
    texts = {d: " \n".join(f"w{x}é" for x in looped(r)) for d in range(40)}
    texts |= {50: None, 51: "", 52: " \t\n", 53: "one", 54: "again " * 23, 55: "again\x0b" * 24, 56: "x y " * 30, 57: "la la la " * 40_000}
    docs = spark.createDataFrame([(d, t, "r", 1) for d, t in texts.items()], "doc_id long, text string, runs string, period int").repartition(3)
    found = {row["doc_id"]: row for row in periodic.find_periodic_runs(docs).collect()}
    digests = {row["doc_id"]: row for row in queries.repeating_stretches(docs).collect()}
    assert found.keys() == digests.keys() == texts.keys()
    for d, text in texts.items():
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(b, e - b, q) for b, e, q in all_runs(words) if e - b >= 24] if d != 57 else [(0, 120_000, 1)]
        inside = {i for b, n, q in runs for i in range(b + q, b + n)}
        assert [tuple(x) for x in found[d]["runs"]] == runs
        assert found[d]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in inside)
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None, None, None))
        assert tuple(digests[d])[1:5] == (len(runs), *best)
        assert digests[d]["runs_sha256"] == sha("".join(f"{b},{n},{q}\n" for b, n, q in runs))
    assert periodic.find_periodic_runs(docs.where("false")).count() == 0


# -- exact copies --------------------------------------------------------------------

@pytest.fixture(scope="module")
def copies(spark):
    """Texts of which one is very common, one long, and several differ only in case or space."""
    texts = ["same"] * 400 + ["Same", "same ", None, "", "", " ", "z" * 300_000, "z" * 300_000, "é", "é"] + [f"text {i % 30}" for i in range(60)]
    random.Random(2).shuffle(texts)
    return spark.createDataFrame([(i, t, "k", 0) for i, t in enumerate(texts)], "doc_id long, text string, keep_id string, salt int").repartition(7)


def test_exact_copies_equal_the_statement(copies):
    documents = copies.toPandas()
    con = duckdb.connect()
    con.register("documents", documents)
    want = set(con.execute(queries.EXACT_COPIES_SQL).fetchall())
    rows = exactdup.exact_duplicates(copies)
    found = rows.select("doc_id", "keep_id", "group_size", F.expr("doc_id = keep_id"), "digest").collect()
    assert {tuple(r) for r in found} == want and len(found) == len(documents)
    left = exactdup.without_exact_duplicates(copies)
    assert left.columns == copies.columns and {r["doc_id"] for r in left.collect()} == {w[0] for w in want if w[3]}


def test_texts_that_share_a_digest_stay_apart(copies):
    groups = lambda rows: sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows.collect())
    weak = exactdup.exact_duplicates(copies, digest=F.length("content") % 3)
    assert groups(weak) == groups(exactdup.exact_duplicates(copies))


def test_copies_of_odd_rows(spark, copies):
    assert exactdup.exact_duplicates(copies.where("false")).count() == 0
    folded = exactdup.exact_duplicates(copies, content=F.lower(F.trim("text")))
    assert folded.where("group_size = 402").count() == 402
    twice = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "doc_id long, text string")
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in exactdup.exact_duplicates(twice).collect()) == [(1, 1, 2), (1, 1, 2), (2, 2, 1)]
