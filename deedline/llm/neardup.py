"""Near-duplicate documents by min-max hashing."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedline.llm.components import connected_components
from deedline.llm.hashing import mix, shingles
from deedline.llm.rows import map_rows
from deedline.session import checkpoint_dir

#: Permutations of the shingles; each gives two values of the signature, its least and its
#: greatest hash.
PERMUTATIONS = 40
#: Signature values that must agree for two documents to be compared. With 20 bands of
#: four, one pair in 2.6 million at a similarity of 0.85 is missed, and one in 40,000 at 0.8.
BAND_VALUES = 4
#: Documents of each bucket that the others are compared with in the first round, and how
#: many times as many it is in each later one.
HUBS, GROWTH = 3, 16
#: 64-bit numbers of a set's parity sketch.
SKETCH_LONGS = 16
#: Pairs of documents whose ids are sent to every machine, rather than all sets moved to them.
FEW_PAIRS = 50_000

_FACTORS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)


def signature_bands(hashes: np.ndarray) -> list[int]:
    """One number for each band of a set's min-max signature."""
    low, high = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64), np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(hashes), 4096):
        permuted = hashes[at:at + 4096, None] * _FACTORS
        np.minimum(low, permuted.min(axis=0), out=low)
        np.maximum(high, permuted.max(axis=0), out=high)
    values = np.stack([low, high], axis=1).reshape(-1, BAND_VALUES)
    band = np.arange(1, len(values) + 1, dtype=np.uint64)
    for k in range(BAND_VALUES):
        band = mix(band * np.uint64(3) + values[:, k])
    return band.view(np.int64).tolist()


def parity_sketch(hashes: np.ndarray) -> list[int]:
    """Bits that each say whether an odd number of the set's hashes fall on them.

    A hash that only one of two sets has changes one bit, so two sketches never differ in
    more bits than there are such hashes.
    """
    odd = np.bincount((mix(hashes) >> np.uint64(40)).astype(np.int64) % (64 * SKETCH_LONGS), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _may_be_similar(percent: int) -> F.Column:
    """Whether the sketches of a document and a hub leave room for a link between them."""
    differ = sum(F.bit_count(F.col("sketch")[k].bitwiseXOR(F.col("hub.sketch")[k])) for k in range(SKETCH_LONGS))
    return (100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("hub.n"))


def _signatures(width: int) -> Callable:
    def one(doc_id: int, text: str | None) -> list[tuple]:
        own = shingles(text, width)
        if not len(own):
            return [(doc_id, 0, None, None)]
        return [(doc_id, len(own), blake2b(own.tobytes(), digest_size=16).digest(), signature_bands(own))]

    return lambda: one


def _similar(percent: int) -> Callable:
    def one(a: int, b: int, first: bytes, second: bytes) -> list[tuple]:
        x, y = np.frombuffer(first, np.uint64), np.frombuffer(second, np.uint64)
        both = len(x) + len(y) - len(np.union1d(x, y))
        return [(a, b)] if 100 * both >= percent * (len(x) + len(y) - both) else []

    return lambda: one


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_shingles`` and ``component_id`` of each document, one row per input row.

    Documents are linked if ``percent`` % or more of their distinct shingles of ``width``
    words are common to both; a component is what links connect, named by its smallest
    document id. A text with fewer words is one shingle. A text without words has none and
    is linked with nothing.

    Documents with equal shingle sets are one from the start. The others are compared if a
    band of their min-max signatures agrees, on their whole shingle sets. In each bucket of
    such documents all are compared with a few hubs, and only across components that are
    still apart. The hubs are those that share most buckets with others, so the original of
    many edited copies comes first and joins them at once. Buckets that are still apart get
    more hubs in each round, until every pair is linked, apart by comparison, or connected
    through others. Pairs whose parity sketches differ in more bits than those of linked sets
    can are known to be apart, and their sets are not compared.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = map_rows(docs, _signatures(width), "id long, n long, set_id binary, bands array<long>").checkpoint()
    alike = signed.where("n > 0").groupBy("set_id").agg(F.min_by(F.struct("id", "n", "bands"), "id").alias("first")).select("set_id", "first.*")
    rows = alike.select("id", "n", F.posexplode("bands").alias("band", "value")).select("id", "n", F.xxhash64("band", "value").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    met = F.sum("size").over(Window.partitionBy("id"))
    members = rows.join(shared, "bucket").select("bucket", "id", "n", met.alias("met")).checkpoint()
    wanted = members.select("id").distinct()

    def whole_set() -> Callable[..., list[tuple]]:
        def one(doc_id: int, text: str | None) -> list[tuple]:
            own = shingles(text, width)
            return [(doc_id, own.tobytes(), parity_sketch(own))]

        return one

    sets = map_rows(docs.join(wanted, "id", "left_semi"), whole_set, "id long, hashes binary, sketch array<long>").checkpoint()
    sketches = sets.select("id", "sketch").distinct()
    groups = sets.select(F.col("id").alias("node"), F.col("id").alias("component")).where("false")
    rank, hubs = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("met"), "id")), HUBS
    while True:
        placed = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(*members.columns, F.coalesce("component", "id").alias("part"))
        apart = placed.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high")
        placed = placed.join(apart, "bucket", "left_semi").checkpoint()
        if placed.isEmpty():
            break
        ranked = placed.withColumn("rank", rank).join(sketches, "id")
        chosen = ranked.where(F.col("rank") <= hubs).select("bucket", F.struct("id", "n", "part", "sketch").alias("hub"))
        near = (F.col("part") != F.col("hub.part")) & (100 * F.least("n", "hub.n") >= percent * F.greatest("n", "hub.n")) & _may_be_similar(percent)
        pairs = ranked.join(chosen, "bucket").where(near).select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct().checkpoint()
        compared = sets
        if pairs.count() <= FEW_PAIRS:
            ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
            compared = sets.join(F.broadcast(ends), "id", "left_semi")
        first, second = (compared.select(F.col("id").alias(end), F.col("hashes").alias(name)) for end, name in (("a", "first"), ("b", "second")))
        found = map_rows(pairs.join(first, "a").join(second, "b").select("a", "b", "first", "second"), _similar(percent), "a long, b long").checkpoint()
        if not found.isEmpty():
            groups = connected_components(found.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
        members = placed.withColumn("rank", rank).where(F.col("rank") > hubs).select(*members.columns)
        hubs *= GROWTH
    first = alike.select("set_id", F.col("id").alias("node"))
    named = first.join(groups, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    out = signed.select("id", "n", "set_id").join(named, "set_id", "left")
    return out.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
