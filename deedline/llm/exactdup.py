"""Groups of documents with the same text, safe for texts that a large share of them have.

Copies are combined three times, each time by their whole content: within each input
partition before anything is shuffled, then among the partitions of one salt, and at last
among the salts. So one task never meets more than one row per partition of its salt,
however common a text is. Only groups of two or more are then looked up by the documents,
by digest; should two texts share a digest, their documents are matched by content instead.

Odd input: a null text counts as empty. Rows that repeat a ``doc_id`` with the same text
count as copies and are kept or dropped together. An empty table has no groups. Other
columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedline.llm.stored import stored


def exact_duplicates(docs: DataFrame, content: Column | None = None, digest: Column | None = None, salts: int = 32) -> DataFrame:
    """The group of every document: ``doc_id, keep_id, group_size, digest``.

    Documents belong together when ``content`` is equal (default: the text as it is); the
    largest ``doc_id`` of a group is its ``keep_id``. ``digest`` is a hash of ``content``,
    SHA-256 in hex by default.
    """
    content = F.coalesce(F.col("text") if content is None else content, F.lit(""))
    rows = docs.select("doc_id", content.alias("content"))
    rows = rows.withColumn("digest", F.sha2("content", 256) if digest is None else digest)
    combined = [F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")]

    local = rows.select("digest", "content", (F.spark_partition_id() % salts).alias("salt"), F.col("doc_id").alias("keep_id"), F.lit(1).alias("group_size"))
    salted = local.groupBy("digest", "content", "salt").agg(*combined)
    groups = salted.repartition("digest").groupBy("digest", "content").agg(*combined)
    by_digest = groups.groupBy("digest").agg(F.count("*").alias("texts"), *(F.max(c).alias(c) for c in ("keep_id", "group_size")))
    by_digest = stored(by_digest.where("texts > 1 or group_size > 1"), "exact-duplicates")

    def labelled(members: DataFrame, found: DataFrame, key: str) -> DataFrame:
        joined = members.join(found.select(key, "keep_id", "group_size"), key, "left")
        return joined.select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "digest")

    shared = by_digest.where("texts > 1").select("digest")
    if shared.isEmpty():
        return labelled(rows.select("doc_id", "digest"), by_digest, "digest")
    mixed = rows.join(shared, "digest", "left_semi")
    sizes = mixed.groupBy("content").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return labelled(rows.select("doc_id", "digest").join(shared, "digest", "left_anti"), by_digest, "digest").unionByName(labelled(mixed, sizes, "content"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, without those of which a copy with a larger id stays."""
    copies = exact_duplicates(docs).where("doc_id <> keep_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
