"""Language-model scores of documents from the n-gram counts of the whole corpus."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedline.llm.hashing import window_hashes
from deedline.llm.passages import word_hashes
from deedline.llm.rows import map_rows

#: Words of the longest n-grams.
ORDER = 3
#: What each step back to a shorter n-gram costs.
BACKOFF = 0.4
#: N-grams that make up at least one in so many places are looked up in a broadcast table,
#: which therefore has at most this many rows.
FREQUENT = 100_000
#: N-grams handed to Spark at a time, about.
BATCH_ROWS = 50_000

_PLACES = "gram long, doc_id long, at int, n int, own int"


def gram_places(words: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, place of the last word, length and count in this text of each n-gram."""
    found = []
    for n in range(1, min(order, len(words)) + 1):
        grams = window_hashes(words, n)
        _, which, counts = np.unique(grams, return_inverse=True, return_counts=True)
        found.append((grams.view(np.int64), np.arange(n - 1, len(words)), np.full(len(grams), n), counts[which]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _explode(order: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def gathered(found: list[tuple]) -> pa.RecordBatch:
        grams, at, n, own = (np.concatenate(column) for column in zip(*(f[1:] for f in found)))
        owner = np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])
        columns = grams, owner, at.astype(np.int32), n.astype(np.int32), own.astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "doc_id", "at", "n", "own"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        rows = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = word_hashes(text.as_py())
                if len(words):
                    found.append((doc_id, *gram_places(words, order)))
                    rows += len(found[-1][1])
                if rows >= BATCH_ROWS:
                    yield gathered(found)
                    found, rows = [], 0
        if found:
            yield gathered(found)

    return each


def score_documents(docs: DataFrame, order: int = ORDER, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_words``, ``log_score`` (their sum) and ``perplexity`` of each document.

    The score of a word is the share of its context's occurrences that it follows, for the
    longest context with which it occurs in other documents; each shorter one costs a
    factor. A word found nowhere else counts as half an occurrence. A document's own n-grams
    are not counted, so it does not vouch for itself. Words are runs of non-space
    characters, A-Z taken as a-z. Texts without words score 0 with a null perplexity;
    document ids must be unique.

    The n-grams of all texts are counted by hash, and the counts are joined to the places of
    the n-grams. Frequent n-grams get theirs from a small broadcast table, so none of them
    gathers in one task. Only n-grams that other documents have go on to their document,
    where the scores of the words are summed.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if docs.rdd.getNumPartitions() < cores:  # a few files would keep as few cores busy
        docs = docs.repartition(cores, "doc_id")
    sizes = map_rows(docs, lambda: lambda doc_id, text: [(doc_id, len(word_hashes(text)))], "doc_id long, n_words long")
    total = sizes.agg(F.sum("n_words")).first()[0] or 0

    places = docs.mapInArrow(_explode(order), _PLACES)
    counts = places.groupBy("gram").agg(F.count("*").alias("everywhere")).where("everywhere > 1")
    is_frequent = F.col("everywhere") * FREQUENT >= order * total
    frequent = F.broadcast(counts.where(is_frequent))
    rare = places.join(frequent, "gram", "left_anti").join(counts.where(~is_frequent), "gram")
    found = places.join(frequent, "gram").unionByName(rare).withColumn("others", F.col("everywhere") - F.col("own")).where("others > 0")

    seen = [F.max(F.when(F.col("n") == n, F.col("others"))).alias(f"seen_{n}") for n in range(1, order + 1)]
    words = found.select("doc_id", "at", "n", "others").repartition("doc_id").groupBy("doc_id", "at").agg(*seen)
    before = Window.partitionBy("doc_id").orderBy("at")  # where a longer n-gram is found, so is its context, one word before
    shares = [F.log(F.col(f"seen_{n}") / F.lag(f"seen_{n - 1}").over(before)) - (n - 1) * math.log(BACKOFF) for n in range(order, 1, -1)]
    alone = F.col("seen_2").isNull() if order > 1 else F.lit(True)
    scored = words.select("doc_id", F.coalesce(*shares, F.log("seen_1")).alias("score"), alone.cast("long").alias("alone"))
    sums = scored.groupBy("doc_id").agg(F.sum("score").alias("score"), F.sum("alone").alias("alone"), F.count("*").alias("found"))

    n_words, full = F.col("n_words"), F.least("n_words", F.lit(order))
    steps = full * (full - 1) / 2 + (n_words - full) * (order - 1)
    missing = n_words - F.coalesce("found", F.lit(0))
    without_context = missing + F.coalesce("alone", F.lit(0))
    log_score = (
        F.coalesce("score", F.lit(0.0)) + missing * math.log(0.5) + steps * math.log(BACKOFF)
        - without_context * F.log(F.greatest(total - n_words, F.lit(1)))
    )
    out = sizes.join(sums, "doc_id", "left").select("doc_id", "n_words", F.when(n_words > 0, log_score).otherwise(0.0).alias("log_score"))
    perplexity = F.when(n_words > 0, F.exp(-F.col("log_score") / n_words))
    return out.withColumn("perplexity", perplexity).withColumnRenamed("doc_id", id_column)
