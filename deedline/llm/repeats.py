"""Removing long byte strings that occur earlier in the corpus."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedline.llm.bwt import build_shard, merge_all
from deedline.llm.hashing import mix, piece_hashes
from deedline.llm.rows import map_rows
from deedline.session import checkpoint_dir

#: Bytes of a string that must occur earlier to be removed.
LENGTH = 100
#: Bytes of an anchor.
ANCHOR = 32
#: Different slices of one anchor above which it counts as very common.
COMMON = 500
#: Bytes of one symbol of the transforms; a string of LENGTH bytes is so many symbols.
BLOCK = 20
DEPTH = LENGTH // BLOCK
#: Suffixes of one shard, and of the shards merged at a time.
SHARD_SUFFIXES, MERGED_SUFFIXES = 1 << 17, 1 << 20
#: Slices gathered before repeats among them are taken out.
GATHERED = 400_000
_POSITION_BITS = 24


def slices_of(data: np.ndarray, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, start and number of starts of each slice of a text.

    A string of LENGTH bytes has one anchor: its ``anchor`` bytes with the least hash, the
    leftmost of equals. Strings that start side by side and have the same anchor form a
    slice. Equal strings have equal anchors, wherever they stand.
    """
    starts, hashes, counts = [], [], []
    step = (1 << _POSITION_BITS) - LENGTH
    for at in range(0, max(0, len(data) - LENGTH + 1), step):
        part = data[at:at + step + LENGTH - 1]
        gram = np.arange(len(part) - anchor + 1)
        full = piece_hashes(part, gram, gram + anchor)
        least = full >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS) | gram.astype(np.uint64)
        width, want = 1, LENGTH - anchor + 1
        while width < want:
            more = min(width, want - width)
            least = np.minimum(least[:-more], least[more:])
            width += more
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        starts.append(first + at)
        counts.append(np.diff(np.append(first, len(least))))
        hashes.append(full[(least[first] & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)])
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(counts)


_SLICES = "anchor long, slice long, doc_id long, start long, n long"


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of the documents. Of equal ones in a task only the first stays a slice; the
    others are known to be repeats and have a null ``slice``."""
    held: list[tuple[np.ndarray, ...]] = []
    size = 0

    def flush() -> pa.RecordBatch:
        anchor, own, doc, start, n = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((start, doc, own))
        again = np.concatenate([[False], own[order][1:] == own[order][:-1]])
        anchor = np.where(again, mix(doc[order].view(np.uint64)), anchor[order])  # repeats needn't meet again
        columns = [pa.array(anchor.view(np.int64)), *(pa.array(c[order]) for c in (doc, start, n))]
        return pa.RecordBatch.from_arrays([columns[0], pa.array(own[order].view(np.int64), mask=again), *columns[1:]], ["anchor", "slice", "doc_id", "start", "n"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if text.as_py() is None:
                continue
            data = np.frombuffer(text.as_buffer(), np.uint8)
            anchor, start, n = slices_of(data)
            if len(start):
                held.append((anchor, piece_hashes(data, start, start + n + LENGTH - 1), np.full(len(start), doc_id, np.int64), start, n))
                size += len(start)
            if size > GATHERED:
                yield flush()
                held, size = [], 0
    if held:
        yield flush()


def _cut_out() -> Callable[..., list[tuple]]:
    """The bytes of a document's slices. Those of very common anchors, which any number of
    documents can have, are divided into their strings: a hash and no bytes for each."""

    def one(doc_id: int, text: bytes, slices: list[dict]) -> list[tuple]:
        out = []
        for s in slices:
            piece = text[s["start"]:s["start"] + s["n"] + LENGTH - 1]
            if not s["common"]:
                out.append((s["anchor"], doc_id, s["start"], piece))
                continue
            at = np.arange(s["n"])
            strings = piece_hashes(np.frombuffer(piece, np.uint8), at, at + LENGTH).view(np.int64)
            out.extend((string, doc_id, s["start"] + i, None) for i, string in enumerate(strings.tolist()))
        return out

    return one


def repeated_starts(slices: list[tuple[int, int, bytes]]) -> list[tuple[int, int, int]]:
    """Runs of strings that occur earlier among the slices: document, first start, number.

    ``slices`` are document id, start and bytes. Shards of them are transformed and merged;
    an interval of suffixes that agree in DEPTH blocks is a repeated string, and all of it
    but its earliest place is returned.
    """
    shards, docs, places, whole = [], [], [], []
    at = 0
    while at < len(slices):
        size, end = 0, at
        while end < len(slices) and (size < SHARD_SUFFIXES or end == at):
            size += len(slices[end][2])
            end += 1
        part = slices[at:end]
        length = np.array([len(t) for _, _, t in part], np.int64)
        count = length - BLOCK + 1
        ends = np.cumsum(length)
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        begin = np.repeat(ends - length, count) + inside
        data = np.frombuffer(b"".join(t for _, _, t in part), np.uint8)
        left = np.repeat(count, count) - inside
        shards.append(build_shard(piece_hashes(data, begin, begin + BLOCK), np.where(left > BLOCK, np.arange(len(begin)) + BLOCK, -1), DEPTH))
        docs.append(np.repeat(np.array([d for d, _, _ in part], np.int64), count))
        places.append(np.repeat(np.array([s for _, s, _ in part], np.int64), count) + inside)
        whole.append(left > LENGTH - BLOCK)
        at = end
    merged = merge_all(shards, DEPTH)
    doc, place, full = np.concatenate(docs), np.concatenate(places), np.concatenate(whole)
    suffix = np.flatnonzero(full)
    order = suffix[np.lexsort((place[suffix], doc[suffix], merged.interval[suffix]))]
    again = order[1:][merged.interval[order[1:]] == merged.interval[order[:-1]]]
    again = again[np.lexsort((place[again], doc[again]))]
    if not len(again):
        return []
    edge = np.flatnonzero(np.concatenate([[True], (np.diff(place[again]) != 1) | (np.diff(doc[again]) != 0)]))
    return list(zip(doc[again[edge]].tolist(), place[again[edge]].tolist(), np.diff(np.append(edge, len(again))).tolist()))


def _resolve() -> Callable[..., list[tuple]]:
    """Collect slices, anchor by anchor, and find the strings that repeat among them.

    Rows without bytes are single strings in order of their places: each one that follows
    an equal one is a repeat, so nothing is held for them.
    """
    held: list[tuple[int, int, bytes]] = []
    size, last_anchor, last_string = 0, None, None

    def one(anchor: int | None, doc_id: int | None, start: int | None, piece: bytes | None, last: bool = False) -> list[tuple]:
        nonlocal size, last_anchor, last_string
        if not last and piece is None:
            again, last_string = anchor == last_string, anchor
            return [(doc_id, start, 1)] if again else []
        out = []
        if held and (last or size > MERGED_SUFFIXES and anchor != last_anchor):
            out = repeated_starts(held)
            held.clear()
            size = 0
        if not last:
            held.append((doc_id, start, piece))
            size += len(piece)
            last_anchor = anchor
        return out

    return one


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``spans`` (start, length in bytes) of each document that earlier text repeats.

    A byte is in a span if a string of 100 bytes over it also starts earlier: in a document
    with a smaller id, or further left in the same one. Strings don't run across documents.
    Document ids must be unique. Documents without repeats have no row.

    Slices of text meet by the hash of an anchor. Slices that occur only once are dropped;
    of equal slices all but the first are repeats. Different slices with a common anchor
    may share a part: their bytes are fetched, and merged transforms of them show which
    strings repeat. If an anchor has very many different slices, their strings are compared
    by hash instead, so no task has to hold them all.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/repeats-{uuid.uuid4().hex}"
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    same_anchor = Window.partitionBy("anchor")
    same_slice = Window.partitionBy("anchor", "slice").orderBy("doc_id", "start")
    met = (
        docs.mapInArrow(_slices, _SLICES)
        .withColumn("turn", F.row_number().over(same_slice))
        .withColumn("different", F.count(F.when(F.col("slice").isNotNull() & (F.col("turn") == 1), 1)).over(same_anchor))
        .withColumn("repeat", F.col("slice").isNull() | (F.col("turn") > 1))
    )
    met.where("repeat or different > 1").select("anchor", "doc_id", "start", "n", "repeat", (F.col("different") > COMMON).alias("common")).write.option(
        "compression", "zstd"
    ).parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")
    open_slices = met.where("not repeat").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "n", "common")).alias("slices"))
    pieces = map_rows(docs.join(open_slices.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "slices"), _cut_out, "anchor long, doc_id long, start long, piece binary")
    found = map_rows(pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start"), _resolve, "doc_id long, start long, n long", flush=True)
    spans = met.where("repeat").select("doc_id", "start", "n").unionByName(found)

    def join_up() -> Callable[..., list[tuple]]:
        def one(doc_id: int, runs: list[dict]) -> list[tuple]:
            out: list[list[int]] = []
            for start, end in sorted((r["start"], r["start"] + r["n"] + LENGTH - 1) for r in runs):
                if out and start <= out[-1][1]:
                    out[-1][1] = max(out[-1][1], end)
                else:
                    out.append([start, end])
            return [(doc_id, [{"start": a, "length": b - a} for a, b in out])]

        return one

    together = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    return map_rows(together, join_up, "doc_id long, spans array<struct<start: long, length: long>>").withColumnRenamed("doc_id", id_column)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All columns of the documents, with ``spans`` and the bytes left, ``kept``.

    Null texts are empty. Every document keeps its row, even if nothing is left of it.
    """
    spans = repeated_spans(docs, id_column, text_column)
    data = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    joined = docs.join(spans.hint("shuffle_hash"), id_column, "left")
    after = F.transform("spans", lambda s, i: F.struct((s["start"] + s["length"]).alias("from"), F.coalesce(F.get("spans", i + 1)["start"], F.octet_length(data)).alias("to")))
    before = F.struct(F.lit(0).cast("long").alias("from"), F.get("spans", F.lit(0))["start"].alias("to"))
    parts = F.transform(F.concat(F.array(before), after), lambda p: F.substring(data, (p["from"] + 1).cast("int"), (p["to"] - p["from"]).cast("int")))
    kept = F.when(F.col("spans").isNull(), data).otherwise(F.aggregate(parts, F.lit(b""), lambda a, b: F.concat(a, b)))
    return joined.withColumn("kept", kept).withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start: bigint, length: bigint>>")))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents' columns, with the repeated strings taken out of the text.

    A character stays whole if any of its bytes is not repeated. Null texts stay null.
    """
    spans = repeated_spans(docs, id_column, text_column).withColumnRenamed(id_column, "repeated_id")
    whole = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("repeated_id"), F.struct(*docs.columns).alias("row"))

    def cut() -> Callable[..., list[tuple]]:
        def one(text: str | None, row: dict, spans: list[dict] | None) -> list[tuple]:
            if text is None or not spans:
                return [(text, row)]
            data, parts, at = text.encode(), [], 0
            for s in spans:
                start, end = s["start"], s["start"] + s["length"]
                while start < end and data[start] & 0xC0 == 0x80:
                    start += 1
                while start < end < len(data) and data[end] & 0xC0 == 0x80:
                    end -= 1
                parts.append(data[at:start])
                at = end
            return [(b"".join([*parts, data[at:]]).decode(), row)]

        return one

    joined = whole.join(spans.hint("shuffle_hash"), "repeated_id", "left").select("text", "row", "spans")
    cleaned = map_rows(joined, cut, f"text string, row {whole.schema['row'].dataType.simpleString()}")
    return cleaned.select(*(F.col("text").alias(c) if c == text_column else F.col(f"row.`{c}`").alias(c) for c in docs.columns))
