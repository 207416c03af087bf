"""Files of token ids in a compact binary form.

The commonest id gets rank 0, the next one rank 1, and so on. A rank is stored in as few
whole bytes as it needs, least significant first. The bytes stand together in ``data``;
``control`` tells their numbers, two bits for each rank (0: one byte ... 3: four bytes),
the first rank in the lowest bits. Decoding therefore needs no branches: a table gives the
four lengths behind each control byte, and their running sum says where each rank starts.

A folder of token files holds ``tokens`` (one row per document: its id, its number of ids,
the ids before it in its file, ``control`` and ``data``, in ascending order of the document
id over all files) and ``ranks`` (the ids by rank).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedline.llm.rows import BATCH_ROWS, arrow_rows, map_rows
from deedline.llm.tokens import encoder

_LENGTHS = np.array([[(c >> s & 3) + 1 for s in (0, 2, 4, 6)] for c in range(256)], np.int64)
_BYTE = np.arange(4)
#: Ids that are counted together, about.
COUNTED_IDS = 500_000
_ENCODED = "doc_id long, width int, ids binary"


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of a sequence of ranks."""
    ranks = ranks.astype("<u4")
    code = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[_BYTE <= code[:, None]]
    fours = np.zeros((-(-len(code) // 4), 4), np.uint8)
    fours.ravel()[:len(code)] = code
    return (fours << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes(), data.tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks behind control and data bytes."""
    length = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    start = np.cumsum(length) - length
    stored = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)]).astype(np.uint32)
    ranks = stored[start]
    for k in (1, 2, 3):
        more = np.flatnonzero(length > k)
        if not len(more):
            break
        ranks[more] |= stored[start[more] + k] << np.uint32(8 * k)
    return ranks


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode all whole texts, each followed by ``end_id``, and write them to a new folder.

    Texts are encoded once, to an intermediate table in the folder. From it the ids are
    counted, over all documents. They are shuffled into ranges of document ids, and then
    ranked and packed in order. A null or empty text is the end id alone.
    Repeated rows are written as often as they occur; an empty table gives files without
    rows.
    """
    spark = docs.sparkSession
    fields = to_arrow_schema(StructType.fromDDL(_ENCODED))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary)
        kind = np.dtype("<u2" if own.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4")
        for batch in batches:
            found = zip(batch.column(0).to_pylist(), own.encode_all(batch.column(1)))
            while rows := [(doc_id, kind.itemsize, np.append(ids, end_id).astype(kind).tobytes()) for doc_id, (ids, _) in islice(found, BATCH_ROWS)]:
                yield arrow_rows(rows, fields)

    encoded = docs.select(id_column, text_column).mapInArrow(encode, _ENCODED)
    encoded.write.option("compression", "zstd").parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")

    def count() -> Callable[..., list[tuple]]:
        totals, held, size = np.zeros(1 << 16, np.int64), [], 0

        def one(width: int | None, ids: bytes | None, last: bool = False) -> list[tuple]:
            nonlocal totals, size
            if not last:
                held.append(np.frombuffer(ids, f"<u{width}"))
                size += len(held[-1])
            if held and (last or size >= COUNTED_IDS):
                found = np.bincount(np.concatenate(held), minlength=len(totals))
                found[:len(totals)] += totals
                totals, size = found, 0
                held.clear()
            return [(i, n) for i, n in enumerate(totals.tolist()) if n] if last else []

        return one

    counts = map_rows(encoded.select("width", "ids"), count, "id long, n long", flush=True).groupBy("id").agg(F.sum("n").alias("n"))
    by_rank = [r["id"] for r in counts.orderBy(F.desc("n"), "id").collect()]  # at most the vocabulary
    spark.createDataFrame([(by_rank,)], "ids array<long>").write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    shared = spark.sparkContext.broadcast(rank_of)

    def pack() -> Callable[..., list[tuple]]:
        ranks, before = shared.value, 0

        def one(doc_id: int, width: int, ids: bytes) -> list[tuple]:
            nonlocal before
            own = ranks[np.frombuffer(ids, f"<u{width}")]
            before += len(own)
            return [(doc_id, len(own), *pack_ranks(own), before - len(own))]

        return one

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    packed = map_rows(ordered, pack, "doc_id long, n_tokens long, control binary, data binary, inside long")
    packed.write.option("compression", "zstd").parquet(f"{folder}/tokens")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    by_rank = spark.read.parquet(f"{folder}/ranks").first()["ids"]
    shared = spark.sparkContext.broadcast(np.array(by_rank, "<u4"))
    stored = spark.read.parquet(f"{folder}/tokens")

    def unpack() -> Callable[..., list[tuple]]:
        ids = shared.value
        return lambda doc_id, n, control, data, start: [(doc_id, start, n, ids[unpack_ranks(control, data, n)].tobytes())]

    stored = stored.select("*", F.col("_metadata.file_path").alias("file"))
    files = stored.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    before = files.select("file", (F.sum("total").over(Window.orderBy("first", "file")) - F.col("total")).alias("before"))  # one row per file
    placed = stored.join(F.broadcast(before), "file").withColumn("start", F.col("before") + F.col("inside"))
    return map_rows(placed.select("doc_id", "n_tokens", "control", "data", "start"), unpack, "doc_id long, start long, n_tokens long, ids binary")
