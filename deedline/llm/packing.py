"""Packing documents into fixed-length training sequences."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedline.llm.rows import arrow_rows
from deedline.llm.tokens import encoder

#: Tokens of padding that a cut at a sentence end, or inside a sentence, may save at least.
SENTENCE_PENALTY, INNER_PENALTY = 6, 24
#: Inside sentences longer than this, a cut is allowed every so many tokens.
INNER_STEP = 32
#: Tokens gathered before a block of documents is packed.
BLOCK_TOKENS = 1_000_000

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Indices of the positions at which to cut, the first and the last included.

    Minimises padding (``window`` less the tokens of a sequence) plus the penalties of the
    cuts, over all ways to cut the stream in order. The best predecessor of a position is
    the least ``cost + position`` among those within one window before it; a queue kept in
    rising order gives it in constant time. Of equal costs the longer sequence wins.
    """
    place, penalty = positions.tolist(), penalties.tolist()
    value, before = [place[0]] + [0] * (len(place) - 1), [0] * len(place)
    queue = deque([0])
    for j in range(1, len(place)):
        here = place[j]
        while here - place[queue[0]] > window:
            queue.popleft()
        best = before[j] = queue[0]
        now = value[j] = value[best] + window + penalty[j]  # cost and position together
        while queue and value[queue[-1]] > now:
            queue.pop()
        queue.append(j)
    cuts = [len(place) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return cuts[::-1]


def pack_block(docs: list[tuple[int, np.ndarray, np.ndarray]], window: int) -> Iterator[tuple]:
    """Pieces of one block: document id, start in it, ids, its tokens, sequence number, offset."""
    lengths = np.array([len(ids) for _, ids, _ in docs], np.int64)
    ends = np.cumsum(lengths)
    starts, total = ends - lengths, int(ends[-1])
    penalty = np.full(total + 1, -1, np.int32)
    penalty[np.concatenate([s + closes for s, (_, _, closes) in zip(starts, docs)])] = SENTENCE_PENALTY
    penalty[0] = penalty[ends] = 0
    known = np.flatnonzero(penalty >= 0)
    grid = np.arange(0, total, min(INNER_STEP, window))
    right = np.searchsorted(known, grid, "right")
    inner = grid[(penalty[grid] < 0) & (known[np.minimum(right, len(known) - 1)] - known[right - 1] > min(INNER_STEP, window // 2))]
    penalty[inner] = INNER_PENALTY
    positions = np.flatnonzero(penalty >= 0)
    cuts = positions[choose_cuts(positions, penalty[positions], window)]
    edges = np.union1d(cuts, ends)
    begin, end = edges[:-1], edges[1:]
    sequence = np.searchsorted(cuts, begin, "right") - 1
    owner = np.searchsorted(ends, begin, "right")
    for a, b, s, d in zip(begin.tolist(), end.tolist(), sequence.tolist(), owner.tolist()):
        doc_id, ids, _ = docs[d]
        first = a - int(starts[d])
        yield doc_id, first, ids[first:first + b - a], len(ids), s, a - int(cuts[s])


def pack_documents(docs: DataFrame, vocabulary: str, window: int = 1024, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack the token ids of all texts, in order, into sequences of at most ``window`` ids.

    Each document's ids end with ``end_id``. Every id lies in one piece; a piece is a run
    of a document's ids in one sequence (``ids``: little-endian unsigned 32-bit). Cuts fall
    between documents where that costs little padding, else after sentences or lines, and
    inside a sentence only if it is long. Each partition of the input is packed by itself
    in blocks, so no rows move between machines.

    A null or empty text is the end id alone. Repeated rows are packed as often as they
    occur. Other columns are ignored. An empty table gives no rows.
    """
    fields = to_arrow_schema(StructType.fromDDL(PIECES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = encoder(vocabulary).encode_all, TaskContext.get().partitionId() << 36
        block: list = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            rows = []
            for doc_id, start, ids, tokens, sequence, offset in pack_block(block, window):
                rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), tokens, first + sequence, offset))
                if len(rows) >= 4096:
                    yield arrow_rows(rows, fields)
                    rows = []
            first += sequence + 1
            if rows:
                yield arrow_rows(rows, fields)

        for batch in batches:
            encoded = encode(batch.column(1))
            for doc_id, (ids, closes) in zip(batch.column(0).to_pylist(), encoded):
                block.append((doc_id, np.append(ids, np.uint32(end_id)), closes))
                held += len(ids) + 1
                if held >= BLOCK_TOKENS:
                    yield from packed()
                    block, held = [], 0
        if block:
            yield from packed()

    return docs.select(id_column, text_column).mapInArrow(pack, PIECES)
