"""Finding benchmark passages in training documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.llm.hashing import window_hashes
from deedline.llm.rows import ddl, map_rows

#: Words that must agree in a row; a shorter item must occur whole.
WINDOW_WORDS = 13
#: Bytes of benchmark text that are sent to the executors at once.
BLOCK_BYTES = 32_000_000
#: Words of documents that one suffix array covers.
SHARD_WORDS = 1_000_000
#: Windows that are searched for at a time.
SEARCHED = 200_000

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
MATCHES = "n_words long, spans array<struct<start: long, length: long>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and all characters beyond ASCII."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class Windows(NamedTuple):
    """The distinct windows of one length."""

    length: int
    starts: np.ndarray  #: where each one starts in the items' words
    edges: np.ndarray  #: its part of ``owners``
    owners: np.ndarray  #: the items it occurs in


class TestSuffixes:
    """The windows of the benchmark items, as places in one array of word numbers."""

    def __init__(self, items: list[tuple[str, str | None]], width: int):
        self.number: dict[bytes, int] = {}
        self.names = sorted({item for item, _ in items})
        index = {item: i for i, item in enumerate(self.names)}
        texts = [np.array([self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)], np.int32) for _, text in items]
        self.words = np.concatenate([*texts, np.zeros(0, np.int32)])
        sizes = np.array([len(t) for t in texts], np.int64)
        firsts, owners = np.cumsum(sizes) - sizes, np.array([index[item] for item, _ in items], np.int32)
        self.groups = []
        for length in np.unique(np.minimum(sizes[sizes > 0], width)).tolist():
            own = np.minimum(sizes, width) == length
            counts = sizes[own] - length + 1
            starts = np.repeat(firsts[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            self.groups.append(self._distinct(length, starts, np.repeat(owners[own], counts)))

    def _distinct(self, length: int, starts: np.ndarray, owners: np.ndarray) -> Windows:
        hashes = window_hashes(self.words.astype(np.uint64), length)[starts]
        order = np.lexsort((owners, hashes))
        hashes, starts, owners = hashes[order], starts[order], owners[order]
        new = np.append(True, hashes[1:] != hashes[:-1])
        kept = new | np.append(True, owners[1:] != owners[:-1])
        return Windows(length, starts[new].astype(np.int32), np.append(np.flatnonzero(new[kept]), kept.sum()).astype(np.int32), owners[kept])

    def search(self, shard: np.ndarray) -> Iterator[tuple[Windows, np.ndarray, np.ndarray]]:
        """For some windows at a time: where they occur, and which one occurs there.

        ``shard`` holds the word numbers of many documents, 0 for words that no item has and
        between documents. Only suffixes that start with enough known words can match, so
        only those enter the suffix array, sorted as deep as the windows are long.
        """
        gaps = np.append(np.flatnonzero(shard == 0), len(shard))
        at = np.flatnonzero(shard)
        room = gaps[np.searchsorted(gaps, at)] - at
        for group in self.groups:
            span = np.arange(group.length)
            suffixes = at[room >= group.length]
            keys = _keys(shard[suffixes[:, None] + span])
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            for start in range(0, len(group.starts), SEARCHED):
                wanted = _keys(self.words[group.starts[start:start + SEARCHED, None] + span])
                low, high = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
                found = high - low
                first = np.repeat(low - np.cumsum(found) + found, found)
                yield group, suffixes[order[first + np.arange(len(first))]], np.repeat(start + np.arange(len(wanted)), found)


def _keys(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort alike."""
    rows = np.ascontiguousarray(numbers.astype(">u4"))
    return rows.view(f"S{rows.shape[1] * 4}").ravel()


def _runs(hit: np.ndarray) -> list[dict]:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return [{"start": a, "length": b - a} for a, b in zip(edge[::2].tolist(), edge[1::2].tolist())]


def search_shard(tests: TestSuffixes, docs: list[tuple[tuple, np.ndarray]]) -> Iterator[tuple]:
    """Words, matched spans and matched items of each document of one shard."""
    ends = np.cumsum([len(numbers) + 1 for _, numbers in docs])
    shard = np.concatenate([part for _, numbers in docs for part in (numbers, _GAP)])
    hit = np.zeros(len(shard) + 1, np.int64)
    items: dict[int, set[int]] = {}
    for group, places, windows in tests.search(shard):
        np.add.at(hit, places, 1)
        np.add.at(hit, places + group.length, -1)
        owner = np.searchsorted(ends, places, "right")
        for pair in np.unique(owner * len(group.starts) + windows).tolist():
            doc, window = divmod(pair, len(group.starts))
            items.setdefault(doc, set()).update(group.owners[group.edges[window]:group.edges[window + 1]].tolist())
    covered = np.cumsum(hit) > 0
    for k, (carried, numbers) in enumerate(docs):
        end = int(ends[k]) - 1
        yield *carried, len(numbers), _runs(covered[end - len(numbers):end]) if k in items else [], [tests.names[i] for i in sorted(items.get(k, ()))]


_GAP = np.zeros(1, np.int64)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    text_column: str = "text",
    item_column: str = "item_id",
    carry: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """The benchmark passages in each whole document: one row per input row.

    A passage is ``width`` words of an item in a row, or a shorter item as a whole. Suffix
    arrays over shards of the documents are searched for every such suffix of the items.
    ``spans`` are the longest verbatim matches as word positions; ``items`` the sorted ids
    of the items found. The benchmark travels to the documents, in blocks of 32 MB of text,
    so the documents are never shuffled unless there are several blocks.

    Null and empty texts match nothing, and items without words are ignored. Repeated
    documents or items give equal results. The columns in ``carry`` come first; with several
    blocks they must tell the rows apart.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).alias("passage")).where("item is not null")
    size = F.sum(F.octet_length("passage"))
    blocks = -(-(items.agg(size).first()[0] or 1) // BLOCK_BYTES)
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        one = _search(docs.select(text_column, *carry), TestSuffixes([tuple(r) for r in part], width), ddl(docs, carry) + MATCHES)
        found = one if found is None else found.unionByName(one)
    return found if blocks == 1 else _merge(found, carry)


def _search(docs: DataFrame, tests: TestSuffixes, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(tests)

    def start() -> Callable[..., list[tuple]]:
        known = shared.value.number.get
        shard: list[tuple[tuple, np.ndarray]] = []
        held = 0

        def one(text: str | None, *carried: object, last: bool = False) -> list[tuple]:
            nonlocal held
            if not last:
                words = words_of(text)
                shard.append((carried, np.array([known(w, 0) for w in words], np.int64)))
                held += len(words) + 1
            if not shard or held < SHARD_WORDS and not last:
                return []
            out = list(search_shard(shared.value, shard))
            shard.clear()
            held = 0
            return out

        return one

    return map_rows(docs, start, schema, flush=True)


def _merge(found: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    """The results of several benchmark blocks together."""

    def start() -> Callable[..., list[tuple]]:
        def one(n_words: int, spans: list[dict], items: list[str], *carried: object) -> list[tuple]:
            hit = np.zeros(n_words, bool)
            for s in spans:
                hit[s["start"]:s["start"] + s["length"]] = True
            return [(*carried, n_words, _runs(hit), sorted(set(items)))]

        return one

    merged = [F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items")]
    return map_rows(found.groupBy(*carry).agg(*merged).select("n_words", "spans", "items", *carry), start, ddl(found, carry) + MATCHES)
