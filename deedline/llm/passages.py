"""Fuzzy passages that documents have in common, by collinear chains of seeds."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedline.llm.hashing import LOWER, piece_hashes, window_hashes, word_places
from deedline.llm.rows import map_rows

#: Words of a seed: 50 words of which 10 are changed still have 4 equal ones in a row.
SEED_WORDS = 4
#: One seed in so many is looked up, chosen by its hash alone, whatever stands around it.
SEED_SHARE = 2
#: Least seeds of a chain, and least words from its start to its end.
CHAIN_SEEDS, CHAIN_WORDS = 2, 12
#: What a word between two seeds of a chain costs, in words matched.
GAP_COST = 0.05
#: Least words of a passage and least percentage of them that must agree.
PASSAGE_WORDS, AGREEMENT = 50, 80
#: Words compared at a time where a passage goes on without seeds.
STRETCH = 64


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word of a text, A-Z taken as a-z."""
    data = np.frombuffer((text or "").encode().translate(LOWER), np.uint8)
    return piece_hashes(data, *word_places(data))


def seeds_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the seeds of a text that are looked up."""
    if len(words) < SEED_WORDS:
        return words[:0], np.zeros(0, np.int64)
    grams = window_hashes(words, SEED_WORDS)
    at = np.flatnonzero((grams >> np.uint64(32)) % np.uint64(SEED_SHARE) == 0)
    return grams[at], at


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Split matches (position here, position there) into chains that rise in both texts.

    A match adds its words and pays for the words skipped since the one before it. The best
    one before it is a greatest value among smaller positions there, which a Fenwick tree
    over those positions gives; the cost of the skip is linear, so it can be added later.
    """
    matches = sorted(set(matches))
    rank = {p: i + 1 for i, p in enumerate(sorted({there for _, there in matches}))}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(rank) + 1)
    score, before = [0.0] * len(matches), [-1] * len(matches)
    first = 0
    for i, (here, there) in enumerate(matches):
        while matches[first][0] < here:  # only matches further left here may come before
            k, value = rank[matches[first][1]], (score[first] + GAP_COST * sum(matches[first]), first)
            while k < len(tree):
                tree[k] = max(tree[k], value)
                k += k & -k
            first += 1
        k, best = rank[there] - 1, (float("-inf"), -1)
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - GAP_COST * (here + there)
        score[i] = SEED_WORDS + max(gain, 0.0)
        before[i] = best[1] if gain > 0 else -1
    used, out = set(), []
    for i in sorted(range(len(matches)), key=lambda i: (-score[i], i)):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(matches[i])
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


Block = tuple[int, int, int]


def _onward(here: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Offsets of equal words from the start of both texts on, for as long as half of each
    stretch is equal."""
    n, at, found = min(len(here), len(there)), 0, [np.zeros(0, np.int64)]
    while at < n:
        same = here[at:min(at + STRETCH, n)] == there[at:min(at + STRETCH, n)]
        found.append(at + np.flatnonzero(same))
        at = at + STRETCH if 2 * same.sum() >= len(same) else n
    return np.concatenate(found)


def _blocks(offsets: np.ndarray, a: int, b: int) -> list[Block]:
    """Runs of neighbouring offsets, as blocks that start at a and b."""
    runs = np.split(offsets, np.flatnonzero(np.diff(offsets) != 1) + 1) if len(offsets) else []
    return [(a + int(r[0]), b + int(r[0]), len(r)) for r in runs]


def _between(here: np.ndarray, there: np.ndarray, a: int, b: int) -> list[Block]:
    """Equal words of two gaps that start at a and b. Long gaps are followed from both ends."""
    if max(len(here), len(there)) <= 4 * STRETCH:
        found = SequenceMatcher(None, here.tolist(), there.tolist(), False).get_matching_blocks()
        return [(a + m.a, b + m.b, m.size) for m in found if m.size]
    first = _onward(here, there)
    done = int(first[-1]) + 1 if len(first) else 0
    return _blocks(first, a, b) + _before(here[done:], there[done:], a + done, b + done)


def _before(here: np.ndarray, there: np.ndarray, a: int = 0, b: int = 0) -> list[Block]:
    """As :func:`_onward`, from the end of both texts back."""
    back = _onward(here[::-1], there[::-1])[::-1]
    return [(a + len(here) + x, b + len(there) + x, size) for x, _, size in _blocks(-1 - back, 0, 0)]


def align(here: np.ndarray, there: np.ndarray, chain: list[tuple[int, int]]) -> list[Block]:
    """Blocks of equal words (place here, place there, words) along a chain and beyond its ends."""
    end_a, end_b = chain[0]
    blocks = _before(here[:end_a], there[:end_b])
    for x, y in chain:
        if x > end_a and y > end_b:
            blocks += _between(here[end_a:x], there[end_b:y], end_a, end_b)
        known = max(0, end_a - x, end_b - y)
        if known < SEED_WORDS:
            blocks.append((x + known, y + known, SEED_WORDS - known))
            end_a, end_b = x + SEED_WORDS, y + SEED_WORDS
    return blocks + _blocks(_onward(here[end_a:], there[end_b:]), end_a, end_b)


def _parts(blocks: list[Block], percent: int) -> list[list[Block]]:
    """Cut an alignment into parts of which no beginning and no end agrees less than stated."""
    out, i = [], 0
    while i < len(blocks):
        total = best = (100 - percent) * blocks[i][2]
        last = i
        for j in range(i + 1, len(blocks)):
            (a, b, size), (x, y, _) = blocks[j - 1], blocks[j]
            total -= percent * max(x - a - size, y - b - size)
            if total < 0:
                break
            total += (100 - percent) * blocks[j][2]
            if total >= best:
                best, last = total, j
        out.append(blocks[i:last + 1])
        i = last + 1
    return out


def agreeing_passages(blocks: list[Block], percent: int = 50) -> list[tuple[int, int, int, int, int]]:
    """Start and length here, start and length there, and words agreed of each long passage.

    An alignment may bridge a long stretch that differs. It is cut where too little agrees,
    first into the longest parts, and those that still agree too little into stricter ones.
    """
    out = []
    for part in _parts(blocks, percent):
        (a, b, _), (x, y, size) = part[0], part[-1]
        here, there, agreed = x + size - a, y + size - b, sum(p[2] for p in part)
        if min(here, there) < PASSAGE_WORDS:
            continue
        if 100 * agreed >= AGREEMENT * max(here, there):
            out.append((a, here, b, there, agreed))
        elif percent < AGREEMENT:
            out += agreeing_passages(part, percent + 10)
    return out


def _without_parts(found: list[tuple]) -> list[tuple]:
    """Drop passages that lie inside a longer one of the same two documents."""
    kept: list[tuple] = []
    for a, n, b, m, agreed in sorted(set(found), key=lambda p: (-p[1], p)):
        if not any(x <= a and a + n <= x + k and y <= b and b + m <= y + l for x, k, y, l, _ in kept):
            kept.append((a, n, b, m, agreed))
    return sorted(kept)


_SEEDS = "seed long, doc_id long, at int"


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(doc_id, *seeds_of(word_hashes(text.as_py()))) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))]
        found = [f for f in found if len(f[1])]
        if found:
            owner = np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])
            columns = np.concatenate([f[1] for f in found]).view(np.int64), owner, np.concatenate([f[2] for f in found]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["seed", "doc_id", "at"])


def fuzzy_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of 50 words or more that a document has in common with an earlier one.

    One row per passage: ``doc_id`` and ``source_id``, ``start`` and ``length`` in words in
    the document, ``source_start`` and ``source_length`` in the source, and ``agreed``, the
    words that are equal in both, at least four fifths of the longer side.

    Every place of a seed is matched with the first document that has the seed and with the
    last one before its own, so a passage that thousands of documents share gives two matches
    for each of them, not one for each pair. A document's passages with others are not listed.
    Null, empty and short texts have no passages; document ids must be unique.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    earlier = Window.partitionBy("seed").orderBy("doc_id").rangeBetween(Window.unboundedPreceding, -1)
    place = F.struct("doc_id", "at")
    seeds = docs.mapInArrow(_seeds, _SEEDS).select("doc_id", "at", F.min(place).over(earlier).alias("first"), F.max(place).over(earlier).alias("last"))
    partners = F.when(F.col("first") == F.col("last"), F.array("first")).otherwise(F.array("first", "last"))
    matches = seeds.where("first IS NOT NULL").select("doc_id", "at", F.explode(partners).alias("source"))
    pairs = matches.groupBy("doc_id", F.col("source.doc_id").alias("source_id")).agg(F.collect_list(F.struct("at", F.col("source.at").alias("there"))).alias("matches"))

    def chained() -> Callable[..., list[tuple]]:
        def one(doc_id: int, source_id: int, matches: list[dict]) -> list[tuple]:
            found = chains([(m["at"], m["there"]) for m in matches]) if len(matches) >= CHAIN_SEEDS else []
            long = [c for c in found if len(c) >= CHAIN_SEEDS and c[-1][0] + SEED_WORDS - c[0][0] >= CHAIN_WORDS]
            return [(doc_id, source_id, [[{"at": x, "there": y} for x, y in c] for c in long])] if long else []

        return one

    linked = map_rows(pairs, chained, "doc_id long, source_id long, chains array<array<struct<at: int, there: int>>>")
    own = linked.join(docs, "doc_id").select(F.col("doc_id").alias("own_id"), F.col("text").alias("own_text"), "chains", F.col("source_id").alias("doc_id"))
    texts = own.join(docs, "doc_id")  # the same shuffled texts again

    def aligned() -> Callable[..., list[tuple]]:
        def one(doc_id: int, source_id: int, chains: list[list[dict]], text: str, source: str) -> list[tuple]:
            here, there = word_hashes(text), word_hashes(source)
            found = [p for chain in chains for p in agreeing_passages(align(here, there, [(m["at"], m["there"]) for m in chain]))]
            return [(doc_id, source_id, *p) for p in _without_parts(found)]

        return one

    schema = "doc_id long, source_id long, start long, length long, source_start long, source_length long, agreed long"
    return map_rows(texts.select("own_id", "doc_id", "chains", "own_text", "text"), aligned, schema)
