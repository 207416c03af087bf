"""Runs of words that repeat with a period, such as looped phrases and stuck generators.

A run is a stretch of words with smallest period ``q`` that holds at least three periods
and cannot be extended. Candidates for ``q`` come from string synchronising sets: at each
scale ``t`` (a power of two) a position is selected if the hash of the ``t`` words there, or
``t`` words further on, is the least of all between. The choice depends only on the
``2t`` words from the position on, so the selected positions of a run repeat with its
period. Neighbouring selected positions with equal surroundings of ``q`` words or more are
then just one period apart. Stretches with a period of at most ``t / 3``, found at smaller
scales, take no part in the choice, and periods up to 8 are found by direct comparison.

Why no run is missed: a run of period ``q`` (at least ``4t``) has a selected position in its
first period, ``x`` words from its start. Surroundings of ``c`` words, ``q <= c <= 1.5 q``,
fit into the run together with their next copy if they begin at the position (for
``x <= 2q - c``) or ``c / 3`` words before it (for all larger ``x``). Every scale uses two
values of ``c``, so that each period has a fitting one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from deedline.llm.hashing import mix, piece_hashes, word_places
from deedline.llm.rows import ddl, map_rows

#: Periods up to this one are found by comparing each word with those before it.
SHORT = 8
#: Texts are searched together until they have this many bytes.
BATCH_BYTES = 1 << 20


class _Windows:
    """Hashes of any stretch of a sequence, from one running sum."""

    def __init__(self, words: np.ndarray):
        n, base = len(words), 0x9E3779B97F4A7C15
        powers = lambda b: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)]))
        self.up = powers(base)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(pow(base, -1, 1 << 64))[:n])])

    def at(self, start: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        end = start + length
        return (self.sums[end] - self.sums[start]) * self.up[end]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out, done = np.minimum(out[:len(out) - step], out[step:]), done + step
    return out


def _stretches(same: np.ndarray, q: int) -> np.ndarray:
    """Runs of period ``q`` as rows (start, end, q), from where words ``q`` apart are equal."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
    start, end = edge[::2], edge[1::2] + q
    long = end - start >= 3 * q
    return np.stack([start[long], end[long], np.full(long.sum(), q)], axis=1)


def _extend(words: _Windows, n: int, left: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The runs around pairs of equal words ``left`` and ``left + q``, by bisection on hashes."""
    reach = []
    for most, place in ((n - left - q, lambda k: left), (left, lambda k: left - k)):
        low, high = np.zeros_like(left), most.copy()
        while (low < high).any():
            k = (low + high + 1) // 2
            same = words.at(place(k), k) == words.at(place(k) + q, k)
            low, high = np.where(same, k, low), np.where(same, high, k - 1)
        reach.append(low)
    return np.stack([left - reach[1], left + q + reach[0], q], axis=1)


def _unique(runs: list[np.ndarray]) -> np.ndarray:
    """Each stretch once, with its smallest period."""
    rows = np.concatenate(runs)
    rows = rows[np.lexsort(rows.T[[2, 1, 0]])]
    return rows[np.concatenate([[True], (np.diff(rows[:, :2], axis=0) != 0).any(axis=1)])[:len(rows)]]


def periodic_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All maximal stretches of three periods or more, as rows (start, end, smallest period).

    ``words`` are 64-bit hashes of the words. No period is longer than a third of
    ``longest``, the length of the longest text if several were put together.
    """
    n, most = len(words), (longest or len(words)) // 3
    runs = _unique([np.zeros((0, 3), np.int64), *(_stretches(words[q:] == words[:-q], q) for q in range(1, min(SHORT, most) + 1))])
    if most <= SHORT:
        return runs
    windows, least_period = _Windows(words), SHORT
    while least_period < most:
        t = least_period // 4
        chosen = _synchronising(windows, n, t, runs)
        found = [runs]
        for context in (least_period * 3 // 2, least_period * 2):
            for before in (0, context // 3):
                at = chosen[(chosen >= before) & (chosen <= n - context + before)]
                key = windows.at(at - before, context)
                order = np.argsort(key, kind="stable")
                key, at = key[order], at[order]
                gap = at[1:] - at[:-1]
                near = (key[1:] == key[:-1]) & (gap <= context)
                found.append(_extend(windows, n, at[:-1][near], gap[near]))
        found = [f[f[:, 1] - f[:, 0] >= 3 * f[:, 2]] for f in found]
        runs, least_period = _unique(found), least_period * 2
    return runs


def _synchronising(windows: _Windows, n: int, t: int, runs: np.ndarray) -> np.ndarray:
    """The selected positions of scale ``t``."""
    if n < 2 * t:
        return np.zeros(0, np.int64)
    ids = mix(windows.at(np.arange(n - t + 1), t)) >> np.uint64(1)
    out = np.uint64((1 << 64) - 1)
    calm = runs[(3 * runs[:, 2] <= t) & (runs[:, 1] - runs[:, 0] >= t)]
    if len(calm):
        inside = np.zeros(len(ids) + 1, np.int64)
        np.add.at(inside, calm[:, 0], 1)
        np.add.at(inside, calm[:, 1] - t + 1, -1)
        ids[np.cumsum(inside[:-1]) > 0] = out
    least = _least(ids, t + 1)
    return np.flatnonzero((least != out) & ((least == ids[:len(least)]) | (least == ids[t:])))


def _word_hashes(data: np.ndarray) -> np.ndarray:
    start, end = word_places(data)
    parts = []
    for k in range(0, len(start), BATCH_BYTES // 8):
        b, e = start[k:k + BATCH_BYTES // 8], end[k:k + BATCH_BYTES // 8]
        parts.append(piece_hashes(data[b[0]:e[-1]], b - b[0], e - b[0]))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def find_periodic_runs(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",), least: int = 24) -> DataFrame:
    """The periodic runs of every text, and the text with one period left of each.

    Words are separated by ASCII white space. Output: the columns in ``carry``, ``runs``
    (``start`` and ``length`` in words and ``period``, in this order; runs of fewer than
    ``least`` words are left out) and ``collapsed``: the words that no run holds after its
    first period, with one space between them. A null or blank text has no runs and
    collapses to the empty text. Whole texts are searched, however long.
    """

    def start():
        held: list[tuple] = []
        size = 0

        def call(*values, last=False):
            nonlocal size
            if not last:
                held.append((values[:-1], (values[-1] or "").encode()))
                size += len(held[-1][1])
            if held and (last or size >= BATCH_BYTES):
                out = [(*own, *found) for (own, _), found in zip(held, _search([text for _, text in held], least))]
                held.clear()
                size = 0
                return out
            return []

        return call

    schema = ddl(docs, carry) + "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return map_rows(docs.select(*carry, "text"), start, schema, flush=True)


def _search(texts: list[bytes], least: int) -> list[tuple[list[dict], str]]:
    """Runs and collapsed text of each text; they are searched as one sequence with a word between them that occurs once."""
    hashes = [_word_hashes(np.frombuffer(text, np.uint8)) for text in texts]
    sizes = np.array([len(h) for h in hashes])
    parts = [x for k, h in enumerate(hashes) for x in (h, mix(np.array([k + 1], np.uint64)))]
    first = np.cumsum(sizes + 1) - sizes - 1
    runs = periodic_runs(np.concatenate(parts), int(sizes.max()))
    runs = runs[runs[:, 1] - runs[:, 0] >= least]
    owner = np.searchsorted(first, runs[:, 0], side="right") - 1
    edges = np.searchsorted(owner, np.arange(len(texts) + 1))
    out = []
    for k, text in enumerate(texts):
        words = text.split()
        own = (runs[edges[k]:edges[k + 1]] - [first[k], first[k], 0]).tolist()
        if own:
            keep = np.ones(len(words), bool)
            for b, e, q in own:
                keep[b + q:e] = False
            words = [w for w, stays in zip(words, keep.tolist()) if stays]
        out.append(([{"start": b, "length": e - b, "period": q} for b, e, q in own], b" ".join(words).decode()))
    return out
