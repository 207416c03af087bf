"""Merging Burrows-Wheeler transforms to find repeated strings.

The symbols here are blocks of bytes: the transform of a text lists, for its suffixes in
sorted order, the block before each one, and a step back goes one block further left.
Symbols are ordered by a hash, since any fixed order brings equal suffixes together.

Two sorted shards are merged without sorting their suffixes again. The interleave starts
by the first block alone. Each round refines it by one more block: a suffix takes its
place by its own block and by the place its next suffix had in the round before. In every
round both shards are already in order, so the round is a merge of two sorted runs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Shard:
    """Suffixes of some texts: first block, index of the suffix one block on (-1: none), order."""

    symbol: np.ndarray
    follows: np.ndarray
    order: np.ndarray
    #: Equal for suffixes that agree in as many blocks as were compared.
    interval: np.ndarray


def _refine(symbol: np.ndarray, follows: np.ndarray, runs: np.ndarray, depth: int) -> Shard:
    """Interleave ``runs`` by the first ``depth`` blocks of the suffixes."""
    first = place = None
    order = runs
    for _ in range(depth):
        if place is None:
            value = symbol[runs]
        else:
            value = first[runs] * np.int64(len(symbol) + 1) + np.where(follows[runs] < 0, 0, place[follows[runs]] + 1)
        merged = np.argsort(value, kind="stable")
        value, order = value[merged], runs[merged]
        place = np.empty(len(symbol), np.int64)
        place[order] = np.cumsum(np.concatenate([[0], value[1:] != value[:-1]]))[:len(order)]
        first = place if first is None else first
    return Shard(symbol, follows, order, place)


def build_shard(symbol: np.ndarray, follows: np.ndarray, depth: int) -> Shard:
    """Sort the suffixes of one shard by their first ``depth`` blocks."""
    return _refine(symbol, follows, np.arange(len(symbol)), depth)


def merge_shards(a: Shard, b: Shard, depth: int) -> Shard:
    """The transform of both shards' texts together; ``b``'s suffixes are numbered after ``a``'s."""
    shift = len(a.symbol)
    follows = np.concatenate([a.follows, np.where(b.follows < 0, -1, b.follows + shift)])
    return _refine(np.concatenate([a.symbol, b.symbol]), follows, np.concatenate([a.order, b.order + shift]), depth)


def merge_all(shards: list[Shard], depth: int) -> Shard:
    """Merge neighbours until one transform is left, so numbers follow the order of the list."""
    while len(shards) > 1:
        pairs = [merge_shards(a, b, depth) for a, b in zip(shards[::2], shards[1::2])]
        shards = pairs + shards[len(pairs) * 2:]
    return shards[0]
