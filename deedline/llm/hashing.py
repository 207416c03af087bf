"""64-bit hashes of all words, word runs or byte runs of a text at once.

A running sum of ``byte * r**-position`` (modulo 2**64, r odd) gives the hash of any piece
of a text as a difference of two sums, whatever its length. Equal pieces get equal hashes
in every process.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class _Powers:
    """Powers of the base and of its inverse, as many as the longest text so far needs."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = 1 << int(n).bit_length()
            cls.up, cls.down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64)])) for b in (_BASE, _INVERSE))
        return cls.up, cls.down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def piece_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the pieces ``data[start:end]`` of a byte array."""
    up, down = _Powers.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * down[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * up[end])


def word_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of bytes other than ASCII white space."""
    edge = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[data], [True]]).astype(np.int8)))
    return edge[::2], edge[1::2]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` neighbours; of all of them together if there are fewer."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    out = mix(hashes[:len(hashes) - width + 1] + np.uint64(width))
    for k in range(1, width):
        out = mix(out * np.uint64(3) + hashes[k:len(hashes) - width + 1 + k])
    return out


def shingles(text: str | None, width: int) -> np.ndarray:
    """The distinct hashes, in order, of a text's word shingles, A-Z taken as a-z."""
    data = np.frombuffer((text or "").encode().translate(LOWER), np.uint8)
    return np.unique(window_hashes(piece_hashes(data, *word_places(data)), width))
