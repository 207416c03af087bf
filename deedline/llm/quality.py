"""Quality rules: word statistics and compression bands."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from deedline.llm.rows import ddl, map_rows

#: By length in bytes, the least zstandard ratio of acceptable text, the least one of text
#: full of symbols, and the greatest. Between the lengths the limits run straight over the
#: logarithm of the length, and beyond the last they stay. The first lies between prose
#: (licences, manuals, change logs: 0.23 and more from 64 KB on) and words said over and over.
BANDS = (
    (64, 0.450, 0.620, 1.30),
    (128, 0.450, 0.700, 1.10),
    (256, 0.380, 0.600, 0.95),
    (512, 0.300, 0.518, 0.85),
    (1024, 0.250, 0.483, 0.75),
    (2048, 0.200, 0.455, 0.70),
    (4096, 0.180, 0.432, 0.66),
    (8192, 0.170, 0.417, 0.64),
    (16384, 0.160, 0.404, 0.62),
    (32768, 0.150, 0.392, 0.61),
    (65536, 0.150, 0.385, 0.60),
    (131072, 0.150, 0.350, 0.60),
    (1048576, 0.150, 0.330, 0.60),
)
#: Symbols for each word from which a text is full of them.
SYMBOL_SHARE = 0.3
CHUNK_BYTES = 2048
#: Share of a text's chunks that may lie outside their band.
CHUNK_SHARE = 0.34
WINDOW_WORDS = 8
_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\x0b\x0c\r"
_CONTINUATION = bytes(range(0x80, 0xC0))

STATISTICS = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    zstd_ratio double, n_chunks long, n_chunks_outside long, compression_ok boolean"""


def repeated_window_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Words inside any window of ``width`` words that occurs at least twice in the text.

    Windows are compared by numbers that stand for them exactly: equal pairs of words get
    the same number, then equal pairs of pairs, until a number stands for ``width`` words
    (a power of two).
    """
    if len(words) <= width:
        return 0
    number: dict[bytes, int] = {}
    name = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    if len(number) == len(words):
        return 0
    size = 1
    while size < width:
        pair = name[:-size] * (int(name.max()) + 1) + name[size:]
        _, name = np.unique(pair, return_inverse=True)
        size *= 2
    twice = np.flatnonzero(np.bincount(name)[name] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + width, -1)
    return int((np.cumsum(change) > 0).sum())


def limits(n_bytes: int, symbols: bool = False) -> tuple[float, float]:
    """The band of a text of so many bytes, which may be full of symbols."""
    size, plain, marked, high = zip(*BANDS)
    at = np.log(max(n_bytes, 1))
    return float(np.interp(at, np.log(size), marked if symbols else plain)), float(np.interp(at, np.log(size), high))


def _measure() -> Callable:
    from zstandard import ZstdCompressor

    compress = ZstdCompressor(level=3).compress
    chunk_limits = {symbols: limits(CHUNK_BYTES, symbols) for symbols in (False, True)}

    def one(text: str | None, *carried: object) -> list[tuple]:
        data = (text or "").encode()
        words = data.split()
        lines = [line for line in data.split(b"\n") if line.strip()] if b"\n" in data else []
        chunks = [data[i:i + CHUNK_BYTES] for i in range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)]
        n_symbols = len(data) - len(data.translate(None, _SYMBOLS))
        symbols = n_symbols >= SYMBOL_SHARE * max(1, len(words))
        (low, high), (chunk_low, chunk_high) = limits(len(data), symbols), chunk_limits[symbols]
        ratio = len(compress(data)) / len(data) if data else None
        outside = sum(not chunk_low <= len(compress(c)) / CHUNK_BYTES <= chunk_high for c in chunks)
        return [(
            *carried,
            len(words),
            len(data.translate(None, _SPACES + _CONTINUATION)),
            n_symbols,
            len(lines) - len(set(lines)),
            repeated_window_words(words),
            ratio,
            len(chunks),
            outside,
            data != b"" and low <= ratio <= high and outside <= CHUNK_SHARE * len(chunks),
        )]

    return one


def text_statistics(docs: DataFrame, text_column: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Word counts, repetition and zstandard ratios of each whole text, one row per input row.

    A word is a run of characters other than ASCII white space; ``word_chars`` counts their
    characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a
    word that equal an earlier one, and ``n_repeat_words`` the words in 8-word windows found
    twice or more. The ratio is compressed by original bytes, of the whole text and of its
    full chunks of 2,048 bytes; ``compression_ok`` says that the first lies in the band of the
    text's length and at most a third of the chunks lie outside theirs; text full of symbols is
    noise sooner than other text that compresses as well. A null or empty text
    has no words, a null ratio and is not ok. The columns in ``carry`` come first.
    """
    return map_rows(docs.select(text_column, *carry), _measure, ddl(docs, carry) + STATISTICS)
