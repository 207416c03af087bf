"""Token ids of whole texts, for byte-level BPE vocabularies of the `tokenizers` library.

Such a vocabulary never joins text across a space that follows a visible character: the
space starts the next token. A text can therefore be cut there, and the ids of the pieces
put together are the ids of the text. Words recur, so each worker encodes a piece once
and looks it up afterwards, which is several times faster than encoding every text. Texts
are taken in blocks, and each different piece of a block is looked up once.
New pieces in Latin script are split into words together, and many words at a time are
given to the vocabulary's model directly; all other pieces take the library's full path. So does a whole text that
contains an added token, such as an end-of-text mark, which has an id of its own.
"""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CUT = re.compile(r"(?<=\S) (?=\S)")
#: Latin characters by kind, with white space as Unicode defines it.
_LETTER, _NUMBER = ("".join(c for c in map(chr, range(0x250)) if category(c)[0] == kind) for kind in "LN")
_SPACE = r"\t-\r \x85\xa0"
#: The words of a byte-level vocabulary in Latin texts that are joined by null characters.
_WORD = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}\0]+|[{_SPACE}]+(?![^{_SPACE}\0])|[{_SPACE}]+|\0"
)
_LATIN = re.compile("[\x01-\u024f]*")
_ENDS = frozenset(".!?")
#: Words given to the model at a time.
MODEL_WORDS = 256
#: Bytes of the texts that are encoded together, about.
BLOCK_BYTES = 8_000_000


#: What is known of a piece: it ends a sentence or line, white space follows its first space, white space ends it.
_CLOSES, _OPEN, _BLANK = 1, 2, 4


def _marks(texts: list[str]) -> list[int]:
    def one(text: str) -> int:
        end = text[-1:]
        return _CLOSES * (end in _ENDS or "\n" in text) + _OPEN * (text == " " or text[1:2].isspace()) + _BLANK * end.isspace()

    return [0 if text.lstrip(" ").isalnum() else one(text) for text in texts]


def _size(pieces: int, ids: int) -> int:
    """Roughly the bytes that remembering pieces takes: their texts, their ids and their places in the tables."""
    return 200 * pieces + 8 * ids


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TokenEncoder:
    """Encodes texts to ids, remembering the pieces seen so far.

    ``max_bytes`` bounds the memory of the pieces. Beyond it, those that have occurred once
    are forgotten, and all of them if that frees less than half. It has no influence on the
    ids.
    """

    def __init__(self, path: str, max_bytes: int = 160 << 20):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [t.content for t in added]
        #: The model alone, which takes a text as one word.
        self.model = Tokenizer(self.tokenizer.model)
        self.max_bytes = max_bytes
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        hidden = [b for b in range(256) if b not in shown]
        #: How the vocabulary spells each byte: visible Latin-1 as itself, the others from U+0100 on.
        self.spelled = "".join(chr(256 + hidden.index(b) if b in hidden else b) for b in range(256))
        #: The id of a null character. If no longer token has one, it keeps words apart.
        self.null = self.tokenizer.token_to_id(self.spelled[0])
        self.joins = self.null is not None and sum(self.spelled[0] in token for token in self.tokenizer.get_vocab()) == 1
        self._forget()

    def _forget(self) -> None:
        self.known: dict = {}
        self.held = 0
        self.flat = np.zeros(1 << 16, np.uint32)
        self.used = 0
        self.offset = np.zeros(1 << 14, np.int64)
        self.length = np.zeros(1 << 14, np.int64)
        self.marks = np.zeros(1 << 14, np.uint8)
        self.again = np.zeros(1 << 14, bool)

    def _forget_rare(self) -> None:
        """Keep the pieces that were looked up after they were learned."""
        often = [(p, i) for p, i in self.known.items() if self.again[i]]
        index = np.array([i for _, i in often], np.int64)
        if _size(len(often), int(self.length[index].sum())) > self.max_bytes // 2:
            return self._forget()
        parts = [self.flat[b:b + n] for b, n in zip(self.offset[index].tolist(), self.length[index].tolist())]
        length, marks = self.length[index], self.marks[index]
        self._forget()
        self._add([p for p, _ in often], np.concatenate(parts) if parts else self.flat[:0], length, marks)

    def _latin(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of Latin texts one after another, and how many each has."""
        words = _WORD.findall("\0".join(texts) + "\0")
        joined = ["\0".join(words[i:i + MODEL_WORDS]) + "\0" for i in range(0, len(words), MODEL_WORDS)]
        spelled = [charmap_decode(j.encode(), "strict", self.spelled)[0] for j in joined]
        found = [np.array(e.ids, np.uint32) for e in self.model.encode_batch_fast(spelled, add_special_tokens=False)]
        ids = np.concatenate([np.array([self.null], np.uint32), *found])
        null = ids == self.null
        ends = np.flatnonzero(null[1:] & null[:-1])[::2]  # one null follows each word, two more each text
        return ids[~null], np.diff(np.cumsum(~null)[ends], prepend=0)

    def _learn(self, new: list) -> None:
        """Encode pieces not seen before. A text's first piece is a tuple: no space before it."""
        latin, other = new, []
        texts = [p[0] if type(p) is tuple else " " + p for p in new]
        if not self.joins or not _LATIN.fullmatch("".join(texts)):
            plain = [self.joins and _LATIN.fullmatch(t) is not None for t in texts]
            other = [(p, t) for p, t, is_plain in zip(new, texts, plain) if not is_plain]
            latin, texts = ([x for x, is_plain in zip(column, plain) if is_plain] for column in (new, texts))
        if latin:
            flat, length = self._latin(texts)
            self._add(latin, flat, length, _marks(texts))
        if other:
            found = [e.ids for e in self.tokenizer.encode_batch_fast([t for _, t in other], add_special_tokens=False)]
            self._add([p for p, _ in other], np.array(list(chain.from_iterable(found)), np.uint32), np.array(list(map(len, found)), np.int64), _marks([t for _, t in other]))

    def _add(self, new: list, flat: np.ndarray, length: np.ndarray, marks) -> None:
        first, last = len(self.known), len(self.known) + len(new)
        while last > len(self.offset):
            self.offset, self.length, self.marks, self.again = (np.concatenate([a, np.zeros_like(a)]) for a in (self.offset, self.length, self.marks, self.again))
        while self.used + len(flat) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.flat[self.used:self.used + len(flat)] = flat
        self.length[first:last] = length
        self.offset[first:last] = self.used + np.cumsum(length) - length
        self.marks[first:last] = marks
        self.used += len(flat)
        self.held += _size(len(new), len(flat))
        self.known.update(zip(new, range(first, last)))

    def _whole(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """``encode`` by the library alone."""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        pieces = _CUT.split(text)
        ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
        closing = ends[[p[-1:] in _ENDS or "\n" in p for p in pieces]]
        reached = np.maximum.accumulate(np.array([end for _, end in found.offsets], np.int64))
        return np.array(found.ids, np.uint32), np.unique(np.searchsorted(reached, closing, "right"))

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text (null: none) and the positions in them that follow a sentence or line."""
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_all(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """As :meth:`encode`, for many texts in order."""
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        edges = np.flatnonzero(np.diff(ends // BLOCK_BYTES, prepend=0, append=-1)).tolist()
        for a, b in zip([0, *edges], edges):
            yield from self._block(texts[a:b])

    def _block(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        out = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))] * len(texts)
        is_plain = pc.binary_length(texts).fill_null(0).to_numpy() > 0
        for token in self.added:
            for i in np.flatnonzero(pc.match_substring(texts, token).fill_null(False).to_numpy(zero_copy_only=False)).tolist():
                out[i], is_plain[i] = self._whole(texts[i].as_py()), False
        plain = np.flatnonzero(is_plain).tolist()
        if not plain:
            return out
        index, sizes = self._look_up(pc.split_pattern(texts.filter(pa.array(is_plain)), " "))
        ends = np.cumsum(sizes)
        marks = self.marks[index]
        kept = np.zeros(len(index), bool)  # spaces that must stay with the white space before them
        kept[1:] = (marks[:-1] & _BLANK > 0) & (marks[1:] & _OPEN > 0)
        kept[ends - sizes] = False
        if not kept.any():
            self._put(out, plain, index, ends)
            return out
        spaced = np.logical_or.reduceat(kept, ends - sizes)
        rest = [i for i, s in zip(plain, spaced.tolist()) if not s]
        if rest:
            self._put(out, rest, index[~np.repeat(spaced, sizes)], np.cumsum(sizes[~spaced]))
        again = [i for i, s in zip(plain, spaced.tolist()) if s]
        index, sizes = self._look_up(pa.array([_CUT.split(texts[i].as_py()) for i in again], pa.list_(pa.string())))
        self._put(out, again, index, np.cumsum(sizes))
        return out

    def _put(self, out: list, texts: list[int], index: np.ndarray, last: np.ndarray) -> None:
        """Set the results of some texts, whose pieces stand one after another in ``index``."""
        length = self.length[index]
        ends = np.cumsum(length)
        ids = self.flat[np.repeat(self.offset[index] - ends + length, length) + np.arange(ends[-1])]
        closing = ends[self.marks[index] & _CLOSES > 0]
        after = ends[last - 1]
        begin = np.concatenate([[0], after[:-1]])
        left, right = np.searchsorted(closing, begin, "right"), np.searchsorted(closing, after, "right")
        for i, a, b, x, y in zip(texts, begin.tolist(), after.tolist(), left.tolist(), right.tolist()):
            out[i] = ids[a:b], closing[x:y] - a

    def _look_up(self, cut: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The places in the tables of all pieces of some texts, and how many each text has."""
        if self.held > self.max_bytes:
            self._forget_rare()
        sizes = pc.list_value_length(cut).to_numpy().astype(np.int64)
        coded = cut.flatten().dictionary_encode()
        pieces, code = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().copy()
        begins = np.cumsum(sizes) - sizes
        heads, which = np.unique(code[begins], return_inverse=True)
        code[begins] = len(pieces) + which
        pieces += [(pieces[k],) for k in heads.tolist()]
        at = list(map(self.known.get, pieces))
        before = len(self.known)
        if None in at:
            new = [k for k, i in enumerate(at) if i is None]
            self._learn([pieces[k] for k in new])
            for k in new:
                at[k] = self.known[pieces[k]]
        index = np.array(at, np.int64)
        self.again[index[index < before]] = True
        return index[code], sizes


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """This process's encoder for a vocabulary file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenEncoder(path)
