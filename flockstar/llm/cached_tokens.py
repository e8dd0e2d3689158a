"""Token ids by the ``tokenizers`` library, one call per distinct piece of text.

Words recur.  The texts of a batch are cut on their UTF-8 bytes, only where the
tokenizer's own rules cut them too, and equal pieces are found by Arrow.  Each
worker keeps the ids of pieces it has met; the ids of a text are the ids of its
pieces in order.
"""

from __future__ import annotations

import functools
import os
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from flockstar.llm.text_arrays import utf8

#: Pieces after which a worker starts a new generation; it keeps two, which bounds its memory.
CACHE_SIZE = 800_000
#: Longer pieces are not kept.
LONGEST_KEPT = 100

_LETTER = np.zeros(256, bool)
_LETTER[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True
# bytes with which a character other than white space starts; some that start either kind are left out
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = _VISIBLE[0xC3:0xF5] = True
_VISIBLE[[0xE1, 0xE2, 0xE3]] = False
# byte-level tokenizers write bytes without a visible Latin-1 character as the characters from U+0100 on
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_NAMES = {byte: 0x100 + k for k, byte in enumerate(_HIDDEN)}


def piece_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces of the texts start, and the end of the last.

    That is after an ASCII letter that no letter follows, before a space and
    after a single line feed, the latter two only if visible text follows.
    """
    starts = np.zeros(len(data) + 1, bool)
    visible, letter = _VISIBLE[data], _LETTER[data]
    starts[1:-1] = letter[:-1] & ~letter[1:] & (data[1:] < 0x80)
    starts[2:-1] |= visible[:-2] & (data[1:-1] == 0x0A) & visible[2:]
    starts[:-2] |= (data[:-1] == 0x20) & visible[1:]
    starts[offsets] = True
    return np.flatnonzero(starts)


class CachedTokenizer:
    """Ids as a byte-level tokenizer file gives them without special tokens."""

    def __init__(self, path: str, size: int = CACHE_SIZE):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model, self.size = self.tokenizer.model, size
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        normalizer = self.tokenizer.normalizer
        sample = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(" A") if normalizer else " A")
        self.space, self.lower = sample[0][0][:-1], sample[0][0][-1] == "a"

    def _new(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece; single words go straight to the model, which is several times faster."""
        out, others = [b""] * len(pieces), []
        for k, piece in enumerate(pieces):
            word = piece[1:] if piece[0] == " " else piece
            if not word.isalpha() or not word.isascii() and max(word) > "\xff":
                others.append(k)
                continue
            name = word.lower() if self.lower else word
            if not name.isascii():
                name = name.encode().decode("latin-1").translate(_BYTE_NAMES)
            out[k] = array("I", [t.id for t in self.model.tokenize(name if word is piece else self.space + name)]).tobytes()
        for k, e in zip(others, self.tokenizer.encode_batch_fast([pieces[k] for k in others], add_special_tokens=False)):
            out[k] = array("I", e.ids).tobytes()
        return out

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        if len(self.known) > self.size:
            self.known, self.older = {}, self.known
        found = [self.known.get(p) for p in pieces]
        missing = [k for k, ids in enumerate(found) if ids is None]
        for k in missing:
            found[k] = self.older.get(pieces[k])
        new = [k for k in missing if found[k] is None]
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            for k, ids in zip(part, self._new([pieces[k] for k in part])):
                found[k] = ids
        self.known.update((pieces[k], found[k]) for k in missing if len(pieces[k]) <= LONGEST_KEPT)
        return found

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts as unsigned 32-bit integers, and where each text's begin (one more than texts)."""
        data, offsets = utf8(column)
        bounds = piece_bounds(data, offsets)
        pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        known, which = self._ids_of(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pieces.indices.to_numpy()
        length = np.array([len(ids) for ids in known], np.int64) // 4
        size = length[which]
        ends = np.r_[0, np.cumsum(size)]
        shift = (np.cumsum(length) - length)[which] - ends[:-1]
        ids = np.frombuffer(b"".join(known), "<u4")[np.arange(ends[-1]) + np.repeat(shift, size)]
        return ids, ends[np.searchsorted(bounds, offsets)]

    def ids(self, column: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        ids, first = self.encode(column)
        return [ids[a:b] for a, b in zip(first.tolist(), first[1:].tolist())]


@functools.cache
def tokenizer(path: str) -> CachedTokenizer:
    """The worker's tokenizer for a file, loaded once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core already
    return CachedTokenizer(path)
