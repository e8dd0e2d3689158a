"""Byte-level BPE: texts to token ids and back, by a file of merge ranks.

Texts are cut into pieces (words with their leading space, numbers, signs,
white space, English contractions) without regular expressions.  Each
character becomes a class; a class is a transition function on the state of the
piece under construction.  Functions compose associatively, so all texts of a
batch are scanned in blocks side by side.  Pieces are then merged pair by pair,
lowest rank first, and remembered.
"""

from __future__ import annotations

import base64
import functools
import heapq
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from flockstar.llm.staging import id_and_text
from flockstar.llm.text_arrays import chunks, utf8

#: Pieces a worker remembers before it starts anew; bounds its memory.
CACHE_SIZE = 300_000

# Classes of a character: what it is, and for spaces and apostrophes also what follows.
END, LETTER, NUMBER, SIGN, SPACES, LAST_SPACE, LEADING_SPACE, SHORT, LONG = range(9)
# States: nothing begun; in a run of letters, numbers, signs, white space; after a leading
# space; one or two letters of a contraction to come.
FRESH, IN_LETTERS, IN_NUMBER, IN_SIGNS, IN_SPACES, LED, ONE_LEFT, TWO_LEFT = range(8)

#: NEXT[class][state]
NEXT = np.array([
    [FRESH] * 8,
    [IN_LETTERS] * 6 + [FRESH, ONE_LEFT],
    [IN_NUMBER] * 8,
    [IN_SIGNS] * 8,
    [IN_SPACES] * 8,
    [FRESH] * 8,
    [LED] * 8,
    [ONE_LEFT, ONE_LEFT, ONE_LEFT, IN_SIGNS, ONE_LEFT, IN_SIGNS, ONE_LEFT, ONE_LEFT],
    [TWO_LEFT, TWO_LEFT, TWO_LEFT, IN_SIGNS, TWO_LEFT, IN_SIGNS, TWO_LEFT, TWO_LEFT],
], np.uint8)
#: STAYS[class][state]: the character belongs to the piece under construction.
STAYS = np.zeros((9, 8), bool)
STAYS[LETTER, [IN_LETTERS, LED, ONE_LEFT, TWO_LEFT]] = True
STAYS[NUMBER, [IN_NUMBER, LED]] = True
STAYS[SPACES, IN_SPACES] = True
for _sign in (SIGN, SHORT, LONG):
    STAYS[_sign, [IN_SIGNS, LED]] = True

_STEPS = 64  # characters of a block
_SHORT_PIECE = 100


@functools.cache
def character_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACES or SIGN for every code point."""
    out = np.full(0x110000, SIGN, np.uint8)
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACES}
    for c in range(0x110000):
        if kind := kinds.get(unicodedata.category(chr(c))[0]):
            out[c] = kind
    out[[*range(0x09, 0x0E), 0x85]] = SPACES
    return out


def piece_starts(points: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each code point; texts are separated by 0x110000."""
    outside = points == 0x110000
    kind = np.where(outside, END, character_classes()[np.where(outside, 0, points)]).astype(np.uint8)
    after = np.append(kind[1:], END)
    before_text = (after != SPACES) & (after != END)
    space = kind == SPACES
    kind[space & before_text] = LAST_SPACE
    kind[space & before_text & (points == 0x20)] = LEADING_SPACE
    quote = np.flatnonzero(points == 0x27)
    one, two = np.append(points, [0x110000] * 2)[quote + 1], np.append(points, [0x110000] * 2)[quote + 2]
    kind[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pair = np.zeros(len(quote), bool)
    for a, b in ("re", "ve", "ll"):
        pair |= (one == ord(a)) & (two == ord(b))
    kind[quote[pair]] = LONG

    # what each block does to each state, then the state before each block, then all states
    padded = np.zeros(-(-len(kind) // _STEPS) * _STEPS, np.uint8)
    padded[:len(kind)] = kind
    steps = np.ascontiguousarray(padded.reshape(-1, _STEPS).T)
    flat = NEXT.ravel()
    total = np.tile(np.arange(8, dtype=np.uint8)[:, None], steps.shape[1])
    for step in steps:
        total = flat[step * np.uint8(8) + total]
    width = 1
    while width < total.shape[1]:  # total[:, k] becomes the composition of all blocks up to k
        total[:, width:] = np.take_along_axis(total[:, width:], total[:, :-width], 0)
        width *= 2
    state = np.append(np.uint8(FRESH), total[FRESH, :-1]) if total.shape[1] else np.zeros(0, np.uint8)
    starts = np.empty(steps.shape, bool)
    for k, step in enumerate(steps):
        at = step * np.uint8(8) + state
        starts[k] = ~STAYS.ravel()[at]
        state = flat[at]
    return starts.T.ravel()[:len(kind)]


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece: the adjacent pair of lowest rank is joined first, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > _SHORT_PIECE:
        return _merged_long(piece, ranks)
    rank, never = ranks.get, len(ranks)
    bounds = list(range(len(piece) + 1))
    pairs = [rank(piece[i:i + 2], never) for i in bounds[:-2]]
    while (least := min(pairs, default=never)) < never:
        i = pairs.index(least)
        del bounds[i + 1], pairs[i]
        if i:
            pairs[i - 1] = rank(piece[bounds[i - 1]:bounds[i + 1]], never)
        if i < len(pairs):
            pairs[i] = rank(piece[bounds[i]:bounds[i + 2]], never)
    return [ranks[piece[i:j]] for i, j in zip(bounds, bounds[1:])]


def _merged_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """As :func:`merged`, with a heap of pairs: the time stays in proportion for pieces of any length."""
    n = len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = after[i]
        if middle <= i or middle >= n or after[middle] != end:
            continue  # one of the two is part of another pair by now
        after[i], after[middle] = end, -1
        if end < n:
            before[end] = i
            if (rank := ranks.get(piece[i:after[end]])) is not None:
                heapq.heappush(heap, (rank, i, after[end]))
        if i and (rank := ranks.get(piece[before[i]:end])) is not None:
            heapq.heappush(heap, (rank, before[i], end))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class Pieces(dict):
    """Pieces met so far, with their ids as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        out = self[piece] = np.array(merged(piece.encode(), self.ranks), "<u4").tobytes()
        return out


@functools.cache
def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in one array, and the start and length of each id's."""
    ranks = read_ranks(path)
    start, length = np.zeros(max(ranks.values()) + 1, np.int64), np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        length[rank] = len(token)
    start[1:] = np.cumsum(length)[:-1]
    return np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8), start, length


@functools.cache
def _pieces(path: str) -> Pieces:
    return Pieces(read_ranks(path))


def encode(column: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, and where each text's begin (one more than texts)."""
    known = _pieces(path)
    if len(known) > CACHE_SIZE:
        known.clear()
    texts = [t or "" for t in column.to_pylist()]
    ends = np.cumsum([len(t) + 1 for t in texts])
    joined = "\0".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4").copy()
    points[ends - 1] = 0x110000
    starts = np.flatnonzero(piece_starts(points))
    starts = starts.tolist()
    firsts = np.searchsorted(starts, np.r_[0, ends]).tolist()
    out, count = [], [0]
    for a, b in zip(firsts, firsts[1:]):  # the last start of a text is its separator
        bounds = starts[a:b]
        ids = b"".join([known[joined[i:j]] for i, j in zip(bounds, bounds[1:])])
        out.append(ids)
        count.append(len(ids) // 4)
    return np.frombuffer(b"".join(out), "<u4"), np.cumsum(count)


def _list_array(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.astype(np.int32)))


def encode_documents(documents: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``offsets``, the byte of the text at which each token begins.

    A NULL or empty text has no tokens; every row gives one row, repeated ones too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            ids, first = encode(part.column("text"), ranks_file)
            length = token_bytes(ranks_file)[2][ids]
            before = np.cumsum(length) - length
            offsets = before - np.repeat(utf8(part.column("text"))[1][:-1], np.diff(first))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), _list_array(ids, first), _list_array(offsets, first)],
                                             ["doc_id", "ids", "offsets"])

    return id_and_text(documents).mapInArrow(run, "doc_id long, ids array<int>, offsets array<int>")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The columns of ``encoded`` and ``decoded``, the bytes of its ``ids`` placed at their ``offsets``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, start, length = token_bytes(ranks_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column("ids").flatten().to_numpy()
                size = length[ids]
                first = np.r_[0, np.cumsum(part.column("ids").value_lengths().to_numpy())]
                text = np.r_[0, np.cumsum(size)][first]
                place = part.column("offsets").flatten().to_numpy() + np.repeat(text[:-1], np.diff(first))
                out = table[np.arange(text[-1]) + np.repeat(start[ids] - place, size)]
                decoded = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(text.astype(np.int32)), pa.py_buffer(out)])
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", BinaryType())]))
