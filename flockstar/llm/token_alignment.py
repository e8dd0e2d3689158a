"""Alignment of two tokenizers' tokens on the bytes of the same text.

Both tokenizers spell out the same bytes, so each token covers a byte range.
Where tokens of both end together, the text falls into groups that cannot be
split further.  These places are the intersection of two ascending lists of
ends.  The shorter list drives the search: each of its ends gallops through the
longer list, in steps that double, from the place of an earlier end, and a
binary search settles the last step.  The rank of an end in the other list also
tells which of the other tokens its token overlaps.

How often two tokens overlap in the whole corpus shows which tokens stand for each
other.  Texts are handled in pieces of a few megabytes; a piece sends each of its
distinct pairs once, and gets back what the corpus knows of it.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flockstar.llm.cached_tokens import _BYTE_NAMES, CachedTokenizer
from flockstar.llm.staging import id_and_text
from flockstar.llm.text_arrays import chunks, utf8

#: Bytes of text aligned together; a worker takes about 100 times as much memory for arrays.
ALIGNED_AT_ONCE = 1 << 20
#: Words that each of the two tokenizers of a worker keeps, twice over.
KNOWN_WORDS = 60_000
#: Every so many ends one is placed first, and those after it start from there.
STRIDE = 16
SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
          "piece long, links array<int>, pairs array<long>, counts array<long>")


def joined_bytes(column: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all entries and where each starts (one more offset than entries)."""
    return np.frombuffer(column.buffers()[2] or b"", np.uint8), np.frombuffer(column.buffers()[1], np.int64)[:len(column) + 1]


class PieceTokenizer(CachedTokenizer):
    """Ids as a sentencepiece model gives them, for texts that begin with the space it would add.

    No piece holds a space behind another character, so texts are cut before
    single spaces, and every part begins with the space that the model adds to it.
    """

    def __init__(self, path: str, size: int):
        self.model, self.size = SentencePieceProcessor(model_file=path), size
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8(column)
        starts, space = np.zeros(len(data) + 1, bool), data == 0x20
        starts[1:-2] = ~space[:-2] & space[1:-1] & ~space[2:]
        starts[offsets] = True
        bounds = np.flatnonzero(starts)
        pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        known = self._ids_of(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        ends = np.cumsum([0, *map(len, known)]) // 4
        ids = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(known), "<u4"))).take(pieces.indices)
        ends = np.r_[0, np.cumsum(ids.value_lengths().to_numpy())]
        return ids.flatten().to_numpy(), ends[np.searchsorted(bounds, offsets)]

    def _new(self, pieces: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self.model.encode([p[1:] for p in pieces], num_threads=1)]


class Spelling:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.length = np.array([len(t) for t in tokens], np.int64)

    def agrees(self, ids: np.ndarray, first: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether the tokens of each text spell out its bytes."""
        spelled, ends = joined_bytes(self.tokens.take(pa.array(ids)))
        ends = ends[first]
        right = np.diff(ends) == np.diff(offsets)
        if right.all():
            right[np.searchsorted(offsets, np.flatnonzero(spelled != data), "right") - 1] = False
        else:  # rare: the texts no longer lie at the same places
            for k in np.flatnonzero(right):
                right[k] = np.array_equal(spelled[ends[k]:ends[k + 1]], data[offsets[k]:offsets[k + 1]])
        return right


def _byte_level(token: str, names: dict[int, int]) -> bytes:
    return bytes(names.get(ord(c), ord(c) & 0xFF) for c in token)


@functools.cache
def byte_level_tokenizer(path: str) -> tuple[CachedTokenizer, Spelling]:
    """A byte-level tokenizer file; each character of its entries stands for a byte."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core already
    model = CachedTokenizer(path, KNOWN_WORDS)
    names = {name: byte for byte, name in _BYTE_NAMES.items()}
    entries = {i: _byte_level(t, names) for t, i in model.tokenizer.get_vocab(with_added_tokens=True).items()}
    return model, Spelling([entries.get(i, b"") for i in range(max(entries) + 1)])


@functools.cache
def piece_tokenizer(path: str) -> tuple[PieceTokenizer, Spelling]:
    """A sentencepiece model; its pieces write a space as U+2581 and single bytes by their number."""
    model = PieceTokenizer(path, KNOWN_WORDS)
    sp = model.model
    return model, Spelling([bytes([int(sp.id_to_piece(i)[3:-1], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace("▁", " ").encode()
                            for i in range(sp.get_piece_size())])


def gallop(longer: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The place in ``longer`` of the first entry not below each end; none lies before ``start``."""
    low, high, step = start.copy(), start.copy(), 1
    far = np.flatnonzero(longer[high] < ends)
    while len(far):
        low[far] = high[far] + 1
        high[far] = np.minimum(high[far] + step, len(longer) - 1)
        far, step = far[longer[high[far]] < ends[far]], 2 * step
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) >> 1
        below = longer[middle] < ends[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
        open_ = open_[low[open_] < high[open_]]
    return low


def ranks(longer: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """:func:`gallop` for all ``ends``, ascending and none above the last of ``longer``."""
    if len(ends) <= STRIDE:
        return gallop(longer, ends, np.zeros(len(ends), np.int64))
    return gallop(longer, ends, np.repeat(ranks(longer, ends[::STRIDE]), STRIDE)[:len(ends)])


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where tokens of both end together (index in a, index in b), and all pairs of tokens that overlap (a, b)."""
    if len(ends_a) > len(ends_b):
        b, a, link_b, link_a = overlaps(ends_b, ends_a)
        return a, b, link_a, link_b
    place = ranks(ends_b, ends_a)
    together = ends_b[place] == ends_a
    first = np.r_[0, (place + together)[:-1]]
    width = place - first + 1
    link_a = np.repeat(np.arange(len(ends_a)), width)
    link_b = np.arange(len(link_a)) + np.repeat(first - np.cumsum(width) + width, width)
    common = np.flatnonzero(together)
    return common, place[common], link_a, link_b


def _joined(ids: np.ndarray, last: np.ndarray) -> pa.Array:
    """Ids of each group, whose ``last`` token is given, joined by commas."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, last + 1], pa.int32()), pa.array(ids).cast(pa.string())), ",")


def align_tokens(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer (a) and a sentencepiece model (b) cover each text.

    Both encode a space and the text, without special tokens.  ``groups``
    lists the ids, for example ``12|7,8;5,6|9``: token 12 covers the same bytes as 7 and 8.
    ``n_links`` counts the pairs of an a and a b token that share bytes.  The last
    four columns are what :func:`score_links` needs.

    NULL and empty texts, and those that the tokens of either do not spell out byte
    for byte, have no tokens: zeros and an empty ``groups``.  Each row has a
    result of its own, rows without doc_id and repeated rows too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (a, spell_a), (b, spell_b) = byte_level_tokenizer(byte_level_file), piece_tokenizer(piece_file)
        piece = TaskContext.get().partitionId() << 32
        for part in chunks(batches, size=ALIGNED_AT_ONCE):
            piece += 1
            rows = np.flatnonzero(pc.fill_null(pc.binary_length(part.column("text")), 0).to_numpy(zero_copy_only=False))
            texts = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), part.column("text").take(pa.array(rows)).cast(pa.large_string()),
                                                  pa.scalar(" ", pa.large_string()))
            data, offsets = utf8(texts)
            (ids_a, first_a), (ids_b, first_b) = a.encode(texts), b.encode(texts)
            good = spell_a.agrees(ids_a, first_a, data, offsets) & spell_b.agrees(ids_b, first_b, data, offsets)
            rows, count_a, count_b = rows[good], np.diff(first_a), np.diff(first_b)
            ids_a, ids_b = ids_a[np.repeat(good, count_a)], ids_b[np.repeat(good, count_b)]
            count_a, count_b = count_a[good], count_b[good]
            # texts end together, so no group or link reaches from one into the next
            last_a, last_b, link_a, link_b = overlaps(np.cumsum(spell_a.length[ids_a]), np.cumsum(spell_b.length[ids_b]))
            text_ends = np.r_[0, np.cumsum(count_a)]
            group_ends, link_ends = np.searchsorted(last_a, text_ends), np.searchsorted(link_a, text_ends)
            pair = pa.array(ids_a[link_a].astype(np.int64) << 32 | ids_b[link_b]).dictionary_encode()
            links = pair.indices.to_numpy()
            counts = np.bincount(links, minlength=len(pair.dictionary))
            order = np.argsort(-counts)  # frequent pairs get small numbers, which take less room
            number = np.empty(len(order), np.int32)
            number[order] = np.arange(len(order))

            def column(values: np.ndarray) -> pa.Array:
                out = np.zeros(part.num_rows, np.int64)
                out[rows] = values
                return pa.array(out)

            def lists(ends: np.ndarray, values) -> pa.ListArray:
                size = np.zeros(part.num_rows, np.int64)
                size[rows] = np.diff(ends)
                return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(size)], pa.int32()), pa.array(values))

            on_first = np.repeat([0, len(order)], [1, part.num_rows])
            tables = [pa.ListArray.from_arrays(pa.array(on_first, pa.int32()), v)
                      for v in (pair.dictionary.take(pa.array(order)), pa.array(counts[order]))]
            groups = pc.binary_join_element_wise(_joined(ids_a, last_a), _joined(ids_b, last_b), "|")
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), column(count_a), column(count_b), column(np.diff(group_ends)), column(np.diff(link_ends)),
                 pc.binary_join(lists(group_ends, groups), ";"), pa.array(np.full(part.num_rows, piece)),
                 lists(link_ends, number[links]), *tables],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "piece", "links", "pairs", "counts"])

    return id_and_text(documents).mapInArrow(run, SCHEMA)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each ``pair`` of tokens (a << 32 | b) is linked in the corpus, and whether no a token has more links with its b."""
    pairs = aligned.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("count"))
    of_b = Window.partitionBy(F.expr("pair & 4294967295"))  # at most one row per a token
    return pairs.withColumn("best", F.col("count") == F.max("count").over(of_b))


def score_links(aligned: DataFrame) -> DataFrame:
    """Stored rows of :func:`align_tokens` with ``n_best`` and ``count_sum`` in place of the four columns for it.

    ``count_sum`` adds up how often the pair of each link is linked in the corpus;
    ``n_best`` counts the links whose b token is linked with no other token more often.
    """
    kept = [f for f in aligned.schema.fields if f.name not in ("piece", "links", "pairs", "counts")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", n_best long, count_sum long"
    sent = aligned.where(F.size("pairs") > 0).select("piece", F.posexplode("pairs").alias("number", "pair"))
    known = sent.join(pair_counts(aligned), "pair").select(F.col("piece").alias("of_piece"), "number", "count", "best")

    def score(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        links = texts["links"].combine_chunks()
        count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        count[pairs["number"].to_numpy()], best[pairs["number"].to_numpy()] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
        flat, ends = links.flatten().to_numpy(), np.r_[0, np.cumsum(links.value_lengths().to_numpy())]
        sums = [np.diff(np.r_[0, np.cumsum(v[flat])][ends]) for v in (best, count)]
        return pa.table({f.name: texts[f.name] for f in kept} | {"n_best": sums[0], "count_sum": sums[1]})

    return aligned.drop("pairs", "counts").groupBy("piece").cogroup(known.groupBy("of_piece")).applyInArrow(score, schema)
