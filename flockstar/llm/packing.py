"""Packing of tokenized documents into training sequences of fixed capacity.

Best-two-fit: each sequence is filled greedily with the longest pieces that
fit.  If a gap is left, its smallest piece is taken out when two unpacked
pieces together fill the larger gap more tightly.

Pieces are dealt at random into groups of bounded size that are packed
independently, so no task sees the whole corpus; a group wastes at most about
one sequence.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstar.llm.cached_tokens import tokenizer
from flockstar.llm.staging import id_and_text, stage
from flockstar.llm.text_arrays import chunks

CAPACITY = 2048
END_ID = 0
#: Pieces packed together by one task, on average.
GROUP_SIZE = 25_000


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``sequence`` and ``offset`` of each piece; all lengths are 1 to ``capacity``."""
    stock = np.bincount(lengths, minlength=capacity + 1)  # unpacked pieces of each length
    # longest[n]: the longest unpacked length up to n, 0 if none
    longest = np.maximum.accumulate(np.where(stock > 0, np.arange(capacity + 1), 0))

    def take(n: int) -> None:
        stock[n] -= 1
        if not stock[n]:
            after = longest[n:]
            after[:np.searchsorted(after, n, "right")] = longest[n - 1]

    def put_back(n: int) -> None:
        stock[n] += 1
        after = longest[n:]
        after[:np.searchsorted(after, n)] = n

    packed: list[list[int]] = []  # the lengths in each sequence
    while longest[capacity]:
        gap, held = capacity, []
        while gap and (n := int(longest[gap])):
            take(n)
            held.append(n)
            gap -= n
        if gap and longest[capacity]:
            # for each length a the longest b that fits beside it once the smallest piece is out
            room = gap + held[-1]
            a = np.flatnonzero(stock[:room // 2 + 1])
            b = longest[room - a]
            a, b = a[ok := (b > a) | (b == a) & (stock[a] > 1)], b[ok]
            if len(a) and a[k := int(np.argmax(a + b))] + b[k] > held[-1]:
                take(int(a[k]))
                take(int(b[k]))
                put_back(held.pop())
                held += [int(b[k]), int(a[k])]
        packed.append(held)
    each = np.concatenate([np.zeros(0, np.int64), *packed]).astype(np.int64)
    in_sequence = np.repeat(np.arange(len(packed)), [len(h) for h in packed]).astype(np.int64)
    before = np.cumsum(each) - each
    begin = before[np.flatnonzero(np.diff(in_sequence, prepend=-1))] if len(each) else before
    sequence, offset = np.empty_like(each), np.empty_like(each)
    pieces, places = np.argsort(lengths, kind="stable"), np.argsort(each, kind="stable")
    sequence[pieces], offset[pieces] = in_sequence[places], (before - begin[in_sequence])[places]
    return sequence, offset


PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                     with_ids: bool = False) -> DataFrame:
    """Each document's ids and a final ``end_id``, whole if they fit the capacity, else cut into pieces of that size.

    ``start`` counts the document's ids before the piece.  ``with_ids`` adds the ids themselves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_file)
        for part in chunks(batches):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.ids(part.column("text"))):
                ids = np.append(ids, np.uint32(end_id))
                for k, at in enumerate(range(0, len(ids), capacity)):
                    piece = ids[at:at + capacity]
                    rows.append((doc_id, k, at, len(piece), zlib.crc32(piece.tobytes()), *([piece] if with_ids else [])))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names[:len(rows[0])])

    return id_and_text(documents).mapInArrow(run, PIECE + (", ids array<int>" if with_ids else ""))


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Where each piece of each document goes: ``sequence_id`` and ``offset`` beside the columns of the piece.

    Sequences are gapless from offset 0.  A NULL or empty text is one piece that
    holds ``end_id`` alone; repeated rows and rows without doc_id are packed like any other.
    """
    pieces = stage(tokenized_pieces(documents, tokenizer_file, capacity, end_id), "packing-pieces")
    groups = max(1, math.ceil(pieces.count() / GROUP_SIZE))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], kind="stable")  # whatever order the shuffle brought
        sequence, offset = pack_lengths(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=sequence + (rows["part"].to_numpy(np.int64) << 32), offset=offset).drop(columns="part")

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("int"))
    return dealt.repartition(groups, "part").groupBy("part").applyInPandas(pack, PIECE + ", sequence_id long, offset long")


def sequences(documents: DataFrame, placed: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``sequence_id`` and the ``ids`` of each packed sequence, for documents with distinct ids."""
    pieces = tokenized_pieces(documents, tokenizer_file, capacity, end_id, with_ids=True).select("doc_id", "piece", "ids")
    held = placed.join(pieces, ["doc_id", "piece"]).groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("held"))
    return held.select("sequence_id", F.flatten("held.ids").alias("ids"))
