"""Token ids of a corpus in compressed files that can be read at any place.

Documents are stored in ascending order of doc_id, in blocks.  Each block is
compressed by a Re-Pair grammar: the most frequent pairs of adjacent ids are
replaced by new symbols, again and again, until that saves little.  A block
keeps the pair that each new symbol stands for and how many ids it expands to,
so any span of ids is decoded from the few symbols that cover it.

The files are Parquet with one row per block, written and committed by Spark:

* ``first_id``, ``block``: order of the blocks;
* ``doc_ids``, ``n_tokens``: the documents of the block and their numbers of ids;
* ``terminals``: symbols below this are ids; ``width``: bytes per symbol;
* ``left``, ``right``, ``expands``: the pair and the length of each new symbol;
* ``body``: the block's symbols, little-endian.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flockstar.llm.cached_tokens import tokenizer
from flockstar.llm.staging import id_and_text
from flockstar.llm.text_arrays import chunks

END_ID = 2
BLOCK_TOKENS = 1 << 20
#: A pair must occur this often in a block to get a symbol.
LEAST_COUNT = 24
#: Replacement goes on while a round shortens the block by at least this share.
LEAST_GAIN = 0.02

BLOCK = ("first_id long, block int, doc_ids array<long>, n_tokens array<int>, terminals int, width int, "
         "left binary, right binary, expands binary, body binary")


def compress(ids: np.ndarray) -> dict:
    """The grammar and the remaining symbols of a block of ids."""
    terminals = int(ids.max(initial=0)) + 1
    symbols, left, right = ids.astype(np.uint32), np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    expands = np.zeros(0, np.uint32)
    while len(symbols) > 1:
        a, b = symbols[:-1], symbols[1:]
        # pairs are counted by a short hash first; only those in full buckets are counted exactly
        bucket = (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77)) >> np.uint32(12)
        at = np.flatnonzero((np.bincount(bucket, minlength=1 << 20) >= LEAST_COUNT)[bucket])
        which, pairs = pd.factorize(a[at].astype(np.uint64) << np.uint64(32) | b[at])
        count = np.bincount(which, minlength=len(pairs))
        often = np.flatnonzero(count >= LEAST_COUNT)
        if terminals < 1 << 16:  # as long as symbols fit two bytes, the most frequent pairs only
            often = often[np.argsort(-count[often], kind="stable")[:(1 << 16) - terminals - len(left)]]
        rule = np.full(len(pairs), -1)
        rule[often] = np.arange(len(often))
        at, which = at[rule[which] >= 0], rule[which][rule[which] >= 0]
        # pairs that overlap: every other one of a chain
        head = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        free = (np.arange(len(at)) - np.repeat(head, np.diff(np.r_[head, len(at)]))) % 2 == 0
        at, which = at[free], which[free]
        if len(at) < LEAST_GAIN * len(symbols):
            break
        length = np.r_[np.ones(terminals, np.uint32), expands]
        first, second = (pairs[often] >> np.uint64(32)).astype(np.uint32), pairs[often].astype(np.uint32)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols[at] = terminals + len(left) + which
        symbols = symbols[keep]
        left, right, expands = np.r_[left, first], np.r_[right, second], np.r_[expands, length[first] + length[second]]
    width = 2 if terminals + len(left) <= 1 << 16 else 4
    return {"terminals": terminals, "width": width, "body": symbols.astype(f"<u{width}").tobytes(),
            "left": left.astype(f"<u{width}").tobytes(), "right": right.astype(f"<u{width}").tobytes(), "expands": expands.astype("<u4").tobytes()}


def decompress(block: dict, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids ``start`` to ``stop`` of a block; only symbols that cover them are expanded."""
    kind, terminals = f"<u{block['width']}", block["terminals"]
    symbols = np.frombuffer(block["body"], kind).astype(np.int64)
    left, right = np.frombuffer(block["left"], kind), np.frombuffer(block["right"], kind)
    skip = 0
    if start or stop is not None:
        ends = np.cumsum(np.r_[np.ones(terminals, np.int64), np.frombuffer(block["expands"], "<u4")][symbols])
        stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop) + 1
        skip = start - (int(ends[low - 1]) if low else 0)
        symbols = symbols[low:high]
    while (new := symbols >= terminals).any():
        place = np.cumsum(1 + new) - 1 - new
        out = np.empty(len(symbols) + int(new.sum()), np.int64)
        out[place] = symbols
        out[place[new]], out[place[new] + 1] = left[symbols[new] - terminals], right[symbols[new] - terminals]
        symbols = out
    return symbols[skip:None if stop is None else skip + stop - start].astype("<u4")


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every text and write the ids, each document closed by ``end_id``, under ``path``.

    A NULL or empty text has ``end_id`` alone.  Repeated rows are stored as
    often as they occur; rows without doc_id come first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_file)
        doc_ids, held, size, block = [], [], 0, 0

        def closed() -> pa.RecordBatch:
            row = {"first_id": doc_ids[0], "block": block, "doc_ids": doc_ids, "n_tokens": [len(x) for x in held], **compress(np.concatenate(held))}
            return pa.RecordBatch.from_pylist([row], schema)

        for part in chunks(batches):
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.ids(part.column("text"))):
                doc_ids.append(doc_id)
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(held[-1])
                if size >= BLOCK_TOKENS:
                    yield closed()
                    doc_ids, held, size, block = [], [], 0, block + 1
        if held:
            yield closed()

    i32, i64, raw = pa.int32(), pa.int64(), pa.binary()
    schema = pa.schema([("first_id", i64), ("block", i32), ("doc_ids", pa.list_(i64)), ("n_tokens", pa.list_(i32)), ("terminals", i32),
                        ("width", i32), ("left", raw), ("right", raw), ("expands", raw), ("body", raw)])
    ordered = id_and_text(documents).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and ``ids`` of each stored document."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    # one small row per block
    sizes = blocks.select("first_id", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("size"))
    order = Window.orderBy("first_id", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("first_id").alias("id"), F.col("block").alias("number"), F.coalesce(F.sum("size").over(order), F.lit(0)).alias("start"))
    placed = blocks.join(starts, F.col("first_id").eqNullSafe(F.col("id")) & (F.col("block") == F.col("number"))).drop("id", "number")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = batch.slice(k, 1).to_pylist()[0]
                ends = np.cumsum(block["n_tokens"])
                ids = np.split(decompress(block), ends[:-1])
                columns = [pa.array(block["doc_ids"], pa.int64()), pa.array(block["start"] + np.r_[0, ends[:-1]]), pa.array([len(x) for x in ids], pa.int64()),
                           pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64()), *([pa.array(ids, pa.list_(pa.int32()))] if with_ids else [])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else ""))
