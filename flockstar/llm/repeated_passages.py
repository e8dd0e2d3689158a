"""Removal of passages that repeat across or within documents.

A passage is a window of 20 consecutive words; a word goes if a window that
covers it also starts earlier in the corpus.  Hashing every window would
shuffle a row per word, so a difference cover thins them out.  Modulo 13 the
places {0, 1, 3, 9} have every difference, so whatever the offset between two
equal windows, both hold an equal run of 8 words (an anchor) at such a place.
Only anchors are compared across the corpus.  Where one repeats, it is extended
to the windows around it, and these are confirmed by a 96-bit hash of all their
words.  A document that is an exact copy of an earlier one is one long repeat and
is settled by a hash of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flockstar.llm.staging import REST, id_and_text, packed, unpacked
from flockstar.llm.text_arrays import SEPARATOR, Words, chunks, int64, mix, window_hashes, word_hashes, words_of

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
#: Bytes of text searched and cut together; a worker takes about 50 times as much memory for arrays.
SEARCHED_AT_ONCE = 2 << 20
CUT_AT_ONCE = 1 << 20

_IN_COVER = np.isin(np.arange(PERIOD), COVER)


def _alone(*columns: np.ndarray) -> np.ndarray:
    """Keys for rows that need no partner: spread evenly and, but for chance, not shared."""
    key = np.zeros(len(columns[0]), np.uint64)
    for c in columns:
        key = mix(key + c.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D))
    return key


def anchor_rows(ids: np.ndarray, words: Words) -> tuple[np.ndarray, ...]:
    """Anchors as ``key``, ``doc_id``, ``place`` and ``known`` (it repeats within these documents).

    Of anchors that repeat here only the first keeps its key, so a passage that
    a third of the corpus shares sends few rows to the task of its key.
    """
    place, size = words.place(), np.repeat(np.diff(words.first), np.diff(words.first))
    at = np.flatnonzero(_IN_COVER[place % PERIOD] & (place + ANCHOR <= size) & (size >= WINDOW))
    key = window_hashes(word_hashes(words), ANCHOR)[at]
    doc_id, place = ids[words.document()[at]], place[at]
    _, first, group, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    known, rest = count[group] > 1, first[group] != np.arange(len(key))
    key[rest] = _alone(doc_id[rest], place[rest])
    return key.view(np.int64), doc_id, place, known


def window_rows(ids: np.ndarray, words: Words, anchors: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """The windows around repeated anchors as ``key``, ``check``, ``doc_id``, ``place`` and ``run``.

    Documents are in ascending order of ``ids``.  Windows that also start
    earlier within these documents are known to repeat; a row stands for a
    ``run`` of them.  Where ``run`` is 0 the row is one window to be compared.
    """
    total, count = len(words.start), np.diff(words.first)
    near = np.zeros(total + 1, np.int64)
    hit = np.concatenate([np.zeros(0, np.int64), *[a[a < n] + f for a, n, f in zip(anchors, count, words.first)]])
    begin = np.maximum(hit - PERIOD + 1, words.first[np.searchsorted(words.first, hit, "right") - 1])
    np.add.at(near, begin, 1)
    np.add.at(near, hit + 1, -1)
    place, size = words.place(), np.repeat(count, count)
    at = np.flatnonzero((np.cumsum(near[:-1]) > 0) & (place + WINDOW <= size))
    key = window_hashes(word_hashes(words), WINDOW)[at]
    check = (window_hashes(word_hashes(words, 1), WINDOW)[at] >> np.uint64(32)).astype(np.int64)
    doc_id, place = ids[words.document()[at]], place[at]
    order = np.lexsort((place, doc_id, check, key))
    fresh = np.ones(len(at), bool)
    fresh[1:] = (key[order][1:] != key[order][:-1]) | (check[order][1:] != check[order][:-1])
    head = np.empty(len(at), np.int64)
    head[order] = order[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
    known = (doc_id[head] != doc_id) | (place[head] != place)
    begins = np.ones(len(at), bool)
    begins[1:] = ~known[1:] | ~known[:-1] | (at[1:] != at[:-1] + 1) | (doc_id[1:] != doc_id[:-1])
    first = np.flatnonzero(begins)
    run = np.where(known[first], np.diff(np.append(first, len(at))), 0)
    key, check, doc_id, place, known = key[first], check[first], doc_id[first], place[first], known[first]
    key[known] = _alone(doc_id[known], place[known])
    return key.view(np.int64), check, doc_id, place, run


def removed_words(words: Words, repeats: list[np.ndarray]) -> np.ndarray:
    """Whether each word is covered; ``repeats`` has for each document pairs of first window and number of windows."""
    change = np.zeros(len(words.start) + 1, np.int64)
    for pairs, first, end in zip(repeats, words.first, words.first[1:]):
        if len(pairs) and end - first >= WINDOW:
            np.add.at(change, np.minimum(first + pairs[:, 0], end), 1)
            np.add.at(change, np.minimum(first + pairs[:, 0] + pairs[:, 1] + WINDOW - 1, end), -1)
    return np.cumsum(change[:-1]) > 0


def joined_words(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each document joined by one space."""
    start, end, doc = words.start[keep], words.end[keep], words.document()[keep]
    inner = np.r_[False, doc[1:] == doc[:-1]] if len(doc) else np.zeros(0, bool)
    # room for a space is made before every word; the bytes come from one gather over the data and a space behind it
    length = end - start + inner
    offsets = np.r_[0, np.cumsum(length)]
    source = np.arange(offsets[-1]) + np.repeat(start - inner - offsets[:-1], length)
    out = np.append(words.data, np.uint8(0x20))[source]
    out[offsets[:-1][inner]] = 0x20
    first = np.searchsorted(doc, np.arange(len(words.first)))
    return pa.Array.from_buffers(pa.large_string(), len(words.first) - 1,
                                 [None, pa.py_buffer(offsets[first].astype(np.int64)), pa.py_buffer(out)]).cast(pa.string())


def _lists(column: pa.Array, width: int = 1) -> list[np.ndarray]:
    """A column of lists of integers as arrays; NULL counts as empty."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(np.nan_to_num(np.asarray(column.value_lengths().to_numpy(zero_copy_only=False), float))).astype(int)
    parts = np.split(flat, ends[:-1])
    return parts if width == 1 else [p.reshape(-1, width) for p in parts]


def remove_repeated_passages(documents: DataFrame, keep_layout: bool = False) -> DataFrame:
    """Remove every word covered by a 20-word window that also starts earlier.

    Earlier means a smaller doc_id, or the same document and an earlier word.
    Windows are judged on the input.  Returns the input's columns with ``text``
    replaced by the kept words joined by one space, and ``n_words`` and
    ``n_removed``.  With ``keep_layout`` a text that loses nothing stays as it is.

    A NULL text has no words and becomes empty (stays NULL with ``keep_layout``).
    Rows without doc_id lose nothing and make no window repeat.  Rows that share
    a doc_id count as one document, so copies of a row do not remove each other.
    Other columns may have any name but ``n_words`` and ``n_removed``.
    """
    columns = documents.columns
    key = F.coalesce("doc_id", F.xxhash64("text"), F.lit(0)).alias("_key")
    # one shuffle of the texts, by a key that is never NULL, serves the three passes over them
    rows = packed(documents).select("*", key).repartition("_key")

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, size=SEARCHED_AT_ONCE):
            part = part.filter(part.column("doc_id").is_valid())
            if part.num_rows:
                key, doc_id, place, known = anchor_rows(int64(part.column("doc_id")), words_of(part.column("text")))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc_id), pa.array((2 * place + known).astype(np.int32))], ["key", "doc_id", "place"])

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, size=SEARCHED_AT_ONCE):
            part = part.filter(part.column("doc_id").is_valid())
            part = part.take(pa.array(np.argsort(int64(part.column("doc_id")), kind="stable")))
            if part.num_rows:
                key, check, doc_id, place, run = window_rows(int64(part.column("doc_id")), words_of(part.column("text")), _lists(part.column("places")))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc_id), pa.array(np.where(run, run, check) << 32 | 2 * place | (run > 0))],
                                                 ["key", "doc_id", "detail"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, size=CUT_AT_ONCE):
            words = words_of(part.column("text"))
            repeats = pc.if_else(part.column("doc_id").is_valid(), part.column("repeats"), None)
            gone = removed_words(words, _lists(repeats, 2))
            removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
            text = joined_words(words, ~gone)
            if keep_layout:
                text = pc.if_else(pa.array(removed == 0), part.column("text"), text)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), text, part.column(REST), pa.array(np.diff(words.first)),
                                              pa.array(removed)], ["doc_id", "text", REST, "n_words", "n_removed"])

    # exact copies: all but the one of least doc_id
    digests = id_and_text(documents).where("doc_id is not null and text is not null").select("doc_id", F.md5("text").alias("digest"))
    earliest = digests.groupBy("digest").agg(F.min("doc_id").alias("earliest"))
    copies = digests.join(earliest, "digest").where("doc_id > earliest").select(F.col("doc_id").alias("_key")).distinct()

    originals = rows.join(copies.withColumn("copy", F.lit(True)), "_key", "left").where("copy is null").drop("copy")
    anchors = originals.mapInArrow(find_anchors, "key long, doc_id long, place int")
    repeated = anchors.withColumn("rows", F.count("*").over(Window.partitionBy("key"))).where("rows > 1 or place % 2 = 1")
    places = repeated.groupBy(F.col("doc_id").alias("_key")).agg(F.collect_list(F.expr("place div 2")).alias("places"))
    windows = rows.join(places, "_key").mapInArrow(find_windows, "key long, doc_id long, detail long").repartition("key").select(
        "key", "doc_id", F.expr("detail % 2 != 0").alias("known"), F.shiftright("detail", 32).alias("check"), F.expr("(detail & 4294967295) div 2").alias("place"))
    here = F.struct("doc_id", "place")
    later = windows.withColumn("first", F.min(here).over(Window.partitionBy("key", "check"))).where(F.col("known") | (here > F.col("first")))
    runs = later.select(F.col("doc_id").alias("_key"), F.array("place", F.when(F.col("known"), F.col("check")).otherwise(1)).alias("run"))
    whole = copies.select("_key", F.array(F.lit(0).cast("long"), F.lit(1 << 40)).alias("run"))
    repeats = runs.union(whole).groupBy("_key").agg(F.flatten(F.collect_list("run")).alias("repeats"))
    schema = StructType([*rows.schema.fields[:3], StructField("n_words", LongType()), StructField("n_removed", LongType())])
    result = rows.join(repeats, "_key", "left").mapInArrow(cut, schema)
    return unpacked(result, columns, n_words=F.col("n_words"), n_removed=F.col("n_removed"))
