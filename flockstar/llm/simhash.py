"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in a few bits are linked, and linked documents form groups.

Fingerprints are compared through a hierarchical index in Gray order.  Two
fingerprints that differ in at most d bits agree on at least one of d + 1
bit blocks, so each is filed once per block, turned so that the block leads.
Sorted by Gray rank, neighbours differ in few bits: runs of neighbours become
nodes that hold the bits all their members share, runs of nodes become upper
nodes.  A search goes down pairs of nodes and drops a pair, with all members
below it, once the shared bits differ in more than d places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstar.operators.components import components
from flockstar.llm.staging import id_and_text, stage
from flockstar.llm.text_arrays import chunks, words_of

BITS = 64
FAN_OUT = 8
#: Node pairs looked at together; bounds the memory of a search.
PAIRS_AT_ONCE = 1 << 14
SEED = 42
#: Each byte's bits as eight counters of one byte each.
_COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8")[:, 0]

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[[0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0x20


def text_fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """The SimHash of each text: a bit is set if it is set in over half of the shingles' hashes."""
    words = words_of(column)
    count = np.diff(words.first)
    out = np.zeros(len(count), np.uint64)
    if not len(words.start):
        return out
    # one space between words, A-Z in lower case
    keep = np.zeros(len(words.data) + 1, np.int8)
    keep[words.start] += 1
    keep[words.end] -= 1
    keep = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
    spaced = np.zeros(len(words.start), np.int64)
    inner = words.place() > 0
    spaced[inner] = 1
    keep[words.start[inner] - 1] = True
    plain = _PLAIN[words.data[keep]].tobytes()
    length = words.end - words.start
    end = np.cumsum(length + spaced)
    start = end - length

    here = count > 0
    shingles = np.where(here, np.maximum(count - shingle + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(shingles)])
    place = np.arange(first[-1]) - np.repeat(first[:-1], shingles) + np.repeat(words.first[:-1], shingles)
    last = np.minimum(place + shingle, np.repeat(words.first[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(plain[a:b], SEED) for a, b in zip(start[place].tolist(), end[last].tolist())], np.uint64)
    where = np.flatnonzero(here)
    # one-byte counters hold 255 hashes, so longer texts are counted in pieces
    begin = np.flatnonzero((np.arange(first[-1]) - np.repeat(first[:-1], shingles)) % 255 == 0)
    pieces = np.searchsorted(begin, first[where])
    hash_bytes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.empty((len(where), BITS), np.int64)
    for k in range(8):
        counts = np.add.reduceat(_COUNTERS[hash_bytes[:, k]], begin).view(np.uint8).reshape(-1, 8)
        ones[:, 8 * k:8 * k + 8] = np.add.reduceat(counts, pieces, axis=0, dtype=np.int64)
    over = 2 * ones > shingles[where, None]
    out[where] = np.packbits(over, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of every row; without words it is zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            prints = text_fingerprints(part.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    return id_and_text(documents).mapInArrow(run, "doc_id long, fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the trees of ``a[i]`` and ``b[i]``; afterwards every entry of ``root`` is its tree's least member."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def near_roots(values: np.ndarray, bucket: np.ndarray, distance: int) -> np.ndarray:
    """For each value the index of the least member of its group of linked values.

    ``values`` are in Gray order within each ``bucket``, whose rows are
    adjacent; only values of one bucket are compared.
    """
    n = len(values)
    root = np.arange(n)
    edge = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if n else np.zeros(0, int)
    # levels[0] are the values; each level has the nodes' first child, and the bits that all members have set or clear
    levels = [(np.arange(n + 1), values, ~values)]
    tops = edge
    while len(tops) < len(levels[-1][1]):
        size = len(levels[-1][1])
        in_bucket = np.arange(size) - np.repeat(tops, np.diff(np.r_[tops, size]))
        first = np.flatnonzero(in_bucket % FAN_OUT == 0)
        _, ones, zeros = levels[-1]
        levels.append((np.r_[first, size], np.bitwise_and.reduceat(ones, first), np.bitwise_and.reduceat(zeros, first)))
        tops = np.searchsorted(first, tops)
    work = [(len(levels) - 1, tops, tops)] if n else []
    while work:
        level, a, b = work.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            work += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        _, ones, zeros = levels[level]
        apart = np.bitwise_count(ones[a] & zeros[b] | zeros[a] & ones[b])
        near = apart <= distance
        a, b = a[near], b[near]
        if level == 0:
            _join(root, a, b)
            continue
        child = levels[level][0]
        wide, high = np.diff(child)[a], np.diff(child)[b]
        pair = np.repeat(np.arange(len(a)), wide * high)
        k = np.arange(len(pair)) - np.repeat(np.cumsum(wide * high) - wide * high, wide * high)
        below_a, below_b = child[a][pair] + k // high[pair], child[b][pair] + k % high[pair]
        once = below_a < below_b if level == 1 else below_a <= below_b
        below_a, below_b = below_a[once], below_b[once]
        if level == 1:  # values already in one group need no second look
            new = root[below_a] != root[below_b]
            below_a, below_b = below_a[new], below_b[new]
        if len(below_a):
            work.append((level - 1, below_a, below_b))
    return root


def linked(prints: DataFrame, distance: int) -> DataFrame:
    """Edges ``fingerprint``, ``near`` that connect all distinct fingerprints at most ``distance`` bits apart.

    In each bucket a group of linked fingerprints is returned as a star around
    its first member, never as all its pairs.
    """
    blocks = distance + 1
    edges = [BITS * k // blocks for k in range(blocks + 1)]

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = batch.column(0).to_numpy().view(np.uint64)
            for k, (low, high) in enumerate(zip(edges, edges[1:])):
                turned = value << np.uint64(BITS - high) | (value >> np.uint64(high) if high < BITS else np.uint64(0))
                rank = gray_rank(turned)
                top = (turned >> np.uint64(BITS - high + low)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(top * blocks + k), pa.array((rank ^ np.uint64(1 << 63)).view(np.int64)),
                                                  pa.array(value.view(np.int64))], ["bucket", "rank", "fingerprint"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(bucket, value):
            root = near_roots(value.view(np.uint64), bucket, distance)
            at = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(value[at]), pa.array(value[root[at]])], ["fingerprint", "near"])

        bucket = value = np.zeros(0, np.int64)
        for batch in batches:  # the last bucket of a batch may go on in the next one
            bucket = np.r_[bucket, batch.column(0).to_numpy()]
            value = np.r_[value, batch.column(2).to_numpy()]
            cut = np.searchsorted(bucket, bucket[-1]) if len(bucket) else 0
            if cut:
                yield found(bucket[:cut], value[:cut])
                bucket, value = bucket[cut:], value[cut:]
        if len(bucket):
            yield found(bucket, value)

    filed = prints.select("fingerprint").mapInArrow(file, "bucket long, rank long, fingerprint long")
    return filed.repartition("bucket").sortWithinPartitions("bucket", "rank").mapInArrow(
        search, "fingerprint long, near long").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the least doc_id of the group, for every input row.
    A NULL or wordless text has fingerprint zero and is linked like any other;
    a row without doc_id gets its group's least doc_id, or NULL if it has none;
    repeated rows are returned as often as they occur.
    """
    prints = stage(fingerprints(documents, shingle), "simhash-fingerprints")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    groups = components(linked(distinct, distance), "simhash-components").withColumnRenamed("node", "fingerprint")
    member = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = member.groupBy("component").agg(F.min("least").alias("component_id"))
    of_print = member.join(least, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
