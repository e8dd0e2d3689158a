"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds the polynomial hash of each of its prefixes.  The
hash of any span follows from two entries, so spans are compared without
reading them, and the longest common extension of two places is found by binary
search.  A fingerprint is the hash of the whole text and, of the hashes of all
its short spans, the least in each of 64 classes: texts that share many spans
share many of these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockstar.llm.staging import id_and_text, stage
from flockstar.llm.text_arrays import chunks

#: Primes below 2**31, so that products fit 64 bits; two of them make collisions unlikely.
PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)
SPAN = 12
CLASSES = 64

_powers: dict[tuple[int, int], np.ndarray] = {}


def powers(k: int, sign: int, size: int) -> np.ndarray:
    """The first ``size`` powers of base ``k``, or of its inverse if ``sign`` is -1, modulo its prime."""
    prime = PRIMES[k]
    base = pow(BASES[k], sign, prime)
    known = _powers.get((k, sign), np.ones(1, np.uint64))
    while len(known) < size:
        known = np.concatenate([known, known * np.uint64(int(known[-1]) * base % prime) % np.uint64(prime)])
    _powers[k, sign] = known
    return known[:size]


class Prefixes:
    """The prefix hashes of a text's code points."""

    def __init__(self, text: str):
        self.points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
        self.size = len(self.points)
        # values are below 2**31, so sums of up to 2**33 of them fit 64 bits
        self.sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.points * powers(k, 1, self.size) % np.uint64(p)) % np.uint64(p)])
                     for k, p in enumerate(PRIMES)]

    def span(self, k: int, start, length):
        """The hash of spans modulo prime ``k``; it does not depend on where a span starts."""
        p = np.uint64(PRIMES[k])
        return (self.sums[k][start + length] + p - self.sums[k][start]) % p * powers(k, -1, self.size + 1)[start] % p

    def whole(self) -> int:
        return int(self.sums[0][-1]) << 31 | int(self.sums[1][-1])


def same_span(a: Prefixes, i: int, b: Prefixes, j: int, length: int) -> bool:
    """Whether ``length`` characters from ``i`` in one text and from ``j`` in another are equal."""
    if i + length > a.size or j + length > b.size:
        return False
    return all(a.span(k, i, length) == b.span(k, j, length) for k in range(len(PRIMES)))


def common_extension(a: Prefixes, i: int, b: Prefixes, j: int) -> int:
    """How many characters from ``i`` and ``j`` on are equal."""
    low, high = 0, min(a.size - i, b.size - j)
    while low < high:
        middle = (low + high + 1) // 2
        if same_span(a, i, b, j, middle):
            low = middle
        else:
            high = middle - 1
    return low


def sketch(prefixes: Prefixes) -> np.ndarray:
    """The least span hash of each class; a text shorter than a span is one span."""
    out = np.full(CLASSES, 0xFFFF, np.uint16)
    if prefixes.size:
        length = min(SPAN, prefixes.size)
        start = np.arange(prefixes.size - length + 1)
        spans = prefixes.span(0, start, length) << np.uint64(31) | prefixes.span(1, start, length)
        spans = spans * np.uint64(0x9E3779B97F4A7C15)
        spans ^= spans >> np.uint64(32)
        spans *= np.uint64(0xD6E8FEB86659FD93)
        kind = (spans >> np.uint64(58)).astype(np.int64)
        least = np.full(CLASSES, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(least, kind, spans & np.uint64((1 << 58) - 1))
        held = least < np.iinfo(np.uint64).max
        # the low bits tell spans apart; the value that marks an empty class is left free
        out[held] = (least[held] % np.uint64(0xFFFF)).astype(np.uint16)
    return np.concatenate([np.frombuffer(prefixes.whole().to_bytes(8, "big"), ">u2").astype(np.uint16), out])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of their spans that two texts have in common, 0 to 1; 1 only if the whole texts' hashes are equal."""
    if (a[:4] == b[:4]).all():
        return 1.0
    x, y = a[4:], b[4:]
    used = (x != 0xFFFF) | (y != 0xFFFF)
    same = float(((x == y) & used).sum() / max(1, used.sum()))  # of the spans of either text
    return 2 * same / (1 + same) * 0.999


def as_text(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u2").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u2").astype(np.uint16)


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``fingerprint`` of every row; a NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()),
                                              pa.array([as_text(sketch(Prefixes(t))) for t in texts])], ["doc_id", "n_chars", "fingerprint"])

    return id_and_text(documents).mapInArrow(run, "doc_id long, n_chars long, fingerprint string")


def _read(text: str) -> tuple[str, Prefixes, np.ndarray]:
    prefixes = Prefixes(text)
    return text, prefixes, sketch(prefixes)


def _compared(doc_id: int | None, text: str, prefixes: Prefixes, own: np.ndarray, following: str, next_prefixes: Prefixes, other: np.ndarray) -> dict:
    """A document beside its edited text, whose last third is replaced by the start of the following document."""
    share = len(text) // 3
    edited, edited_prefixes, changed = _read(text[:len(text) - share] + following[:share])
    return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(), "fingerprint": as_text(own),
            "edited_fingerprint": as_text(changed), "near_edited": likeness(own, changed), "near_next": likeness(own, other),
            "same_start_edited": common_extension(prefixes, 0, edited_prefixes, 0), "same_start_next": common_extension(prefixes, 0, next_prefixes, 0)}


COMPARISON = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double, same_start_edited long, same_start_next long")


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """How alike each document's fingerprint is to that of an edited copy and of the next document.

    ``same_start_edited`` and ``same_start_next`` are how many characters from
    the start on are the same in both texts.

    Documents follow each other by descending doc_id, the first after the last.
    A NULL text counts as empty; rows without doc_id come last; rows that share
    a doc_id follow each other by text.

    Documents are sorted in ranges.  Each range compares its neighbours and puts
    out its first and last document, which are then compared across ranges.
    """
    arrow = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *[(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")],
                       ("near_edited", pa.float64()), ("near_next", pa.float64()), ("same_start_edited", pa.int64()), ("same_start_next", pa.int64())])
    edges = pa.schema([*arrow, ("part", pa.int32()), ("first", pa.string()), ("last", pa.string())])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), None
        for batch in chunks(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                here = doc_id, *_read(text or "")
                rows.append(_compared(*before, *here[1:]) if before else {"part": part, "first": here[1]})
                before = here
            yield pa.RecordBatch.from_pylist(rows, edges)
        if before:
            yield pa.RecordBatch.from_pylist([{"part": part, "doc_id": before[0], "last": before[1]}], edges)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_compared(r["doc_id"], *_read(r["last"]), *_read(r["first"]))
                                              for r in batch.to_pylist()], arrow)

    order = [F.desc("doc_id"), F.asc("text")]
    ordered = id_and_text(documents).repartitionByRange(order[0]).sortWithinPartitions(*order)
    found = stage(ordered.mapInArrow(neighbours, COMPARISON + ", part int, first string, last string"), "fingerprint-neighbours")
    # one small row per range that has documents
    parts = found.where("first is not null").select("part")
    following = parts.select("part", F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy())).alias("next"))
    last = found.where("last is not null").select("part", "doc_id", "last").join(following, "part")
    first = found.where("first is not null").select(F.col("part").alias("next"), "first")
    joints = last.join(first, "next").select("doc_id", "last", "first").mapInArrow(across, COMPARISON)
    return found.where("part is null").drop("part", "first", "last").union(joints)
