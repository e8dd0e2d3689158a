"""Keeping history: versions of keyed rows with validity dates.

A history table holds every version of each key with ``valid_from``,
``valid_to`` (NULL while current) and ``is_current``.  Merging a new snapshot
compares the tracked columns with those of the current version: an
unchanged key keeps its row, a changed key gets its current row closed and a
new version opened, a new key gets its first version, and a key missing from
the snapshot stays as it is.  Only current rows take part in the join; closed
versions pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstar.functions.dates import as_date_column
from flockstar.operators.joins import key_condition


def start_history(snapshot: DataFrame, as_of) -> DataFrame:
    """The first versions: every snapshot row, current from ``as_of``."""
    return snapshot.withColumns({"valid_from": as_date_column(as_of),
                                 "valid_to": F.lit(None).cast("date"),
                                 "is_current": F.lit(True)})


def merge_history(history: DataFrame, snapshot: DataFrame, keys: list[str], tracked: list[str],
                  as_of) -> DataFrame:
    """Add the versions that ``snapshot`` (taken on ``as_of``) opens or closes.

    A changed version is closed the day before ``as_of``.  The snapshot must
    hold one row per key; the result has the history's columns.
    """
    on = as_date_column(as_of)
    day_before = F.date_sub(on, 1)
    cols = history.columns
    current = history.where(F.col("is_current"))
    closed = history.where(~F.col("is_current"))
    incoming = snapshot.select(*[F.col(c).alias(f"__n_{c}") for c in snapshot.columns],
                               F.lit(True).alias("__n_here"))
    cond = key_condition(current, incoming, keys, [f"__n_{k}" for k in keys])
    paired = current.join(incoming, cond, "full")
    present = F.col("__n_here").isNotNull()
    had = F.col("valid_from").isNotNull()
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"__n_{c}"))
    changed = had & present & ~same
    stored = F.struct(*cols)
    closing = F.struct(*[
        (day_before.alias(c) if c == "valid_to" else F.lit(False).alias(c) if c == "is_current" else F.col(c))
        for c in cols])
    opening = F.struct(*[
        (on.alias(c) if c == "valid_from" else F.lit(None).cast("date").alias(c) if c == "valid_to"
         else F.lit(True).alias(c) if c == "is_current" else F.col(f"__n_{c}").alias(c))
        for c in cols])
    # all versions of a pair are made at once, so that the rows are shuffled and joined only once
    versions = F.when(changed, F.array(closing, opening)).when(had, F.array(stored)).when(present, F.array(opening))
    return closed.unionByName(paired.select(F.explode(versions).alias("__version")).select("__version.*"))
