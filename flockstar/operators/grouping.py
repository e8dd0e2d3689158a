"""Set and grouping operators: stacking, de-duplication, first row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping repeats; missing columns are NULL."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct combination of ``columns`` (NULLs equal each other)."""
    return (df.select(*columns) if columns else df).distinct()


def first_by_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Keep, per key, the row that comes first by ``order_by`` (ascending).

    Expressed as ``min_by`` in a grouped aggregation rather than a window, so a
    key holding a large share of the rows is reduced map-side before the
    shuffle instead of being sorted in one task.  The order must be total.
    """
    payload = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*payload), F.struct(*order_by)).alias("__row"))
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in payload]).select(*df.columns)


def latest_by_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Keep, per key, the row that comes last by ``order_by`` (see first_by_key)."""
    payload = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), F.struct(*order_by)).alias("__row"))
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in payload]).select(*df.columns)
