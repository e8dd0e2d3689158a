"""Dense surrogate keys that do not depend on partitioning.

``row_number()`` over one global ordering would pull every row into a single
task.  Instead the rows are range-partitioned by the ordering key (Spark
samples the key to pick the ranges and places each row by binary search),
sorted within each range, and numbered by their position in it.  A range's
offset is the number of rows in all earlier ranges; the per-range counts form
a table with one row per range, which is the only thing broadcast.

The ranged rows are written to the shared scratch folder, with their range and
position, before they are counted and numbered.  That cuts the lineage, so the counts
and the positions come from the same materialised partitioning (range
boundaries are sampled afresh whenever a range exchange is recomputed), the
input is computed once, and a lost executor only costs a re-read.  Parquet files
take a fraction of the space of a checkpoint.  Ranges
split rows by the whole ordering key, so a first-column value that holds a
large share of the rows is spread over several ranges by the later columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockstar.operators.sizing import estimated_bytes
from flockstar.operators.staging import stage

_POSITION_BITS = 33  # monotonically_increasing_id = partition << 33 | position
# Estimated input bytes per key range.  The estimate of a Parquet scan is its
# compressed size, and joined rows are wider than those of the driving table,
# so one task sorts up to thirty times this much in memory.
BYTES_PER_RANGE = 16 << 20
ROWS_PER_RANGE = 1_000_000
LARGEST_ESTIMATE = 1 << 46


def range_count(df: DataFrame) -> int:
    """Number of key ranges that the data needs, one for a small input.

    Taken from the size estimate; where that is beyond belief (Spark gives the
    product of its inputs for a join, and a huge default for rows without
    statistics) the rows are counted.
    """
    size = estimated_bytes(df)
    wanted = -(-size // BYTES_PER_RANGE) if size < LARGEST_ESTIMATE else -(-df.count() // ROWS_PER_RANGE)
    return max(1, int(wanted))


def surrogate_key(df: DataFrame, order_by: list[str], name: str, start=0,
                  partitions: int | None = None, size_of: DataFrame | None = None) -> DataFrame:
    """Add ``name`` = ``start`` + position (from 1) of the row by ``order_by``.

    Ascending, NULLs first; the order must be total (the natural key).
    ``start`` is an int or a one-value Column (for example a scalar subquery
    holding the current maximum key).  ``partitions`` is the number of ranges
    (default :func:`range_count` of ``size_of``, or of ``df`` itself; pass
    the driving table of a lookup join, whose rows bound the join's, since
    Catalyst estimates a join as the product of its inputs).  Adaptive
    execution may merge small neighbouring ranges, which keeps them in order.
    """
    count = partitions or range_count(size_of if size_of is not None else df)
    ordering = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = (df.repartitionByRange(count, *ordering).sortWithinPartitions(*ordering)
                .withColumn("__range", F.spark_partition_id())
                .withColumn("__pos", F.monotonically_increasing_id()))
    staged = stage(ranged, "surrogate-keys")
    counts = staged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    local = F.col("__pos") - F.shiftleft(F.col("__range").cast("bigint"), _POSITION_BITS) + 1
    keyed = staged.join(F.broadcast(offsets), "__range")
    key = (start_col + F.col("__offset") + local).cast("bigint")
    return keyed.withColumn(name, key).select(*df.columns, name)


def max_key(df: DataFrame, key: str) -> Column:
    """The largest ``key`` in ``df`` (0 when empty) as a scalar-subquery Column."""
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()


def stable_surrogate_key(batch: DataFrame, existing: DataFrame, natural_keys: list[str],
                         name: str, null_safe: bool = False,
                         size_of: DataFrame | None = None) -> DataFrame:
    """Keys for a reload: known natural keys keep theirs, new ones follow the max.

    ``existing`` holds the stored rows (natural keys and ``name``).  New keys get
    max+1, max+2, ... in ascending natural-key order (NULLs first).
    """
    from flockstar.operators.joins import key_condition

    stored = existing.select(*[F.col(k).alias(f"__s_{k}") for k in natural_keys], F.col(name).alias("__skey"))
    cond = key_condition(batch, stored, natural_keys, [f"__s_{k}" for k in natural_keys], null_safe)
    known = batch.join(stored, cond, "inner").withColumn(name, F.col("__skey")) \
        .select(*batch.columns, name)
    fresh = batch.join(stored, cond, "left_anti")
    numbered = surrogate_key(fresh, natural_keys, name, start=max_key(existing, name), size_of=size_of)
    return known.unionByName(numbered)
