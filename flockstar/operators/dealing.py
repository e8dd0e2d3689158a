"""Joins of two large tables whose whole rows are needed, without a shuffle.

A shuffle moves rows one by one, and every value of a wide row with them.  Here both
sides are written to bucketed tables in the shared scratch folder instead, column by
column and compressed, which takes a fraction of the space.  Rows whose keys
are equal lie in buckets of one number, so that Spark joins bucket by bucket.  As all
columns are written, this is for loads that store them; a measure of a few columns is
better off with an ordinary join.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstar.operators.keys import range_count
from flockstar.session import scratch_dir

_HASH = "__hash"  # the column that dealt rows have besides their own


def bucket_count(size_of: DataFrame) -> int:
    """As many buckets as ``size_of`` needs key ranges, but enough to keep all cores busy."""
    return max(range_count(size_of), size_of.sparkSession.sparkContext.defaultParallelism)


def dealt(df: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """``df`` with a hash of ``keys``, stored in buckets by it; the table leaves the catalog at once, its files stay."""
    spark, name = df.sparkSession, f"dealt_{uuid.uuid4().hex}"
    df.withColumn(_HASH, F.xxhash64(*keys)).write.bucketBy(buckets, _HASH).saveAsTable(
        name, format="parquet", path=scratch_dir(spark, "dealt"), compression="zstd")
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def dealt_join(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str], how: str,
               size_of: DataFrame, null_safe: bool = False) -> DataFrame:
    """Join by equal keys; the sides share no column name.  With ``null_safe`` NULL matches NULL.

    Otherwise rows with a NULL key match nothing, and an inner join leaves them out before they are written.
    """
    if how == "inner" and not null_safe:
        left, right = left.dropna(subset=left_keys), right.dropna(subset=right_keys)
    if [left.schema[x].dataType for x in left_keys] != [right.schema[y].dataType for y in right_keys]:  # equal values would differ in hash
        return left.join(right, reduce(and_, [F.col(x).eqNullSafe(F.col(y)) if null_safe else F.col(x) == F.col(y) for x, y in zip(left_keys, right_keys)]), how)
    buckets = bucket_count(size_of)
    return join_dealt(dealt(left, left_keys, buckets), dealt(right, right_keys, buckets), left_keys, right_keys, how, null_safe).drop(_HASH)


def join_dealt(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str], how: str, null_safe: bool = False) -> DataFrame:
    """Join two results of :func:`dealt` with as many buckets and keys of the same types; the left side's hash stays."""
    right = right.withColumnRenamed(_HASH, "__hash2")
    equal = [F.col(x).eqNullSafe(F.col(y)) if null_safe else F.coalesce(F.col(x) == F.col(y), F.lit(False)) for x, y in zip(left_keys, right_keys)]
    # Different keys may share a hash.  As plain equalities the keys would count as
    # join keys of their own, by which the buckets are not dealt out.
    return left.join(right, (F.col(_HASH) == F.col("__hash2")) & F.least(F.lit(True), *equal), how).drop("__hash2")
