"""Join operators.

Lookups go through :func:`lookup_join_on`: a lookup side whose estimated size
is under ``spark.sql.autoBroadcastJoinThreshold`` is broadcast; a larger one is
shuffled, except for the rows whose key is hot (held by very many rows), which
are joined against a broadcast of just their lookup rows so that no single
task receives a hot key's rows.  Where a count per key is all that is needed,
the child side is aggregated first so that a hot key becomes one row before
the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockstar.operators.dealing import dealt_join
from flockstar.operators.sizing import fits_broadcast


def key_condition(left: DataFrame, right: DataFrame, left_keys, right_keys,
                  null_safe: bool = False) -> Column:
    """Equality of the key columns; with ``null_safe`` NULL matches NULL."""
    parts = [(left[a].eqNullSafe(right[b]) if null_safe else left[a] == right[b])
             for a, b in zip(left_keys, right_keys)]
    return reduce(lambda x, y: x & y, parts)


# A key is hot when this many rows hold it: more than one task should handle.
HOT_KEY_ROWS = 1_000_000
# At most this many hot keys are split out (their lookup rows are broadcast).
MAX_HOT_KEYS = 10_000
# Rows are first counted in this many groups of keys, so that the keys themselves are shuffled only where a group is large.
KEY_GROUPS = 1 << 16


def hot_keys(df: DataFrame, key: str, min_rows: int | None = None,
             limit: int = MAX_HOT_KEYS) -> list:
    """Values of ``key`` held by at least ``min_rows`` rows.

    Keys are counted in groups by their hash, which moves next to nothing; only
    the keys of groups that hold ``min_rows`` rows are counted one by one.  At most
    ``rows / min_rows`` values can qualify, and at most ``limit`` are returned.
    """
    threshold = min_rows or HOT_KEY_ROWS
    known = df.where(F.col(key).isNotNull()).select(key, F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)).alias("__group"))
    large = [r[0] for r in known.groupBy("__group").count().where(F.col("count") >= threshold).select("__group").collect()]
    if not large:
        return []
    counts = known.where(F.col("__group").isin(large)).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return [r[0] for r in counts.where(F.col("__n") >= threshold).select(key).limit(limit).collect()]


def lookup_join_on(df: DataFrame, side: DataFrame, left_key: str, side_key: str,
                   how: str = "inner", min_rows: int | None = None, hot: list | None = None,
                   whole: DataFrame | None = None) -> DataFrame:
    """Join ``df`` to a lookup ``side`` (about one row per key), safe for hot keys.

    ``hot`` holds the hot keys if they are known already.

    The side is broadcast when its estimated size allows.  Otherwise rows whose
    key is hot are joined against a broadcast of the side's rows for those keys
    (checked to be few), and the remaining rows are joined by a shuffle.

    Loads that store every column pass ``whole``, the table whose rows bound the
    result's: without hot keys the rows then go through files instead of a
    shuffle (see :mod:`flockstar.operators.dealing`).
    """
    cond = F.col(left_key) == F.col(side_key)
    if fits_broadcast(side):
        return df.join(F.broadcast(side), cond, how)
    hot = hot_keys(df, left_key, min_rows) if hot is None else hot
    if not hot and whole is not None:
        return dealt_join(df, side, [left_key], [side_key], how, whole)
    if not hot:
        return df.join(side, cond, how)
    side_hot = side.where(F.col(side_key).isin(hot))
    if side_hot.count() > 2 * MAX_HOT_KEYS:
        return df.join(side, cond, how)  # many rows per hot key: leave it to adaptive skew splitting
    is_hot = F.coalesce(F.col(left_key).isin(hot), F.lit(False))
    hot_part = df.where(is_hot).join(F.broadcast(side_hot), cond, how)
    cold_part = df.where(~is_hot).join(side.where(~F.col(side_key).isin(hot)), cond, how)
    return hot_part.unionByName(cold_part)


def lookup_join(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str,
                take: dict[str, str], whole: DataFrame | None = None) -> DataFrame:
    """Inner lookup: attach ``lookup`` columns (renamed by ``take``) by key.

    Rows whose key is NULL or has no match are dropped.
    """
    side = lookup.select(F.col(right_key).alias("__lk"),
                         *[F.col(src).alias(dst) for src, dst in take.items()])
    return lookup_join_on(df, side, left_key, "__lk", whole=whole).drop("__lk")


def surrogate_lookup(df: DataFrame, dim: DataFrame, natural_key: str, surrogate: str,
                     dim_natural_key: str | None = None, whole: DataFrame | None = None) -> DataFrame:
    """Fetch a dimension's surrogate key by natural key; unmatched rows drop."""
    return lookup_join(df, dim, natural_key, dim_natural_key or natural_key, {surrogate: surrogate}, whole)


def multiway_join(process: DataFrame, task: DataFrame, assignee: DataFrame,
                  process_cols: list[str], task_cols: list[str],
                  assignee_cols: list[str], hot_tasks: list | None = None) -> DataFrame:
    """One row per assignee row whose task exists and whose process exists.

    ``process.id`` becomes ``process_id`` and ``task.id`` becomes ``task_id``;
    other columns keep their names.  Unassigned tasks and unmatched rows give
    no row; repeated assignee rows stay repeated.  Tasks and processes are joined
    first, so that hot keys are counted in a stored table and not in a join.
    ``hot_tasks`` are the hot keys of the assignee rows, if known already.
    """
    p = process.select(F.col("id").alias("process_id"), *process_cols)
    t = task.select(F.col("id").alias("task_id"), F.col("process_id").alias("__tp"), *task_cols)
    a = assignee.select(F.col("task_id").alias("__at"), *assignee_cols)
    of_process = lookup_join_on(t, p, "__tp", "process_id")
    joined = lookup_join_on(a, of_process, "__at", "task_id", hot=hot_tasks)
    return joined.select("task_id", *task_cols, *assignee_cols, "process_id", *process_cols)


def group_count(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per non-NULL value of ``key`` (partial aggregation absorbs hot keys)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def child_count_join(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str,
                     name: str) -> DataFrame:
    """Attach to each parent row the number of child rows naming it; 0 if none.

    The child is counted per key before the join, so however many children a
    key has, the join sees one row for it.  There are as many counts as keys, which
    Spark takes for few when their files are compressed well; the hint keeps it from
    collecting them all in the driver for a broadcast.
    """
    counts = group_count(child, child_key, "__n").withColumnRenamed(child_key, "__ck").hint("merge")
    joined = parent.join(counts, parent[parent_key] == counts["__ck"], "left")
    return joined.withColumn(name, F.coalesce(F.col("__n"), F.lit(0)).cast("bigint")).drop("__ck", "__n")


def key_match(batch: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Each distinct batch key with ``action`` 'update' (target holds it) or 'insert'.

    The target's keys are semi-joined to the batch's (broadcast when small),
    so only stored keys that the batch names leave the target's scan.
    """
    batch_keys = batch.select(*keys).distinct()
    probe = F.broadcast(batch_keys) if fits_broadcast(batch) else batch_keys
    stored = target.select(*[F.col(k).alias(f"__t_{k}") for k in keys])
    held = stored.join(probe, key_condition(stored, probe, [f"__t_{k}" for k in keys], keys), "left_semi") \
        .distinct().withColumn("__hit", F.lit(True))
    joined = batch_keys.join(held, key_condition(batch_keys, held, keys, [f"__t_{k}" for k in keys]), "left")
    return joined.select(*keys, F.when(F.col("__hit"), "update").otherwise("insert").alias("action"))
