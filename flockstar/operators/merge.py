"""Keyed merge (upsert) of a batch into a stored table.

A small batch is broadcast so the stored table is read once and never
shuffled; a batch too large to broadcast is merged by one full outer join.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstar.operators.checks import may_repeat
from flockstar.operators.dealing import dealt_join
from flockstar.operators.joins import key_condition
from flockstar.operators.keys import max_key, surrogate_key
from flockstar.operators.sizing import fits_broadcast
from flockstar.operators.staging import stage


class BatchKeyError(ValueError):
    """A batch holds a repeated or NULL key."""


def bad_batch_keys(batch: DataFrame, keys: list[str], allow_null: bool = False) -> DataFrame:
    """Key values that occur more than once (or are NULL, unless allowed)."""
    grouped = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    bad = F.col("rows") > 1
    if not allow_null:
        for k in keys:
            bad = bad | F.col(k).isNull()
    return grouped.where(bad)


def check_batch_keys(batch: DataFrame, keys: list[str], allow_null: bool = False) -> None:
    """Raise :class:`BatchKeyError` if the batch's keys are not unique and present."""
    missing = reduce(or_, [F.col(k).isNull() for k in keys])
    if not may_repeat(batch, keys) and batch.where(missing if not allow_null else reduce(and_, [F.col(k).isNull() for k in keys])).isEmpty():
        return
    bad = bad_batch_keys(batch, keys, allow_null).limit(5).collect()
    if bad:
        raise BatchKeyError(f"batch keys {keys} repeated or NULL, e.g. {[r.asDict() for r in bad]}")


def upsert(target: DataFrame, batch: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Merge ``batch`` into ``target`` by ``keys``; nothing is deleted.

    * target keys not in the batch: unchanged;
    * matched keys: every batch column takes the batch value, NULL included;
      columns absent from the batch keep their value;
    * batch-only keys: batch values, other target columns NULL.

    The result has the target's columns and types.  Batch keys must be unique
    (see :func:`check_batch_keys`); with ``null_safe`` NULL keys match NULL.

    A batch under the broadcast threshold is broadcast twice: once to update
    the target rows it matches, once to find which of its keys the target
    holds; the target is streamed and never shuffled.  A larger batch is
    merged with one full outer join.
    """
    types = {f.name: f.dataType for f in target.schema.fields}
    shared = [c for c in batch.columns if c not in keys and c in types]
    incoming = batch.select(*[F.col(k).alias(f"__b_{k}") for k in keys],
                            *[F.col(c).alias(f"__b_{c}") for c in shared],
                            F.lit(True).alias("__hit"))
    batch_keys = [f"__b_{k}" for k in keys]
    if fits_broadcast(batch):
        cond = key_condition(target, incoming, keys, batch_keys, null_safe)
        joined = target.join(F.broadcast(incoming), cond, "left")
        merged = joined.select(*[
            (F.when(F.col("__hit"), F.col(f"__b_{c}").cast(types[c])).otherwise(F.col(c)).alias(c)
             if c in shared else F.col(c))
            for c in target.columns])
        stored_keys = target.select(*[F.col(k).alias(f"__t_{k}") for k in keys])
        probe = incoming.select(*batch_keys)
        held = stored_keys.join(F.broadcast(probe), key_condition(
            stored_keys, probe, [f"__t_{k}" for k in keys], batch_keys, null_safe), "left_semi")
        fresh = batch.join(held, key_condition(batch, held, keys, [f"__t_{k}" for k in keys], null_safe),
                           "left_anti")
        inserts = fresh.select(*[
            (F.col(c).cast(types[c]) if c in batch.columns else F.lit(None).cast(types[c])).alias(c)
            for c in target.columns])
        return merged.unionByName(inserts)
    stored = target.withColumn("__stored", F.lit(True))
    cond = key_condition(stored, incoming, keys, batch_keys, null_safe)
    joined = stored.join(incoming, cond, "full")
    in_target = F.coalesce(F.col("__stored"), F.lit(False))
    cols = []
    for c in target.columns:
        if c in keys:
            value = F.when(in_target, F.col(c)).otherwise(F.col(f"__b_{c}").cast(types[c]))
        elif c in shared:
            value = F.when(F.col("__hit"), F.col(f"__b_{c}").cast(types[c])).otherwise(F.col(c))
        else:
            value = F.col(c)
        cols.append(value.alias(c))
    return joined.select(*cols)


def upsert_keyed(target: DataFrame, batch: DataFrame, keys: list[str], surrogate: str,
                 null_safe: bool = False) -> DataFrame:
    """Merge a rebuilt batch (without surrogate keys) into a keyed table.

    A stored key keeps its surrogate, its other batch columns take the batch
    values; stored rows missing from the batch stay as they are; new keys get
    surrogates after the current maximum, in natural-key order.  Stored rows
    without a surrogate get one too.

    Batch rows are paired by one full outer join (through files if the table is large) with what they take from the
    stored table, its keys and the columns that the batch lacks, so that the other
    stored columns are not shuffled.  Stored rows that the batch does not name are then
    read by their keys, which are broadcast if they are few.  Only rows without a
    surrogate are sorted and numbered.
    """
    types = {f.name: f.dataType for f in target.schema.fields}
    shared = [c for c in batch.columns if c not in keys and c in types and c != surrogate]
    batch_keys = [f"__b_{k}" for k in keys]
    incoming = batch.select(*[F.col(k).alias(b) for k, b in zip(keys, batch_keys)], *[F.col(c).cast(types[c]).alias(c) for c in shared], F.lit(True).alias("__hit"))
    stored = target.drop(*shared).withColumn("__stored", F.lit(True))
    small = fits_broadcast(target)
    if small:
        pairs = stored.join(incoming, key_condition(stored, incoming, keys, batch_keys, null_safe), "full")
    else:
        pairs = dealt_join(stored, incoming, keys, batch_keys, "full", size_of=target, null_safe=null_safe)
    paired = pairs.select(*[F.when(F.col("__stored"), F.col(c)).otherwise(F.col(f"__b_{c}").cast(types[c])).alias(c) if c in keys else F.col(c)
                            for c in target.columns], "__hit")
    if small or [target.schema[k].dataType for k in keys] != [batch.schema[k].dataType for k in keys]:
        paired = stage(paired, "merge")  # pairs that lie in files bucket by bucket are joined again for less than storing them takes
    unnamed = stage(paired.where(F.col("__hit").isNull()).select(*[F.col(k).alias(b) for k, b in zip(keys, batch_keys)]), "merge-unnamed")
    unchanged = target.join(unnamed, key_condition(target, unnamed, keys, batch_keys, null_safe=True), "left_semi")
    merged = paired.where(F.col("__hit")).drop("__hit").unionByName(unchanged)
    fresh = surrogate_key(merged.where(F.col(surrogate).isNull()).drop(surrogate), keys, surrogate, start=max_key(target, surrogate), size_of=batch)
    numbered = fresh.withColumn(surrogate, F.col(surrogate).cast(types[surrogate]))
    return merged.where(F.col(surrogate).isNotNull()).unionByName(numbered)
