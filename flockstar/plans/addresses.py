"""Filling in missing parts of addresses from other people at the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each part that can be filled in, and the parts it is looked up through, in this order.
LOOKUPS = {
    "city": ["zip"],
    "state": ["zip", "city"],
    "country": ["zip", "city", "state", "country_code"],
    "country_code": ["zip", "city", "state", "country"],
}
PARTS = ["zip", *LOOKUPS]
# The share of people at a place who must agree, in tenths.
AGREEING_TENTHS = 9


def _pairs(order: bool) -> list:
    """One struct for each part and the part it is looked up through."""
    return [F.struct(F.lit(part).alias("part"), F.lit(through).alias("through"), F.col(through).alias("place"),
                     (F.lit(rank) if order else F.col(part)).alias("rank" if order else "value"))
            for part, parts in LOOKUPS.items() for rank, through in enumerate(parts)]


def agreed_values(people: DataFrame) -> DataFrame:
    """``part``, ``through``, ``place`` and the ``value`` on which nearly all people at that place agree.

    Counted in one pass; people of one place and value are combined before the shuffle.
    """
    stated = people.select(F.inline(F.array(*_pairs(order=False)))).where("place is not null and value is not null")
    votes = stated.groupBy("part", "through", "place", "value").agg(F.count("*").alias("n"))
    return votes.groupBy("part", "through", "place").agg(F.sum("n").alias("people"), F.max("n").alias("most"), F.max_by("value", "n").alias("value")).where(
        F.col("most") * 10 >= F.col("people") * AGREEING_TENTHS).drop("people", "most")


def repair_addresses(people: DataFrame) -> DataFrame:
    """``people`` with the missing parts of their addresses filled in where possible, and ``filled``, how many were.

    Only NULL is missing.  What fills an address depends on nothing but the
    address, so each distinct incomplete one is looked up once.
    """
    incomplete = people.select(*PARTS).where(F.greatest(*[F.col(p).isNull() for p in LOOKUPS])).distinct()
    wanted = incomplete.select(*PARTS, F.inline(F.array(*_pairs(order=True)))).where("place is not null")
    missing = F.coalesce(*[F.when(F.col("part") == p, F.col(p).isNull()) for p in LOOKUPS])
    found = wanted.where(missing).join(agreed_values(people), ["part", "through", "place"])
    best = found.groupBy(*PARTS).agg(*[F.min_by("value", F.when(F.col("part") == p, F.col("rank"))).alias(f"_new_{p}") for p in LOOKUPS])
    best = best.withColumnsRenamed({p: f"_at_{p}" for p in PARTS})
    same = [people[p].eqNullSafe(best[f"_at_{p}"]) for p in PARTS]
    joined = people.join(best, same, "left")
    filled = sum((F.col(f"_new_{p}").isNotNull().cast("int") for p in LOOKUPS), F.lit(0))
    return joined.select(*[F.coalesce(people[c], f"_new_{c}").alias(c) if c in LOOKUPS else people[c] for c in people.columns], filled.alias("filled"))
