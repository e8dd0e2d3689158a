"""Joining names that differ by at most two edits.

An edit inserts, deletes or replaces one character.  Two names at most two edits
apart have a remainder in common that is left when two characters at most are
taken out of each.  So every name is filed under all its remainders, and only names
that share one are compared, however many names a group holds.  A name of 14
characters has about 100 remainders.

For long names that would be many thousands.  They are cut into three parts
instead: two edits leave one of the parts of the shorter name intact, and it
recurs in the longer name at most two places away.  That takes 15 rows a name at
any length, but names of one ending, for example, are all compared.  So shorter
names take this way too unless their group holds very many names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
#: Names up to this length are filed under their remainders.
REMAINDER_LENGTH = 32
#: Names from this length on are filed under their parts, so that every pair has one way in common.
PART_LENGTH = REMAINDER_LENGTH - EDITS + 1
PARTS = EDITS + 1
#: Groups of more names than this are crowded: names in them that share a part are too many to compare.
CROWD = 4_000


def _without(text: Column, place: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))


def remainders(name: Column) -> Column:
    """The name without any one or two of its characters, and the name itself; it has two characters at least."""
    length = F.length(name)
    one = F.transform(F.sequence(F.lit(1), length), lambda i: _without(name, i))
    two = F.flatten(F.transform(F.sequence(F.lit(1), length - 1), lambda i: F.transform(
        F.sequence(i, length - 1), lambda j: _without(_without(name, i), j))))
    return F.array_distinct(F.concat(F.array(name), one, two))


def _part(name: Column, length: Column, part: int, shift: int = 0) -> Column:
    """A key of the place that a part of a name of ``length`` has in ``name``, moved by ``shift``."""
    start, end = F.floor(length * part / PARTS).cast("int"), F.floor(length * (part + 1) / PARTS).cast("int")
    return F.concat_ws(":", length, F.lit(part), F.substring(name, start + shift + 1, end - start))


def own_parts(name: Column) -> Column:
    return F.array(*[_part(name, F.length(name), k) for k in range(PARTS)])


def parts_to_find(name: Column) -> Column:
    """Where the parts of names up to two characters shorter would lie in this one.

    If a part has moved further than there are parts before it, or than parts after it
    can make up for, then another part is intact and nearer to its place.
    """
    return F.array_distinct(F.array(*[_part(name, F.length(name) - less, k, shift) for less in range(EDITS + 1) for k in range(PARTS)
                                      for shift in range(max(-k, less - (EDITS - k)), min(k, less + (EDITS - k)) + 1)]))


def similar_names(names: DataFrame, group: str, name: str) -> DataFrame:
    """Pairs (``group``, ``name``, ``other``) of different names of a group at most two edits apart.

    ``names`` has each name of a group once; names are two characters long at
    least.  Each pair comes once or twice, in either order.  Rows with a NULL
    in either column have no pair.
    """
    rows = names.select(F.col(group).alias("g"), F.col(name).alias("n")).dropna()
    crowds = F.broadcast(rows.groupBy(F.col("g").alias("crowd")).count().where(F.col("count") > CROWD))
    rows = rows.join(crowds, F.col("g") == F.col("crowd"), "left").select("g", "n", F.col("crowd").isNotNull().alias("crowded"))
    short = rows.where(F.col("crowded") & (F.length("n") <= REMAINDER_LENGTH)).select("g", "n", F.explode(remainders(F.col("n"))).alias("key"))
    parted = rows.where(~F.col("crowded") | (F.length("n") >= PART_LENGTH))

    def filed(keyed: DataFrame, suffix: str) -> DataFrame:
        # Spark takes the exploded rows for as few as the names and would broadcast them, hence the hint
        return keyed.select(F.xxhash64("g", "key").alias("key"), F.col("g").alias(f"g{suffix}"), F.col("n").alias(f"n{suffix}")).hint("merge")

    by_remainder = filed(short, "1").join(filed(short, "2"), "key").where("n1 < n2")
    by_part = filed(parted.select("g", "n", F.explode(own_parts(F.col("n"))).alias("key")), "1").join(
        filed(parted.select("g", "n", F.explode(parts_to_find(F.col("n"))).alias("key")), "2"), "key").where("n1 != n2")
    near = (F.col("g1") == F.col("g2")) & F.levenshtein("n1", "n2", EDITS).between(0, EDITS)
    return by_remainder.unionByName(by_part).where(near).select(F.col("g1").alias(group), F.col("n1").alias(name), F.col("n2").alias("other")).distinct()
