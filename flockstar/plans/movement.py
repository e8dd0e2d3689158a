"""Who joined, changed status or left from one day to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockstar.functions.dates import utc_day

COUNTS = ["opening", "joined", "changed_in", "changed_out", "departed", "closing"]


def _standing(people: DataFrame, revisions: DataFrame, removals: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``id``, ``day``, ``present`` and ``status`` at the end of each day for everyone with a revision or removal.

    Extracts and removals are first reduced to one row per person and day on
    which they count, so a person with very many of them costs no more.
    """

    def each_day(rows: DataFrame, at: str) -> DataFrame:
        begin = F.greatest(utc_day(F.col(at)), F.lit(first))
        return rows.withColumn("day", F.explode(F.sequence(begin, F.lit(last))))

    # the least of (-time, status) is the latest extract and, at one instant, its least status, NULL first
    seen = each_day(revisions, "extracted_at").select("id", "day", F.struct((-F.unix_micros("extracted_at")).alias("back"), F.col("member_status").alias("status")).alias("seen"))
    gone = each_day(removals, "removed_at").select(F.col("person_id").alias("id"), "day", F.unix_micros("removed_at").alias("removed"))
    changes = seen.unionByName(gone, allowMissingColumns=True).groupBy("id", "day").agg(F.min("seen").alias("seen"), F.max("removed").alias("removed"))
    touched = changes.select("id").distinct()
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    base = people.join(touched, "id", "left_semi").select("id", F.col("member_status").alias("base"), F.lit(True).alias("known"))
    full = touched.select("id", days).join(changes, ["id", "day"], "left").join(base, "id", "left")
    returned = F.col("removed").isNull() | F.coalesce(-F.col("seen.back") > F.col("removed"), F.lit(False))
    return full.select("id", "day", (returned & (F.col("known").isNotNull() | F.col("seen").isNotNull())).alias("present"),
                       F.when(F.col("seen").isNotNull(), F.col("seen.status")).otherwise(F.col("base")).alias("status"))


def membership_movement(people: DataFrame, revisions: DataFrame, removals: DataFrame, first_day, last_day) -> DataFrame:
    """People by status at the start and end of each day, and how they came and went.

    A person's status is that of the latest revision extracted by the end of
    the day, else that of ``people``.  Who was removed is gone until a later
    revision.  Most people never change: they are only counted by status, and
    just the others are followed from day to day.
    """
    first, last = (dt.date.fromisoformat(str(d)) for d in (first_day, last_day))
    revisions = revisions.where(F.col("id").isNotNull() & (utc_day(F.col("extracted_at")) <= F.lit(last)))
    removals = removals.where(F.col("person_id").isNotNull() & (utc_day(F.col("removed_at")) <= F.lit(last)))
    standing = _standing(people, revisions, removals, first - dt.timedelta(days=1), last)
    before = Window.partitionBy("id").orderBy("day")
    moves = standing.withColumns({"was_present": F.lag("present").over(before), "was": F.lag("status").over(before)}).where(F.col("day") >= F.lit(first))
    here, there = F.col("present"), F.col("was_present")
    changed = here & there & ~F.col("status").eqNullSafe(F.col("was"))

    def line(status: str, **counts) -> Column:
        return F.struct(F.col(status).alias("member_status"), *[counts.get(c, F.lit(False)).cast("long").alias(c) for c in COUNTS])

    lines = F.array(line("was", opening=there, changed_out=changed, departed=there & ~here),
                    line("status", closing=here, changed_in=changed, joined=here & ~there))
    moved = moves.select("day", F.inline(lines))
    touched = revisions.select("id").union(removals.select("person_id")).distinct()
    still = people.join(touched, "id", "left_anti").groupBy("member_status").agg(F.count("*").alias("n"))
    still = still.select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"), "member_status",
                         *[(F.col("n") if c in ("opening", "closing") else F.lit(0).cast("long")).alias(c) for c in COUNTS])
    return moved.unionByName(still).groupBy("day", "member_status").agg(*[F.sum(c).alias(c) for c in COUNTS]).where("opening > 0 or closing > 0")
