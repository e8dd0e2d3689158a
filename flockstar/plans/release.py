"""Data on people that can be shared because nobody in them can be singled out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# What could tell who somebody is, and what is released beside it.
IDENTIFYING = ["per_age_interval", "gender", "country", "state"]
RELEASED = ["user_type", "member_status", "volunteer_status", "baptism_status"]
LEAST_ALIKE = 5


def generalised(people: DataFrame, least: int = LEAST_ALIKE) -> DataFrame:
    """Each combination of the identifying columns (``_<column>``) with the ``country`` and ``state`` to release for it.

    The state is given up where fewer than ``least`` people are alike, then the
    country, then the people themselves (no row).  People are counted once; all
    later steps work on the combinations.
    """
    groups = people.groupBy(*IDENTIFYING).agg(F.count("*").alias("n"))
    groups = groups.select("n", *[F.col(c).alias(f"_{c}") for c in IDENTIFYING], *IDENTIFYING)
    groups = groups.withColumn("state", F.when(F.col("n") >= least, F.col("state")))
    alike = F.sum("n").over(Window.partitionBy(*IDENTIFYING))
    groups = groups.withColumn("alike", alike).withColumn("country", F.when(F.col("state").isNotNull() | (F.col("alike") >= least), F.col("country")))
    groups = groups.withColumn("alike", alike)
    return groups.where(F.col("state").isNotNull() | F.col("country").isNotNull() | (F.col("alike") >= least)).drop("n", "alike", "per_age_interval", "gender")


def release_people(people: DataFrame, least: int = LEAST_ALIKE) -> DataFrame:
    """One row per person with nothing but the identifying and the released columns.

    Every combination of the identifying columns occurs at least ``least`` times.
    """
    places = generalised(people, least).withColumnsRenamed({"country": "_to_country", "state": "_to_state"})
    same = [people[c].eqNullSafe(places[f"_{c}"]) for c in IDENTIFYING]
    return people.join(places, same).select("per_age_interval", "gender", F.col("_to_country").alias("country"), F.col("_to_state").alias("state"), *RELEASED)
