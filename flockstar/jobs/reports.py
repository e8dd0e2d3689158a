"""Membership reports built on the warehouse dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flockstar.jobs.common import (EXTRACT_DATE, FOLLOW_UP, PEOPLE, REFRESH_DATE, fresh_warehouse, read,
                                   unkeyed_person_dim, unkeyed_process_task_dim)
from flockstar.plans import dimensions as D
from flockstar.plans import duplicates
from flockstar.plans import measures as M
from flockstar.plans.followup import conversion_by_followup, daily_throughput
from flockstar.plans.rejects import reject_counts, rejected_rows
from flockstar.sources.schemas import PROCESS_EVENT_SCHEMA, SOURCE_SCHEMAS
from flockstar.sources.tables import read_source


def members_by_state(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    """People and active members per state of residence, with the state's geography key.

    States are as the person dimension holds them ('NA' when unknown); the key
    is NULL for a state the geography dimension does not list.  One row per
    state, so the join to the geography dimension sees each state once.
    """
    src = read(spark, source_dir, *PEOPLE)
    people = unkeyed_person_dim(src, as_of)
    per_state = people.groupBy("state").agg(
        F.count(F.lit(1)).alias("people"),
        M.count_where(F.col("member_status") == "Active").alias("active"))
    geography = D.geography_dim(src["person"], src["fam"], as_of) \
        .select("geography_key", F.col("state_province").alias("__sp"))
    joined = per_state.join(geography, per_state["state"] == geography["__sp"], "left")
    return joined.select("geography_key", "state", "people", "active")


def monthly_joiners(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    """People who joined by ``as_of``, by month of joining, with a running total.

    The running total is a window over the monthly table, whose size is set by
    the span of join dates, not by the number of people.
    """
    people = unkeyed_person_dim(read(spark, source_dir, *PEOPLE), as_of)
    monthly = (people.where(F.col("per_join_date") <= F.lit(as_of).cast("date"))
                     .groupBy(F.trunc("per_join_date", "month").alias("join_month"))
                     .agg(F.count(F.lit(1)).alias("joiners")))
    running = Window.orderBy("join_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("members_to_date", F.sum("joiners").over(running))


def followup_backlog(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    """Open follow-up tasks on each day from the first task creation date to ``as_of``.

    A task is open on day d when it was created on or before d and not
    completed by d.  Tasks that are cancelled or finished but lack the day are
    left out: nobody has to follow them up.  Each task gives a +1 on its creation day and a -1 on the
    day it is completed (or on its creation day, if the completion date is
    earlier); the per-day totals, a table the size of the span, are summed
    in day order.
    """
    task = read(spark, source_dir, "task")["task"].where(F.col("task_date_created").isNotNull())
    closed_status = F.coalesce(F.lower(F.trim("task_status")).isin("cancelled", "completed", "done"), F.lit(False))
    task = task.where(F.col("task_date_completed").isNotNull() | ~closed_status)
    last = F.lit(as_of).cast("date")
    created = task.select(F.col("task_date_created").alias("__day"), F.lit(1).alias("delta"))
    closed = task.where(F.col("task_date_completed").isNotNull()).select(
        F.greatest("task_date_created", "task_date_completed").alias("__day"), F.lit(-1).alias("delta"))
    changes = created.unionByName(closed).where(F.col("__day") <= last) \
        .groupBy("__day").agg(F.sum("delta").alias("delta"))
    span = task.agg(F.min("task_date_created").alias("lo")).where(
        F.col("lo") <= last).select(F.explode(F.sequence("lo", last)).alias("__day"))
    daily = span.join(changes, "__day", "left").fillna(0, subset=["delta"])
    so_far = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(F.col("__day").alias("d"), F.sum("delta").over(so_far).cast("bigint").alias("open_tasks"))


def followup_throughput(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    """Follow-up processes opened, closed and still open on each day, from the log of their events."""
    return daily_throughput(read_source(spark, source_dir, "process_event", PROCESS_EVENT_SCHEMA), as_of)


def followup_effect(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    """How many visitors convert with and without completed follow-up, by the month they joined."""
    src = read(spark, source_dir, *PEOPLE, *FOLLOW_UP)
    return conversion_by_followup(unkeyed_person_dim(src, as_of), unkeyed_process_task_dim(src, as_of), as_of)


def load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine the source rows that the star schema leaves out, and report them with the reasons.

    The rows are stored whole in the tables ``rejected_<source table>``.
    """
    quarantine = fresh_warehouse(spark, "load-rejects")
    counts = []
    for table, rows in rejected_rows(read(spark, source_dir, *PEOPLE, *FOLLOW_UP)).items():
        quarantine.overwrite(f"rejected_{table}", rows)
        counts.append(reject_counts(table, quarantine.read(f"rejected_{table}")))
    return reduce(DataFrame.unionByName, counts)


# Person attributes whose change opens a new history version; dates of the
# load and values derived from the run date (ages, bands) are not tracked.
PERSON_TRACKED = ["title", "fullname", "user_type", "member_status", "fam_key", "volunteer_status",
                  "gender", "dob", "race", "highest_qualification", "employment_status",
                  "membership_date", "per_profession", "job_title", "per_hobbies", "city", "state",
                  "country", "country_code", "conversion_date", "interests", "per_industry",
                  "per_join_date", "how_join", "baptism_status", "spiritual_challenge",
                  "spiritual_need", "spiritual_maturity", "flag_status"]


def person_dim_history(spark: SparkSession, source_dir: str, first_day: str = EXTRACT_DATE,
                       as_of: str = REFRESH_DATE) -> DataFrame:
    """Versions of each person across the full load and the daily load.

    The person dimension as first loaded opens every person's first version;
    the refreshed dimension closes the versions whose tracked attributes
    changed (the day before the refresh) and opens new ones.
    """
    from flockstar.operators.history import merge_history, start_history
    from flockstar.plans import loads as L

    warehouse = fresh_warehouse(spark, "person-dim-history")
    src = read(spark, source_dir, *SOURCE_SCHEMAS)
    L.full_load(spark, src, warehouse, first_day, tables=["fam_dim", "person_dim"])
    warehouse.overwrite("person_dim_history", start_history(warehouse.read("person_dim"), first_day),
                        run=f"history:{first_day}")
    L.daily_load(spark, src, warehouse, as_of, tables=["fam_dim", "person_dim"])
    merged = merge_history(warehouse.read("person_dim_history"), warehouse.read("person_dim"),
                           ["id"], PERSON_TRACKED, as_of)
    warehouse.overwrite("person_dim_history", merged, run=f"history:{as_of}")
    return warehouse.read("person_dim_history")


def person_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """People who were recorded more than once, despite different spellings, with their group."""
    return duplicates.person_duplicates(read(spark, source_dir, "person")["person"])
