"""What follow-up achieves: its daily throughput and its effect on conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockstar.functions.dates import as_date_column, utc_day
from flockstar.plans.measures import COMPLETED, VISITOR

OPENING = ("Opened", "Reopened")
CLOSING = ("Completed", "Cancelled")


def state_changes(events: DataFrame) -> DataFrame:
    """The events that open or close a process: ``process_id``, ``at`` (microseconds), ``opens`` and ``since``, when the change before was.

    A process starts closed.  Only events that change that state count, so
    repeated rows, second openings and closings before any opening do not;
    openings go first at the same instant.
    """
    steps = events.where(F.col("event").isin(*OPENING, *CLOSING) & F.col("process_id").isNotNull()).select(
        "process_id", F.unix_micros("event_at").alias("at"), F.col("event").isin(*OPENING).alias("opens"))
    in_order = Window.partitionBy("process_id").orderBy("at", F.desc("opens"))
    changes = steps.withColumn("was_open", F.lag("opens", 1, False).over(in_order)).where(F.col("opens") != F.col("was_open"))
    return changes.withColumn("since", F.lag("at").over(in_order)).drop("was_open")


def open_processes(events: DataFrame) -> DataFrame:
    """One row per process with events: whether it ``is_open`` after the last, since when, how often it was opened.

    ``open_since`` is when it was last opened; ``last_event_at`` is the time of
    the last event of any kind.
    """
    opened = state_changes(events).groupBy("process_id").agg(
        F.max(F.when(F.col("opens"), F.col("at"))).alias("since"), F.count_if("opens").alias("times"), F.count_if(~F.col("opens")).alias("closed"))
    last = events.where("process_id is not null").groupBy("process_id").agg(F.max("event_at").alias("last_event_at"))
    return last.join(opened, "process_id", "left").select(
        "process_id", F.coalesce(F.col("times") > F.col("closed"), F.lit(False)).alias("is_open"), F.timestamp_micros("since").alias("open_since"),
        F.coalesce("times", F.lit(0)).cast("long").alias("times_opened"), "last_event_at")


def daily_throughput(events: DataFrame, as_of) -> DataFrame:
    """Processes opened, closed and still open on each UTC day up to ``as_of``.

    Openings and closings are those of :func:`state_changes`.  ``avg_open_hours`` is the mean time
    from opening to closing of the day's closings.  Days run from the first
    opening on; the running total is a window over one row per day.
    """
    last = as_date_column(as_of)
    changes = state_changes(events.where(utc_day(F.col("event_at")) <= last)).withColumn("day", utc_day(F.timestamp_micros("at")))
    hours = F.when(~F.col("opens"), (F.col("at") - F.col("since")) / 3_600_000_000)
    per_day = changes.groupBy("day").agg(F.count_if("opens").alias("opened"), F.count_if(~F.col("opens")).alias("closed"),
                                         F.avg(hours).alias("avg_open_hours"))
    days = changes.agg(F.min("day").alias("first")).where("first is not null").select(F.explode(F.sequence("first", last)).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(per_day, "day", "left").fillna(0, ["opened", "closed"]).select(
        "day", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_at_end"), "avg_open_hours")


def conversion_by_followup(person_dim: DataFrame, process_task_dim: DataFrame, as_of) -> DataFrame:
    """Converted people among visitors and converts, by month of joining and whether they were followed up.

    Follow-up counts if a task was completed by the day of conversion, or by
    ``as_of`` for people who have not converted.  Tasks are reduced to each
    person's first completion before the join.
    """
    on = as_date_column(as_of)
    first = process_task_dim.where((F.col("task_status") == COMPLETED) & F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.min("task_date_completed").alias("first_completed"))
    converted = F.coalesce(F.col("conversion_date") <= on, F.lit(False))
    people = person_dim.select("id", F.trunc("per_join_date", "month").alias("join_month"), "user_type", converted.alias("is_converted"),
                               F.when(converted, F.col("conversion_date")).otherwise(on).alias("until"))
    people = people.where(F.col("is_converted") | (F.col("user_type") == VISITOR))
    followed = F.coalesce(F.col("first_completed") <= F.col("until"), F.lit(False))
    return people.join(first, people["id"] == first["person_id"], "left").groupBy("join_month", followed.alias("followed_up")).agg(
        F.count("*").alias("people"), F.count_if("is_converted").alias("converted"),
        (F.count_if("is_converted") / F.count("*")).alias("conversion_rate"))
