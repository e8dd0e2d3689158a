"""Calendar jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockstar.jobs.common import read
from flockstar.operators import calendar as CAL
from flockstar.plans import dimensions as D


def _task(spark: SparkSession, source_dir: str) -> DataFrame:
    return read(spark, source_dir, "task")["task"]


def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day from the first to the last task creation date."""
    return CAL.date_spine(_task(spark, source_dir), "task_date_created", "d")


def calendar_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar attributes of each distinct task creation date."""
    days = CAL.distinct_days(_task(spark, source_dir), "task_date_created")
    return CAL.with_calendar_attributes(days, "d")


def order_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar keys of the task creation days, sorted by date_key for loading."""
    days = CAL.keyed_days(_task(spark, source_dir), "task_date_created", D.CALENDAR_START, D.CALENDAR_END)
    return days.orderBy("date_key")


class CalendarGap(ValueError):
    """Some dates do not find exactly one calendar row."""


def date_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension, checked to cover every task creation date in its span."""
    calendar = D.date_dim(spark)
    gaps = D.uncovered_days(calendar, _task(spark, source_dir), "task_date_created").limit(5).collect()
    if gaps:
        raise CalendarGap(f"task dates without exactly one calendar row: {[r.d for r in gaps]}")
    return calendar
