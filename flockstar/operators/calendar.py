"""Calendar operators: day spines and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstar.functions.dates import calendar_attributes, date_key


def day_range(spark: SparkSession, start, end, column: str = "d") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, generated in parallel."""
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = dt.date.fromisoformat(end) if isinstance(end, str) else end
    days = (end - start).days + 1
    return spark.range(max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(column))


def date_spine(df: DataFrame, date_column: str, column: str = "d") -> DataFrame:
    """Every day from the earliest to the latest non-NULL ``date_column``.

    The bounds come from one aggregation; the days are generated from them
    without a round trip to the driver.  The output holds one row per day of
    the span, so its size is set by the dates, not by the row count.
    """
    bounds = df.agg(F.min(date_column).alias("lo"), F.max(date_column).alias("hi"))
    return (bounds.where(F.col("lo").isNotNull())
                  .select(F.explode(F.sequence("lo", "hi")).alias(column)))


def with_calendar_attributes(df: DataFrame, date_column: str, keep_date: bool = True) -> DataFrame:
    """Add the 29 calendar attributes of ``date_column``."""
    attrs = calendar_attributes(F.col(date_column))
    cols = ([F.col(date_column)] if keep_date else []) + [c.alias(n) for n, c in attrs.items()]
    return df.select(*cols)


def calendar(spark: SparkSession, start, end) -> DataFrame:
    """The calendar table: one row of 29 attributes per day of the span."""
    return with_calendar_attributes(day_range(spark, start, end, "__d"), "__d", keep_date=False)


def distinct_days(df: DataFrame, date_column: str, start=None, end=None) -> DataFrame:
    """Distinct non-NULL days of ``date_column``, optionally within [start, end]."""
    days = df.select(F.col(date_column).alias("d")).where(F.col("d").isNotNull())
    if start is not None:
        days = days.where(F.col("d") >= F.lit(dt.date.fromisoformat(str(start))))
    if end is not None:
        days = days.where(F.col("d") <= F.lit(dt.date.fromisoformat(str(end))))
    return days.distinct()


def keyed_days(df: DataFrame, date_column: str, start, end) -> DataFrame:
    """``date_key`` and ``date_actual`` of the distinct days in the span."""
    days = distinct_days(df, date_column, start, end)
    return days.select(date_key(F.col("d")).alias("date_key"), F.col("d").alias("date_actual"))
