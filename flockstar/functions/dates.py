"""Date and time expressions, including the calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Names of the four quarters, first to fourth.
QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]


def as_date_column(value) -> Column:
    """A run date given as ``date``, ISO text or a Column, as a date Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def utc_day(moment: Column) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def date_key(d: Column) -> Column:
    """Integer ``yyyymmdd`` key of a date; NULL for NULL."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def age_years(born: Column, as_of) -> Column:
    """Completed years from ``born`` to ``as_of``.

    The year difference, less one when the run date's (month, day) comes before
    the birth date's.  A 29 February birthday falls on 1 March in other years.
    Later dates give negative ages; NULL gives NULL.

    Computed as floor((yyyymmdd(as_of) - yyyymmdd(born)) / 10000): the month
    and day part of the difference lies strictly between -10000 and 10000, so
    the floor subtracts one exactly when the birthday is still to come.  This
    keeps the generated code small where the age feeds bands and classes.
    """
    on = as_date_column(as_of)
    return F.floor((date_key(on) - date_key(born)) / 10000).cast("int")


def tenure_days(joined: Column, as_of) -> Column:
    """Days since joining, counted as completed years times 365."""
    return (age_years(joined, as_of) * 365).cast("int")


def duration_hours(start: Column, end: Column) -> Column:
    """Signed elapsed time in fractional hours, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / 3.6e9


def parse_iso_date(text: Column) -> Column:
    """The date written ``yyyy-mm-dd`` in ``text`` (spaces trimmed), else NULL.

    Only real calendar dates parse: ``'2019-13-40'``, ``'12/03/2011'``, ``''``
    and ``'Null'`` give NULL.  Never raises, also with ANSI mode on.
    """
    trimmed = F.trim(text)
    parsed = F.try_to_timestamp(trimmed, F.lit("yyyy-MM-dd")).cast("date")
    return F.when(trimmed.rlike(ISO_DATE_PATTERN), parsed)


def same_month_day(d: Column, as_of) -> Column:
    """True when ``d`` has the run date's month and day (any year)."""
    on = as_date_column(as_of)
    return (F.month(d) == F.month(on)) & (F.dayofmonth(d) == F.dayofmonth(on))


def calendar_attributes(d: Column) -> dict[str, Column]:
    """The 29 calendar attributes of a date, keyed by output column name.

    Weeks are ISO weeks starting on Monday; names are English.
    """
    weekday = F.weekday(d)  # Monday 0 .. Sunday 6
    day = F.dayofmonth(d)
    quarter_start = F.trunc(d, "quarter")
    suffix = (F.when(day.isin(1, 21, 31), "st").when(day.isin(2, 22), "nd")
              .when(day.isin(3, 23), "rd").otherwise("th"))
    iso_year = F.extract(F.lit("YEAROFWEEK"), d)
    return {
        "date_key": date_key(d),
        "date_actual": d,
        "epoch": F.unix_date(d).cast("bigint") * 86400,
        "day_suffix": F.concat(day.cast("string"), suffix),
        "day_name": F.date_format(d, "EEEE"),
        "day_of_week": (weekday + 1).cast("int"),
        "day_of_month": day.cast("int"),
        "day_of_quarter": (F.datediff(d, quarter_start) + 1).cast("int"),
        "day_of_year": F.dayofyear(d).cast("int"),
        "week_of_month": (F.floor((day - 1) / 7) + 1).cast("int"),
        "week_of_year": F.weekofyear(d).cast("int"),
        "week_of_year_iso": F.format_string("%d-W%02d-%d", iso_year, F.weekofyear(d), weekday + 1),
        "month_actual": F.month(d).cast("int"),
        "month_name": F.date_format(d, "MMMM"),
        "month_name_abbreviated": F.date_format(d, "MMM"),
        "quarter_actual": F.quarter(d).cast("int"),
        "quarter_name": F.element_at(F.array(*[F.lit(n) for n in QUARTER_NAMES]), F.quarter(d)),
        "year_actual": F.year(d).cast("int"),
        "first_day_of_week": F.date_sub(d, weekday),
        "last_day_of_week": F.date_add(d, 6 - weekday),
        "first_day_of_month": F.trunc(d, "month"),
        "last_day_of_month": F.last_day(d),
        "first_day_of_quarter": quarter_start,
        "last_day_of_quarter": F.last_day(F.add_months(quarter_start, 2)),
        "first_day_of_year": F.make_date(F.year(d), F.lit(1), F.lit(1)),
        "last_day_of_year": F.make_date(F.year(d), F.lit(12), F.lit(31)),
        "mmyyyy": F.date_format(d, "MMyyyy"),
        "mmddyyyy": F.date_format(d, "MMddyyyy"),
        "weekend_indr": weekday >= 5,
    }
