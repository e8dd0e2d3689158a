"""Fact builders: the per-person fact and the organisation snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flockstar.functions.dates import age_years, as_date_column, date_key, tenure_days
from flockstar.functions.flags import AGE_BANDS, age_band
from flockstar.functions.synthetic import keyed_draw, rounded_amount, uniform_int, weighted_choice
from flockstar.operators.calendar import day_range
from flockstar.operators.columns import select_columns
from flockstar.operators.staging import stage
from flockstar.plans import measures as M
from flockstar.plans.dimensions import columns_of, fam_rows, process_task_rows, unkeyed_person_rows
from flockstar.sources.tables import with_short_ids


def placeholder_measures(key) -> dict:
    """Synthetic per-person measures that have no source yet (see functions.synthetic)."""
    return {
        "no_of_testimony": weighted_choice(keyed_draw(key, "no_of_testimony")),
        "no_of_service_rqst": uniform_int(keyed_draw(key, "no_of_service_rqst")),
        "amount_pledged": rounded_amount(keyed_draw(key, "amount_pledged")),
    }


def person_fact(person_dim_df: DataFrame, as_of) -> DataFrame:
    """One row per person: tenure on ``as_of`` and the placeholder measures; ``person_fact_key`` is the person key."""
    on = as_date_column(as_of)
    draws = placeholder_measures(F.col("id"))
    rows = person_dim_df.select(
        F.col("person_key").alias("person_fact_key"), F.col("person_key"), date_key(on).alias("date_key"),
        tenure_days(F.col("per_join_date"), on).alias("no_of_days_sincejoined"),
        *[c.alias(n) for n, c in draws.items()], on.alias("load_date"))
    return select_columns(rows, columns_of("person_fact"))


def church_fact(spark: SparkSession, person_dim_df: DataFrame, fam_dim_df: DataFrame,
                process_task_dim_df: DataFrame, as_of) -> DataFrame:
    """The one-row organisation snapshot for ``as_of``."""
    return M.snapshot(spark, person_dim_df, fam_dim_df, process_task_dim_df, as_of)


PERSON_SERIES_COLUMNS = ["id", "dob", "gender", "user_type", "baptism_status", "volunteer_status",
                         "member_status", "per_join_date", "conversion_date"]


# What the snapshots read of each dimension.
PERSON_MEASURE_COLUMNS = PERSON_SERIES_COLUMNS + ["per_age_interval"]
FAMILY_MEASURE_COLUMNS = ["fam_id", "fam_wedding_date", "no_fam_members"]
FOLLOW_UP_MEASURE_COLUMNS = ["task_id", "task_status", "task_duration", "process_id", "process_duration", "person_id"]


def measured_dimensions(sources: dict[str, DataFrame], as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The people, families and follow-up rows of a snapshot that is taken before the dimensions are loaded.

    They take shuffles to build and are measured at several grains, so the
    columns that the measures read are written to the scratch folder once.  No id is
    returned by a snapshot, so ids are shortened.  Nothing is measured per assignee: each
    assigned task comes once.
    """
    s = with_short_ids(sources)
    assigned = s["task_assignee"].select("task_id", *[F.lit(None).cast("string").alias(c) for c in ("followup_user", "followup_user_role")])
    people = unkeyed_person_rows(s["person"], s["user_type"], s["fam"], as_of).select(*PERSON_MEASURE_COLUMNS)
    families = fam_rows(s["fam"], s["person"], as_of).select(*FAMILY_MEASURE_COLUMNS)
    follow_up = process_task_rows(s["process"], s["task"], assigned, as_of).select(*FOLLOW_UP_MEASURE_COLUMNS)
    return stage(people, "measured-people"), stage(families, "measured-families"), stage(follow_up, "measured-follow-up")


def birthday_reaching(dob: Column, years) -> Column:
    """The day on which someone born on ``dob`` reaches ``years`` completed years.

    A 29 February birth reaches it on 1 March when that year has no 29 February.
    """
    y = F.year(dob) + years
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    feb29 = (F.month(dob) == 2) & (F.dayofmonth(dob) == 29)
    return F.when(feb29 & ~leap, F.make_date(y, F.lit(3), F.lit(1))) \
        .otherwise(F.make_date(y, F.month(dob), F.dayofmonth(dob)))


def band_events(people: DataFrame, first: Column, last: Column) -> DataFrame:
    """(day, band, delta): +1 into and -1 out of a band on the birthdays inside (first, last].

    A person changes band only on reaching the lowest age of a band, so each
    person yields at most two events per band whatever the length of the range.
    """
    events = []
    previous = None
    for label, low, _ in AGE_BANDS:
        day = birthday_reaching(F.col("dob"), low)
        inside = (day > first) & (day <= last)
        events.append(F.when(inside, F.struct(day.alias("d"), F.lit(label).alias("band"),
                                               F.lit(1).alias("delta"))))
        if previous is not None:
            events.append(F.when(inside, F.struct(day.alias("d"), F.lit(previous).alias("band"),
                                                   F.lit(-1).alias("delta"))))
        previous = label
    present = F.filter(F.array(*events), lambda e: e.isNotNull())
    exploded = people.where(F.col("dob").isNotNull()).select(F.explode(present).alias("e"))
    return exploded.groupBy(F.col("e.d").alias("__day"), F.col("e.band").alias("band")) \
        .agg(F.sum("e.delta").alias("delta"))


def _per_day(days: DataFrame, table: DataFrame, columns: list[str], bounded: bool) -> DataFrame:
    side = F.broadcast(table) if bounded else table
    return days.join(side, "__day", "left").fillna(0, subset=columns)


def church_fact_series(spark: SparkSession, person_dim_df: DataFrame, fam_dim_df: DataFrame,
                       process_task_dim_df: DataFrame, start, end) -> DataFrame:
    """The snapshot for every day from ``start`` to ``end``.

    The work per person does not grow with the number of days: measures that
    depend on the day are turned into small per-day tables (birthdays and
    anniversaries by month and day, joiners and conversions by date, band
    changes as birthday events) and accumulated with running sums over the
    days, a table whose size is the length of the range.
    """
    first_day = as_date_column(start)
    last_day = as_date_column(end)
    days = day_range(spark, start, end, "__day")
    n_days = (dt.date.fromisoformat(str(end)) - dt.date.fromisoformat(str(start))).days + 1
    bounded = n_days <= 100_000  # per-day tables hold at most a few rows per day
    day = F.col("__day")
    people = person_dim_df.select(*PERSON_SERIES_COLUMNS)
    visitor = F.col("user_type") == M.VISITOR
    start_band = age_band(age_years(F.col("dob"), first_day))
    before = F.coalesce(F.col("conversion_date") < first_day, F.lit(False))
    fixed = people.agg(
        *M.gender_measures(), *M.visitor_measures(), *M.flag_measures(), *M.status_measures(),
        *[M.count_where(start_band == label).alias(f"__start_{name}") for name, label in M.BAND_MEASURES],
        M.count_where(before).alias("__conv_before"),
        M.count_where(before & visitor).alias("__vconv_before"))

    birthdays = (people.where(F.col("dob").isNotNull())
                 .groupBy(F.month("dob").alias("__m"), F.dayofmonth("dob").alias("__d"))
                 .agg(F.count(F.lit(1)).alias("no_of_birthdays")))
    weddings = (fam_dim_df.where(F.col("fam_wedding_date").isNotNull())
                .groupBy(F.month("fam_wedding_date").alias("__m"), F.dayofmonth("fam_wedding_date").alias("__d"))
                .agg(F.count(F.lit(1)).alias("no_of_anniversaries")))
    by_month_day = days.select("__day", F.month(day).alias("__m"), F.dayofmonth(day).alias("__d"))
    celebrations = (by_month_day.join(F.broadcast(birthdays), ["__m", "__d"], "left")
                    .join(F.broadcast(weddings), ["__m", "__d"], "left")
                    .select("__day", "no_of_birthdays", "no_of_anniversaries"))
    joiners = (people.where(F.col("per_join_date").between(first_day, last_day))
               .groupBy(F.col("per_join_date").alias("__day"))
               .agg(F.count(F.lit(1)).alias("no_of_new_members")))
    conversions = (people.where(F.col("conversion_date").between(first_day, last_day))
                   .groupBy(F.col("conversion_date").alias("__day"))
                   .agg(F.count(F.lit(1)).alias("__conv"), M.count_where(visitor).alias("__vconv")))
    bands = (band_events(people, first_day, last_day).groupBy("__day")
             .pivot("band", [label for _, label in M.BAND_MEASURES]).agg(F.first("delta")))
    band_cols = [label for _, label in M.BAND_MEASURES]

    per_day = _per_day(days, celebrations, ["no_of_birthdays", "no_of_anniversaries"], bounded)
    per_day = _per_day(per_day, joiners, ["no_of_new_members"], bounded)
    per_day = _per_day(per_day, conversions, ["__conv", "__vconv"], bounded)
    per_day = _per_day(per_day, bands, band_cols, bounded)
    so_far = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fixed_cols = [c for c in fixed.columns]
    with_fixed = per_day.select("*", fixed.select(F.struct(*fixed_cols)).scalar().alias("__f")) \
        .select("*", *[F.col(f"__f.{c}").alias(c) for c in fixed_cols]).drop("__f")
    running = with_fixed.select(
        "*",
        *[(F.col(f"__start_{name}") + F.sum(F.col(label)).over(so_far)).cast("bigint").alias(name)
          for name, label in M.BAND_MEASURES],
        (F.col("__conv_before") + F.sum("__conv").over(so_far)).alias("__converted"),
        (F.col("__vconv_before") + F.sum("__vconv").over(so_far)).alias("__vconverted"))
    rows = running.withColumn(
        "__conversion_base", F.col("no_of_visitors") + F.col("__converted") - F.col("__vconverted"))
    constants = M.one_row(spark, [M.population(person_dim_df), M.families(fam_dim_df),
                                  M.average_family_size(fam_dim_df),
                                  M.task_measures(process_task_dim_df),
                                  M.process_measures(process_task_dim_df),
                                  M.followed_up_visitors(person_dim_df, process_task_dim_df)])
    const = constants.select(F.struct(*constants.columns)).scalar().alias("__c")
    rows = rows.select("*", const).select("*", *[F.col(f"__c.{c}").alias(c) for c in constants.columns]) \
        .drop("__c")
    return M.finish_snapshot(rows, day)
