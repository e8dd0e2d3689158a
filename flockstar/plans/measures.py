"""Measures of the daily organisation snapshot.

Each group of measures is one aggregation pass over one table; the snapshot
row combines the one-row results as scalar subqueries, so no table is joined
to another to build it.  Count measures use ``count_if``, which is 0 on empty
input; means, extremes and rates are NULL when nothing qualifies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flockstar.functions.dates import as_date_column, date_key, same_month_day
from flockstar.functions.text import short_id

# Gender measures and the exact gender text each counts.
GENDER_MEASURES = [("no_of_males", "Male"), ("no_of_females", "Female")]
# Age band measures and the band each counts, youngest first.
BAND_MEASURES = [("no_of_kids", "1 - 12"), ("no_of_teenagers", "13 - 16"),
                 ("no_of_youths", "17 - 40"), ("no_of_adults", "41 - 64"),
                 ("no_of_elders", "65+")]
# Membership status measures and the exact status text each counts.
STATUS_MEASURES = [("no_of_active_members", "Active"), ("no_of_inactive_members", "Inactive"),
                   ("no_of_exmembers", "Ex-Member"), ("no_of_deceased_members", "Deceased")]
# Task status measures and the exact task status each counts.
TASK_STATUS_MEASURES = [("no_of_tasks_todo", "To Do"), ("no_of_tasks_inprogress", "In Progress"),
                        ("no_of_tasks_completed", "Completed")]
VISITOR = "Visitor"
COMPLETED = "Completed"

SNAPSHOT_ORDER = [
    "date_key", "total_population", "no_of_families", "no_of_males", "no_of_females",
    "no_of_kids", "no_of_teenagers", "no_of_youths", "no_of_adults", "no_of_elders",
    "no_of_birthdays", "no_of_anniversaries", "no_of_baptisms", "no_of_new_members",
    "no_of_active_members", "no_of_inactive_members", "no_of_exmembers", "no_of_visitors",
    "no_of_deceased_members", "no_of_churned_members", "no_of_retained_members", "load_date",
    "avg_fam_size", "no_of_volunteers", "followup_completion_time", "max_followup_time",
    "min_followup_time", "visitorconversion_rate", "no_of_tasks", "no_of_tasks_todo",
    "no_of_tasks_inprogress", "no_of_tasks_completed", "no_of_visitors_followedup",
    "avg_followup_duration"]


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


# ---- person dimension -------------------------------------------------------

def gender_measures() -> list[Column]:
    return [count_where(F.col("gender") == v).alias(n) for n, v in GENDER_MEASURES]


def band_measures(band: Column | None = None) -> list[Column]:
    band = band if band is not None else F.col("per_age_interval")
    return [count_where(band == v).alias(n) for n, v in BAND_MEASURES]


def status_measures() -> list[Column]:
    return [count_where(F.col("member_status") == v).alias(n) for n, v in STATUS_MEASURES]


def visitor_measures() -> list[Column]:
    return [count_where(F.col("user_type") == VISITOR).alias("no_of_visitors")]


def flag_measures() -> list[Column]:
    return [count_where(F.col("baptism_status")).alias("no_of_baptisms"),
            count_where(F.col("volunteer_status")).alias("no_of_volunteers")]


def birthday_measures(as_of) -> list[Column]:
    return [count_where(same_month_day(F.col("dob"), as_of)).alias("no_of_birthdays")]


def new_member_measures(as_of) -> list[Column]:
    on = as_date_column(as_of)
    return [count_where(F.col("per_join_date") == on).alias("no_of_new_members")]


def conversion_parts(as_of) -> list[Column]:
    """Numerator and denominator of the visitor conversion rate."""
    on = as_date_column(as_of)
    converted = F.coalesce(F.col("conversion_date") <= on, F.lit(False))
    return [count_where(converted).alias("__converted"),
            count_where(converted | (F.col("user_type") == VISITOR)).alias("__conversion_base")]


def conversion_rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def person_measures(as_of, band: Column | None = None) -> list[Column]:
    """Every snapshot measure over the person dimension except the population."""
    return (gender_measures() + band_measures(band) + visitor_measures() + flag_measures()
            + status_measures() + birthday_measures(as_of) + new_member_measures(as_of)
            + conversion_parts(as_of))


def population(person_dim: DataFrame) -> DataFrame:
    return person_dim.agg(F.count_distinct("id").alias("total_population"))


# ---- family dimension -------------------------------------------------------

def families(fam_dim: DataFrame) -> DataFrame:
    return fam_dim.agg(F.count_distinct("fam_id").alias("no_of_families"))


def average_family_size(fam_dim: DataFrame) -> DataFrame:
    """Mean members per family, families without members included."""
    return fam_dim.agg(F.avg(F.col("no_fam_members").cast("double")).alias("avg_fam_size"))


def anniversary_measures(as_of) -> list[Column]:
    return [count_where(same_month_day(F.col("fam_wedding_date"), as_of)).alias("no_of_anniversaries")]


# ---- follow-up dimension ------------------------------------------------------

def task_rows(process_task_dim: DataFrame) -> DataFrame:
    """One row per task: the dimension repeats a task for each assignee."""
    return process_task_dim.groupBy("task_id").agg(
        F.any_value("task_status").alias("task_status"),
        F.any_value("task_duration").alias("task_duration"))


def completed_durations(process_task_dim: DataFrame) -> DataFrame:
    """Durations of completed tasks, one per task, NULL durations left out."""
    tasks = task_rows(process_task_dim)
    return tasks.where((F.col("task_status") == COMPLETED) & F.col("task_duration").isNotNull())


def task_measures(process_task_dim: DataFrame) -> DataFrame:
    tasks = task_rows(process_task_dim)
    done = (F.col("task_status") == COMPLETED) & F.col("task_duration").isNotNull()
    duration = F.when(done, F.col("task_duration"))
    return tasks.agg(
        F.count(F.lit(1)).alias("no_of_tasks"),
        *[count_where(F.col("task_status") == v).alias(n) for n, v in TASK_STATUS_MEASURES],
        F.max(duration).alias("max_followup_time"),
        F.min(duration).alias("min_followup_time"),
        F.avg(duration).alias("avg_followup_duration"))


def process_measures(process_task_dim: DataFrame) -> DataFrame:
    """Mean duration of ended processes, each process once."""
    processes = process_task_dim.groupBy("process_id").agg(
        F.any_value("process_duration").alias("process_duration"))
    return processes.agg(F.avg("process_duration").alias("followup_completion_time"))


def followed_up_visitors(person_dim: DataFrame, process_task_dim: DataFrame) -> DataFrame:
    """Visitors who are the person of at least one completed follow-up task.

    The completed tasks are reduced to distinct person ids first, so the
    semi-join sees each person once however many tasks they have.
    """
    followed = (process_task_dim.where(F.col("task_status") == COMPLETED)
                .select(F.col("person_id").alias("__pid")).where(F.col("__pid").isNotNull()).distinct())
    visitors = person_dim.where(F.col("user_type") == VISITOR).select("id")
    return visitors.join(followed, visitors["id"] == followed["__pid"], "left_semi") \
        .agg(F.count(F.lit(1)).alias("no_of_visitors_followedup"))


# ---- combining ----------------------------------------------------------------

def one_row(spark: SparkSession, parts: list[DataFrame]) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row.

    Each part becomes an uncorrelated scalar subquery, run once as its own
    small job; nothing is joined.
    """
    structs = [part.select(F.struct(*part.columns)).scalar().alias(f"__p{i}")
               for i, part in enumerate(parts)]
    row = spark.range(1).select(*structs)
    return row.select(*[F.col(f"__p{i}.{c}").alias(c) for i, part in enumerate(parts) for c in part.columns])


def finish_snapshot(row: DataFrame, as_of: Column) -> DataFrame:
    """Derive churn, retention, rate and keys, and order the snapshot columns."""
    churned = F.abs(F.col("no_of_active_members") - F.col("no_of_inactive_members"))
    out = row.withColumns({
        "no_of_churned_members": churned,
        "no_of_retained_members": F.col("total_population") - (churned + F.col("no_of_deceased_members")),
        "visitorconversion_rate": conversion_rate(F.col("__converted"), F.col("__conversion_base")),
        "date_key": date_key(as_of),
        "load_date": as_of,
    })
    return out.select(*SNAPSHOT_ORDER)


def _with_short_ids(dimension: DataFrame) -> DataFrame:
    """``dimension`` for measures, which compare ids and return none."""
    ids = [c for c in ("id", "fam_id", "task_id", "process_id", "person_id") if c in dimension.columns and dimension.schema[c].dataType == StringType()]
    return dimension.withColumns({c: short_id(F.col(c)) for c in ids})


def snapshot(spark: SparkSession, person_dim: DataFrame, fam_dim: DataFrame,
             process_task_dim: DataFrame, as_of) -> DataFrame:
    """The one-row organisation snapshot for ``as_of``.

    The dimensions are stored tables.  One pass over each for its measures, one for
    the distinct population and families (in the same pass all other measures
    would be shuffled with every id), one pass per follow-up grain, and one for
    the followed-up visitors.
    """
    on = as_date_column(as_of)
    person_dim, fam_dim, process_task_dim = (_with_short_ids(d) for d in (person_dim, fam_dim, process_task_dim))
    people = person_dim.agg(*person_measures(on))
    fams = fam_dim.agg(F.avg(F.col("no_fam_members").cast("double")).alias("avg_fam_size"), *anniversary_measures(on))
    parts = [population(person_dim), people, families(fam_dim), fams, task_measures(process_task_dim), process_measures(process_task_dim),
             followed_up_visitors(person_dim, process_task_dim)]
    return finish_snapshot(one_row(spark, parts), on)
