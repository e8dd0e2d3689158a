"""Jobs computing snapshot measures and follow-up reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstar.functions.dates import as_date_column
from flockstar.jobs.common import (EXTRACT_DATE, FOLLOW_UP, PEOPLE, read, unkeyed_fam_dim,
                                   unkeyed_person_dim, unkeyed_process_task_dim)
from flockstar.plans import measures as M

# Log2 of the hashed ids that a distinct-count sketch keeps.
SKETCH_BITS = 16


def _people(spark: SparkSession, source_dir: str, as_of: str) -> DataFrame:
    return unkeyed_person_dim(read(spark, source_dir, *PEOPLE), as_of)


def _follow_up(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    return unkeyed_process_task_dim(read(spark, source_dir, *FOLLOW_UP), as_of)


def distinct_count(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    src = read(spark, source_dir, *PEOPLE)
    people = unkeyed_person_dim(src, as_of)
    return M.one_row(spark, [M.population(people), M.families(unkeyed_fam_dim(src, as_of))])


def avg_family_size(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    return M.average_family_size(unkeyed_fam_dim(read(spark, source_dir, "fam", "person"), as_of))


def gender_counts(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    return _people(spark, source_dir, as_of).agg(*M.gender_measures())


def age_band_counts(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    return _people(spark, source_dir, as_of).agg(*M.band_measures())


def visitor_count(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    return _people(spark, source_dir, as_of).agg(*M.visitor_measures())


def flag_counts(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    return _people(spark, source_dir, as_of).agg(*M.flag_measures())


def member_status_counts(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    return _people(spark, source_dir, as_of).agg(*M.status_measures())


def churn_retention(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    people = _people(spark, source_dir, as_of)
    row = M.one_row(spark, [M.population(people), people.agg(*M.status_measures())])
    churned = F.abs(F.col("no_of_active_members") - F.col("no_of_inactive_members"))
    return row.select(churned.alias("no_of_churned_members"),
                      (F.col("total_population") - (churned + F.col("no_of_deceased_members")))
                      .alias("no_of_retained_members"))


def anniversary_counts(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    src = read(spark, source_dir, *PEOPLE)
    on = as_date_column(as_of)
    return M.one_row(spark, [unkeyed_person_dim(src, as_of).agg(*M.birthday_measures(on)),
                             unkeyed_fam_dim(src, as_of).agg(*M.anniversary_measures(on))])


def new_member_count(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    return _people(spark, source_dir, as_of).agg(*M.new_member_measures(as_of))


def visitor_conversion_rate(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    parts = _people(spark, source_dir, as_of).agg(*M.conversion_parts(as_of))
    return parts.select(M.conversion_rate(F.col("__converted"), F.col("__conversion_base"))
                        .alias("visitorconversion_rate"))


def snapshot_row(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    src = read(spark, source_dir, *PEOPLE, *FOLLOW_UP)
    fam = unkeyed_fam_dim(src, as_of)
    return M.one_row(spark, [M.population(unkeyed_person_dim(src, as_of)), M.families(fam),
                             M.average_family_size(fam),
                             M.task_measures(unkeyed_process_task_dim(src, as_of)).select("no_of_tasks")])


def task_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.task_measures(_follow_up(spark, source_dir)).select(
        "no_of_tasks", "no_of_tasks_todo", "no_of_tasks_inprogress", "no_of_tasks_completed")


def followup_time_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.task_measures(_follow_up(spark, source_dir)).select(
        "max_followup_time", "min_followup_time", "avg_followup_duration")


def followup_completion_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.process_measures(_follow_up(spark, source_dir))


def visitors_followed_up(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    src = read(spark, source_dir, *PEOPLE, *FOLLOW_UP)
    return M.followed_up_visitors(unkeyed_person_dim(src, as_of), unkeyed_process_task_dim(src, as_of))


def assignee_task_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staff member: distinct tasks assigned and how many are completed.

    Reduced to one row per (member, task) first; the second aggregation's
    map-side combine absorbs a member who holds a large share of the rows.
    """
    rows = _follow_up(spark, source_dir)
    per_task = rows.groupBy("followup_user", "task_id").agg(F.any_value("task_status").alias("task_status"))
    return per_task.groupBy("followup_user").agg(
        F.count(F.lit(1)).alias("tasks"),
        M.count_where(F.col("task_status") == M.COMPLETED).alias("completed_tasks"))


def followup_time_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of completed task durations.

    ``percentile_approx`` keeps a bounded sketch per partition and merges
    them, returning values that occur in the data.
    """
    done = M.completed_durations(_follow_up(spark, source_dir))
    q = F.percentile_approx("task_duration", [0.5, 0.9], accuracy)
    return done.agg(q.alias("q")).select(F.col("q")[0].alias("p50_followup_time"),
                                         F.col("q")[1].alias("p90_followup_time"))


def followed_up_people_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct people per process type, exact for types with few.

    One theta sketch per type, merged from one per task, keeps up to
    ``2 ** SKETCH_BITS`` hashed ids.  Until it is full its count is exact; beyond
    that the standard error is 0.4%.
    """
    sketch = F.theta_sketch_agg("person_id", SKETCH_BITS)
    process = read(spark, source_dir, "process")["process"].select("process_type", "person_id")
    return process.groupBy("process_type").agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("people"))


def member_age_profile(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    """People and active members per age band (NULL band included)."""
    people = _people(spark, source_dir, as_of)
    return people.groupBy("per_age_interval").agg(
        F.count(F.lit(1)).alias("people"),
        M.count_where(F.col("member_status") == "Active").alias("active"))
