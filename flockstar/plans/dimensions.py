"""Dimension builders.

Each builder takes source DataFrames and the run date and returns the
dimension as a lazy plan; writing is left to the caller.  Surrogate keys are
numbered 1..N in natural-key order.  A later load merges the rows without keys
into the stored dimension, which keeps the keys it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstar.functions.dates import age_years, as_date_column, duration_hours
from flockstar.functions.flags import age_band, baptism_flag, kid_class, volunteer_flag
from flockstar.functions.text import full_name, title_case
from flockstar.operators.calendar import calendar, distinct_days
from flockstar.operators.columns import (audit_stamp, fill_defaults, rename_columns,
                                         select_columns, set_columns)
from flockstar.operators.dealing import bucket_count, dealt, join_dealt
from flockstar.operators.grouping import distinct_rows, first_by_key, union_by_name
from flockstar.operators.joins import child_count_join, hot_keys, lookup_join, lookup_join_on, multiway_join, surrogate_lookup
from flockstar.operators.keys import surrogate_key
from flockstar.operators.sizing import fits_broadcast
from flockstar.sources.schemas import SURROGATE_KEYS, WAREHOUSE_SCHEMAS

CALENDAR_START = "2020-01-01"
CALENDAR_END = "2099-12-31"

PERSON_RENAMES = {"professional_interests": "interests", "is_flag": "flag_status",
                  "hobbies": "per_hobbies", "join_date": "per_join_date",
                  "industry": "per_industry", "profession": "per_profession"}
PERSON_DEFAULTS = {"city": "NA", "state": "NA", "country": "NA", "spiritual_challenge": "NA",
                   "member_status": "Not Member"}
FAM_RENAMES = {"id": "fam_id", "last_name": "fam_name", "created_at": "fam_date_created"}
FAM_DEFAULTS = {"fam_city": "NA", "fam_state": "NA", "fam_country": "NA"}
GEOGRAPHY_DEFAULTS = {"country_code": "NA", "country_name": "NA"}
ASSIGNMENT_KEY = ["task_id", "followup_user", "followup_user_role"]


def columns_of(table: str) -> list[str]:
    return [f.name for f in WAREHOUSE_SCHEMAS[table].fields]


def unkeyed(table: str, rows: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``table`` that a load fills before it numbers them."""
    return rows.select(*[c for c in columns_of(table) if c != SURROGATE_KEYS[table]])


# ---- calendar -------------------------------------------------------------------

def date_dim(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row of 29 calendar attributes per day from ``start`` to ``end``."""
    return calendar(spark, start, end)


def uncovered_days(date_dim_df: DataFrame, df: DataFrame, date_column: str,
                   start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Days of ``date_column`` inside the span that do not find exactly one calendar row."""
    days = distinct_days(df, date_column, start, end)
    keys = date_dim_df.groupBy(F.col("date_key").alias("__d")).agg(F.count(F.lit(1)).alias("__n"))
    matched = days.join(keys, F.date_format(days["d"], "yyyyMMdd").cast("int") == keys["__d"], "left")
    return matched.where(F.coalesce(F.col("__n"), F.lit(0)) != 1).select("d")


# ---- families ---------------------------------------------------------------------

def fam_rows(fam: DataFrame, person: DataFrame, as_of) -> DataFrame:
    """Families with member counts over every person row, places cleaned."""
    counted = child_count_join(fam, person, "id", "fam_id", "no_fam_members")
    renamed = rename_columns(counted, FAM_RENAMES)
    return audit_stamp(fill_defaults(renamed, FAM_DEFAULTS), as_of)


def fam_dim(fam: DataFrame, person: DataFrame, as_of) -> DataFrame:
    keyed = surrogate_key(unkeyed("fam_dim", fam_rows(fam, person, as_of)), ["fam_id"], "fam_key", size_of=fam)
    return select_columns(keyed, columns_of("fam_dim"))


# ---- people -----------------------------------------------------------------------

def person_rows(person: DataFrame, user_type: DataFrame, fam_dim_df: DataFrame, as_of, whole: bool = False) -> DataFrame:
    """People with a known user type and family, cleaned and banded for ``as_of``; ``whole`` if every column will be stored."""
    typed = lookup_join(person, user_type, "user_type_id", "id", {"name": "user_type"})
    return described_people(surrogate_lookup(typed, fam_dim_df, "fam_id", "fam_key", whole=person if whole else None), as_of)


def unkeyed_person_rows(person: DataFrame, user_type: DataFrame, fam: DataFrame, as_of) -> DataFrame:
    """:func:`person_rows` before families have keys; only whether a person's family exists is looked up."""
    return person_rows(person, user_type, fam.select(F.col("id").alias("fam_id"), F.lit(None).cast("bigint").alias("fam_key")), as_of)


def typed_person_rows(typed: DataFrame, fam_dim_df: DataFrame, as_of) -> DataFrame:
    """:func:`person_rows` for people who have their ``user_type`` already."""
    return described_people(surrogate_lookup(typed, fam_dim_df, "fam_id", "fam_key"), as_of)


def described_people(linked: DataFrame, as_of) -> DataFrame:
    """People with their ``user_type`` and ``fam_key``, cleaned and banded for ``as_of``."""
    on = as_date_column(as_of)
    age = age_years(F.col("dob"), on)
    band = age_band(age)
    derived = set_columns(linked, {
        "fullname": full_name(F.col("first_name"), F.col("last_name")),
        "gender": title_case(F.col("gender")),
        "per_age": age,
        "per_age_interval": band,
        "kid_class": kid_class(band, F.col("grade")),
        "baptism_status": baptism_flag(F.col("baptism_date")),
        "volunteer_status": volunteer_flag(F.col("volunteer_type")),
        "spiritual_need": F.col("spiritual_challenge"),
        "spiritual_maturity": "Matured",
        "is_flag": False,
    })
    cleaned = fill_defaults(rename_columns(derived, PERSON_RENAMES), PERSON_DEFAULTS)
    return audit_stamp(cleaned, on)


def person_dim(person: DataFrame, user_type: DataFrame, fam_dim_df: DataFrame, as_of) -> DataFrame:
    """:func:`person_rows` with surrogate keys; ``person`` has each id once.

    Families are looked up and keys numbered for the ids alone, so that the other
    columns are shuffled only once.
    """
    typed = lookup_join(person, user_type, "user_type_id", "id", {"name": "user_type"})
    linked = surrogate_lookup(typed.select("id", "fam_id"), fam_dim_df, "fam_id", "fam_key").select("id", "fam_key")
    keys = surrogate_key(linked, ["id"], "person_key", size_of=person.select("id", "fam_id"))
    keyed = lookup_join_on(typed, keys.withColumnRenamed("id", "__id"), "id", "__id", hot=[], whole=person)
    return select_columns(described_people(keyed, as_of), columns_of("person_dim"))


def extracted_person_dim(extract: DataFrame, fam_dim_df: DataFrame, as_of) -> DataFrame:
    """:func:`person_dim` from the extract query, which has the user type's ``name`` in place of its id."""
    rows = typed_person_rows(extract.withColumnRenamed("name", "user_type"), fam_dim_df, as_of)
    return select_columns(surrogate_key(unkeyed("person_dim", rows), ["id"], "person_key", size_of=extract), columns_of("person_dim"))


# ---- follow-up --------------------------------------------------------------------

PROCESS_COLUMNS = ["person_id", "process_name", "process_type", "process_status",
                   "process_actual_starttime", "process_actual_endtime"]
TASK_COLUMNS = ["task_type", "task_priority", "task_status", "task_date_created",
                "task_date_completed", "task_actual_startdate", "task_actual_enddate"]


def assignments(process: DataFrame, task: DataFrame, task_assignee: DataFrame) -> DataFrame:
    """Distinct assignee rows joined to their task and process."""
    hot = hot_keys(task_assignee, "task_id")
    # dealt out by task, the rows are compared and then joined where they are
    distinct = distinct_rows(task_assignee if hot else task_assignee.repartition("task_id"), ASSIGNMENT_KEY)
    return multiway_join(process, task, distinct, process_cols=PROCESS_COLUMNS, task_cols=TASK_COLUMNS,
                         assignee_cols=["followup_user", "followup_user_role"], hot_tasks=hot)


def stored_assignments(process: DataFrame, task: DataFrame, task_assignee: DataFrame, key: str | None = None) -> DataFrame:
    """:func:`assignments` for a load that stores every column, numbered in natural-key order by ``key`` if given.

    Large tables are joined through files, and the assignee rows are compared and
    numbered before the columns of their task and process join them.
    ``task`` has each id once.
    """
    if fits_broadcast(task_assignee) or fits_broadcast(task) or hot_keys(task_assignee, "task_id"):
        rows = assignments(process, task, task_assignee)
        return surrogate_key(rows, ASSIGNMENT_KEY, key, size_of=task_assignee) if key else rows
    buckets = bucket_count(task)
    p = process.select(F.col("id").alias("process_id"), *PROCESS_COLUMNS)
    t = task.select(F.col("id").alias("__task"), F.col("process_id").alias("__tp"), *TASK_COLUMNS).where(F.col("__task").isNotNull())
    tasks = dealt(lookup_join_on(t, p, "__tp", "process_id", whole=task).drop("__tp"), ["__task"], buckets)
    assigned = dealt(task_assignee.select(*ASSIGNMENT_KEY).where(F.col("task_id").isNotNull()), ["task_id"], buckets).distinct()
    if key:
        known = join_dealt(assigned, tasks.select("__task", "__hash"), ["task_id"], ["__task"], "left_semi").drop("__hash")
        assigned = dealt(surrogate_key(known, ASSIGNMENT_KEY, key, size_of=task_assignee), ["task_id"], buckets)
    return join_dealt(assigned, tasks, ["task_id"], ["__task"], "inner").drop("__task", "__hash")


def process_task_rows(process: DataFrame, task: DataFrame, task_assignee: DataFrame, as_of) -> DataFrame:
    return timed_assignments(assignments(process, task, task_assignee), as_of)


def timed_assignments(joined: DataFrame, as_of) -> DataFrame:
    timed = set_columns(joined, {
        "task_duration": duration_hours(F.col("task_actual_startdate"), F.col("task_actual_enddate")),
        "process_duration": duration_hours(F.col("process_actual_starttime"),
                                           F.col("process_actual_endtime")),
    })
    return audit_stamp(audit_stamp(timed, as_of), as_of, "updated_at")


def process_task_dim(process: DataFrame, task: DataFrame, task_assignee: DataFrame, as_of) -> DataFrame:
    keyed = stored_assignments(process, task, task_assignee, "process_key")
    return select_columns(timed_assignments(keyed, as_of), columns_of("process_task_dim"))


# ---- geography ----------------------------------------------------------------------

def address_candidates(person: DataFrame, fam: DataFrame) -> DataFrame:
    """People's then families' addresses, with ``__source`` 0 for people, 1 for families."""
    people = person.select("id", F.col("state").alias("state_province"), F.col("zip").alias("zipcode"),
                           "country_code", F.col("country").alias("country_name"),
                           F.lit(0).alias("__source"))
    families = fam.select("id", F.col("fam_state").alias("state_province"),
                          F.col("fam_zip").alias("zipcode"), F.col("fam_country").alias("country_name"),
                          F.lit(1).alias("__source"))
    return union_by_name(people, families)


def first_addresses(person: DataFrame, fam: DataFrame) -> DataFrame:
    """One address per state or province: people first, then smallest id."""
    candidates = address_candidates(person, fam).dropna(subset=["state_province"])
    return first_by_key(candidates, ["state_province"], ["__source", "id"])


def geography_dim(person: DataFrame, fam: DataFrame, as_of) -> DataFrame:
    rows = fill_defaults(first_addresses(person, fam).drop("__source", "id"), GEOGRAPHY_DEFAULTS)
    keyed = surrogate_key(audit_stamp(rows, as_of), ["state_province"], "geography_key", size_of=person.select("state"))
    return select_columns(keyed, columns_of("geography_dim"))
