"""Declared schemas of the operational source tables and the warehouse tables.

Sources are read against these declarations instead of trusting whatever a file
says, so a renamed or retyped column fails the job rather than loading NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(spec: str) -> StructType:
    types = {"string": StringType(), "bigint": LongType(), "int": IntegerType(),
             "date": DateType(), "boolean": BooleanType(), "timestamp": TimestampType(),
             "double": DoubleType()}
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


PERSON_COLUMNS = (
    "id string, user_type_id bigint, fam_id string, dob date, membership_date date, "
    "conversion_date date, join_date date, is_flag boolean, title string, first_name string, "
    "middle_name string, last_name string, member_status string, gender string, race string, "
    "highest_qualification string, zip string, state string, country string, city string, "
    "country_code string, volunteer_type string, profession string, job_title string, "
    "hobbies string, grade string, employment_status string, professional_interests string, "
    "industry string, how_join string, baptism_date string, spiritual_challenge string, "
    "spiritual_need string")

SOURCE_SCHEMAS: dict[str, StructType] = {
    "user_type": _schema("id bigint, name string"),
    "person": _schema(PERSON_COLUMNS),
    "fam": _schema("id string, last_name string, fam_city string, fam_state string, "
                   "fam_country string, fam_zip string, fam_wedding_date date, "
                   "created_at timestamp"),
    "process": _schema("id string, person_id string, process_name string, process_type string, "
                       "process_status string, process_actual_starttime timestamp, "
                       "process_actual_endtime timestamp"),
    "task": _schema("id string, process_id string, task_type string, task_priority string, "
                    "task_status string, task_date_created date, task_date_completed date, "
                    "task_actual_startdate timestamp, task_actual_enddate timestamp"),
    "task_assignee": _schema("task_id string, followup_user string, followup_user_role string"),
    "person_revision": _schema(PERSON_COLUMNS + ", extracted_at timestamp"),
}

# The log of the follow-up processes; the warehouse loads do not read it.
PERSON_REMOVAL_SCHEMA = _schema("person_id string, removed_at timestamp, reason string")
PROCESS_EVENT_SCHEMA = _schema("process_id string, event string, event_at timestamp")

CALENDAR_COLUMNS = (
    "date_key int, date_actual date, epoch bigint, day_suffix string, day_name string, "
    "day_of_week int, day_of_month int, day_of_quarter int, day_of_year int, week_of_month int, "
    "week_of_year int, week_of_year_iso string, month_actual int, month_name string, "
    "month_name_abbreviated string, quarter_actual int, quarter_name string, year_actual int, "
    "first_day_of_week date, last_day_of_week date, first_day_of_month date, "
    "last_day_of_month date, first_day_of_quarter date, last_day_of_quarter date, "
    "first_day_of_year date, last_day_of_year date, mmyyyy string, mmddyyyy string, "
    "weekend_indr boolean")

SNAPSHOT_COLUMNS = (
    "date_key int, total_population bigint, no_of_families bigint, no_of_males bigint, "
    "no_of_females bigint, no_of_kids bigint, no_of_teenagers bigint, no_of_youths bigint, "
    "no_of_adults bigint, no_of_elders bigint, no_of_birthdays bigint, "
    "no_of_anniversaries bigint, no_of_baptisms bigint, no_of_new_members bigint, "
    "no_of_active_members bigint, no_of_inactive_members bigint, no_of_exmembers bigint, "
    "no_of_visitors bigint, no_of_deceased_members bigint, no_of_churned_members bigint, "
    "no_of_retained_members bigint, load_date date, avg_fam_size double, "
    "no_of_volunteers bigint, followup_completion_time double, max_followup_time double, "
    "min_followup_time double, visitorconversion_rate double, no_of_tasks bigint, "
    "no_of_tasks_todo bigint, no_of_tasks_inprogress bigint, no_of_tasks_completed bigint, "
    "no_of_visitors_followedup bigint, avg_followup_duration double")

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "date_dim": _schema(CALENDAR_COLUMNS),
    "geography_dim": _schema("geography_key bigint, state_province string, zipcode string, "
                             "country_code string, country_name string, load_date date"),
    "fam_dim": _schema("fam_key bigint, fam_id string, fam_name string, no_fam_members bigint, "
                       "fam_city string, fam_state string, fam_country string, "
                       "fam_wedding_date date, fam_date_created timestamp, load_date date"),
    "person_dim": _schema(
        "person_key bigint, id string, title string, fullname string, user_type string, "
        "member_status string, fam_key bigint, volunteer_status boolean, gender string, "
        "dob date, race string, highest_qualification string, per_age int, "
        "per_age_interval string, employment_status string, membership_date date, "
        "kid_class string, per_profession string, job_title string, per_hobbies string, "
        "city string, state string, country string, country_code string, "
        "conversion_date date, interests string, per_industry string, per_join_date date, "
        "how_join string, baptism_status boolean, spiritual_challenge string, "
        "spiritual_need string, spiritual_maturity string, flag_status boolean, load_date date"),
    "process_task_dim": _schema(
        "process_key bigint, process_name string, process_type string, "
        "process_duration double, process_status string, task_id string, task_type string, "
        "task_priority string, task_status string, task_duration double, "
        "followup_user string, followup_user_role string, task_date_created date, "
        "task_date_completed date, load_date date, updated_at date, process_id string, "
        "person_id string"),
    "person_fact": _schema("person_fact_key bigint, date_key int, person_key bigint, "
                           "no_of_days_sincejoined int, no_of_testimony int, "
                           "no_of_service_rqst int, amount_pledged bigint, load_date date"),
    "church_fact": _schema(SNAPSHOT_COLUMNS),
}

# Natural keys of the warehouse tables: what a reload matches rows on.
NATURAL_KEYS: dict[str, list[str]] = {
    "date_dim": ["date_key"],
    "geography_dim": ["state_province"],
    "fam_dim": ["fam_id"],
    "person_dim": ["id"],
    "process_task_dim": ["task_id", "followup_user", "followup_user_role"],
    "person_fact": ["person_key"],
    "church_fact": ["date_key"],
}

# Surrogate key column of each dimension and fact.
SURROGATE_KEYS: dict[str, str] = {
    "geography_dim": "geography_key",
    "fam_dim": "fam_key",
    "person_dim": "person_key",
    "process_task_dim": "process_key",
    "person_fact": "person_fact_key",
}
