"""Jobs that read the person (or family, task) source and derive columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstar.functions import dates, flags, synthetic, text
from flockstar.jobs.common import EXTRACT_DATE, read
from flockstar.operators import columns as C
from flockstar.plans.dimensions import FAM_RENAMES, PERSON_DEFAULTS, PERSON_RENAMES
from flockstar.sources.schemas import WAREHOUSE_SCHEMAS


def _person(spark: SparkSession, source_dir: str) -> DataFrame:
    return read(spark, source_dir, "person")["person"]


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored person row, checked against the declared schema."""
    return _person(spark, source_dir)


def select_columns(spark: SparkSession, source_dir: str,
                   columns=("id", "last_name", "first_name", "fam_id", "dob")) -> DataFrame:
    return C.select_columns(_person(spark, source_dir), list(columns))


def rename_columns(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """The person dimension's renames, plus a name the table lacks (ignored unless strict)."""
    mapping = dict(PERSON_RENAMES, nickname="alias")
    return C.rename_columns(_person(spark, source_dir), mapping, strict=strict)


def constant_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    person = _person(spark, source_dir)
    out = C.set_columns(person, {"spiritual_need": F.col("spiritual_challenge"),
                                 "spiritual_maturity": "Matured", "flag_status": False})
    return out.select("id", "spiritual_challenge", "spiritual_need", "spiritual_maturity", "flag_status")


def audit_stamp(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    fam = read(spark, source_dir, "fam")["fam"]
    return C.audit_stamp(fam.select("id"), as_of)


def fill_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    filled = C.fill_defaults(_person(spark, source_dir), PERSON_DEFAULTS)
    return filled.select("id", "city", "state", "country", "spiritual_challenge", "member_status")


def drop_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.drop_null_keys(_person(spark, source_dir).select("id", "state"), ["state"])


def equality_filter(spark: SparkSession, source_dir: str, value: str = "Luol") -> DataFrame:
    """People whose first name is exactly ``value``."""
    return C.equality_filter(_person(spark, source_dir), "first_name", value).select("id", "first_name")


def conform_to_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw families shaped to the family dimension's schema."""
    fam = read(spark, source_dir, "fam")["fam"]
    return C.conform_to_target(C.rename_columns(fam, FAM_RENAMES), WAREHOUSE_SCHEMAS["fam_dim"])


def full_name(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _person(spark, source_dir)
    return p.select("id", text.full_name(F.col("first_name"), F.col("last_name")).alias("fullname"))


def title_case(spark: SparkSession, source_dir: str) -> DataFrame:
    return _person(spark, source_dir).select("id", text.title_case(F.col("gender")).alias("gender_title"))


def parse_date(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _person(spark, source_dir)
    return p.select("id", "baptism_date", dates.parse_iso_date(F.col("baptism_date")).alias("baptism_day"))


def age_years(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    return _person(spark, source_dir).select("id", dates.age_years(F.col("dob"), as_of).alias("per_age"))


def age_band(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    age = dates.age_years(F.col("dob"), as_of)
    return _person(spark, source_dir).select("id", "dob", age.alias("per_age"),
                                             flags.age_band(age).alias("per_age_interval"))


def kid_class(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    band = flags.age_band(dates.age_years(F.col("dob"), as_of))
    return _person(spark, source_dir).select("id", band.alias("per_age_interval"), "grade",
                                             flags.kid_class(band, F.col("grade")).alias("kid_class"))


def baptism_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return _person(spark, source_dir).select(
        "id", "baptism_date", flags.baptism_flag(F.col("baptism_date")).alias("baptism_status"))


def volunteer_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return _person(spark, source_dir).select(
        "id", "volunteer_type", flags.volunteer_flag(F.col("volunteer_type")).alias("volunteer_status"))


def tenure_days(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    return _person(spark, source_dir).select(
        "id", dates.tenure_days(F.col("join_date"), as_of).alias("no_of_days_sincejoined"))


def duration_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    task = read(spark, source_dir, "task")["task"]
    return task.select("id", dates.duration_hours(F.col("task_actual_startdate"),
                                                  F.col("task_actual_enddate")).alias("task_duration"))


def date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    task = read(spark, source_dir, "task")["task"]
    return task.select("id", dates.date_key(F.col("task_date_created")).alias("created_key"))


def weighted_choice(spark: SparkSession, source_dir: str) -> DataFrame:
    draw = synthetic.keyed_draw(F.col("id"), "no_of_testimony")
    return _person(spark, source_dir).select("id", synthetic.weighted_choice(draw).alias("no_of_testimony"))


def uniform_int(spark: SparkSession, source_dir: str) -> DataFrame:
    draw = synthetic.keyed_draw(F.col("id"), "no_of_service_rqst")
    return _person(spark, source_dir).select("id", synthetic.uniform_int(draw).alias("no_of_service_rqst"))


def rounded_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    draw = synthetic.keyed_draw(F.col("id"), "amount_pledged")
    return _person(spark, source_dir).select("id", synthetic.rounded_amount(draw).alias("amount_pledged"))

