"""Shared pieces of the ready-to-run jobs.

Every job takes a Spark session and the folder holding the source tables,
reads what it needs with the declared schemas, and returns a DataFrame.  Jobs
that write get a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockstar.plans import dimensions as D
from flockstar.session import scratch_dir
from flockstar.sources.tables import read_source
from flockstar.sources.warehouse import Warehouse

# The day the source extracts describe: the warehouse's first run date.
EXTRACT_DATE = "2022-10-22"
# The first day after the later person extracts: the daily refresh date.
REFRESH_DATE = "2022-10-30"


def read(spark: SparkSession, source_dir: str, *tables: str) -> dict[str, DataFrame]:
    return {t: read_source(spark, source_dir, t) for t in tables}


def fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, scratch_dir(spark, purpose))


def unkeyed_fam_dim(src: dict[str, DataFrame], as_of: str, person: DataFrame | None = None) -> DataFrame:
    """Family dimension rows without surrogate keys (enough for measures)."""
    return D.fam_rows(src["fam"], person if person is not None else src["person"], as_of)


def unkeyed_person_dim(src: dict[str, DataFrame], as_of: str) -> DataFrame:
    """Person dimension rows without surrogate keys (enough for measures)."""
    return D.unkeyed_person_rows(src["person"], src["user_type"], src["fam"], as_of)


def unkeyed_process_task_dim(src: dict[str, DataFrame], as_of: str) -> DataFrame:
    return D.process_task_rows(src["process"], src["task"], src["task_assignee"], as_of)


PEOPLE = ("person", "user_type", "fam")
FOLLOW_UP = ("process", "task", "task_assignee")
