"""Jobs that build, load and merge the warehouse tables.

Each job writes into a fresh warehouse folder under the checkpoint root and
returns the stored table (or the per-table row counts for whole loads), so
what it returns is what a reader of the warehouse would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockstar.jobs.common import EXTRACT_DATE, FOLLOW_UP, PEOPLE, REFRESH_DATE, fresh_warehouse, read
from flockstar.plans import dimensions as D
from flockstar.plans import facts as FA
from flockstar.plans import loads as L
from flockstar.plans.erasure import erase_people
from flockstar.plans.retirement import retire_people
from flockstar.sources.schemas import PERSON_REMOVAL_SCHEMA, SOURCE_SCHEMAS
from flockstar.sources.tables import read_source

ALL_SOURCES = tuple(SOURCE_SCHEMAS)


def _load(spark: SparkSession, source_dir: str, purpose: str, tables: list[str],
          as_of: str = EXTRACT_DATE, sources=PEOPLE + FOLLOW_UP):
    warehouse = fresh_warehouse(spark, purpose)
    src = read(spark, source_dir, *sources)
    L.full_load(spark, src, warehouse, as_of, tables=tables)
    return warehouse, src


def geography_dim(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    warehouse, _ = _load(spark, source_dir, "geography-dim", ["geography_dim"], as_of, ("person", "fam"))
    return warehouse.read("geography_dim")


def fam_dim(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    warehouse, _ = _load(spark, source_dir, "fam-dim", ["fam_dim"], as_of, ("person", "fam"))
    return warehouse.read("fam_dim")


def person_dim(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    warehouse, _ = _load(spark, source_dir, "person-dim", ["fam_dim", "person_dim"], as_of, PEOPLE)
    return warehouse.read("person_dim")


def process_task_dim(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    warehouse, _ = _load(spark, source_dir, "process-task-dim", ["process_task_dim"], as_of, FOLLOW_UP)
    return warehouse.read("process_task_dim")


def person_fact(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    warehouse, _ = _load(spark, source_dir, "person-fact", ["fam_dim", "person_dim", "person_fact"],
                         as_of, PEOPLE)
    return warehouse.read("person_fact")


def church_fact(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    """The day's snapshot row, written to the snapshot table and read back.

    The measures do not depend on surrogate keys, so the dimensions are
    measured without loading them first.
    """
    warehouse = fresh_warehouse(spark, "church-fact")
    row = FA.church_fact(spark, *FA.measured_dimensions(read(spark, source_dir, *PEOPLE, *FOLLOW_UP), as_of), as_of)
    warehouse.overwrite("church_fact", row, run=f"snapshot:{as_of}", audit=L.table_audit("church_fact"))
    return warehouse.read("church_fact")


def full_load(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    """The whole star schema into an empty warehouse; rows per table."""
    warehouse = fresh_warehouse(spark, "full-load")
    src = read(spark, source_dir, *PEOPLE, *FOLLOW_UP)
    return L.full_load(spark, src, warehouse, as_of)


def daily_load(spark: SparkSession, source_dir: str, first_day: str = EXTRACT_DATE,
               as_of: str = REFRESH_DATE) -> DataFrame:
    """A full load for ``first_day``, then the daily refresh for ``as_of``; rows per table."""
    warehouse = fresh_warehouse(spark, "daily-load")
    src = read(spark, source_dir, *ALL_SOURCES)
    L.full_load(spark, src, warehouse, first_day)
    return L.daily_load(spark, src, warehouse, as_of)


def missed_days_catchup(spark: SparkSession, source_dir: str, loaded: str = EXTRACT_DATE, first_day: str = "2022-10-23",
                        last_day: str = REFRESH_DATE) -> DataFrame:
    """A full load for ``loaded``, then the daily loads of all days missed since; the stored snapshots."""
    warehouse = fresh_warehouse(spark, "missed-days")
    src = read(spark, source_dir, *ALL_SOURCES)
    L.full_load(spark, src, warehouse, loaded)
    return L.catch_up(spark, src, warehouse, first_day, last_day)


def person_erasure(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    """A full load, from which everyone who asked for it is erased; what changed in each table."""
    warehouse = fresh_warehouse(spark, "person-erasure")
    L.full_load(spark, read(spark, source_dir, *PEOPLE, *FOLLOW_UP), warehouse, as_of)
    return erase_people(warehouse, read_source(spark, source_dir, "person_removal", PERSON_REMOVAL_SCHEMA), L.WAREHOUSE_TABLES)


def person_retirement(spark: SparkSession, source_dir: str, first_day: str = EXTRACT_DATE, as_of: str = REFRESH_DATE) -> DataFrame:
    """A full load, the daily refresh and the retirement of those who left; each person's day of retirement."""
    warehouse = fresh_warehouse(spark, "person-retirement")
    src = read(spark, source_dir, *ALL_SOURCES)
    L.full_load(spark, src, warehouse, first_day)
    L.daily_load(spark, src, warehouse, as_of)
    removals = read_source(spark, source_dir, "person_removal", PERSON_REMOVAL_SCHEMA)
    return retire_people(spark, warehouse, removals, src["person_revision"], as_of).select("id", "person_key", "retired_on")


def _refreshed(spark: SparkSession, source_dir: str, purpose: str, tables: list[str],
               first_day: str, as_of: str):
    warehouse = fresh_warehouse(spark, purpose)
    src = read(spark, source_dir, *ALL_SOURCES)
    L.full_load(spark, src, warehouse, first_day, tables=tables)
    L.daily_load(spark, src, warehouse, as_of, tables=tables)
    return warehouse


def fam_dim_upsert(spark: SparkSession, source_dir: str, first_day: str = EXTRACT_DATE,
                   as_of: str = REFRESH_DATE) -> DataFrame:
    return _refreshed(spark, source_dir, "fam-dim-upsert", ["fam_dim"], first_day, as_of).read("fam_dim")


def person_dim_upsert(spark: SparkSession, source_dir: str, first_day: str = EXTRACT_DATE,
                      as_of: str = REFRESH_DATE) -> DataFrame:
    return _refreshed(spark, source_dir, "person-dim-upsert", ["fam_dim", "person_dim"],
                      first_day, as_of).read("person_dim")


def process_task_dim_upsert(spark: SparkSession, source_dir: str, first_day: str = EXTRACT_DATE,
                            as_of: str = REFRESH_DATE) -> DataFrame:
    return _refreshed(spark, source_dir, "process-task-dim-upsert", ["process_task_dim"],
                      first_day, as_of).read("process_task_dim")


def person_fact_upsert(spark: SparkSession, source_dir: str, first_day: str = EXTRACT_DATE,
                       as_of: str = REFRESH_DATE) -> DataFrame:
    return _refreshed(spark, source_dir, "person-fact-upsert", ["fam_dim", "person_dim", "person_fact"],
                      first_day, as_of).read("person_fact")


def church_fact_upsert(spark: SparkSession, source_dir: str, first_day: str = EXTRACT_DATE,
                       as_of: str = REFRESH_DATE) -> DataFrame:
    tables = ["fam_dim", "person_dim", "process_task_dim", "church_fact"]
    return _refreshed(spark, source_dir, "church-fact-upsert", tables, first_day, as_of).read("church_fact")


def church_fact_backfill(spark: SparkSession, source_dir: str, start: str = "2022-10-01",
                         end: str = EXTRACT_DATE) -> DataFrame:
    """The snapshot of every day of a past range, merged into a snapshot table."""
    warehouse = fresh_warehouse(spark, "church-fact-backfill")
    src = read(spark, source_dir, *PEOPLE, *FOLLOW_UP)
    return L.backfill_snapshots(spark, src, warehouse, start, end)


# Status columns refreshed by a partial merge of the person dimension.
STATUS_COLUMNS = ["id", "member_status", "city", "volunteer_status", "load_date"]


def upsert_load(spark: SparkSession, source_dir: str, first_day: str = EXTRACT_DATE,
                as_of: str = REFRESH_DATE) -> DataFrame:
    """Merge the refreshed status columns of the people into the stored person dimension.

    Columns not in the batch keep their stored values; people first seen in
    the later extracts are added with only those columns set.
    """
    warehouse, src = _load(spark, source_dir, "upsert-load", ["fam_dim", "person_dim"], first_day,
                           ALL_SOURCES)
    people = L.current_people(src)
    families = D.fam_dim(src["fam"], people, as_of)
    batch = D.person_rows(people, src["user_type"], families, as_of).select(*STATUS_COLUMNS)  # needs no surrogate keys
    warehouse.merge("person_dim", batch, ["id"], run=f"status:{as_of}")
    return warehouse.read("person_dim")


def create_if_absent(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    """Merge the family dimension into a missing table (creating it), then again."""
    warehouse = fresh_warehouse(spark, "create-if-absent")
    src = read(spark, source_dir, "fam", "person")
    batch = D.fam_dim(src["fam"], src["person"], as_of)
    warehouse.merge("fam_dim", batch, ["fam_id"], run="first")
    warehouse.merge("fam_dim", batch, ["fam_id"], run="second")
    return warehouse.read("fam_dim")
