"""The full load and the daily load of the warehouse.

Both are resumable.  Every table is written as a new version and checked
before readers switch to it; each commit records the run (``full:<date>`` or
``daily:<date>``).  Rerunning the same load skips the tables that run already
committed and redoes the one it stopped in, so the warehouse ends as after
one clean run and a half-written table is never visible.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstar.functions.dates import as_date_column, utc_day
from flockstar.operators.checks import assert_declared_types, assert_loadable, key_rules
from flockstar.operators.revisions import apply_revisions
from flockstar.plans import dimensions as D
from flockstar.plans import facts as FA
from flockstar.plans.erasure import ERASED, without_erased
from flockstar.sources.schemas import NATURAL_KEYS, SURROGATE_KEYS, WAREHOUSE_SCHEMAS
from flockstar.sources.warehouse import Warehouse

WAREHOUSE_TABLES = ["date_dim", "geography_dim", "fam_dim", "person_dim", "process_task_dim",
                    "person_fact", "church_fact"]
# Columns that a table gets only once the job that fills them has run.
ADDED_COLUMNS = {"person_dim": ["retired_on"]}
NULLABLE_KEYS = ("followup_user", "followup_user_role")


def table_audit(name: str, nameless: bool = False) -> Callable[[DataFrame], None]:
    """Check a staged warehouse table: declared types, unique and present keys.

    With ``nameless`` assignments whose staff member was erased may be alike.
    """
    rules = key_rules(NATURAL_KEYS[name], SURROGATE_KEYS.get(name), NULLABLE_KEYS)

    def audit(staged: DataFrame) -> None:
        assert_declared_types(staged.drop(*ADDED_COLUMNS.get(name, [])), WAREHOUSE_SCHEMAS[name], name)
        if nameless and name == "process_task_dim":
            staged = staged.where(F.col("followup_user").isNotNull())
        assert_loadable(staged, rules, name)
    return audit


def load_calendar(spark: SparkSession, warehouse: Warehouse, run: str | None = None) -> bool:
    """Add the calendar days the stored calendar lacks, stored in date_key order."""
    return warehouse.insert_missing("date_dim", D.date_dim(spark), ["date_key"], run=run,
                                    sort_by=["date_key"], audit=table_audit("date_dim"))


def full_load(spark: SparkSession, sources: dict[str, DataFrame], warehouse: Warehouse, as_of,
              on_table: Callable[[str], None] | None = None,
              tables: list[str] | None = None) -> DataFrame:
    """Build the whole star schema for ``as_of``; returns rows per table.

    Families are written before people and dimensions before facts; people
    and the facts read the written dimensions back.  ``on_table`` is called
    after each table is committed (progress reporting); ``tables`` limits the
    load to some tables (their inputs must then exist).  A table that another
    run filled is refused, never replaced.  Sources may hold ``person_extract``,
    people as the extract query gives them, when a database has run it.
    """
    run = f"full:{as_of}"
    s = without_erased(sources, warehouse)
    wanted = set(tables or WAREHOUSE_TABLES)

    def step(name: str, build: Callable[[], DataFrame]) -> None:
        if name not in wanted or warehouse.committed_by(name, run):
            return
        if warehouse.exists(name):
            raise ValueError(f"{name} was filled by another run; a full load needs an empty warehouse")
        warehouse.overwrite(name, build(), run=run, audit=table_audit(name))
        if on_table:
            on_table(name)

    if "date_dim" in wanted and not warehouse.committed_by("date_dim", run):
        load_calendar(spark, warehouse, run)
        if on_table:
            on_table("date_dim")
    step("geography_dim", lambda: D.geography_dim(s["person"], s["fam"], as_of))
    step("fam_dim", lambda: D.fam_dim(s["fam"], s["person"], as_of))
    step("person_dim", lambda: D.extracted_person_dim(s["person_extract"], warehouse.read("fam_dim"), as_of)
         if "person_extract" in s else D.person_dim(s["person"], s["user_type"], warehouse.read("fam_dim"), as_of))
    step("process_task_dim", lambda: D.process_task_dim(s["process"], s["task"], s["task_assignee"], as_of))
    step("person_fact", lambda: FA.person_fact(warehouse.read("person_dim"), as_of))
    step("church_fact", lambda: FA.church_fact(spark, warehouse.read("person_dim"),
                                               warehouse.read("fam_dim"),
                                               warehouse.read("process_task_dim"), as_of))
    return warehouse.row_counts(WAREHOUSE_TABLES)


def current_people(sources: dict[str, DataFrame]) -> DataFrame:
    """The person source with the later extracts applied (latest revision wins)."""
    return apply_revisions(sources["person"], sources["person_revision"], ["id"]) \
        .drop("extracted_at")


def daily_load(spark: SparkSession, sources: dict[str, DataFrame], warehouse: Warehouse, as_of,
               on_table: Callable[[str], None] | None = None,
               tables: list[str] | None = None) -> DataFrame:
    """Refresh a loaded warehouse for a later day by keyed merges; returns rows per table.

    The people with their later extracts applied are stored first (table
    ``person_for_dimensions``).  The family, person and follow-up dimensions are
    rebuilt and merged by natural key in one join each, which keeps stored
    surrogate keys and numbers new natural keys after the maximum; the person
    fact is rebuilt from the merged person dimension and merged by person
    key; the day's snapshot row is merged by date_key.  Calendar and
    geography are not touched.
    """
    run = f"daily:{as_of}"
    s = without_erased(sources, warehouse)
    nameless = warehouse.exists(ERASED)
    wanted = set(tables or WAREHOUSE_TABLES)
    # The current people feed two rebuilds; they are stored once per run.
    if not warehouse.committed_by("person_for_dimensions", run):
        warehouse.overwrite("person_for_dimensions", current_people(s), run=run)
    people = warehouse.read("person_for_dimensions")

    def step(name: str, keys: list[str], build: Callable[[], DataFrame], null_safe: bool = False,
             surrogate: str | None = None) -> None:
        if name not in wanted or warehouse.committed_by(name, run):
            return
        warehouse.merge(name, build(), keys, run=run, null_safe=null_safe, audit=table_audit(name, nameless),
                        surrogate=surrogate)
        if on_table:
            on_table(name)

    step("fam_dim", ["fam_id"],
         lambda: D.unkeyed("fam_dim", D.fam_rows(s["fam"], people, as_of)), surrogate="fam_key")
    step("person_dim", ["id"],
         lambda: D.unkeyed("person_dim", D.person_rows(people, s["user_type"], warehouse.read("fam_dim"), as_of, whole=True)),
         surrogate="person_key")
    step("process_task_dim", D.ASSIGNMENT_KEY,
         lambda: D.unkeyed("process_task_dim", D.timed_assignments(D.stored_assignments(
             s["process"], s["task"], s["task_assignee"]), as_of)),
         null_safe=True, surrogate="process_key")
    step("person_fact", ["person_key"],
         lambda: D.unkeyed("person_fact", FA.person_fact(warehouse.read("person_dim"), as_of)),
         surrogate="person_fact_key")
    step("church_fact", ["date_key"],
         lambda: FA.church_fact(spark, warehouse.read("person_dim"), warehouse.read("fam_dim"),
                                warehouse.read("process_task_dim"), as_of))
    return warehouse.row_counts(WAREHOUSE_TABLES)


def extracted_by(revisions: DataFrame, day) -> DataFrame:
    """The revisions extracted up to the end of ``day`` (UTC)."""
    return revisions.where(utc_day(F.col("extracted_at")) <= as_date_column(day))


def catch_up(spark: SparkSession, sources: dict[str, DataFrame], warehouse: Warehouse, first_day, last_day,
             on_table: Callable[[str], None] | None = None) -> DataFrame:
    """Run the daily loads that were missed from ``first_day`` to ``last_day``; returns the stored snapshots.

    Each day sees the people as they were extracted by its end, so a later
    revision changes no earlier snapshot, and new keys follow the order of the
    days.  The other sources have no history.  Their follow-up dimension is
    refreshed on the first day, whose rows the snapshots up to the last day share,
    and the per-person fact, which is derived from the people, on the last.  The
    warehouse ends as after one :func:`daily_load` a day.  A catch-up that was
    stopped goes on with the first unfinished table of the first unfinished day.
    """
    first, last = (dt.date.fromisoformat(str(d)) for d in (first_day, last_day))
    for number in range((last - first).days + 1):
        day = first + dt.timedelta(days=number)
        tables = {"fam_dim", "person_dim", "church_fact"}
        if day in (first, last):
            tables.add("process_task_dim")
        if day == last:
            tables.add("person_fact")
        daily_load(spark, sources | {"person_revision": extracted_by(sources["person_revision"], day)}, warehouse, day,
                   on_table=on_table, tables=sorted(tables))
    return warehouse.read("church_fact")


def backfill_snapshots(spark: SparkSession, sources: dict[str, DataFrame], warehouse: Warehouse,
                       start, end, table: str = "church_fact") -> DataFrame:
    """Merge the snapshot of every day from ``start`` to ``end`` into ``table``.

    Rerunning a day replaces its row.  Returns the stored snapshot table.
    """
    series = FA.church_fact_series(spark, *FA.measured_dimensions(without_erased(sources, warehouse), end), start, end)
    warehouse.merge(table, series, ["date_key"], run=f"backfill:{start}:{end}",
                    audit=table_audit("church_fact"))
    return warehouse.read(table)

