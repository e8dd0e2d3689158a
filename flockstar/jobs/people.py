"""Jobs on the people themselves: movement between statuses, address repair, data for sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockstar.jobs.common import EXTRACT_DATE, PEOPLE, REFRESH_DATE, fresh_warehouse, read, unkeyed_person_dim
from flockstar.plans import movement
from flockstar.plans.addresses import LOOKUPS, repair_addresses
from flockstar.plans.release import IDENTIFYING, RELEASED, release_people
from flockstar.sources.schemas import PERSON_REMOVAL_SCHEMA
from flockstar.sources.tables import read_source


def membership_movement(spark: SparkSession, source_dir: str, first_day: str = "2022-10-23", last_day: str = REFRESH_DATE) -> DataFrame:
    """Who joined, changed status or left on each day, by member status."""
    src = read(spark, source_dir, "person", "person_revision")
    removals = read_source(spark, source_dir, "person_removal", PERSON_REMOVAL_SCHEMA)
    return movement.membership_movement(src["person"], src["person_revision"], removals, first_day, last_day)


def address_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the people with repaired addresses (table ``person``) and show what each address became."""
    warehouse = fresh_warehouse(spark, "address-repair")
    warehouse.overwrite("person", repair_addresses(read(spark, source_dir, "person")["person"]))
    return warehouse.read("person").select("id", *LOOKUPS, "filled")


def people_release(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    """Write data on people for research and sharing to a folder of its own.

    The rows are sorted by what they hold, so that their order tells nothing about the source either.
    """
    release = fresh_warehouse(spark, "people-release")
    people = unkeyed_person_dim(read(spark, source_dir, *PEOPLE), as_of)
    release.overwrite("people", release_people(people), sort_by=[*IDENTIFYING, *RELEASED])
    return release.read("people")
