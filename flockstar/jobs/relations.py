"""Jobs for joins, grouping, keys and revisions over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstar.jobs.common import EXTRACT_DATE, read
from flockstar.operators import grouping as G
from flockstar.operators import joins as J
from flockstar.operators import keys as K
from flockstar.operators.revisions import apply_revisions
from flockstar.plans import dimensions as D
from flockstar.sources.tables import PERSON_EXTRACT_SQL
from flockstar.sources.tables import query_scan as run_extract


def query_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The person extract: people joined to their user type's name."""
    src = read(spark, source_dir, "person", "user_type")
    return run_extract(spark, PERSON_EXTRACT_SQL, person=src["person"], user_type=src["user_type"])


def lookup_join(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read(spark, source_dir, "person", "user_type")
    person = src["person"].select("id", "user_type_id")
    return J.lookup_join(person, src["user_type"], "user_type_id", "id", {"name": "user_type"})


def surrogate_lookup(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_DATE) -> DataFrame:
    src = read(spark, source_dir, "person", "fam")
    fam_dim = D.fam_dim(src["fam"], src["person"], as_of)
    return J.surrogate_lookup(src["person"].select("id", "fam_id"), fam_dim, "fam_id", "fam_key")


def multiway_join(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read(spark, source_dir, "process", "task", "task_assignee")
    return J.multiway_join(src["process"], src["task"], src["task_assignee"],
                           process_cols=["person_id", "process_status"], task_cols=["task_status"],
                           assignee_cols=["followup_user", "followup_user_role"]) \
        .select("process_id", "person_id", "process_status", "task_id", "task_status",
                "followup_user", "followup_user_role")


def child_count_join(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read(spark, source_dir, "fam", "person")
    fam = src["fam"].select(F.col("id").alias("fam_id"))
    return J.child_count_join(fam, src["person"], "fam_id", "fam_id", "no_fam_members")


def group_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return J.group_count(read(spark, source_dir, "person")["person"], "fam_id", "n")


def key_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which later person extracts update a stored person and which add one."""
    src = read(spark, source_dir, "person", "person_revision")
    return J.key_match(src["person_revision"], src["person"], ["id"])


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.distinct_rows(read(spark, source_dir, "task_assignee")["task_assignee"], D.ASSIGNMENT_KEY)


def union_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read(spark, source_dir, "person", "fam")
    return D.address_candidates(src["person"], src["fam"]).drop("__source")


def dedupe_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read(spark, source_dir, "person", "fam")
    return D.first_addresses(src["person"], src["fam"]).drop("__source") \
        .select("id", "state_province", "zipcode", "country_code", "country_name")


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    fam = read(spark, source_dir, "fam")["fam"].select("id")
    return K.surrogate_key(fam, ["id"], "fam_key")


def stable_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person keys for a reload that adds the people first seen in later extracts."""
    src = read(spark, source_dir, "person", "person_revision")
    existing = K.surrogate_key(src["person"].select("id"), ["id"], "person_key")
    batch = src["person"].select("id").unionByName(src["person_revision"].select("id")).distinct()
    return K.stable_surrogate_key(batch, existing, ["id"], "person_key")


def person_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's latest extract, or the stored row when there is none."""
    src = read(spark, source_dir, "person", "person_revision")
    return apply_revisions(src["person"], src["person_revision"], ["id"])

