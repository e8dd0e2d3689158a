"""People who were recorded more than once: finding and merging them.

Two people match if they were born on the same day and their names, apart from
case, accents and white space, differ by at most two letters.  Matches chain into
groups.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flockstar.operators.components import components
from flockstar.operators.joins import child_count_join, lookup_join_on
from flockstar.operators.similar_names import similar_names
from flockstar.operators.staging import stage
from flockstar.sources.warehouse import Warehouse


@F.pandas_udf(StringType())
def decomposed(texts: pd.Series) -> pd.Series:
    """Letters and their accents as characters of their own (canonical decomposition), which Spark has no function for."""
    return texts.str.normalize("NFD")


def plain_name(*names: Column) -> Column:
    """Names joined by a space, in lower case, without accents and with single spaces."""
    bare = F.regexp_replace(decomposed(F.lower(F.concat_ws(" ", *names))), r"\p{M}", "")
    return F.regexp_replace(F.regexp_replace(bare, r"(?U)\s+", " "), "^ | $", "")


def person_duplicates(people: DataFrame) -> DataFrame:
    """``id`` and ``group_id``, the group's least id, of everyone in a group of two or more.

    People without a date of birth, first or last name match nobody; nor do
    those whose first or last name is blank.
    """
    visible = r"(?U)\S"
    known = stage(people.where(F.col("dob").isNotNull() & F.col("first_name").rlike(visible) & F.col("last_name").rlike(visible)).select(
        "id", "dob", plain_name(F.col("first_name"), F.col("last_name")).alias("name")), "duplicates-people")
    # equal names of a day are one node, so that many copies of a person cost no more than one
    names = stage(known.groupBy("dob", "name").agg(F.min("id").alias("first"), F.count("*").alias("people")), "duplicates-names")
    pairs = similar_names(names, "dob", "name")
    here, there = names.select("dob", "name", F.col("first").alias("a")), names.select("dob", F.col("name").alias("other"), F.col("first").alias("b"))
    groups = components(pairs.join(here, ["dob", "name"]).join(there, ["dob", "other"]).select("a", "b"), "duplicates-groups")
    # every linked name but a group's first is in groups; the first is the group itself
    linked = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    member = names.join(linked, names["first"] == linked["node"], "left").where("people > 1 or node is not null").select(
        "dob", "name", F.coalesce("component", "first").alias("group_id"))
    return known.join(member, ["dob", "name"]).select("id", "group_id")


def merged_people(people: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per person: each group (see :func:`person_duplicates`) becomes one, under its ``group_id``.

    Every other column takes the first value that is not NULL, in the order of
    the ids.  Only people with duplicates are shuffled.
    """
    groups = groups.withColumnRenamed("id", "_member")
    own = people["id"] == groups["_member"]
    values = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(c) for c in people.columns if c != "id"]
    merged = people.join(groups, own).groupBy("group_id").agg(*values).withColumnRenamed("group_id", "id")
    return people.join(groups, own, "left_anti").unionByName(merged)


def with_surviving_ids(rows: DataFrame, replaced: DataFrame, column: str) -> DataFrame:
    """``rows`` with the given-up ids in ``column`` changed to those that replace them; none is added or lost."""
    side = replaced.select(F.col("id").alias("_given_up"), F.col("replaced_by").alias("_surviving"))
    joined = lookup_join_on(rows, side, column, "_given_up", "left")
    return joined.select(*[F.coalesce("_surviving", c).alias(c) if c == column else c for c in rows.columns])


def merge_duplicates(people: DataFrame, processes: DataFrame, assignments: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge people who were recorded more than once and move their follow-up to the merged record.

    Stores the tables ``person_replaced`` (each given-up ``id`` and the id in
    ``replaced_by``), ``person``, ``process`` and ``task_assignee``.  Returns the
    merged people with ``records``, how many each was made of, and the numbers of
    ``processes`` and ``assignments`` that name them.
    """
    groups = stage(person_duplicates(people), "merge-groups")
    warehouse.overwrite("person_replaced", groups.where("id <> group_id").withColumnRenamed("group_id", "replaced_by"))
    replaced = warehouse.read("person_replaced")
    warehouse.overwrite("person", merged_people(people, groups))
    warehouse.overwrite("process", with_surviving_ids(processes, replaced, "person_id"))
    warehouse.overwrite("task_assignee", with_surviving_ids(assignments, replaced, "followup_user"))
    merged = child_count_join(warehouse.read("person"), replaced, "id", "replaced_by", "records").withColumn("records", F.col("records") + 1)
    merged = child_count_join(merged, warehouse.read("process"), "id", "person_id", "processes")
    return child_count_join(merged, warehouse.read("task_assignee"), "id", "followup_user", "assignments")
