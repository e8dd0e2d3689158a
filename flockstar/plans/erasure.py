"""Erasing people from the warehouse for good.

The ids of erased people are kept in a table of their own, which every later load
respects: their rows are left out, and follow-up work that names them
loses the name.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstar.sources.warehouse import Warehouse

ERASED = "erased_people"
REQUEST = "Erasure request"
#: Tables whose rows are about one person, with the column that names them.
PEOPLE_TABLES = {"person_dim": "id", "person_for_dimensions": "id"}
NAMING_COLUMNS = {"process_task_dim": ["person_id", "followup_user"], "process": ["person_id"], "task_assignee": ["followup_user"]}


def _leaving_out(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    gone = ids.select(F.col("id").alias("__gone"))
    return rows.join(gone, rows[column] == gone["__gone"], "left_anti")


def _nameless(rows: DataFrame, columns: list[str], ids: DataFrame) -> DataFrame:
    """``rows`` with NULL where ``columns`` name someone of ``ids``; ``__changed`` tells whether a value was set."""
    names = rows.columns
    rows = rows.withColumn("__changed", F.lit(False))
    for c in columns:
        gone = ids.select(F.col("id").alias("__gone"))
        hit = F.col("__gone").isNotNull()
        rows = rows.join(gone, rows[c] == gone["__gone"], "left").select(
            *[F.when(~hit, F.col(n)).alias(n) if n == c else n for n in names], (F.col("__changed") | hit).alias("__changed"))
    return rows


def without_erased(sources: dict[str, DataFrame], warehouse: Warehouse) -> dict[str, DataFrame]:
    """Source tables as a load may use them: without people whom the warehouse has erased."""
    if not warehouse.exists(ERASED):
        return sources
    ids = warehouse.read(ERASED)
    out = dict(sources)
    for name in ("person", "person_revision", "person_extract"):
        if name in out:
            out[name] = _leaving_out(out[name], "id", ids)
    for name in ("process", "task_assignee"):
        if name in out:
            out[name] = _nameless(out[name], NAMING_COLUMNS[name], ids).drop("__changed")
    return out


def erase_people(warehouse: Warehouse, removals: DataFrame, tables: list[str]) -> DataFrame:
    """Erase everyone with an erasure request; returns ``rows``, ``deleted`` and ``changed`` of each of ``tables``.

    Their rows leave the person tables, and follow-up work keeps its row and key but
    not their id.  The list of ids is written first and the person dimension, from
    which the other steps take their keys, last, so a stopped run is finished by
    the next.  A second run changes nothing.

    Earlier versions of the changed tables are deleted if this run wrote
    them.  The library never deletes folders of other runs; those that still hold
    erased people are named in a warning and have to be removed by hand.
    """
    spark = warehouse.spark
    asked = removals.where(F.col("reason") == REQUEST).select(F.col("person_id").alias("id")).dropna().distinct()
    new = _leaving_out(asked, "id", warehouse.read(ERASED)) if warehouse.exists(ERASED) else asked
    if not new.isEmpty() or not warehouse.exists(ERASED):
        warehouse.append(ERASED, new)
    ids = warehouse.read(ERASED)
    deleted, changed = dict.fromkeys(tables, 0), dict.fromkeys(tables, 0)

    def delete(name: str, column: str, gone: DataFrame) -> None:
        rows = warehouse.read(name)
        kept = _leaving_out(rows, column, gone)
        deleted[name] = rows.count() - kept.count()
        if deleted[name]:
            warehouse.overwrite(name, kept, op="erase")

    people = warehouse.read("person_dim")
    if warehouse.exists("person_fact"):
        delete("person_fact", "person_key", people.join(ids, "id", "left_semi").select(F.col("person_key").alias("id")))
    if warehouse.exists("process_task_dim"):
        rows = _nameless(warehouse.read("process_task_dim"), NAMING_COLUMNS["process_task_dim"], ids)
        changed["process_task_dim"] = rows.where("__changed").count()
        if changed["process_task_dim"]:
            warehouse.overwrite("process_task_dim", rows.drop("__changed"), op="erase")
    for name in ("person_for_dimensions", "person_dim"):
        if warehouse.exists(name):
            delete(name, PEOPLE_TABLES[name], ids)
    left = [folder for name in ("person_fact", "process_task_dim", *PEOPLE_TABLES) if warehouse.exists(name)
            for folder in warehouse.drop_old_versions(name)]
    if left:
        warnings.warn("these folders of earlier runs hold people who were erased and have to be removed: " + ", ".join(left), stacklevel=2)
    counts = spark.createDataFrame([(t, deleted[t], changed[t]) for t in tables], "table_name string, deleted long, changed long")
    return warehouse.row_counts(tables).join(counts, "table_name")
