"""Source rows that the star schema leaves out, with the reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flockstar.functions.text import short_id
from flockstar.operators.staging import stage

REASONS = "reject_reasons"


def _marked(rows: DataFrame, column: str, ids: DataFrame, mark: str) -> DataFrame:
    """``rows`` with ``mark``: whether ``column`` is one of ``ids``, a frame of one column; NULL never is.

    The values that are none of them are found first, from shortened ids alone,
    and stored.  If they are few, Spark broadcasts them and the whole rows stay where they are.
    """
    def key(name: str) -> Column:
        return short_id(F.col(name)) if rows.schema[column].dataType == StringType() else F.col(name)

    known = ids.toDF("_known").select(key("_known").alias("_known"))
    named = rows.select(key(column).alias("_unknown")).where("_unknown is not null").distinct()
    unknown = stage(named.join(known, F.col("_unknown") == F.col("_known"), "left_anti"), "unknown-ids")
    return rows.join(unknown, key(column) == F.col("_unknown"), "left").withColumn(
        mark, F.col(column).isNotNull() & F.col("_unknown").isNull()).drop("_unknown")


def _rejected(rows: DataFrame, columns: list[str], reasons: dict[str, Column]) -> DataFrame:
    held = F.array_compact(F.array(*[F.when(missing, F.lit(reason)) for reason, missing in reasons.items()]))
    return rows.select(*columns, held.alias(REASONS)).where(F.size(REASONS) > 0)


def rejected_rows(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For each source table the rows left out, all columns kept, with ``reject_reasons``."""
    person, process, task, assignee = (sources[t] for t in ("person", "process", "task", "task_assignee"))
    people = _marked(_marked(person, "user_type_id", sources["user_type"].select("id"), "_type"), "fam_id", sources["fam"].select("id"), "_family")
    tasks = _marked(_marked(task, "process_id", process.select("id"), "_process"), "id", assignee.select("task_id"), "_assigned")
    processes = _marked(process, "id", tasks.where("_assigned").select("process_id"), "_assigned")
    assignments = _marked(_marked(assignee, "task_id", task.select("id"), "_task"), "task_id", tasks.where("_process").select("id"), "_process")
    return {
        "person": _rejected(people, person.columns, {"no user type": ~F.col("_type"), "no family": ~F.col("_family")}),
        "task": _rejected(tasks, task.columns, {"no process": ~F.col("_process"), "no assignee": ~F.col("_assigned")}),
        "process": _rejected(processes, process.columns, {"no assigned task": ~F.col("_assigned")}),
        "task_assignee": _rejected(assignments, assignee.columns, {"no task": ~F.col("_task"), "no process": F.col("_task") & ~F.col("_process")}),
    }


def reject_counts(table: str, rejected: DataFrame) -> DataFrame:
    """``table_name``, ``row_id``, ``reason`` and ``rows``, the number of rows behind it."""
    row_id = "task_id" if table == "task_assignee" else "id"
    return rejected.select(F.lit(table).alias("table_name"), F.col(row_id).alias("row_id"), F.explode(REASONS).alias("reason")).groupBy(
        "table_name", "row_id", "reason").agg(F.count("*").alias("rows"))
