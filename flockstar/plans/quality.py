"""Source quality report: broken keys, orphan references and repeated rows.

Every check is one small aggregation, and references are counted per distinct
value before they are matched against the parent table, so a value that a
third of the rows share is matched once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key columns that must never be NULL: (table, column).
NULL_KEY_CHECKS = [("user_type", "id"), ("person", "id"), ("fam", "id"), ("process", "id"),
                   ("task", "id"), ("person_revision", "id"), ("task_assignee", "task_id")]
# Tables whose id must be unique.
DUPLICATE_KEY_CHECKS = ["user_type", "person", "fam", "process", "task"]
# References: (child table, column, parent table, parent column).
ORPHAN_CHECKS = [("person", "user_type_id", "user_type", "id"),
                 ("person_revision", "user_type_id", "user_type", "id"),
                 ("person", "fam_id", "fam", "id"),
                 ("person_revision", "fam_id", "fam", "id"),
                 ("process", "person_id", "person", "id"),
                 ("task_assignee", "followup_user", "person", "id"),
                 ("task", "process_id", "process", "id"),
                 ("task_assignee", "task_id", "task", "id")]
# Tables whose rows should not repeat.
DUPLICATE_ROW_CHECKS = ["task_assignee", "person_revision"]


def _row(count: DataFrame, table: str, rule: str, column: str | None) -> DataFrame:
    return count.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                        F.lit(column).cast("string").alias("column_name"),
                        F.col("violations").cast("bigint").alias("violations"))


def null_keys(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).alias("violations"))


def duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Rows whose (non-NULL) key value is held by more than one row."""
    per_key = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations"))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows whose non-NULL reference has no parent row."""
    per_value = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__v")) \
        .agg(F.count(F.lit(1)).alias("n"))
    parents = parent.select(F.col(parent_column).alias("__p"))
    missing = per_value.join(parents, per_value["__v"] == parents["__p"], "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each group of identical rows."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations"))


def source_quality_report(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, rule, column_name) with its violation count."""
    parts = [_row(null_keys(sources[t], c), t, "null_key", c) for t, c in NULL_KEY_CHECKS]
    parts += [_row(duplicate_keys(sources[t], "id"), t, "duplicate_key", "id") for t in DUPLICATE_KEY_CHECKS]
    parts += [_row(orphans(sources[t], c, sources[p], pc), t, "orphan", c) for t, c, p, pc in ORPHAN_CHECKS]
    parts += [_row(duplicate_rows(sources[t]), t, "duplicate_row", None) for t in DUPLICATE_ROW_CHECKS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
