"""Load checks: find rows that break a table's rules before it is written.

Row-level rules (required, maximum length, convertible type) are evaluated in
one pass: each row yields an array of the rules it breaks, which is exploded.
Uniqueness needs a grouped count by key.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flockstar.functions.dates import parse_iso_date

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

VIOLATION_SCHEMA = "rule string, column_name string, id string, value string"


class LoadCheckError(ValueError):
    """A table breaks its load rules; it must not be written."""


@dataclass
class LoadRules:
    """What a target table requires of its rows.

    ``id_column`` names the column reported as the row's id.  ``types`` maps a
    text column to ``'integer'`` or ``'date'`` (a real ``yyyy-mm-dd`` date).
    """

    id_column: str
    unique: list[str] = field(default_factory=list)
    required: list[str] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)
    types: dict[str, str] = field(default_factory=dict)


def _convertible(value: Column, kind: str) -> Column:
    if kind == "integer":
        return F.trim(value).rlike(INTEGER_PATTERN)
    if kind == "date":
        return parse_iso_date(value).isNotNull()
    raise ValueError(f"unknown type rule {kind!r}")


def load_check(df: DataFrame, rules: LoadRules) -> DataFrame:
    """One row per violation: rule, column_name, id (as text), value.

    ``unique``: one row per key value held by two or more rows (value = key);
    a key that is NULL in every column is no value.
    ``required``: NULL only ('' passes); value NULL.  ``max_length``: more
    characters (code points) than allowed.  ``type``: a non-NULL value that
    does not convert.  NULL never breaks a length or type rule.
    """
    row_id = F.col(rules.id_column).cast("string")
    checks = []
    for c in rules.required:
        checks.append(F.when(F.col(c).isNull(), F.struct(
            F.lit("required").alias("rule"), F.lit(c).alias("column_name"),
            F.lit(None).cast("string").alias("value"))))
    for c, limit in rules.max_length.items():
        checks.append(F.when(F.length(F.col(c)) > limit, F.struct(
            F.lit("max_length").alias("rule"), F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("value"))))
    for c, kind in rules.types.items():
        checks.append(F.when(F.col(c).isNotNull() & ~_convertible(F.col(c).cast("string"), kind),
                             F.struct(F.lit("type").alias("rule"), F.lit(c).alias("column_name"),
                                      F.col(c).cast("string").alias("value"))))
    parts = []
    if checks:
        broken = F.filter(F.array(*checks), lambda s: s.isNotNull())
        parts.append(df.select(row_id.alias("id"), F.explode(broken).alias("v"))
                       .select("v.rule", "v.column_name", "id", "v.value"))
    if rules.unique:
        key = (F.col(rules.unique[0]).cast("string") if len(rules.unique) == 1
               else F.to_json(F.struct(*rules.unique)))
        some_key = F.coalesce(*[F.col(c).isNotNull() for c in rules.unique], F.lit(False)) \
            if len(rules.unique) == 1 else F.greatest(*[F.col(c).isNotNull() for c in rules.unique])
        dup = (df.where(some_key).groupBy(*rules.unique).agg(F.count(F.lit(1)).alias("__n"))
                 .where(F.col("__n") > 1)
                 .select(F.lit("unique").alias("rule"),
                         F.lit(",".join(rules.unique)).alias("column_name"),
                         key.alias("id"), key.alias("value")))
        parts.append(dup)
    if not parts:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def may_repeat(df: DataFrame, keys: list[str]) -> bool:
    """False if no two rows have the same ``keys``, except where all are NULL.

    Compares hashes, so that only a number per row is shuffled.  If it is True,
    the keys themselves have to be compared, as their hashes could be equal by chance.
    """
    hashes = df.where(F.coalesce(*[F.col(k).cast("string") for k in keys]).isNotNull()).select(F.xxhash64(*keys).alias("hash"))
    return not hashes.groupBy("hash").count().where(F.col("count") > 1).isEmpty()


def assert_loadable(df: DataFrame, rules: LoadRules, table: str = "table") -> None:
    """Raise :class:`LoadCheckError` when ``df`` breaks any rule."""
    if rules.unique and not may_repeat(df, rules.unique):
        rules = replace(rules, unique=[])
    sample = load_check(df, rules).limit(10).collect()
    if sample:
        raise LoadCheckError(f"{table} breaks its load rules, e.g. {[r.asDict() for r in sample]}")


def assert_declared_types(df: DataFrame, declared: StructType, table: str = "table") -> None:
    """Raise unless ``df`` has exactly the declared column names, order and types."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise LoadCheckError(f"{table} columns {[(n, t.simpleString()) for n, t in got]} "
                             f"differ from declared {[(n, t.simpleString()) for n, t in want]}")


def key_rules(natural_keys: list[str], surrogate: str | None = None,
              nullable_keys=()) -> LoadRules:
    """Rules of a keyed table: unique natural key; keys (and surrogate) present."""
    required = [k for k in natural_keys if k not in nullable_keys]
    if surrogate:
        required.append(surrogate)
    return LoadRules(id_column=natural_keys[0], unique=list(natural_keys), required=required)
