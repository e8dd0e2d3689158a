"""Column-shaping operators: select, rename, set, stamp, fill, filter, conform."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, NumericType, StructType

from flockstar.functions.dates import as_date_column


class MissingColumn(KeyError):
    """A named column is not in the frame."""


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep exactly ``columns`` in that order; a name not in ``df`` raises."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumn(f"columns not found: {missing}; available: {df.columns}")
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: dict[str, str], strict: bool = False) -> DataFrame:
    """Rename by ``mapping``; unknown source names are ignored unless ``strict``."""
    unknown = [c for c in mapping if c not in df.columns]
    if strict and unknown:
        raise MissingColumn(f"cannot rename missing columns: {unknown}")
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def set_columns(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Set columns to constants or to expressions over the incoming row.

    All expressions see the row as it arrived, so ``{'b': F.col('a'), 'a': 0}``
    copies the old ``a`` into ``b``.
    """
    cols = {name: (v if isinstance(v, Column) else F.lit(v)) for name, v in values.items()}
    return df.withColumns(cols)


def audit_stamp(df: DataFrame, as_of, column: str = "load_date") -> DataFrame:
    """Stamp every row with the run date (a date literal, not the wall clock)."""
    if isinstance(as_of, (dt.date, str)):
        return df.withColumn(column, as_date_column(as_of))
    return df.withColumn(column, as_of)


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL (only NULL: '' stays) in each named column by its default."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def drop_null_keys(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drop rows with NULL in any of ``subset``; '' and blanks are kept."""
    return df.dropna(how="any", subset=subset)


def equality_filter(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def conform_to_target(df: DataFrame, target: StructType) -> DataFrame:
    """Shape a batch to a target schema: its columns, order and types.

    Columns the target lacks are dropped, target columns the batch lacks are
    NULL, and every column is cast to the target type.  A value
    that does not convert fails the job, and so does a number that would be
    rounded to fit a whole or decimal type.
    """
    have = set(df.columns)
    cols = []
    for field in target.fields:
        if field.name in have:
            source = df.schema[field.name].dataType
            col = F.col(field.name)
            if source != field.dataType:
                converted = col.try_cast(field.dataType)
                lost = converted.isNull()
                if isinstance(source, NumericType) and isinstance(field.dataType, (IntegralType, DecimalType)):
                    lost = lost | (converted.try_cast(source) != col)
                refused = F.raise_error(F.concat(F.lit(f"{field.name} does not convert to {field.dataType.simpleString()}: "), col.cast("string")))
                col = F.when(col.isNotNull() & lost, refused.cast(field.dataType)).otherwise(converted)
        else:
            col = F.lit(None).cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)
