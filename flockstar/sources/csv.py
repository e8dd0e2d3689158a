"""CSV export and read-back.

Files carry one header line.  NULL is written as an empty unquoted field and
'' as a quoted empty field; fields holding a delimiter, quote or line break
are quoted with quotes doubled; leading and trailing spaces are kept; text is
UTF-8.  Reading back keeps NULL and '' apart and returns every column as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On reading, an unquoted empty field is reported as this marker and mapped to
# NULL, while a quoted empty field stays ''.  A field holding exactly one NUL
# character would also read as NULL.
_NULL_MARKER = "\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder with a header line."""
    df.write.options(**WRITE_OPTIONS).mode(mode).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv`, every column as text."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return (spark.read.schema(schema).options(**WRITE_OPTIONS)
                 .option("multiLine", "true").option("nullValue", _NULL_MARKER)
                 .option("enforceSchema", "false").csv(path))
