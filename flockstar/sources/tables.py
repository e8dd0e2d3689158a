"""Reading the operational source tables.

Each source is one Parquet table (a file or a folder of files) named after the
table under a base path.  It is read against its declared schema: a missing
column or a column of another type raises instead of being cast silently.
Filters and projections applied afterwards reach the Parquet scan, so a job
that needs two columns reads two columns.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flockstar.functions.text import short_id
from flockstar.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def check_schema(df: DataFrame, declared: StructType, table: str) -> DataFrame:
    """Return ``df`` restricted to the declared columns, in declared order.

    Raises :class:`SchemaMismatch` if a declared column is missing or has another
    type.  Nullability is not compared: stored files rarely declare it.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder (a multi-file table) rather than one file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_source(spark: SparkSession, base: str, table: str,
                schema: StructType | None = None) -> DataFrame:
    """Read one source table under ``base`` and check it against its schema."""
    declared = schema if schema is not None else SOURCE_SCHEMAS[table]
    return check_schema(spark.read.parquet(table_path(base, table)), declared, table)


def read_sources(spark: SparkSession, base: str, tables=None) -> dict[str, DataFrame]:
    """Read several source tables; by default all declared ones."""
    names = list(tables) if tables is not None else list(SOURCE_SCHEMAS)
    return {name: read_source(spark, base, name) for name in names}


# The person extract: every person with the name of their user type.  People
# whose type is NULL or unknown have no match and are not extracted.
PERSON_EXTRACT_SQL = """
SELECT p.id, p.title, p.first_name, p.middle_name, p.last_name, u.name, p.member_status,
       p.gender, p.dob, p.race, p.highest_qualification, p.zip, p.state, p.country, p.city,
       p.country_code, p.volunteer_type, p.profession, p.job_title, p.hobbies, p.fam_id,
       p.grade, p.employment_status, p.membership_date, p.conversion_date,
       p.professional_interests, p.industry, p.join_date, p.how_join, p.baptism_date,
       p.spiritual_challenge, p.spiritual_need, p.is_flag
FROM {person} AS p
JOIN {user_type} AS u ON p.user_type_id = u.id
"""


def query_scan(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run an extract query over DataFrames bound to its ``{name}`` placeholders.

    The query is planned by Catalyst like any DataFrame code, so its joins and
    filters are optimised and pushed to the scans.  For a database source
    see :func:`query_for_database`.
    """
    return spark.sql(sql, **tables)


def query_for_database(sql: str, **tables: str) -> str:
    """The extract query for a relational source that holds the ``{name}`` placeholders' tables.

    Column names are quoted, as Spark writes them, because databases differ in
    how they read names without quotes.  The result can be read like a table.
    """
    quoted = re.sub(r"\b([a-z])\.(\w+)", r'\1."\2"', sql)
    return f"({quoted.format(**tables)}) extract"


#: The columns of the source tables that hold ids of rows.
ID_COLUMNS = {"person": ["id", "fam_id"], "fam": ["id"], "process": ["id", "person_id"], "task": ["id", "process_id"],
              "task_assignee": ["task_id", "followup_user"]}


def with_short_ids(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The source tables for work that only compares ids and returns none: they take less than half the space in a shuffle."""
    return {table: rows.withColumns({c: short_id(F.col(c)) for c in ID_COLUMNS.get(table, [])}) for table, rows in sources.items()}
