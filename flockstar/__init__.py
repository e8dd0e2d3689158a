"""flockstar: a star-schema warehouse for a membership organisation, built on Spark.

The package turns the operational tables of a congregation (people, families,
follow-up processes, tasks and their assignees) into a dimensional warehouse:
a calendar, geography, family, person and follow-up dimension, a per-person
fact and a daily organisation snapshot.  Everything is expressed as Spark
DataFrame plans so the same code runs on a laptop and on a cluster.

Layout
------
``functions``  Column -> Column expressions (names, dates, flags, bands, draws).
``operators``  DataFrame -> DataFrame building blocks (joins, keys, merges, checks).
``sources``    Reading and writing: declared source schemas, the versioned
               warehouse store, CSV and JDBC.
``plans``      Table builders (dimensions, facts) and the full and daily loads.
``streaming``  Structured Streaming job that keeps a current-person table fresh.
``jobs``       Ready-to-run jobs taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
