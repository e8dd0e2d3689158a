"""Streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockstar.jobs.common import fresh_warehouse, read
from flockstar.session import scratch_dir
from flockstar.sources.tables import is_folder, table_path
from flockstar.streaming.followup import open_followups, start_followup_watch
from flockstar.streaming.revisions import read_current, start_revision_stream


def _files(spark: SparkSession, source_dir: str, table: str) -> tuple[str, str | None]:
    """The folder to stream a table's files from, and the file name if the folder holds others too."""
    path = table_path(source_dir, table)
    return (path, None) if is_folder(spark, path) else (source_dir, f"{table}.parquet")


def revision_stream_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the person extracts into a current-person table until caught up."""
    warehouse = fresh_warehouse(spark, "revision-stream")
    person = read(spark, source_dir, "person")["person"]
    folder, pattern = _files(spark, source_dir, "person_revision")
    query = start_revision_stream(spark, person, folder, warehouse,
                                  checkpoint=scratch_dir(spark, "revision-stream-checkpoint"),
                                  pattern=pattern)
    query.awaitTermination()
    return read_current(warehouse, "person_current")


def followup_watch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the log of follow-up events until caught up; the processes that are still open."""
    warehouse = fresh_warehouse(spark, "followup-watch")
    folder, pattern = _files(spark, source_dir, "process_event")
    query = start_followup_watch(spark, folder, warehouse, checkpoint=scratch_dir(spark, "followup-watch-checkpoint"), pattern=pattern)
    query.awaitTermination()
    return open_followups(warehouse, read(spark, source_dir, "process")["process"])
