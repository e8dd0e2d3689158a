"""Keep a list of the follow-up processes still open from the stream of their events.

Events may arrive late and in any order, so a running state is not enough: an
opening that comes after its closing has to take its place in time.  Each
micro-batch is therefore appended to a stored event log, and only the
processes that the batch names are worked out anew from all their events and
merged into the stored list.

Both writes carry the number of the micro-batch.  A batch that is repeated
after a stop adds no events twice, and working out a process again gives the
same row, so stopping at any point changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flockstar.plans.followup import open_processes
from flockstar.sources.schemas import PROCESS_EVENT_SCHEMA
from flockstar.sources.warehouse import Warehouse

EVENTS, WATCHED = "process_event", "followup_watch"


def start_followup_watch(spark: SparkSession, source_dir: str, warehouse: Warehouse, checkpoint: str, pattern: str | None = None,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the tables ``process_event`` and ``followup_watch`` up to date.

    ``pattern``, when given, selects the event files by name within
    ``source_dir``.  With ``available_now`` the stream ends once it has caught up.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        run = f"events:{batch_id}"
        if warehouse.committed_by(WATCHED, run):
            return
        warehouse.append(EVENTS, batch.where("process_id is not null").distinct(), run=run, once=True)
        named = batch.select("process_id").distinct()
        warehouse.merge(WATCHED, open_processes(warehouse.read(EVENTS).join(named, "process_id", "left_semi")), ["process_id"], run=run)

    reader = spark.readStream.schema(PROCESS_EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def open_followups(warehouse: Warehouse, processes: DataFrame) -> DataFrame:
    """The processes open at present, with the person and type that ``processes`` names for them (NULL if it lacks them)."""
    if not warehouse.exists(WATCHED):
        warehouse.overwrite(WATCHED, open_processes(warehouse.spark.createDataFrame([], PROCESS_EVENT_SCHEMA)))
    watched = warehouse.read(WATCHED).where(F.col("is_open"))
    known = processes.select(F.col("id").alias("process_id"), "person_id", "process_type")
    return watched.join(known, "process_id", "left").select("process_id", "person_id", "process_type", "open_since", "times_opened", "last_event_at")
