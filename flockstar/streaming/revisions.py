"""Keep a current-person table fresh from a stream of person extracts.

New extract files are picked up by Structured Streaming's file source.  Each
micro-batch is reduced to its latest revision per person and appended to the
warehouse table as a new segment, so a batch costs in proportion to its own
size.  The table is compacted to one row per person after some batches, and again once
their number has doubled or they hold a quarter as much as the rest, so that
a long series of extracts does not rewrite everyone every few batches.  The
current state is the revision with the greatest ``extracted_at`` per person
(ties broken by a row hash, the same way every time), which
:func:`read_current` computes over the base segment and the appended ones.

Each commit records the micro-batch id: after a stop the query resumes from
its checkpoint, and a batch that was committed but not yet acknowledged is
skipped, so no revision is lost or applied twice (and applying one twice
would not change the current state either).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flockstar.operators.grouping import latest_by_key
from flockstar.operators.revisions import revision_order
from flockstar.sources.schemas import SOURCE_SCHEMAS
from flockstar.sources.warehouse import Warehouse

#: A table of more segments than this is compacted however small they are.
MOST_SEGMENTS = 1_000


def worth_compacting(warehouse: Warehouse, table: str, batch_id: int, compact_every: int) -> bool:
    """Whether enough was appended since ``table`` was last compacted; ``batch_id`` batches came before this one."""
    segments = len(warehouse.latest(table)["segments"])
    if segments <= compact_every:
        return False
    if segments > min(batch_id / 2 + 1, MOST_SEGMENTS):
        return True
    compacted, *appended = warehouse.segment_bytes(table)
    return 4 * sum(appended) >= compacted


def keep_latest(rows: DataFrame, keys: list[str], extracted_at: str = "extracted_at") -> DataFrame:
    """Per key, the row with the latest extract (see ``revision_order``)."""
    cols = list(rows.columns)
    ranked = rows.select(*cols, F.struct(*revision_order(extracted_at, cols)).alias("__order"))
    return latest_by_key(ranked, keys, ["__order"]).select(*cols)


def read_current(warehouse: Warehouse, table: str = "person_current") -> DataFrame:
    """The current state: one row per person, the latest revision or the seed row."""
    entry = warehouse.latest(table)
    stored = warehouse.read(table)
    if entry is not None and entry.get("op") in ("seed", "compact"):
        return stored  # a single compacted segment already holds one row per person
    return keep_latest(stored, ["id"])


def start_revision_stream(spark: SparkSession, person: DataFrame, source_dir: str,
                          warehouse: Warehouse, checkpoint: str, pattern: str | None = None,
                          table: str = "person_current", files_per_batch: int = 1,
                          available_now: bool = True, compact_every: int = 8) -> StreamingQuery:
    """Start the stream that merges extract files under ``source_dir`` into ``table``.

    ``pattern``, when given, selects the extract files by file name within
    ``source_dir``.  The table is seeded from ``person`` (with a NULL
    ``extracted_at``) the first time, and compacted once ``compact_every``
    batches have been appended, later less often (see :func:`worth_compacting`).
    """
    schema = SOURCE_SCHEMAS["person_revision"]
    if not warehouse.exists(table):
        seed = person.withColumn("extracted_at", F.lit(None).cast("timestamp")) \
            .select(*[f.name for f in schema.fields])
        warehouse.overwrite(table, seed, run="seed", op="seed", extra={"stream_batch": -1})

    def apply(batch: DataFrame, batch_id: int) -> None:
        latest = warehouse.latest(table)
        if latest is not None and latest.get("stream_batch", -1) >= batch_id:
            return  # already merged before a restart
        warehouse.append(table, keep_latest(batch, ["id"]), run="stream",
                         extra={"stream_batch": batch_id})
        if worth_compacting(warehouse, table, batch_id, compact_every):
            warehouse.overwrite(table, keep_latest(warehouse.read(table), ["id"]), run="stream",
                                op="compact", extra={"stream_batch": batch_id})

    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_batch))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
