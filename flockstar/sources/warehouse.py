"""A warehouse of versioned Parquet tables.

Every write goes to a new data folder; readers only see it once a commit file
naming it is created in the table's ``_log`` folder.  Commit files are numbered
and created exclusively, never overwritten, so switching readers is one atomic
file creation on HDFS, object stores and local disks alike, and a job stopped
half way leaves only an unreferenced folder behind.  A table is never
overwritten in place, so a merge can read the current version while it writes
the next one.

Each commit records the run that made it (for example ``'full:2022-10-22'``),
which lets a rerun skip the tables a stopped run already finished.

A write commits only if the table is still at the version it started from, so
of two jobs that write one table at the same time neither loses the other's
rows: an append is committed on top of the other's version, and any other
write raises :class:`ConcurrentWrite` and leaves the table as it is.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flockstar.operators.joins import key_condition
from flockstar.operators.merge import check_batch_keys, upsert, upsert_keyed

Audit = Callable[[DataFrame], None]
# How long a commit file may take to be filled after it was created.
COMMIT_SECONDS = 2.0


class ConcurrentWrite(RuntimeError):
    """Another job committed to the table while this one was writing."""


def _refuse_unknown_columns(name: str, batch: list[str], table: list[str]) -> None:
    if unknown := [c for c in batch if c not in table]:
        raise ValueError(f"{name} has no column {', '.join(unknown)}; nothing was written")


class Warehouse:
    """Versioned tables under ``root`` (any Hadoop-supported file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._io = jvm.org.apache.commons.io.IOUtils
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._written: set[str] = set()  # data folders written through this object

    # ---- paths and the commit log ---------------------------------------------------

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _log_dir(self, name: str) -> str:
        return f"{self.table_dir(name)}/_log"

    def _commit_files(self, name: str) -> list:
        """Commit file paths of a table, newest first (one directory listing)."""
        log = self._Path(self._log_dir(name))
        if not self._fs.exists(log):
            return []
        paths = [st.getPath() for st in self._fs.listStatus(log) if st.getPath().getName().endswith(".json")]
        return sorted(paths, key=lambda p: p.getName(), reverse=True)

    def _read_commit(self, path) -> dict | None:
        stream = self._fs.open(path)
        try:
            text = self._io.toString(stream, "UTF-8")
        finally:
            stream.close()
        try:
            return json.loads(text)
        except ValueError:
            return None  # still being written, or left behind by a job that stopped while writing it

    def _newest_first(self, name: str):
        for path in self._commit_files(name):
            entry = self._read_commit(path)
            if entry is not None:
                yield entry

    def _version(self, name: str) -> int:
        """The number of the newest commit file (-1: none), which a write must still find when it commits.

        A file that is being filled is waited for; one that stays unreadable was
        left behind by a stopped job and counts only for its number.
        """
        newest = self._commit_files(name)[:1]
        if not newest:
            return -1
        until = time.monotonic() + COMMIT_SECONDS
        while self._read_commit(newest[0]) is None and time.monotonic() < until:
            time.sleep(0.1)
        return int(newest[0].getName().removesuffix(".json"))

    def commits(self, name: str) -> list[dict]:
        """All readable commits of a table, oldest first."""
        return list(reversed(list(self._newest_first(name))))

    def latest(self, name: str) -> dict | None:
        return next(self._newest_first(name), None)

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def committed_by(self, name: str, run: str) -> bool:
        """True when some commit of ``name`` was made by ``run`` (newest looked at first)."""
        return any(c.get("run") == run for c in self._newest_first(name))

    def _commit(self, name: str, base: int, segments: list[str], schema: StructType, run: str | None,
                op: str, extra: dict | None = None) -> dict:
        """Publish a version on top of version ``base``, which must still be the newest."""
        entry = {"version": base + 1, "segments": segments, "schema": schema.json(),
                 "run": run, "op": op, **(extra or {})}
        path = self._Path(f"{self._log_dir(name)}/{base + 1:08d}.json")
        try:
            out = self._fs.create(path, False)  # exclusive: of two jobs with one base, one fails here
        except Py4JJavaError as error:
            if self._fs.exists(path):
                raise ConcurrentWrite(f"{name} was changed by another job during this write; nothing was committed") from error
            raise
        try:
            out.write(bytearray(json.dumps(entry).encode("utf-8")))
        finally:
            out.close()
        return entry

    # ---- reading ------------------------------------------------------------------

    def _read_segments(self, name: str, segments: list[str], schema: StructType) -> DataFrame:
        paths = [f"{self.table_dir(name)}/{s}" for s in segments]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, name: str) -> DataFrame:
        """The current version of a table."""
        entry = self.latest(name)
        if entry is None:
            raise FileNotFoundError(f"warehouse table {name!r} does not exist under {self.root}")
        return self._read_segments(name, entry["segments"], StructType.fromJson(json.loads(entry["schema"])))

    def row_counts(self, names: list[str]) -> DataFrame:
        """``table_name`` and stored ``rows`` of each existing table."""
        parts = [self.read(n).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("table_name"), "rows") for n in names if self.exists(n)]
        if not parts:
            return self.spark.createDataFrame([], "table_name string, rows bigint")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def segment_bytes(self, name: str) -> list[int]:
        """The stored size of each data folder of the current version, oldest first."""
        return [self._fs.getContentSummary(self._Path(f"{self.table_dir(name)}/{s}")).getLength() for s in self.latest(name)["segments"]]

    # ---- writing --------------------------------------------------------------------

    def _write_segment(self, name: str, df: DataFrame, sort_by: list[str] | None = None) -> str:
        segment = f"data/{uuid.uuid4().hex}"
        self._written.add(f"{name}/{segment}")
        out = df.orderBy(*sort_by) if sort_by else df
        out.write.mode("errorifexists").parquet(f"{self.table_dir(name)}/{segment}", compression="zstd")
        return segment

    def _drop_segment(self, name: str, segment: str) -> None:
        """Remove a data folder this process wrote and never committed."""
        self._fs.delete(self._Path(f"{self.table_dir(name)}/{segment}"), True)

    def stage(self, name: str, df: DataFrame) -> tuple[str, DataFrame]:
        """Write ``df`` to an uncommitted folder and return it read back.

        Reading the staged copy instead of the plan cuts the lineage: later
        steps do not recompute it, and a lost executor only costs a re-read.
        """
        segment = self._write_segment(name, df)
        return segment, self._read_segments(name, [segment], df.schema)

    def overwrite(self, name: str, df: DataFrame, run: str | None = None, audit: Audit | None = None,
                  sort_by: list[str] | None = None, op: str = "overwrite",
                  extra: dict | None = None, base: int | None = None) -> dict:
        """Write-audit-publish: write a new version, check it, then switch readers.

        When ``audit`` raises, or another job changed the table since version
        ``base`` (default: the newest at the start), the new folder is removed and
        the current version stays what readers see.
        """
        base = self._version(name) if base is None else base
        segment = self._write_segment(name, df, sort_by)
        try:
            if audit is not None:
                audit(self._read_segments(name, [segment], df.schema))
            return self._commit(name, base, [segment], df.schema, run, op, extra)
        except Exception:
            self._drop_segment(name, segment)
            raise

    def append(self, name: str, df: DataFrame, run: str | None = None,
               extra: dict | None = None, once: bool = False) -> dict | None:
        """Add ``df``'s rows, matching columns by name; creates the table if absent.

        Rows that other jobs add or change in the meantime stay.  With ``once``
        nothing is added, and None returned, if ``run`` has committed already,
        even if another job did so during this write.
        """
        def columns_for(schema: StructType) -> DataFrame:
            _refuse_unknown_columns(name, df.columns, schema.names)
            return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

        base, entry = self._version(name), self.latest(name)
        schema = df.schema if entry is None else StructType.fromJson(json.loads(entry["schema"]))
        segment = self._write_segment(name, df if entry is None else columns_for(schema))
        try:
            while True:
                if once and self.committed_by(name, run):
                    self._drop_segment(name, segment)
                    return None
                try:
                    if entry is None:
                        return self._commit(name, base, [segment], schema, run, "create", extra)
                    return self._commit(name, base, entry["segments"] + [segment], schema, run, "append", extra)
                except ConcurrentWrite:
                    base, entry = self._version(name), self.latest(name)
                    newest = StructType.fromJson(json.loads(entry["schema"])) if entry else schema
                    if newest != schema:  # the other job changed the table's columns
                        self._drop_segment(name, segment)
                        schema = newest
                        segment = self._write_segment(name, columns_for(schema))
        except Exception:
            self._drop_segment(name, segment)
            raise

    def merge(self, name: str, batch: DataFrame, keys: list[str], run: str | None = None,
              null_safe: bool = False, audit: Audit | None = None,
              extra: dict | None = None, surrogate: str | None = None) -> dict:
        """Upsert ``batch`` by ``keys``; the first merge creates the table.

        The batch is staged once, its keys are checked (repeated or NULL keys
        raise and leave the table unchanged), and the merged table is written
        as a new version.  Target rows are never deleted.  With ``surrogate``
        the batch carries no surrogate keys: stored keys are kept and new
        natural keys are numbered after the current maximum.
        """
        base, stored = self._version(name), self.read(name) if self.exists(name) else None
        if stored is not None:
            _refuse_unknown_columns(name, batch.columns, stored.columns)
        elif surrogate is not None:
            raise FileNotFoundError(f"cannot assign {surrogate}: {name} does not exist yet")
        segment, staged = self.stage(name, batch)
        try:
            check_batch_keys(staged, keys, allow_null=null_safe)
            if stored is None:
                return self.overwrite(name, staged, run=run, audit=audit, op="create", extra=extra, base=base)
            if surrogate is not None:
                merged = upsert_keyed(stored, staged, keys, surrogate, null_safe=null_safe)
            else:
                merged = upsert(stored, staged, keys, null_safe=null_safe)
            return self.overwrite(name, merged, run=run, audit=audit, op="merge", extra=extra, base=base)
        finally:
            self._drop_segment(name, segment)

    def insert_missing(self, name: str, rows: DataFrame, keys: list[str], run: str | None = None,
                       sort_by: list[str] | None = None, audit: Audit | None = None) -> bool:
        """Insert the rows whose key the table lacks; stored rows stay as they are.

        Returns False (and commits nothing) when every key is already present,
        so a rerun leaves the table unchanged.  With ``sort_by`` the new version
        is stored in that order.  ``audit`` checks the whole new version.
        """
        base = self._version(name)
        if not self.exists(name):
            self.overwrite(name, rows, run=run, audit=audit, sort_by=sort_by, op="create", base=base)
            return True
        stored = self.read(name)
        present = stored.select(*[F.col(k).alias(f"__s_{k}") for k in keys])
        missing = rows.join(present, key_condition(rows, present, keys, [f"__s_{k}" for k in keys]), "left_anti")
        segment, staged = self.stage(name, missing)
        try:
            if staged.isEmpty():
                return False
            combined = stored.unionByName(staged.select(*stored.columns))
            self.overwrite(name, combined, run=run, audit=audit, sort_by=sort_by, op="insert", base=base)
            return True
        finally:
            self._drop_segment(name, segment)

    def drop_old_versions(self, name: str) -> list[str]:
        """Remove the data folders that the current version does not use and that were written through this object.

        Earlier versions can then no longer be read.  Returns the folders of
        other runs, which stay: whoever runs the storage has to remove them.
        """
        current = set(self.latest(name)["segments"])
        old = {s for commit in self.commits(name) for s in commit["segments"]} - current
        for segment in [s for s in old if f"{name}/{s}" in self._written]:
            self._drop_segment(name, segment)
        return sorted(path for s in old if self._fs.exists(self._Path(path := f"{self.table_dir(name)}/{s}")))
