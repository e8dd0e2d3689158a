"""The list of open follow-up processes from events that arrive in pieces, late and repeated."""

from __future__ import annotations

import pytest

from flockstar.jobs.common import fresh_warehouse, read
from flockstar.jobs.streams import followup_watch
from flockstar.session import scratch_dir
from flockstar.sources.schemas import PROCESS_EVENT_SCHEMA
from flockstar.sources.tables import read_source
from flockstar.streaming import followup
from flockstar.streaming.followup import open_followups, start_followup_watch


def test_late_events_and_a_stop_between_the_writes_change_nothing(spark, tiny, monkeypatch):
    events = read_source(spark, tiny, "process_event", PROCESS_EVENT_SCHEMA)
    folder, checkpoint, warehouse = scratch_dir(spark, "events"), scratch_dir(spark, "watch"), fresh_warehouse(spark, "watch")
    # the newest events arrive first, so closings come before their openings
    events.orderBy(events["event_at"].desc()).repartitionByRange(3, events["event_at"].desc()).write.parquet(folder)

    def start():
        return start_followup_watch(spark, folder, warehouse, checkpoint, files_per_batch=1)

    calls = []

    def stops_once(rows):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped for this test")
        return open_processes(rows)

    open_processes = followup.open_processes
    monkeypatch.setattr(followup, "open_processes", stops_once)
    with pytest.raises(Exception, match="stopped for this test"):
        start().awaitTermination()
    start().awaitTermination()
    assert len(calls) == 4
    processes = read(spark, tiny, "process")["process"]
    got = open_followups(warehouse, processes)
    expected = followup_watch(spark, tiny)
    assert got.count() == expected.count() > 0 and got.exceptAll(expected).isEmpty()


def test_no_events_leave_an_empty_list(spark, tiny):
    assert open_followups(fresh_warehouse(spark, "watch-empty"), read(spark, tiny, "process")["process"]).count() == 0
