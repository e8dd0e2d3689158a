"""Two jobs that write one table at the same time; the second one is started from within the first one's write."""

from __future__ import annotations

import uuid

import pytest

from flockstar.session import scratch_dir
from flockstar.sources.warehouse import ConcurrentWrite, Warehouse


@pytest.fixture
def warehouse(spark):
    w = Warehouse(spark, scratch_dir(spark, f"test-writes-{uuid.uuid4().hex[:6]}"))
    w.overwrite("t", spark.createDataFrame([(1, "a")], "k int, v string"))
    return w


def during_write(monkeypatch, warehouse, other):
    """Run ``other`` once, when the next data folder has been written."""
    write, done = warehouse._write_segment, []

    def hooked(*args, **kwargs):
        segment = write(*args, **kwargs)
        if not done:
            done.append(True)
            other(Warehouse(warehouse.spark, warehouse.root))
        return segment
    monkeypatch.setattr(warehouse, "_write_segment", hooked)


def rows(warehouse):
    return sorted(tuple(r) for r in warehouse.read("t").collect())


def test_an_append_keeps_what_others_append_or_merge(spark, warehouse, monkeypatch):
    row = lambda k, v: spark.createDataFrame([(k, v)], "k int, v string")
    during_write(monkeypatch, warehouse, lambda w: w.append("t", row(2, "b")))
    warehouse.append("t", row(3, "c"))
    assert rows(warehouse) == [(1, "a"), (2, "b"), (3, "c")]
    monkeypatch.undo()
    during_write(monkeypatch, warehouse, lambda w: w.merge("t", row(1, "new"), ["k"]))
    warehouse.append("t", row(4, "d"))
    assert rows(warehouse) == [(1, "new"), (2, "b"), (3, "c"), (4, "d")]


def test_a_merge_refuses_a_changed_table(spark, warehouse, monkeypatch):
    row = lambda k, v: spark.createDataFrame([(k, v)], "k int, v string")
    during_write(monkeypatch, warehouse, lambda w: w.append("t", row(2, "b")))
    with pytest.raises(ConcurrentWrite):
        warehouse.merge("t", row(1, "new"), ["k"])
    assert rows(warehouse) == [(1, "a"), (2, "b")]
    warehouse.merge("t", row(1, "new"), ["k"])
    assert rows(warehouse) == [(1, "new"), (2, "b")]


def test_a_named_batch_counts_once_however_it_is_repeated(spark, warehouse, monkeypatch):
    batch = spark.createDataFrame([(2, "b")], "k int, v string")
    during_write(monkeypatch, warehouse, lambda w: w.append("t", batch, run="batch 1", once=True))
    assert warehouse.append("t", batch, run="batch 1", once=True) is None
    assert rows(warehouse) == [(1, "a"), (2, "b")]


def test_old_versions_are_dropped_only_if_written_by_the_same_object(spark, warehouse):
    warehouse.overwrite("t", spark.createDataFrame([(5, "e")], "k int, v string"))
    other = Warehouse(spark, warehouse.root)
    left = other.drop_old_versions("t")
    assert len(left) == 1 and [r["k"] for r in spark.read.parquet(left[0]).collect()] == [1]
    assert warehouse.drop_old_versions("t") == [] and rows(warehouse) == [(5, "e")]


def test_inserted_rows_are_audited(spark, warehouse):
    def refuse(staged):
        raise ValueError("refused")
    with pytest.raises(ValueError, match="refused"):
        warehouse.insert_missing("t", spark.createDataFrame([(2, "b")], "k int, v string"), ["k"], audit=refuse)
    assert rows(warehouse) == [(1, "a")]
