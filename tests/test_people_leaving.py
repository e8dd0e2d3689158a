"""Erasure, retirement, catching up on missed days, and loads between databases."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from flockstar.plans import erasure, loads
from flockstar.session import scratch_dir
from flockstar.sources.schemas import PERSON_REMOVAL_SCHEMA
from flockstar.sources.tables import read_source, read_sources
from flockstar.sources.warehouse import Warehouse
from tests.compare import same_multiset, spark_rows


def new_warehouse(spark, purpose):
    return Warehouse(spark, scratch_dir(spark, f"test-{purpose}"))


def assert_same(a, b):
    same, why = same_multiset(spark_rows(a), spark_rows(b))
    assert same, why


@pytest.fixture(scope="module")
def sources(spark, tiny):
    return read_sources(spark, tiny)


@pytest.fixture(scope="module")
def removals(spark, tiny):
    return read_source(spark, tiny, "person_removal", PERSON_REMOVAL_SCHEMA)


def test_erased_people_leave_every_version_and_stay_away(spark, sources, removals):
    w = new_warehouse(spark, "erasure")
    loads.full_load(spark, sources, w, "2022-10-22")
    gone = {r["person_id"] for r in removals.where("reason = 'Erasure request'").collect()}
    before = {t: w.read(t).collect() for t in ("person_dim", "person_fact", "process_task_dim")}
    keys = {r["person_key"] for r in before["person_dim"] if r["id"] in gone}
    hit = [r for r in before["process_task_dim"] if {r["person_id"], r["followup_user"]} & gone]
    assert keys and hit
    result = {r["table_name"]: tuple(r)[1:] for r in erasure.erase_people(w, removals, loads.WAREHOUSE_TABLES).collect()}
    assert result["person_dim"] == (len(before["person_dim"]) - len(keys), len(keys), 0)
    assert result["person_fact"][1:] == (len(keys), 0) and result["process_task_dim"] == (len(before["process_task_dim"]), 0, len(hit))

    def cleaned(r):
        return tuple(None if c in ("person_id", "followup_user") and r[c] in gone else r[c] for c in r.__fields__)
    assert sorted(map(str, map(tuple, w.read("process_task_dim").collect()))) == sorted(str(cleaned(r)) for r in before["process_task_dim"])
    for table in ("person_dim", "process_task_dim"):  # every file of every version
        stored = spark.read.parquet(f"{w.table_dir(table)}/data/*")
        named = F.lit(False)
        for c in {"id", "person_id", "followup_user"} & set(stored.columns):
            named = named | F.coalesce(F.col(c).isin(gone), F.lit(False))
        assert stored.where(named).count() == 0
    again = erasure.erase_people(w, removals, loads.WAREHOUSE_TABLES)
    assert again.agg(F.sum("deleted"), F.sum("changed")).first()[:] == (0, 0)

    loads.daily_load(spark, sources, w, "2022-10-30")
    assert not gone & {r["id"] for r in w.read("person_dim").select("id").collect()}
    assert not gone & {v for r in w.read("process_task_dim").select("person_id", "followup_user").collect() for v in r}
    assert w.read("process_task_dim").count() == len(before["process_task_dim"])


def test_a_later_run_names_the_folders_it_must_not_delete(spark, sources):
    w = new_warehouse(spark, "erasure-later")
    loads.full_load(spark, sources, w, "2022-10-22", tables=["fam_dim", "person_dim"])
    person = w.read("person_dim").first()["id"]
    request = spark.createDataFrame([(person, None, "Erasure request"), (None, None, "Erasure request"), ("x", None, "Left")], PERSON_REMOVAL_SCHEMA)
    with pytest.warns(UserWarning, match="person_dim/data"):
        erasure.erase_people(Warehouse(spark, w.root), request, ["fam_dim", "person_dim"])
    assert w.read("person_dim").where(F.col("id") == person).count() == 0


def test_catching_up_equals_a_load_a_day_and_resumes(spark, sources):
    days = ["2022-10-23", "2022-10-24", "2022-10-25"]
    one_by_one, at_once = new_warehouse(spark, "each-day"), new_warehouse(spark, "catch-up")
    for w in (one_by_one, at_once):
        loads.full_load(spark, sources, w, "2022-10-22")
    for day in days:
        known = sources["person_revision"].where(F.to_date("extracted_at") <= day)
        loads.daily_load(spark, sources | {"person_revision": known}, one_by_one, day)
    done = []

    def stop(name):
        done.append(name)
        if len(done) == 6:  # in the second day
            raise RuntimeError("stopped")
    with pytest.raises(RuntimeError, match="stopped"):
        loads.catch_up(spark, sources, at_once, days[0], days[-1], on_table=stop)
    loads.catch_up(spark, sources, at_once, days[0], days[-1], on_table=done.append)
    assert len(done) == 12  # no table was built twice
    for table in loads.WAREHOUSE_TABLES:
        assert_same(at_once.read(table), one_by_one.read(table))
