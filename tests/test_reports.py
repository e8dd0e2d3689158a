"""Follow-up reports and rejected rows on small invented rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flockstar.jobs import measures, reports
from flockstar.jobs.common import PEOPLE, read, unkeyed_person_dim
from flockstar.plans import loads
from flockstar.plans.followup import daily_throughput
from flockstar.session import scratch_dir
from flockstar.sources.warehouse import Warehouse


def test_throughput_counts_changes_of_state(spark):
    made = [("a", "Completed", "2022-10-01 08:00:00"), ("a", "Opened", "2022-10-02 08:00:00"), ("a", "Opened", "2022-10-02 08:00:00"),
            ("a", "Reopened", "2022-10-02 09:00:00"), ("a", "Cancelled", "2022-10-02 20:00:00"), ("a", "Completed", "2022-10-03 01:00:00"),
            ("b", "Completed", "2022-10-04 10:00:00"), ("b", "Reopened", "2022-10-04 10:00:00"), ("b", "Opened", "2022-10-04 11:00:00"),
            ("c", "Note added", "2022-10-01 00:00:00"), ("c", None, "2022-10-01 00:00:00"), ("c", "Opened", "2022-10-06 00:00:00"), ("c", "Opened", None)]
    events = spark.createDataFrame(made, "process_id string, event string, event_at string").withColumn("event_at", F.to_timestamp("event_at"))
    got = [(r.day.day, r.opened, r.closed, r.open_at_end, r.avg_open_hours) for r in daily_throughput(events, "2022-10-05").orderBy("day").collect()]
    assert got == [(2, 1, 1, 0, 12.0), (3, 0, 0, 0, None), (4, 2, 1, 1, 0.0), (5, 0, 0, 1, None)]
    assert daily_throughput(events, dt.date(2022, 9, 1)).count() == 0


def test_effect_adds_up_to_the_conversion_rate(spark, tiny):
    rows = reports.followup_effect(spark, tiny).collect()
    (rate,) = measures.visitor_conversion_rate(spark, tiny).first()
    assert sum(r.converted for r in rows) / sum(r.people for r in rows) == pytest.approx(rate)
    assert {r.followed_up for r in rows} == {True, False}


def test_people_without_rejects_are_the_dimension(spark, tiny):
    rejected = {r.row_id for r in reports.load_rejects(spark, tiny).where("table_name = 'person'").collect()}
    src = read(spark, tiny, *PEOPLE)
    kept = {r.id for r in unkeyed_person_dim(src, "2022-10-22").collect()}
    assert kept == {r.id for r in src["person"].collect()} - rejected


def test_full_load_refuses_a_filled_table(spark, tiny):
    src, warehouse = read(spark, tiny, "person", "fam"), Warehouse(spark, scratch_dir(spark, "test-refusal"))
    loads.full_load(spark, src, warehouse, "2022-10-22", tables=["fam_dim"])
    before = warehouse.read("fam_dim").count()
    with pytest.raises(ValueError, match="another run"):
        loads.full_load(spark, src, warehouse, "2022-10-30", tables=["fam_dim"])
    assert warehouse.read("fam_dim").count() == before


def test_few_unknown_ids_are_found_without_moving_whole_rows(spark):
    from flockstar.plans.rejects import _marked
    rows = spark.range(4000).select(F.sha2(F.col("id").cast("string"), 256).alias("of"), F.lit("x").alias("other"))
    known = rows.where(F.col("of") > "001").select("of")
    lost = {r["of"] for r in rows.where(F.col("of") <= "001").collect()}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4000")
    try:
        marked = _marked(rows.unionByName(spark.createDataFrame([(None, "y")], rows.schema)), "of", known, "found")
        assert "SortMergeJoin" not in marked._jdf.queryExecution().executedPlan().toString()
        assert {r["of"] for r in marked.where("not found").collect()} == lost | {None} and marked.count() == 4001
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
