"""The versioned warehouse, the full and daily loads, and their reruns."""

from __future__ import annotations

import uuid

import pytest

from flockstar.plans import facts, loads
from flockstar.session import scratch_dir
from flockstar.sources.schemas import NATURAL_KEYS, SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS
from flockstar.sources.tables import read_sources
from flockstar.sources.warehouse import Warehouse
from tests.compare import same_multiset, spark_rows


class Stop(RuntimeError):
    pass


def _warehouse(spark, name):
    return Warehouse(spark, scratch_dir(spark, f"test-{name}-{uuid.uuid4().hex[:6]}"))


def _stop_after(n):
    seen = []

    def hook(name):
        seen.append(name)
        if len(seen) >= n:
            raise Stop(name)
    return hook


def _same_tables(a: Warehouse, b: Warehouse):
    for name in loads.WAREHOUSE_TABLES:
        assert a.exists(name) == b.exists(name), name
        if a.exists(name):
            ok, why = same_multiset(spark_rows(a.read(name)), spark_rows(b.read(name)))
            assert ok, f"{name}: {why}"


@pytest.fixture(scope="module")
def sources(spark, tiny):
    return read_sources(spark, tiny)


@pytest.fixture(scope="module")
def clean_full(spark, sources):
    w = _warehouse(spark, "clean-full")
    loads.full_load(spark, sources, w, "2022-10-22")
    return w


@pytest.fixture(scope="module")
def clean_daily(spark, sources):
    w = _warehouse(spark, "clean-daily")
    loads.full_load(spark, sources, w, "2022-10-22")
    loads.daily_load(spark, sources, w, "2022-10-30")
    return w


def test_full_load_writes_every_table_with_declared_schema(clean_full):
    counts = dict(clean_full.row_counts(loads.WAREHOUSE_TABLES).collect())
    assert counts["date_dim"] == 29220 and counts["church_fact"] == 1
    for name in loads.WAREHOUSE_TABLES:
        df = clean_full.read(name)
        assert df.schema == WAREHOUSE_SCHEMAS[name]
        keys = NATURAL_KEYS[name]
        assert df.groupBy(*keys).count().where("count > 1").count() == 0


def test_full_load_rerun_changes_nothing(spark, sources, clean_full):
    versions = {n: clean_full.latest(n)["version"] for n in loads.WAREHOUSE_TABLES}
    loads.full_load(spark, sources, clean_full, "2022-10-22")
    assert {n: clean_full.latest(n)["version"] for n in loads.WAREHOUSE_TABLES} == versions


@pytest.mark.parametrize("stop_after", [1, 4, 6])
def test_full_load_resumes_after_a_stop(spark, sources, clean_full, stop_after):
    w = _warehouse(spark, "stopped-full")
    with pytest.raises(Stop):
        loads.full_load(spark, sources, w, "2022-10-22", on_table=_stop_after(stop_after))
    loads.full_load(spark, sources, w, "2022-10-22")
    _same_tables(w, clean_full)


def test_daily_load_keeps_keys_stable(clean_full, clean_daily):
    before = {r.id: r.person_key for r in clean_full.read("person_dim").collect()}
    after = {r.id: r.person_key for r in clean_daily.read("person_dim").collect()}
    assert set(before) <= set(after)
    assert all(after[i] == k for i, k in before.items())
    new = sorted((i, k) for i, k in after.items() if i not in before)
    assert [k for _, k in new] == list(range(max(before.values()) + 1, max(before.values()) + 1 + len(new)))
    snapshot = {r.date_key for r in clean_daily.read("church_fact").collect()}
    assert snapshot == {20221022, 20221030}
    assert clean_daily.read("date_dim").count() == 29220


@pytest.mark.parametrize("stop_after", [1, 3])
def test_daily_load_rerun_ends_as_one_clean_run(spark, sources, clean_daily, stop_after):
    w = _warehouse(spark, "stopped-daily")
    loads.full_load(spark, sources, w, "2022-10-22")
    with pytest.raises(Stop):
        loads.daily_load(spark, sources, w, "2022-10-30", on_table=_stop_after(stop_after))
    loads.daily_load(spark, sources, w, "2022-10-30")
    loads.daily_load(spark, sources, w, "2022-10-30")
    _same_tables(w, clean_daily)


def test_failed_audit_keeps_the_previous_version(spark):
    w = _warehouse(spark, "audit")
    w.overwrite("t", spark.createDataFrame([(1, "a")], "k int, v string"))

    def reject(df):
        raise ValueError("rejected")
    with pytest.raises(ValueError):
        w.overwrite("t", spark.createDataFrame([(2, "b")], "k int, v string"), audit=reject)
    assert [tuple(r) for r in w.read("t").collect()] == [(1, "a")]


def test_merge_rejects_bad_batches_and_leaves_target(spark):
    w = _warehouse(spark, "merge")
    w.merge("t", spark.createDataFrame([(1, "a", "p"), (2, "b", "q")], "k int, a string, b string"), ["k"])
    with pytest.raises(ValueError):
        w.merge("t", spark.createDataFrame([(3, "x"), (3, "y")], "k int, a string"), ["k"])
    with pytest.raises(ValueError):
        w.merge("t", spark.createDataFrame([(None, "x")], "k int, a string"), ["k"])
    assert sorted(tuple(r) for r in w.read("t").collect()) == [(1, "a", "p"), (2, "b", "q")]
    w.merge("t", spark.createDataFrame([(2, None), (3, "z")], "k int, a string"), ["k"])
    assert sorted(tuple(r) for r in w.read("t").collect()) == [(1, "a", "p"), (2, None, "q"), (3, "z", None)]


def test_append_matches_columns_by_name(spark):
    w = _warehouse(spark, "append")
    w.overwrite("t", spark.createDataFrame([(1, "a")], "k int, v string"))
    w.append("t", spark.createDataFrame([("b", 2)], "v string, k int"))
    assert sorted(tuple(r) for r in w.read("t").collect()) == [(1, "a"), (2, "b")]


def test_calendar_load_is_idempotent(spark):
    w = _warehouse(spark, "calendar")
    assert loads.load_calendar(spark, w)
    version = w.latest("date_dim")["version"]
    assert not loads.load_calendar(spark, w)
    assert w.latest("date_dim")["version"] == version
    keys = [r.date_key for r in w.read("date_dim").select("date_key").collect()]
    assert len(keys) == 29220 and len(set(keys)) == 29220
    # Stored order: part files in name order hold ascending date keys.
    import glob
    import os
    import pyarrow.parquet as pq
    folder = os.path.join(w.table_dir("date_dim"), w.latest("date_dim")["segments"][0])
    stored = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*.parquet"))):
        stored.extend(pq.read_table(path, columns=["date_key"]).column("date_key").to_pylist())
    assert stored == sorted(keys)


def test_snapshot_of_empty_inputs_is_one_row(spark):
    empty = {n: spark.createDataFrame([], s) for n, s in WAREHOUSE_SCHEMAS.items()}
    row = facts.church_fact(spark, empty["person_dim"], empty["fam_dim"], empty["process_task_dim"],
                            "2022-10-22").collect()
    assert len(row) == 1
    r = row[0].asDict()
    assert r["total_population"] == 0 and r["no_of_tasks"] == 0 and r["no_of_retained_members"] == 0
    assert r["avg_fam_size"] is None and r["visitorconversion_rate"] is None
    assert r["max_followup_time"] is None and r["followup_completion_time"] is None


def test_backfill_replaces_days(spark, sources):
    w = _warehouse(spark, "backfill")
    first = loads.backfill_snapshots(spark, sources, w, "2022-10-20", "2022-10-22")
    again = loads.backfill_snapshots(spark, sources, w, "2022-10-21", "2022-10-22")
    assert sorted(r.date_key for r in again.collect()) == [20221020, 20221021, 20221022]
    ok, why = same_multiset(spark_rows(first), spark_rows(again))
    assert ok, why


def test_backfill_day_equals_snapshot(spark, sources, clean_full):
    w = _warehouse(spark, "backfill-one")
    series = loads.backfill_snapshots(spark, sources, w, "2022-10-22", "2022-10-22")
    ok, why = same_multiset(spark_rows(series), spark_rows(clean_full.read("church_fact")))
    assert ok, why


def test_sources_are_read_with_declared_schemas(spark, tiny):
    from flockstar.sources.tables import SchemaMismatch, check_schema
    for name, schema in SOURCE_SCHEMAS.items():
        assert read_sources(spark, tiny, [name])[name].schema.simpleString() == schema.simpleString()
    bad = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(SchemaMismatch):
        check_schema(bad, SOURCE_SCHEMAS["user_type"], "user_type")
    retyped = spark.createDataFrame([(1, 2)], "id bigint, name bigint")
    with pytest.raises(SchemaMismatch):
        check_schema(retyped, SOURCE_SCHEMAS["user_type"], "user_type")


def _explode_series(spark, people, fam, tasks, start, end):
    """Brute force: pair every person and family with every day and count."""
    from pyspark.sql import functions as F

    from flockstar.functions.dates import age_years
    from flockstar.functions.flags import age_band
    from flockstar.plans import measures as M
    span = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("__day")
    day = F.col("__day")
    p = people.select("*", span).groupBy("__day").agg(
        *M.person_measures(day, age_band(age_years(F.col("dob"), day))))
    f = fam.select("fam_wedding_date", span).groupBy("__day").agg(*M.anniversary_measures(day))
    const = M.one_row(spark, [M.population(people), M.families(fam), M.average_family_size(fam),
                              M.task_measures(tasks), M.process_measures(tasks),
                              M.followed_up_visitors(people, tasks)])
    c = const.select(F.struct(*const.columns)).scalar().alias("__c")
    rows = p.join(f, "__day").select("*", c).select("*", *[F.col(f"__c.{n}").alias(n) for n in const.columns])
    return M.finish_snapshot(rows.drop("__c"), day)


def test_backfill_over_years_matches_brute_force(spark, odd):
    from pyspark.sql import functions as F

    from flockstar.plans import dimensions as D
    src = read_sources(spark, odd)
    fam = D.fam_rows(src["fam"], src["person"], "2023-12-31")
    people = D.person_rows(src["person"], src["user_type"], fam.withColumn("fam_key", F.lit(None).cast("bigint")),
                           "2023-12-31")
    tasks = D.process_task_rows(src["process"], src["task"], src["task_assignee"], "2023-12-31")
    got = facts.church_fact_series(spark, people, fam, tasks, "2019-12-25", "2021-03-05")
    want = _explode_series(spark, people, fam, tasks, "2019-12-25", "2021-03-05")
    ok, why = same_multiset(spark_rows(got), spark_rows(want))
    assert ok, why


def test_snapshot_of_shortened_ids_is_that_of_the_dimensions(spark, odd, monkeypatch):
    """Also where frequent keys are joined apart from the others."""
    from flockstar.jobs.common import unkeyed_fam_dim, unkeyed_person_dim, unkeyed_process_task_dim
    from flockstar.operators import joins
    src, day = read_sources(spark, odd), "2022-10-22"
    want = facts.church_fact(spark, unkeyed_person_dim(src, day), unkeyed_fam_dim(src, day), unkeyed_process_task_dim(src, day), day)
    want = spark_rows(want)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        people, families, follow_up = facts.measured_dimensions(src, day)
        ok, why = same_multiset(spark_rows(facts.church_fact(spark, people, families, follow_up, day)), want)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert ok, why
    assert people.schema["id"].dataType.simpleString() == follow_up.schema["task_id"].dataType.simpleString() == "binary"


def test_loads_without_broadcast_match(spark, sources, clean_daily):
    """Shuffled lookups and full-outer merges give the same warehouse."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        w = _warehouse(spark, "no-broadcast")
        loads.full_load(spark, sources, w, "2022-10-22")
        loads.daily_load(spark, sources, w, "2022-10-30")
        _same_tables(w, clean_daily)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
