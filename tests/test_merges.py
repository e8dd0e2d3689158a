"""The merge jobs against brute-force expectations computed from their inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flockstar.jobs import tables
from flockstar.operators.staging import stage
from flockstar.plans import dimensions as D
from flockstar.plans import loads
from flockstar.sources.tables import read_sources


@pytest.fixture(scope="module")
def src(spark, tiny):
    return read_sources(spark, tiny)


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_fam_dim_upsert(spark, tiny, src):
    before = _by(D.fam_dim(src["fam"], src["person"], "2022-10-22"), "fam_id")
    batch = _by(D.fam_rows(src["fam"], loads.current_people(src), "2022-10-30"), "fam_id")
    got = _by(tables.fam_dim_upsert(spark, tiny), "fam_id")
    assert set(got) == set(before) | set(batch)
    for fam_id, row in got.items():
        if fam_id in before:
            assert row["fam_key"] == before[fam_id]["fam_key"]
        if fam_id in batch:
            assert all(row[k] == batch[fam_id][k] for k in row if k != "fam_key")
        else:
            assert row == before[fam_id]


def test_person_dim_upsert(spark, tiny, src):
    before = _by(tables.person_dim(spark, tiny), "id")
    got = _by(tables.person_dim_upsert(spark, tiny), "id")
    people = loads.current_people(src)
    fams = D.fam_dim(src["fam"], people, "2022-10-30")
    batch = _by(D.person_rows(people, src["user_type"], fams, "2022-10-30"), "id")
    assert set(got) == set(before) | set(batch)
    new_ids = sorted(set(batch) - set(before))
    top = max(r["person_key"] for r in before.values())
    assert [got[i]["person_key"] for i in new_ids] == list(range(top + 1, top + 1 + len(new_ids)))
    for pid, row in got.items():
        if pid in before:
            assert row["person_key"] == before[pid]["person_key"]
        if pid in batch:
            want = batch[pid]
            assert all(row[k] == want[k] for k in row if k not in ("person_key", "fam_key"))
            assert row["load_date"].isoformat() == "2022-10-30"
        else:
            assert row == before[pid]


def test_upsert_load_keeps_absent_columns(spark, tiny, src):
    before = _by(tables.person_dim(spark, tiny), "id")
    got = _by(tables.upsert_load(spark, tiny), "id")
    people = loads.current_people(src)
    fams = D.fam_dim(src["fam"], people, "2022-10-30")
    batch = _by(D.person_rows(people, src["user_type"], fams, "2022-10-30")
                .select(*tables.STATUS_COLUMNS), "id")
    assert set(got) == set(before) | set(batch)
    for pid, row in got.items():
        if pid in batch:
            assert all(row[c] == batch[pid][c] for c in tables.STATUS_COLUMNS)
            untouched = before.get(pid)
            others = [c for c in row if c not in tables.STATUS_COLUMNS]
            if untouched is None:
                assert all(row[c] is None for c in others)
            else:
                assert all(row[c] == untouched[c] for c in others)
        else:
            assert row == before[pid]


def test_process_task_dim_upsert_is_stable(spark, tiny):
    before = tables.process_task_dim(spark, tiny)
    got = tables.process_task_dim_upsert(spark, tiny)
    key = ["task_id", "followup_user", "followup_user_role"]
    assert got.groupBy(*key).count().where("count > 1").count() == 0
    joined = before.alias("b").join(got.alias("g"), [F.col(f"b.{k}").eqNullSafe(F.col(f"g.{k}")) for k in key])
    assert joined.where("b.process_key != g.process_key").count() == 0
    assert joined.count() == before.count()
    assert got.where("updated_at = DATE '2022-10-30'").count() == before.count()


def test_person_fact_and_snapshot_upserts(spark, tiny):
    fact = tables.person_fact_upsert(spark, tiny)
    people = tables.person_dim_upsert(spark, tiny)
    assert fact.count() == people.count() == fact.select("person_key").distinct().count()
    assert fact.where("date_key != 20221030").count() == 0
    snapshot = {r.date_key: r for r in tables.church_fact_upsert(spark, tiny).collect()}
    assert set(snapshot) == {20221022, 20221030}
    assert snapshot[20221030].total_population == people.count()


def test_create_if_absent_stores_exactly_the_batch(spark, tiny, src):
    got = tables.create_if_absent(spark, tiny)
    want = D.fam_dim(src["fam"], src["person"], "2022-10-22")
    assert got.schema.simpleString() == want.schema.simpleString()
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_age_bands_and_null_band_sum_to_population(spark, odd):
    from flockstar.jobs import measures
    profile = measures.member_age_profile(spark, odd).collect()
    population = measures.distinct_count(spark, odd).first().total_population
    assert sum(r.people for r in profile) == population
    bands = measures.age_band_counts(spark, odd).first()
    null_band = sum(r.people for r in profile if r.per_age_interval is None)
    assert sum(bands) + null_band == population


def test_merge_history_by_hand(spark):
    from flockstar.operators.history import merge_history, start_history
    # Made-up rows for the test.
    first = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", "z")], "id string, v string")
    history = start_history(first, "2022-10-22")
    later = spark.createDataFrame([("a", "x"), ("b", "Y"), ("d", "w")], "id string, v string")
    got = sorted((r.id, r.v, str(r.valid_from), str(r.valid_to), r.is_current)
                 for r in merge_history(history, later, ["id"], ["v"], "2022-10-30").collect())
    assert got == [("a", "x", "2022-10-22", "None", True),
                   ("b", "Y", "2022-10-30", "None", True),
                   ("b", "y", "2022-10-22", "2022-10-29", False),
                   ("c", "z", "2022-10-22", "None", True),
                   ("d", "w", "2022-10-30", "None", True)]


def test_person_dim_history(spark, tiny):
    from flockstar.jobs import reports
    history = reports.person_dim_history(spark, tiny)
    first = _by(tables.person_dim(spark, tiny), "id")
    after = _by(tables.person_dim_upsert(spark, tiny), "id")
    rows = history.collect()
    current = {r.id: r for r in rows if r.is_current}
    assert set(current) == set(after)
    assert history.where("is_current").groupBy("id").count().where("count > 1").count() == 0
    for pid, row in current.items():
        assert all(row[c] == after[pid][c] for c in reports.PERSON_TRACKED)
    for r in rows:
        if not r.is_current:
            assert str(r.valid_to) == "2022-10-29"
            assert any(r[c] != after[r.id][c] for c in reports.PERSON_TRACKED)
            assert all(r[c] == first[r.id][c] for c in reports.PERSON_TRACKED)


def test_a_large_merge_stores_its_pairs_only_in_the_result(spark, monkeypatch):
    from flockstar.operators import merge
    stored = stage(spark.createDataFrame([("a", 1, "old"), ("b", 2, "old"), ("d", None, "old")], "id string, k long, v string"), "stored")
    batch = stage(spark.createDataFrame([("b", "new"), ("c", "new")], "id string, v string"), "batch")
    written = []
    monkeypatch.setattr(merge, "stage", lambda df, purpose: written.append(purpose) or stage(df, purpose))
    monkeypatch.setattr(merge, "fits_broadcast", lambda df: False)
    got = sorted(tuple(r) for r in merge.upsert_keyed(stored, batch, ["id"], "k").select("id", "k", "v").collect())
    assert got == [("a", 1, "old"), ("b", 2, "new"), ("c", 3, "new"), ("d", 4, "old")]
    assert written == ["merge-unnamed"]
