"""DataFrame operators on small inputs built by the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from flockstar.operators import checks, columns, grouping, history, joins, keys, merge
from flockstar.plans import dimensions
from flockstar.plans.dimensions import assignments
from flockstar.sources.schemas import WAREHOUSE_SCHEMAS
from flockstar.sources.tables import read_source


def _keys(df, name):
    return sorted((r[0], r[1]) for r in df.select(df.columns[0], name).collect())


def test_surrogate_key_is_dense_and_ordered_across_buckets(spark):
    rng = random.Random(7)
    ids = sorted({"".join(rng.choice("0123456789abcdef") for _ in range(8)) for _ in range(3000)})
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    expected = list(zip(ids, range(1, len(ids) + 1)))
    for layout in (df.repartition(7), df.coalesce(1), df.repartition(3, "id")):
        got = keys.surrogate_key(layout, ["id"], "k", partitions=13)
        assert _keys(got, "k") == expected


def test_surrogate_key_composite_nulls_first_and_offset(spark):
    rows = [("b", None), ("a", "y"), ("a", None), (None, "z"), ("b", "x"), ("c", "c")]
    df = spark.createDataFrame(rows, "k1 string, k2 string")
    got = keys.surrogate_key(df.repartition(3), ["k1", "k2"], "n", start=10, partitions=4)
    order = sorted((r.n, r.k1, r.k2) for r in got.collect())
    assert order == [(11, None, "z"), (12, "a", None), (13, "a", "y"), (14, "b", None), (15, "b", "x"),
                     (16, "c", "c")]


def test_surrogate_key_splits_a_hot_first_column(spark):
    rows = [("hot", f"{i:05d}") for i in range(2500)] + [(f"k{i:03d}", "x") for i in range(500)]
    df = spark.createDataFrame(rows, "a string, b string")
    got = keys.surrogate_key(df.repartition(5), ["a", "b"], "n", partitions=10)
    ordered = sorted(rows)
    assert sorted((r.n, r.a, r.b) for r in got.collect()) == [(i + 1, a, b) for i, (a, b) in enumerate(ordered)]
    ranged = df.repartitionByRange(10, "a", "b").withColumn("p", F.spark_partition_id())
    assert ranged.where("a = 'hot'").select("p").distinct().count() >= 5


def test_stable_surrogate_key(spark):
    existing = spark.createDataFrame([("b", 1), ("d", 2)], "id string, k bigint")
    batch = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    got = dict(keys.stable_surrogate_key(batch, existing, ["id"], "k").select("id", "k").collect())
    assert got == {"a": 3, "b": 1, "c": 4}


def test_upsert_semantics(spark):
    target = spark.createDataFrame([(1, "x", "p"), (2, "y", "q")], "k int, a string, b string")
    batch = spark.createDataFrame([(2, None), (3, "z")], "k int, a string")
    got = sorted(tuple(r) for r in merge.upsert(target, batch, ["k"]).collect())
    assert got == [(1, "x", "p"), (2, None, "q"), (3, "z", None)]
    again = merge.upsert(merge.upsert(target, batch, ["k"]), batch, ["k"])
    assert sorted(tuple(r) for r in again.collect()) == got


def test_upsert_two_column_key_and_null_safe(spark):
    target = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, None, "c")], "id1 int, id2 int, v string")
    batch = spark.createDataFrame([(1, 2, "B"), (2, 1, "D"), (2, None, "C")], "id1 int, id2 int, v string")
    got = {tuple(r) for r in merge.upsert(target, batch, ["id1", "id2"], null_safe=True).collect()}
    assert got == {(1, 1, "a"), (1, 2, "B"), (2, None, "C"), (2, 1, "D")}


def test_batch_key_checks(spark):
    dup = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(merge.BatchKeyError):
        merge.check_batch_keys(dup, ["k"])
    null = spark.createDataFrame([(None, "a")], "k int, v string")
    with pytest.raises(merge.BatchKeyError):
        merge.check_batch_keys(null, ["k"])
    merge.check_batch_keys(null, ["k"], allow_null=True)


def test_load_check_rules(spark):
    rows = [("1", "Not Set", None, "Lee"), ("2", "12345", "2019-13-40", None), ("2", " +42 ", "", "Lee"),
            ("3", "123456", " 2015-06-07 ", "Lee")]
    df = spark.createDataFrame(rows, "id string, zip string, b string, last_name string")
    rules = checks.LoadRules(id_column="id", unique=["id"], required=["id", "last_name"],
                             max_length={"zip": 5}, types={"zip": "integer", "b": "date"})
    got = sorted(tuple(r) for r in checks.load_check(df, rules).collect())
    assert got == sorted([("type", "zip", "1", "Not Set"), ("max_length", "zip", "1", "Not Set"),
                          ("required", "last_name", "2", None), ("type", "b", "2", "2019-13-40"),
                          ("type", "b", "2", ""), ("unique", "id", "2", "2"),
                          ("max_length", "zip", "3", "123456")])
    with pytest.raises(checks.LoadCheckError):
        checks.assert_loadable(df, rules)


def test_first_by_key_with_hot_key(spark):
    rows = [("S", 1, f"id{i:05d}") for i in range(3000)] + [("S", 0, "zz"), ("T", 1, "b"), ("T", 1, "a")]
    df = spark.createDataFrame(rows, "k string, src int, id string")
    got = sorted(tuple(r) for r in grouping.first_by_key(df.repartition(5), ["k"], ["src", "id"]).collect())
    assert got == [("S", 0, "zz"), ("T", 1, "a")]


def test_counts_of_children_are_not_collected_for_a_broadcast(spark):
    parents, children = spark.range(5).withColumn("x", F.lit("x")), spark.range(9).select((F.col("id") % 3).alias("of"))
    counted = joins.child_count_join(parents, children, "id", "of", "n")
    assert sorted((r.id, r.n) for r in counted.collect()) == [(0, 3), (1, 3), (2, 3), (3, 0), (4, 0)]
    assert "Broadcast" not in counted._jdf.queryExecution().executedPlan().toString()


def test_child_count_and_lookup(spark):
    fam = spark.createDataFrame([("f1",), ("f2",)], "id string")
    person = spark.createDataFrame([("p1", "f1", 1), ("p2", "f1", 99), ("p3", None, 1), ("p4", "fx", None)],
                                   "id string, fam_id string, t bigint")
    counts = dict(joins.child_count_join(fam, person, "id", "fam_id", "n").select("id", "n").collect())
    assert counts == {"f1": 2, "f2": 0}
    types = spark.createDataFrame([(1, "Visitor")], "id bigint, name string")
    got = sorted(tuple(r) for r in joins.lookup_join(person, types, "t", "id", {"name": "type"})
                 .select("id", "type").collect())
    assert got == [("p1", "Visitor"), ("p3", "Visitor")]


def test_key_match(spark):
    batch = spark.createDataFrame([("a",), ("a",), ("b",)], "id string")
    target = spark.createDataFrame([("b",), ("c",)], "id string")
    assert dict(joins.key_match(batch, target, ["id"]).collect()) == {"a": "insert", "b": "update"}


def test_column_operators(spark):
    df = spark.createDataFrame([("1", "x", None)], "id string, a string, b string")
    with pytest.raises(columns.MissingColumn):
        columns.select_columns(df, ["id", "nope"])
    assert columns.rename_columns(df, {"a": "z", "nope": "q"}).columns == ["id", "z", "b"]
    with pytest.raises(columns.MissingColumn):
        columns.rename_columns(df, {"nope": "q"}, strict=True)
    filled = columns.fill_defaults(df.withColumn("c", F.lit("")), {"b": "NA", "c": "NA"}).first()
    assert (filled.b, filled.c) == ("NA", "")
    shaped = columns.conform_to_target(df.withColumnRenamed("id", "fam_id"), WAREHOUSE_SCHEMAS["fam_dim"])
    assert shaped.schema == WAREHOUSE_SCHEMAS["fam_dim"]


def test_lookup_join_splits_hot_keys(spark):
    child = spark.createDataFrame([(i, "hot" if i % 3 else f"c{i}") for i in range(3000)], "id int, k string")
    side = spark.createDataFrame([("hot", 1)] + [(f"c{i}", i) for i in range(0, 3000, 3)] + [("none", 0)],
                                 "sk string, v int")
    want = sorted(tuple(r) for r in child.join(side, child.k == side.sk).select("id", "k", "v").collect())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert joins.hot_keys(child, "k", min_rows=500) == ["hot"]
        got = joins.lookup_join_on(child, side, "k", "sk", min_rows=500)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan or "AdaptiveSparkPlan" in plan
        assert sorted(tuple(r) for r in got.select("id", "k", "v").collect()) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("broadcast", [True, False])
def test_upsert_both_strategies(spark, broadcast):
    target = spark.createDataFrame([(1, None, "x", "p"), (2, 5, "y", "q"), (None, 7, "n", "r")],
                                   "k1 int, k2 int, a string, b string")
    batch = spark.createDataFrame([(2, 5, None), (3, 1, "z"), (None, 7, "N"), (1, None, "X")],
                                  "k1 int, k2 int, a string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if not broadcast:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = {tuple(r) for r in merge.upsert(target, batch, ["k1", "k2"], null_safe=True).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == {(1, None, "X", "p"), (2, 5, None, "q"), (None, 7, "N", "r"), (3, 1, "z", None)}


def test_merged_rows_are_stored_before_they_are_numbered(spark):
    target = spark.createDataFrame([(1, "b", "x"), (2, "d", "y"), (None, "e", "z")], "k bigint, id string, v string")
    batch = spark.createDataFrame([("a", "A"), ("b", "B")], "id string, v string")
    merged = merge.upsert_keyed(target, batch, ["id"], "k")
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "b", "B"), (2, "d", "y"), (3, "a", "A"), (4, "e", "z")]
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "FullOuter" not in plan and "hashpartitioning(id" not in plan


def test_numbering_leaves_no_checkpoint(spark):
    numbered = keys.surrogate_key(spark.createDataFrame([("b",), (None,), ("a",)], "id string"), ["id"], "n")
    assert _keys(numbered.dropna(), "n") == [("a", 2), ("b", 3)]
    assert "ExistingRDD" not in numbered._jdf.queryExecution().executedPlan().toString()


def test_repeated_keys_are_found_by_their_hashes(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, None), (None, None)], "id string, n int")
    assert not checks.may_repeat(rows, ["id", "n"])
    assert checks.may_repeat(rows, ["id"])
    with pytest.raises(merge.BatchKeyError):
        merge.check_batch_keys(rows, ["id", "n"], allow_null=True)
    with pytest.raises(merge.BatchKeyError):
        merge.check_batch_keys(rows.limit(3), ["id", "n"])
    merge.check_batch_keys(rows.dropna(), ["id", "n"])


def test_assignments_are_dealt_out_once(spark, tiny):
    src = {t: read_source(spark, tiny, t) for t in ("process", "task", "task_assignee")}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = assignments(**src)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 4


@pytest.mark.parametrize("broadcast", [True, False])
def test_upsert_keyed_keeps_and_adds_keys(spark, broadcast):
    target = spark.createDataFrame([(1, "b", "x"), (2, "d", "y")], "k bigint, id string, v string")
    batch = spark.createDataFrame([("a", "A"), ("b", "B"), ("c", None)], "id string, v string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if not broadcast:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = sorted(tuple(r) for r in merge.upsert_keyed(target, batch, ["id"], "k").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == [(1, "b", "B"), (2, "d", "y"), (3, "a", "A"), (4, "c", None)]


def test_a_merge_pairs_only_the_stored_columns_that_the_batch_lacks(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "b", "x", "p"), (2, "d", "y", "q"), (3, None, "z", "r")], "k bigint, id string, v string, own string") \
        .write.parquet(str(tmp_path / "stored"))
    target = spark.read.parquet(str(tmp_path / "stored"))
    batch = spark.createDataFrame([("a", "A"), ("b", "B")], "id string, v string")
    plans = {}

    def staged(df, purpose, stage=merge.stage):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return stage(df, purpose)

    monkeypatch.setattr(merge, "stage", staged)
    merged = merge.upsert_keyed(target, batch, ["id"], "k")
    assert {tuple(r) for r in merged.collect()} == {(1, "b", "B", "p"), (2, "d", "y", "q"), (3, None, "z", "r"), (4, "a", "A", None)}
    assert "ReadSchema: struct<k:bigint,id:string,own:string>" in plans["merge"]


def test_people_are_numbered_by_their_ids_alone(spark, tiny, monkeypatch):
    src = {t: read_source(spark, tiny, t) for t in ("person", "user_type", "fam")}
    numbered = []

    def numbering(df, *args, number=dimensions.surrogate_key, **options):
        numbered.append(df.columns)
        return number(df, *args, **options)

    families = dimensions.fam_dim(src["fam"], src["person"], "2022-10-22")
    monkeypatch.setattr(dimensions, "surrogate_key", numbering)
    people = dimensions.person_dim(src["person"], src["user_type"], families, "2022-10-22")
    ids = sorted(r.id for r in dimensions.person_rows(src["person"], src["user_type"], families, "2022-10-22").select("id").collect())
    assert numbered == [["id", "fam_key"]]
    assert _keys(people.select("id", "person_key"), "person_key") == list(zip(ids, range(1, len(ids) + 1)))


def test_history_is_joined_once(spark):
    first = history.start_history(spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], "id string, v int"), "2022-10-22")
    later = spark.createDataFrame([("a", 1), ("b", 2), ("d", 1)], "id string, v int")
    merged = history.merge_history(first, later, ["id"], ["v"], "2022-10-30")
    assert sorted((r.id, r.v, str(r.valid_from), str(r.valid_to), r.is_current) for r in merged.collect()) == [
        ("a", 1, "2022-10-22", "None", True), ("b", 1, "2022-10-22", "2022-10-29", False), ("b", 2, "2022-10-30", "None", True),
        ("c", 1, "2022-10-22", "None", True), ("d", 1, "2022-10-30", "None", True)]
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Join FullOuter") == 1
