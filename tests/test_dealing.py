"""Joins through bucketed files: the same rows as an ordinary join, and no shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flockstar.operators.dealing import dealt_join
from flockstar.plans import dimensions
from flockstar.sources.tables import read_source
from tests.compare import same_multiset, spark_rows


@pytest.fixture
def no_broadcast(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("how", ["inner", "left", "full"])
@pytest.mark.parametrize("null_safe", [True, False])
def test_rows_are_joined_in_their_buckets(spark, no_broadcast, how, null_safe):
    left = spark.createDataFrame([("a", 1, 1), ("a", 1, 2), ("b", None, 3), (None, None, 4), ("c", 2, 5)], "k string, m int, v int")
    right = spark.createDataFrame([("a", 1, 10), ("b", None, 20), (None, None, 30), ("d", 2, 40)], "k2 string, m2 int, w int")
    got = dealt_join(left, right, ["k", "m"], ["k2", "m2"], how, size_of=left, null_safe=null_safe)
    equal = [left[a].eqNullSafe(right[b]) if null_safe else left[a] == right[b] for a, b in (("k", "k2"), ("m", "m2"))]
    ok, why = same_multiset(spark_rows(got), spark_rows(left.join(right, equal[0] & equal[1], how)))
    assert ok, why
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("dealt_")]


def test_keys_of_other_types_still_match(spark):
    left, right = spark.createDataFrame([(1,)], "k int"), spark.createDataFrame([(1,)], "k2 bigint")
    assert dealt_join(left, right, ["k"], ["k2"], "inner", size_of=left).count() == 1


def test_follow_up_is_stored_without_shuffling_its_columns(spark, tiny, no_broadcast):
    src = [read_source(spark, tiny, t) for t in ("process", "task", "task_assignee")]
    got = dimensions.stored_assignments(*src)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    want = dimensions.assignments(*src)
    ok, why = same_multiset(spark_rows(got.select(*want.columns)), spark_rows(want))
    assert ok, why
    keyed = dimensions.stored_assignments(*src, key="n")
    order = [F.col(c).asc_nulls_first() for c in dimensions.ASSIGNMENT_KEY]
    assert [r.n for r in keyed.orderBy(*order).select("n").collect()] == list(range(1, want.count() + 1))
