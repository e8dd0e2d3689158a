"""Cases that once lost data or left a table blocked."""

from __future__ import annotations

import pytest

from flockstar.operators.checks import LoadRules, load_check
from flockstar.operators.columns import conform_to_target
from flockstar.operators.history import merge_history, start_history
from flockstar.session import scratch_dir
from flockstar.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, scratch_dir(spark, "test-corrections"))


def test_commit_after_a_torn_commit_file(spark, warehouse):
    warehouse.append("t", spark.range(2))
    stream = warehouse._fs.create(warehouse._Path(f"{warehouse._log_dir('t')}/00000001.json"), False)
    stream.close()  # a run stopped before it filled the file
    warehouse.append("t", spark.range(3))
    assert warehouse.read("t").count() == 5


def test_unknown_columns_are_refused(spark, warehouse):
    warehouse.append("t", spark.range(2))
    more = spark.range(2, 3).selectExpr("id", "1 as extra")
    for write in (lambda: warehouse.append("t", more), lambda: warehouse.merge("t", more, ["id"])):
        with pytest.raises(ValueError, match="extra"):
            write()
    assert warehouse.read("t").count() == 2


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_merge_keys_do_not_depend_on_broadcasting(spark, warehouse, threshold):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        warehouse.overwrite("t", spark.createDataFrame([(1, "a", "old"), (None, "b", "old")], "k long, id string, v string"))
        warehouse.merge("t", spark.createDataFrame([("b", "new"), ("c", "new")], "id string, v string"), ["id"], surrogate="k")
        assert sorted(map(tuple, warehouse.read("t").collect())) == [(1, "a", "old"), (2, "b", "new"), (3, "c", "new")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_values_that_do_not_convert_fail(spark):
    target = spark.createDataFrame([], "a int").schema
    assert conform_to_target(spark.createDataFrame([("7",), (None,)], "a string"), target).count() == 2
    with pytest.raises(Exception, match="does not convert"):
        conform_to_target(spark.createDataFrame([("abc",)], "a string"), target).collect()


def test_integer_with_line_break_is_reported(spark):
    rows = spark.createDataFrame([("1", "12"), ("2", "12\n")], "id string, n string")
    assert [r.id for r in load_check(rows, LoadRules("id", types={"n": "integer"})).collect()] == ["2"]


def test_value_that_moves_between_columns_opens_a_version(spark):
    schema = "id int, a string, b string"
    history = start_history(spark.createDataFrame([(1, "Nurse", None)], schema), "2022-10-22")
    merged = merge_history(history, spark.createDataFrame([(1, None, "Nurse")], schema), ["id"], ["a", "b"], "2022-10-30")
    assert sorted(r.is_current for r in merged.collect()) == [False, True]


def test_numbers_are_not_rounded_to_fit(spark):
    target = spark.createDataFrame([], "a int, b decimal(5,1)").schema
    assert conform_to_target(spark.createDataFrame([(2.0, 1.5), (None, None)], "a double, b double"), target).count() == 2
    for row in [(1.9, 1.0), (1.0, 1.25), (3e10, 1.0)]:
        with pytest.raises(Exception, match="does not convert"):
            conform_to_target(spark.createDataFrame([row], "a double, b double"), target).collect()
