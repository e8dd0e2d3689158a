"""Movement between statuses, address repair, shared data, merged people and branch loads, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from flockstar.jobs.common import  fresh_warehouse, read
from flockstar.plans.addresses import repair_addresses
from flockstar.plans.duplicates import merge_duplicates
from flockstar.plans.loads import full_load
from flockstar.plans.movement import COUNTS, membership_movement
from flockstar.plans.release import release_people


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2022, 10, day, hour)


def movement(spark, people, revisions, removals):
    frames = (spark.createDataFrame(people, "id string, member_status string"),
              spark.createDataFrame(revisions, "id string, member_status string, extracted_at timestamp"),
              spark.createDataFrame(removals, "person_id string, removed_at timestamp"))
    rows = membership_movement(*frames, "2022-10-23", "2022-10-25").collect()
    return {(r["day"].day, r["member_status"]): tuple(r[c] for c in COUNTS) for r in rows}


def test_movement_follows_each_person_from_day_to_day(spark):
    people = [("stays", "Active"), ("changes", "Active"), ("leaves", None), ("returns", "Active"), ("leaves later", "Active")]
    revisions = [("changes", "Inactive", at(24)), ("changes", "Inactive", at(24)), ("changes", "Active", at(24, 3)),
                 ("returns", "Active", at(25)), ("new", "b", at(23)), ("new", "a", at(23)), ("came too late", "Active", at(26))]
    removals = [("leaves", at(23)), ("leaves", at(23)), ("returns", at(23)), ("nobody", at(23)), ("leaves later", at(30))]
    assert movement(spark, people, revisions, removals) == {
        # opening, joined, changed_in, changed_out, departed, closing
        (23, "Active"): (4, 0, 0, 0, 1, 3), (23, None): (1, 0, 0, 0, 1, 0), (23, "a"): (0, 1, 0, 0, 0, 1),
        (24, "Active"): (3, 0, 0, 1, 0, 2), (24, "Inactive"): (0, 0, 1, 0, 0, 1), (24, "a"): (1, 0, 0, 0, 0, 1),
        (25, "Active"): (2, 1, 0, 0, 0, 3), (25, "Inactive"): (1, 0, 0, 0, 0, 1), (25, "a"): (1, 0, 0, 0, 0, 1)}


def test_a_removal_at_the_instant_of_an_extract_counts(spark):
    got = movement(spark, [("p", "Active")], [("p", "Active", at(23))], [("p", at(23))])
    assert got == {(23, "Active"): (1, 0, 0, 0, 1, 0)}
    assert movement(spark, [], [], []) == {}


def test_addresses_are_filled_only_where_nine_tenths_agree(spark):
    schema = "id string, zip string, city string, state string, country string, country_code string, note string"
    rows = [(f"a{k}", "1", "Ulm", "BW", "Germany", "DE", "n") for k in range(9)] + [("b", "1", "Bonn", "NW", "Germany", "DE", "n")]
    rows += [("x", "1", None, None, None, None, "kept")]          # 9 of 10 say Ulm
    rows += [(f"c{k}", "2", "Rom", None, "Italy", None, "n") for k in range(8)] + [("d", "2", "Roma", None, "Italy", None, "n")]
    rows += [("y", "2", None, None, None, None, "n"), ("z", None, None, None, None, None, None), ("w", "", "Ulm", None, None, None, "n")]
    frame = spark.createDataFrame(rows, schema)
    got = {r["id"]: tuple(r)[1:] for r in repair_addresses(frame).collect()}
    assert got["x"] == ("1", "Ulm", "BW", "Germany", "DE", "kept", 4)
    assert got["y"] == ("2", None, None, "Italy", None, "n", 1)   # 8 of 9 are too few; filled values find nobody
    assert got["z"] == (None,) * 6 + (0,)
    assert got["w"] == ("", "Ulm", "BW", "Germany", "DE", "n", 3)
    assert got["a0"] == ("1", "Ulm", "BW", "Germany", "DE", "n", 0) and len(got) == len(rows)


def test_nobody_can_be_singled_out(spark):
    def many(n, *place):
        return [("17 - 40", "Male", *place, "Member", "Active", True, False)] * n

    schema = "per_age_interval string, gender string, country string, state string, user_type string, member_status string, volunteer_status boolean, baptism_status boolean"
    rows = many(5, "A", "s") + many(4, "A", "t") + many(1, "A", "u") + many(3, "B", "v") + many(2, "C", None)
    rows += [("65+", "Female", "A", "s", "Member", "Active", True, False)] * 4
    got = Counter(tuple(r)[:4] for r in release_people(spark.createDataFrame(rows, schema)).collect())
    assert got == {("17 - 40", "Male", "A", "s"): 5, ("17 - 40", "Male", "A", None): 5, ("17 - 40", "Male", None, None): 5}


def test_merged_people_keep_their_follow_up(spark):
    born = dt.date(1980, 5, 1)
    people = spark.createDataFrame([("2", born, "Ana", "Silva", None, "x"), ("1", born, "Anna", "Silva", None, None), ("3", born, "ana", "silva", "Rom", "y"),
                                    ("4", born, "Otto", "Berg", None, None)], "id string, dob date, first_name string, last_name string, city string, hobbies string")
    processes = spark.createDataFrame([("p1", "3"), ("p2", "1"), ("p3", None), ("p4", "9"), ("p5", "4")], "id string, person_id string")
    assignments = spark.createDataFrame([("t1", "2", "Lead"), ("t1", "2", "Lead"), ("t2", None, "Lead")], "task_id string, followup_user string, followup_user_role string")
    warehouse = fresh_warehouse(spark, "merge-test")
    merged = merge_duplicates(people, processes, assignments, warehouse)
    assert {tuple(r) for r in merged.collect()} == {("1", born, "Anna", "Silva", "Rom", "x", 3, 2, 2), ("4", born, "Otto", "Berg", None, None, 1, 1, 0)}
    assert {tuple(r) for r in warehouse.read("person_replaced").select("id", "replaced_by").collect()} == {("2", "1"), ("3", "1")}
    assert {tuple(r) for r in warehouse.read("process").collect()} == {("p1", "1"), ("p2", "1"), ("p3", None), ("p4", "9"), ("p5", "4")}
    assert warehouse.read("task_assignee").count() == 3
    again = merge_duplicates(warehouse.read("person"), warehouse.read("process"), warehouse.read("task_assignee"), fresh_warehouse(spark, "merge-again"))
    assert {r["records"] for r in again.collect()} == {1}
