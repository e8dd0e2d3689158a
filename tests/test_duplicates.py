"""Duplicate people against a comparison of all pairs, on names made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

from flockstar.operators.similar_names import similar_names
from flockstar.plans.duplicates import person_duplicates
from flockstar.sources.tables import read_source


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def edited(name: str, draw: random.Random) -> str:
    for _ in range(draw.randint(1, 3)):
        k = draw.randrange(len(name)) if name else 0
        name = draw.choice([name[:k] + name[k + 1:], name[:k] + "z" + name[k:], name[:k] + "y" + name[k + 1:]])
    return name


def expected_groups(people) -> dict[str, str]:
    def plain(text):
        bare = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.category(c).startswith("M"))
        return " ".join(bare.split())

    by_day: dict = {}
    for i, dob, first, last in people:
        if dob and (first or "").strip() and (last or "").strip():
            by_day.setdefault(dob, []).append((i, plain(f"{first} {last}")))
    group = {}
    for rows in by_day.values():
        for i, _ in rows:
            group[i] = i
        for k, (i, a) in enumerate(rows):
            for j, b in rows[:k]:
                if group[i] != group[j] and abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2:
                    low, high = sorted((group[i], group[j]))
                    group.update({m: low for m, g in group.items() if g == high})
    sizes: dict = {}
    for g in group.values():
        sizes[g] = sizes.get(g, 0) + 1
    return {i: g for i, g in group.items() if sizes[g] > 1}


def test_no_similar_pair_is_missed_at_any_length(spark):
    draw, names = random.Random(5), set()
    for length in [2, 3, 5, 9, 14, 29, 30, 31, 32, 33, 34, 35, 60, 185]:
        for _ in range(6):
            name = "".join(draw.choice("abcde ") for _ in range(length))
            names |= {name, *[n for n in (edited(name, draw) for _ in range(5)) if len(n) > 1]}
    rows = [(day, n) for day in (1, 2) for n in names] + [(None, "ab"), (1, None)]
    found = similar_names(spark.createDataFrame(rows, "day int, name string"), "day", "name").collect()
    expected = {frozenset((a, b)) for a in names for b in names if a < b and abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2}
    for day in (1, 2):
        assert {frozenset((r["name"], r["other"])) for r in found if r["day"] == day} == expected


def test_duplicates_when_most_people_share_a_birthday(spark):
    draw, day = random.Random(8), dt.date(1990, 1, 1)
    people = []
    for k in range(150):
        first, last = "".join(draw.choice("aeilmnor") for _ in range(5)), "".join(draw.choice("aeilmnor") for _ in range(6))
        people += [(first, last), (edited(first, draw), last or "x")] + [(first.upper(), f" {last} ")] * (k % 3)
    people += [("José", "Peña"), ("jose", "peña"), ("  ", "Peña"), ("Jose", None), (None, "Pena"), ("", "Pena")]
    rows = [(f"p{k:04}", None if k % 40 == 39 else day if k % 5 else dt.date(1991, 1, 1), *n) for k, n in enumerate(people)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "id string, dob date, first_name string, last_name string")
    assert {r["id"]: r["group_id"] for r in person_duplicates(table).collect()} == expected_groups(rows)
    assert person_duplicates(table.limit(0)).count() == 0


def test_duplicates_of_the_stored_people(spark, tiny):
    people = read_source(spark, tiny, "person").select("id", "dob", "first_name", "last_name")
    assert {r["id"]: r["group_id"] for r in person_duplicates(people).collect()} == expected_groups([tuple(r) for r in people.collect()])


def test_crowded_groups_and_others_find_the_same_pairs(spark, monkeypatch):
    draw, names = random.Random(9), set()
    for _ in range(40):
        name = "".join(draw.choice("abcd") for _ in range(draw.randint(2, 36)))
        names |= {name, *[n for n in (edited(name, draw) for _ in range(3)) if len(n) > 1]}
    expected = {frozenset((a, b)) for a in names for b in names if a < b and abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2}
    monkeypatch.setattr("flockstar.operators.similar_names.CROWD", 50)
    rows = [("many", n) for n in names] + [("few", n) for n in sorted(names)[:50]]
    found = similar_names(spark.createDataFrame(rows, "g string, name string"), "g", "name")
    assert {frozenset((r["name"], r["other"])) for r in found.where("g = 'many'").collect()} == expected
    few = {p for p in expected if p <= set(sorted(names)[:50])}
    assert {frozenset((r["name"], r["other"])) for r in found.where("g = 'few'").collect()} == few


def test_keys_of_names_are_never_broadcast(spark):
    names = spark.createDataFrame([(1, "ann lee"), (1, "anne lee")], "day int, name string")
    plan = similar_names(names, "day", "name")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2
