"""Column functions on small, hand-worked inputs built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flockstar.functions import dates, flags, synthetic, text

D = dt.date


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_age_and_band_limits(spark):
    born = [D(2009, 10, 23), D(2009, 10, 22), D(2005, 10, 23), D(2005, 10, 22), D(1981, 10, 23),
            D(1981, 10, 22), D(1957, 10, 23), D(1957, 10, 22)]
    df = spark.createDataFrame([(b,) for b in born], "dob date")
    age = dates.age_years(F.col("dob"), "2022-10-22")
    got = [(r[0], r[1]) for r in df.select(age, flags.age_band(age)).collect()]
    assert got == [(12, "1 - 12"), (13, "13 - 16"), (16, "13 - 16"), (17, "17 - 40"), (40, "17 - 40"),
                   (41, "41 - 64"), (64, "41 - 64"), (65, "65+")]


def test_band_edges_and_kid_class(spark):
    df = spark.createDataFrame([(D(2022, 3, 1), "Grade 1"), (D(2023, 1, 1), "Grade 2"), (None, "Grade 3"),
                                (D(1990, 1, 1), "Grade 4"), (D(2015, 1, 1), None)], "dob date, grade string")
    band = flags.age_band(dates.age_years(F.col("dob"), "2022-10-22"))
    got = [tuple(r) for r in df.select(band, flags.kid_class(band, F.col("grade"))).collect()]
    assert got == [("1 - 12", "Grade 1"), (None, "Not a Kid"), (None, "Not a Kid"),
                   ("17 - 40", "Not a Kid"), ("1 - 12", None)]


def test_leap_day_birthday(spark):
    df = spark.createDataFrame([(D(2000, 2, 29),)], "dob date")
    got = df.select(dates.age_years(F.col("dob"), "2023-02-28"), dates.age_years(F.col("dob"), "2023-03-01"),
                    dates.age_years(F.col("dob"), "2024-02-29")).first()
    assert tuple(got) == (22, 23, 24)


def test_tenure_days(spark):
    got = _one(spark, [(D(2021, 10, 23),), (D(2021, 10, 22),), (D(2018, 10, 22),), (D(2023, 1, 1),), (None,)],
               "j date", dates.tenure_days(F.col("j"), "2022-10-22"))
    assert got == [0, 365, 1460, -365, None]


def test_full_name(spark):
    # Made-up names for the test.
    got = _one(spark, [("Ann", "Lee"), ("Ann", None), (" Ann", ""), (None, "Lee")], "f string, l string",
               text.full_name(F.col("f"), F.col("l")))
    assert got == ["Ann Lee", None, " Ann ", None]


def test_title_case(spark):
    got = _one(spark, [("fEMALE",), ("non-binary",), (None,), (" Female",), ("",), ("MALE",), ("o'neil x2y",),
                       ("émile",)], "g string", text.title_case(F.col("g")))
    assert got == ["Female", "Non-Binary", None, " Female", "", "Male", "O'Neil X2Y", "Émile"]


def test_parse_iso_date(spark):
    got = _one(spark, [("2015-06-07",), ("",), ("Null",), ("12/03/2011",), ("2019-13-40",), (None,),
                       (" 2015-06-07 ",), ("2019-02-29",), ("2020-02-29",)], "b string",
               dates.parse_iso_date(F.col("b")))
    assert got == [D(2015, 6, 7), None, None, None, None, None, D(2015, 6, 7), None, D(2020, 2, 29)]


def test_duration_hours(spark):
    rows = [(dt.datetime(2022, 1, 1, 0, 0), dt.datetime(2022, 1, 1, 1, 30)),
            (dt.datetime(2022, 1, 1, 0, 0), None),
            (dt.datetime(2022, 1, 1, 2, 0), dt.datetime(2022, 1, 1, 1, 45)),
            (dt.datetime(2022, 1, 1, 0, 0, 0), dt.datetime(2022, 1, 1, 0, 0, 0, 36))]
    got = _one(spark, rows, "s timestamp, e timestamp", dates.duration_hours(F.col("s"), F.col("e")))
    assert got[:3] == [1.5, None, -0.25]
    assert abs(got[3] - 1e-8) < 1e-15


def test_date_key(spark):
    assert _one(spark, [(D(2022, 10, 22),), (None,)], "d date", dates.date_key(F.col("d"))) == [20221022, None]


def test_flags(spark):
    bapt = _one(spark, [("",), ("Null",), (None,), ("2015-06-07",), ("null",), ("12/03/2011",)], "b string",
                flags.baptism_flag(F.col("b")))
    assert bapt == [False, False, False, True, True, True]
    vol = _one(spark, [("",), ("Null",), (None,), ("false",), ("Usher",), ("False",)], "v string",
               flags.volunteer_flag(F.col("v")))
    assert vol == [False, False, False, False, True, True]


def test_rounded_amount_halves_to_even(spark):
    got = _one(spark, [(2500,), (3500,), (329999,), (330000 + 2500,)], "h bigint",
               synthetic.rounded_amount(F.col("h")))
    assert got == [2000, 4000, 330000, 2000]


def test_draws_are_repeatable_and_distributed(spark):
    n = 40000
    keys = spark.range(n).select(F.concat(F.lit("k-"), F.col("id").cast("string")).alias("id"))
    def draws(df):
        return df.select("id", synthetic.weighted_choice(synthetic.keyed_draw(F.col("id"), "t")).alias("t"),
                         synthetic.uniform_int(synthetic.keyed_draw(F.col("id"), "s")).alias("s"),
                         synthetic.rounded_amount(synthetic.keyed_draw(F.col("id"), "a")).alias("a"))
    one = {r.id: (r.t, r.s, r.a) for r in draws(keys.repartition(7)).collect()}
    two = {r.id: (r.t, r.s, r.a) for r in draws(keys.coalesce(1)).collect()}
    assert one == two
    shares = {}
    for t, _, _ in one.values():
        shares[t] = shares.get(t, 0) + 1
    for value, weight in zip([0, 2, 3, 5, 8], [8, 5, 3, 2, 1]):
        p = weight / 19
        assert abs(shares[value] / n - p) <= 4 * (p * (1 - p) / n) ** 0.5 + 0.01
    for v in range(10):
        share = sum(1 for _, s, _ in one.values() if s == v) / n
        assert abs(share - 0.1) <= 4 * (0.09 / n) ** 0.5 + 0.01
    mean = sum(a for _, _, a in one.values()) / n
    assert abs(mean - 165000) <= 4 * 95300 / n ** 0.5 + 1000
    assert all(a % 1000 == 0 and 0 <= a <= 330000 for _, _, a in one.values())


def test_calendar_examples(spark):
    from flockstar.operators.calendar import calendar
    cal = calendar(spark, "2020-01-01", "2099-12-31")
    assert cal.count() == 29220
    assert cal.where("weekend_indr").count() == 8348
    rows = {r.date_actual: r for r in cal.where(
        "date_actual in ('2020-01-01','2020-02-29','2021-01-03','2024-12-30','2099-12-31')").collect()}
    expected = {
        D(2020, 1, 1): (1577836800, "1st", 1, 1, "2020-W01-3", D(2019, 12, 30), D(2020, 3, 31)),
        D(2020, 2, 29): (1582934400, "29th", 60, 5, "2020-W09-6", D(2020, 2, 24), D(2020, 3, 31)),
        D(2021, 1, 3): (1609632000, "3rd", 3, 1, "2020-W53-7", D(2020, 12, 28), D(2021, 3, 31)),
        D(2024, 12, 30): (1735516800, "30th", 91, 5, "2025-W01-1", D(2024, 12, 30), D(2024, 12, 31)),
        D(2099, 12, 31): (4102358400, "31st", 92, 5, "2099-W53-4", D(2099, 12, 28), D(2099, 12, 31)),
    }
    for day, want in expected.items():
        r = rows[day]
        assert (r.epoch, r.day_suffix, r.day_of_quarter, r.week_of_month, r.week_of_year_iso,
                r.first_day_of_week, r.last_day_of_quarter) == want


def test_short_ids_are_equal_only_where_the_texts_are(spark):
    uuid = "1479ebb3-6099-4bd2-be02-4402d1480eba"
    plain = "sixteen letters!"
    as_uuid = "-".join([(h := plain.encode().hex())[:8], h[8:12], h[12:16], h[16:20], h[20:]])  # its 16 bytes are those of the plain text
    texts = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), plain, as_uuid, "", "7", "é", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1).select(text.short_id(F.col("t"))).collect()]
    assert got[0] == bytes.fromhex(uuid.replace("-", "")) and got[-1] is None
    assert len({bytes(g) for g in got[:-1]}) == len(texts) - 1
