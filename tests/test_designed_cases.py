"""Designed cases built from small rows, one per rule of the marts."""

import datetime as dt

from pyspark.sql import functions as F

from martforge.functions.dates import iso_week, last_completed_week, ordinal_week, parse_timestamp_text, week_end
from martforge.functions.text import char_length, is_blank, join_nonempty, plain_decimal
from martforge.operators.joins import scoped_anti_join
from martforge.operators.series import carry_forward_bounded, rolling_sum, running_fill
from martforge.operators.weeks import densify_weeks
from martforge.plans.interactions import last_sunday_before, rolling_meetings, tail_grid

D = dt.date


def sundays(start, n):
    return [start + dt.timedelta(days=7 * i) for i in range(n)]


def test_week_end_and_numbers(spark):
    days = [D(2025, 9, 1), D(2025, 9, 6), D(2025, 9, 7), D(2025, 9, 8), D(2026, 12, 31), D(2020, 12, 27)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(week_end("d").alias("w"), iso_week(week_end("d")).alias("iso"), ordinal_week(week_end("d")).alias("n")).collect()
    assert [r["w"] for r in got] == [D(2025, 9, 7), D(2025, 9, 7), D(2025, 9, 7), D(2025, 9, 14), D(2027, 1, 3), D(2020, 12, 27)]
    assert got[2]["iso"] == 36
    assert got[5]["n"] == 0 and got[4]["n"] == 314 and spark.range(1).select(ordinal_week(F.lit(D(2021, 1, 3)))).first()[0] == 1


def test_last_completed_week(spark):
    # A run on 2025-11-03 (Monday) closes the week ending 11-02; a Sunday run does not close its own week.
    assert last_sunday_before(D(2025, 11, 3)) == D(2025, 11, 2)
    assert last_sunday_before(D(2025, 11, 2)) == D(2025, 10, 26)
    got = spark.range(1).select(last_completed_week(F.lit(D(2025, 11, 3))), last_completed_week(F.lit(D(2025, 11, 2)))).first()
    assert tuple(got) == (D(2025, 11, 2), D(2025, 10, 26))


def test_published_rolling_sum_example(spark):
    weeks = sundays(D(2025, 9, 7), 9)
    counts = [3, 1, None, 2, None, None, 4, None, 3]
    facts = spark.createDataFrame(
        [(1, 2, w, c) for w, c in zip(weeks, counts) if c is not None],
        "user_id long, object_id long, report_dt date, num_meetings long",
    )
    out = rolling_meetings(facts).orderBy("calend_dt").collect()
    assert [r["calend_dt"] for r in out] == weeks
    assert [r["num_meetings"] for r in out] == counts
    assert [r["sum_num_meetings"] for r in out] == [3, 4, 4, 6, 3, 2, 6, 4, 7]


def test_empty_weeks_sum_to_null_and_single_row_pairs(spark):
    # Made-up pairs: (1, 1) has four empty weeks in a row across a year end, (2, 2) one fact week.
    facts = spark.createDataFrame(
        [(1, 1, D(2025, 12, 14), 1), (1, 1, D(2026, 1, 18), 2), (2, 2, D(2025, 12, 28), 5)],
        "user_id long, object_id long, report_dt date, num_meetings long",
    )
    out = {(r["user_id"], r["calend_dt"]): r for r in rolling_meetings(facts).collect()}
    assert len([k for k in out if k[0] == 1]) == 6
    assert out[(1, D(2026, 1, 11))]["sum_num_meetings"] is None
    assert out[(1, D(2026, 1, 4))]["sum_num_meetings"] == 1
    assert [k for k in out if k[0] == 2] == [(2, D(2025, 12, 28))]
    assert spark.createDataFrame([], facts.schema).transform(rolling_meetings).count() == 0


def test_tail_grid_caps(spark):
    facts = spark.createDataFrame([(1, 2, D(2025, 9, 7), 1)], "user_id long, object_id long, report_dt date, num_meetings long")
    assert tail_grid(facts, D(2025, 12, 1)).count() == 5
    assert tail_grid(facts, D(2025, 9, 22)).count() == 3
    assert tail_grid(facts, D(2025, 9, 1)).count() == 0


def test_carry_forward_islands(spark):
    weeks = sundays(D(2025, 1, 5), 8)
    measure = [2, 3, None, None, None, None, None, 1]
    grid = spark.createDataFrame(
        [(1, 2, w, w if m is not None else None, m) for w, m in zip(weeks, measure)],
        "user_id long, object_id long, calend_dt date, report_dt date, num_meetings long",
    )
    rolled = rolling_sum(grid, ["num_meetings"], names=["sum_num_meetings"])
    out = carry_forward_bounded(rolled, "sum_num_meetings").orderBy("calend_dt").collect()
    assert [r["sum_num_meetings"] for r in out] == [2, 5, 5, 5, 3, None, None, 1]
    assert [r["island"] for r in out] == [1, 2, 2, 2, 2, 2, 2, 3]
    assert [r["rn"] for r in out] == [1, 1, 2, 3, 4, 5, 6, 1]
    assert [r["carried_value"] for r in out] == [2, 5, 5, 5, 5, 5, None, 1]
    assert out[6]["carried_anchor_dt"] is None and out[5]["carried_anchor_dt"] == weeks[1]


def test_last_call_modes(spark):
    # Calls move earlier in the last week, where the two modes differ.
    rows = [
        (1, 2, D(2025, 9, 7), None),
        (1, 2, D(2025, 9, 14), dt.datetime(2025, 9, 10, 18)),
        (1, 2, D(2025, 9, 21), None),
        (1, 2, D(2025, 9, 28), dt.datetime(2025, 9, 1, 9)),
    ]
    df = spark.createDataFrame(rows, "user_id long, object_id long, report_dt date, max_call_dttm timestamp_ntz")
    df = running_fill(df, "max_call_dttm", mode="max", name="a")
    df = running_fill(df, "max_call_dttm", mode="last", name="b")
    out = df.select("report_dt", F.datediff("report_dt", F.to_date("a")).alias("da"), F.datediff("report_dt", F.to_date("b")).alias("db")).orderBy("report_dt").collect()
    assert [r["da"] for r in out] == [None, 4, 11, 18]
    assert [r["db"] for r in out] == [None, 4, 11, 27]


def test_strict_timestamps_and_decimals(spark):
    texts = ["2024-02-29 23:59:59", "2024-02-31 10:00:00", "0000-00-00 00:00:00", "", "31.02.2024 10:00", "н/д",
             "2024-13-01 00:00:00", "2024-01-01 24:00:00", " 2024-01-01 10:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp_text("t")).collect()]
    assert got[0] == dt.datetime(2024, 2, 29, 23, 59, 59) and all(v is None for v in got[1:])
    ratings = ["4.37", "4,37", "нет оценки", None, "5", "-1.5", " 4.1", "4."]
    df = spark.createDataFrame([(r,) for r in ratings], "r string")
    got = [r[0] for r in df.select(plain_decimal("r")).collect()]
    assert [str(v) if v is not None else None for v in got] == ["4.370000", None, None, None, "5.000000", "-1.500000", None, None]


def test_text_helpers(spark):
    # Made-up texts: Cyrillic with a newline and an emoji count one per code point.
    df = spark.createDataFrame([("абв\n🙂",), ("\t\n ",), ("",), (None,)], "t string")
    out = df.select(char_length("t").alias("n"), is_blank("t").alias("b")).collect()
    assert [r["n"] for r in out] == [5, 3, 0, None]
    assert [r["b"] for r in out] == [False, True, True, True]
    parts = spark.createDataFrame([(["a", None, "", "b"],), (None,)], "p array<string>")
    assert [r[0] for r in parts.select(join_nonempty(F.col("p"))).collect()] == ["a b", ""]


def test_scoped_anti_join_published_example(spark):
    hits = spark.createDataFrame(
        [("66", 10012), ("66", 1008), ("67", 1003), ("68", 1004), ("69", 1009), ("66", None), (None, 1003)],
        "resume_id string, vacancy_code long",
    )
    flagged = spark.createDataFrame([("66",), ("67",), ("69",)], "resume_id string")
    kept = sorted(scoped_anti_join(hits, flagged, "resume_id", "vacancy_code", (1003, 1004, 10012)).collect(), key=str)
    assert sorted(map(tuple, kept), key=str) == sorted([("66", 1008), ("68", 1004), ("69", 1009), ("66", None), (None, 1003)], key=str)


def test_dense_grid_equals_bounds_range_join(spark, sf001):
    from martforge.plans.interactions import weekly_meeting_facts

    facts = weekly_meeting_facts(spark, sf001)
    dense = densify_weeks(facts, measures=["num_meetings"])
    bounds = facts.groupBy("user_id", "object_id").agg(F.min("report_dt").alias("lo"), F.max("report_dt").alias("hi"))
    span = facts.agg(F.min("report_dt"), F.max("report_dt")).first()
    calendar = spark.createDataFrame([(d,) for d in sundays(span[0], (span[1] - span[0]).days // 7 + 1)], "calend_dt date")
    grid = bounds.join(F.broadcast(calendar), F.col("calend_dt").between(F.col("lo"), F.col("hi")))
    brute = grid.join(
        facts.withColumnRenamed("report_dt", "calend_dt"), ["user_id", "object_id", "calend_dt"], "left"
    ).select("user_id", "object_id", "calend_dt", "num_meetings")
    from collections import Counter

    assert Counter(map(tuple, dense.collect())) == Counter(map(tuple, brute.collect()))


def test_attach_calendar_equals_range_condition(spark):
    from martforge.operators.weeks import attach_calendar

    bounds = spark.createDataFrame(
        [(1, 2, D(2025, 9, 7), D(2025, 9, 28)), (3, 4, D(2025, 12, 28), D(2025, 12, 28)), (5, 6, D(2026, 1, 4), D(2025, 1, 4))],
        "user_id long, object_id long, min_dt date, max_dt date",
    )
    calendar = spark.createDataFrame([(d, i) for i, d in enumerate(sundays(D(2025, 8, 31), 20))], "calend_dt date, week_num int")
    got = sorted(map(tuple, attach_calendar(bounds, calendar).select("user_id", "calend_dt", "week_num").collect()))
    assert got == [(1, D(2025, 9, 7), 1), (1, D(2025, 9, 14), 2), (1, D(2025, 9, 21), 3), (1, D(2025, 9, 28), 4), (3, D(2025, 12, 28), 17)]


def test_owner_id_must_be_an_integer(spark):
    import pytest

    from martforge.plans.resumes import clean_hits
    from martforge.sources.schemas import SEARCH_HITS

    # Made-up hits: the second owner id is not a number, which must stop the load.
    ok = spark.createDataFrame([("1", "42", "u", None, 1003, "new", 1), ("1", "42", "u", None, 1003, "new", 1)], SEARCH_HITS)
    assert [r["owner_id"] for r in clean_hits(ok).collect()] == [42]
    bad = spark.createDataFrame([("1", "42", "u", None, 1003, "new", 1), ("2", "4x2", "u", None, 1003, "new", 1)], SEARCH_HITS)
    with pytest.raises(Exception, match="owner_id is not an integer"):
        clean_hits(bad).collect()
