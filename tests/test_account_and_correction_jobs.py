"""Shared accounts and the corrected weekly mart, against their SQL and on rows made up for these tests."""

import datetime as dt

import pytest

from martforge.plans import accounts, corrections
from martforge.sources.schemas import INTERACTIONS
from martforge.sources.tables import column_statistics
from oracle import assert_same_rows

T = dt.datetime


def interactions(spark, values):
    names = INTERACTIONS.names
    return spark.createDataFrame([tuple({"interaction_id": i, "channel": "meeting", "duration_sec": 3_600, **v}.get(n) for n in names) for i, v in enumerate(values)], INTERACTIONS)


@pytest.mark.parametrize("job", [accounts.shared_account_audit, corrections.weekly_mart_corrections])
def test_matches_reference_sql(spark, sf001, odd, job):
    assert assert_same_rows(job(spark, sf001), sf001, job.__name__) > 0
    assert assert_same_rows(job(spark, odd), odd, job.__name__) > 0


def test_only_meetings_at_the_same_moment_count_as_double_booked(spark):
    at = lambda hour, minute=0, day=1: T(2026, 3, day, hour, minute)
    held = [
        (1, 2, at(9), 3_600), (1, 3, at(9), 3_600),  # one meeting with two colleagues
        (4, 1, at(10), 3_600),  # starts as the first one ends
        (1, 5, at(10, 30), 3_600), (1, 6, at(10, 45), 60),  # three at once for a minute
        (7, 7, at(23), 7_200), (7, 8, at(0, 30, 2), 3_600),  # over midnight
        (9, 1, at(12), 0), (9, None, at(12), 60), (9, 8, None, 60), (9, 8, at(12), None),
    ]
    raw = interactions(spark, [dict(user_id=a, object_id=b, started_at=s, duration_sec=d) for a, b, s, d in held])
    found = {r["employee_id"]: tuple(r)[1:] for r in accounts.concurrent_meetings(accounts.attended_meetings(raw.union(raw))).collect()}
    assert set(found) == {1, 2, 3, 4, 5, 6, 7, 8}
    assert found[1] == (4, 3, pytest.approx(30 / 150))
    assert found[2] == (1, 1, 0.0)
    assert found[7] == (2, 2, pytest.approx(30 / 150))
    assert accounts.concurrent_meetings(accounts.attended_meetings(raw.limit(0))).count() == 0


def test_late_meetings_correct_their_weeks_and_no_others(spark, scratch_dir):
    monday = T(2026, 6, 1)
    day = lambda n: monday + dt.timedelta(days=n)
    pair = lambda a, started, loaded: dict(user_id=a, object_id=9, started_at=day(started), loaded_at=day(loaded))
    values = [pair(1, 0, 1), pair(1, 35, 36), pair(2, 1, 2), pair(1, 15, 60), pair(2, 2, 7), pair(3, 3, 500)]
    interactions(spark, values).write.parquet(f"{scratch_dir}/interactions.parquet")
    run = lambda as_of, table: corrections.weekly_mart_corrections(spark, scratch_dir, as_of.date(), table=table)
    files = lambda table: {r[0] for r in spark.table(table).select("_metadata.file_path").distinct().collect()}
    rows = lambda df: {(r["user_id"], (r["calend_dt"] - monday.date()).days): tuple(r)[3:] for r in df.collect()}

    first = rows(run(day(50), "corrections_in_steps"))
    assert first[1, 6] == (1, 1, day(7))
    assert first[1, 13] == (None, 1, day(42)), "the gap appears with the later meeting"
    assert first[2, 6] == (2, 2, day(14)), "loaded at midnight on Monday is too late for that refresh"
    before = files("corrections_in_steps")
    assert rows(run(day(50), "corrections_in_steps")) == first and files("corrections_in_steps") == before

    second = rows(run(day(63), "corrections_in_steps"))
    assert second[1, 20] == (1, 2, day(63)) and second[1, 27] == (None, 2, day(63)) and second[1, 13] == first[1, 13]
    kept = {f for f in before if any(f"calend_dt={(monday + dt.timedelta(days=n)).date()}" in f for n in (6, 13))}
    assert kept and kept <= files("corrections_in_steps"), "weeks without changes aren't written"
    assert rows(run(day(63), "corrections_at_once")) == second
    assert column_statistics(spark, "corrections_in_steps", "num_meetings")["num_nulls"].isdigit()
    with pytest.raises(ValueError):
        run(day(50), "corrections_in_steps")
