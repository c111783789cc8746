"""Weekly grids kept folded through their windows, on facts made up for these tests."""

import datetime as dt

import pytest

from martforge.operators.series import carry_forward_bounded, rolling_sum
from martforge.operators.weeks import densify_weeks
from martforge.plans import interactions

# Pairs with neighbouring weeks, gaps of every length up to six weeks, and one week only.
WEEKS = {1: [0, 1, 3, 6, 10, 15, 21], 2: [0, 7, 8, 9, 10], 3: [20], 4: [30, 31]}


def sorts_after_unfolding(df) -> int:
    """Sorts that take the rows of the grid, which can be many times the facts."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[: plan.index("Generate")].count("Sort [")


@pytest.fixture
def facts(spark):
    rows = [(user, 9, dt.date(2026, 1, 4) + dt.timedelta(weeks=w), w % 4 + 1) for user, weeks in WEEKS.items() for w in weeks]
    return spark.createDataFrame(rows, "user_id long, object_id long, report_dt date, num_meetings long")


@pytest.mark.parametrize("as_of", [dt.date(2027, 1, 1), dt.date(2026, 5, 26), dt.date(2026, 1, 4)])
def test_carrying_forward_sorts_facts_only_and_gives_the_rows_of_the_whole_grid(spark, facts, monkeypatch, as_of):
    monkeypatch.setattr(interactions, "weekly_meeting_facts", lambda *_: facts)
    found = interactions.carry_forward_meetings(spark, "", as_of)
    grid = interactions.tail_grid(facts, as_of)
    expected = carry_forward_bounded(rolling_sum(grid, ["num_meetings"], names=["sum_num_meetings"]), "sum_num_meetings")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.select(found.columns).collect()), key=str)
    assert dict(found.dtypes) == dict(expected.dtypes)
    assert sorts_after_unfolding(found) == 0


def test_channel_sums_sort_facts_only_and_give_the_rows_of_the_whole_grid(spark, facts, monkeypatch):
    counts = facts.selectExpr("user_id", "object_id", "report_dt", "num_meetings as meetings", "0L as calls", "num_meetings % 2 as chats", "7L as emails")
    monkeypatch.setattr(interactions, "read_interactions", lambda *_: None)
    monkeypatch.setattr(interactions, "channel_facts", lambda _: counts)
    found = interactions.weekly_rolling_channels(spark, "")
    measures = ["meetings", "calls", "chats", "emails"]
    expected = rolling_sum(densify_weeks(counts, measures=measures), measures)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.select(found.columns).collect()), key=str)
    assert sorts_after_unfolding(found) == 0
    assert sorts_after_unfolding(interactions.rolling_meetings(facts)) == 0
