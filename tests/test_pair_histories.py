"""Summaries of pairs for the recommendation model, on contacts made up for these tests."""

import datetime as dt
import re

from martforge.plans.recommendations import WINDOWS, pair_histories

AS_OF = dt.date(2026, 10, 5)


def test_summaries_equal_plain_counts_and_need_no_aggregation_by_period(spark):
    # (days before AS_OF of the start and of the loading, channel): borders of windows, late loading, long ago.
    contacts = [(a, a, c) for a in (1, 7, 8, 28, 29, 35, 36, 84, 85, 364, 365, 700, 701, 1500) for c in ("meeting", "chat")]
    contacts += [(60, 3, "meeting"), (90, 40, "call"), (57, 57, " MEETING")]
    at = lambda days: dt.datetime.combine(AS_OF, dt.time(9)) - dt.timedelta(days=days)
    pairs = {1: contacts, 2: contacts[6:9], 3: [(400, 20, "meeting")]}
    rows = [(100 * user + i, user, 9, c, at(age), at(loaded)) for user, own in pairs.items() for i, (age, loaded, c) in enumerate(own)]
    raw = spark.createDataFrame(rows, "interaction_id long, user_id long, object_id long, channel string, started_at timestamp_ntz, loaded_at timestamp_ntz")
    expected = set()
    for user, own in pairs.items():
        for period in range(13):
            moved = [(a - 28 * period, loaded - 28 * period, c.strip().lower() == "meeting") for a, loaded, c in own]
            known = [(a, met) for a, loaded, met in moved if a >= 1 and loaded >= 1]
            if known:
                counts = [sum(a <= days and met == kind for a, met in known) for kind in (True, False) for days in WINDOWS]
                last = min(a for a, _ in known), min((a for a, met in known if met), default=None)
                expected.add((user, 9, period, *counts, *last, int(any(met and -28 < a <= 0 for a, _, met in moved))))
    found = pair_histories(raw, AS_OF)
    assert set(map(tuple, found.collect())) == expected and found.count() == len(expected)
    assert not re.search(r"Aggregate\(keys?=\[[^\]]*period", found._jdf.queryExecution().executedPlan().toString())
