"""Refreshing published tables, strict parsing and out-of-order arrivals, with rows made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martforge.functions.dates import TIMESTAMP_TEXT_PATTERN, whole_days_between
from martforge.functions.text import PLAIN_DECIMAL_PATTERN
from martforge.plans import interactions, resumes, reviews
from martforge.sources import tables
from martforge.sources.readers import read_source
from martforge.streaming.interactions import start_interaction_dedup


class Stopped(Exception):
    pass


def stop(*args, **kwargs):
    raise Stopped


@pytest.mark.parametrize("module, job, table, where, last_step", [
    (reviews, "review_mart", "safe_reviews", reviews, "publish_snapshot"),
    (resumes, "resume_filter", "safe_hits", tables, "compute_statistics"),
    (resumes, "search_hits_clean", "safe_clean_hits", tables, "compute_statistics"),
    (resumes, "vacancy_candidates", "safe_candidates", resumes, "candidate_rows"),
    (interactions, "weekly_rolling_mart", "safe_mart", tables, "compute_statistics"),
])
def test_a_stopped_run_leaves_the_published_table(spark, sf001, monkeypatch, module, job, table, where, last_step):
    run = getattr(module, job)
    before = run(spark, sf001, table=table).count()
    monkeypatch.setattr(where, last_step, stop)
    with pytest.raises(Stopped):
        run(spark, sf001, table=table)
    assert spark.table(table).count() == before > 0


def test_a_new_version_takes_the_place_of_a_table(spark, scratch_dir):
    publish = lambda n: tables.publish_table(spark, spark.range(n).selectExpr("id", "id % 2 AS part"), "safe_swap", scratch_dir, "Numbers", {"id": "a number"}, "part")
    assert [publish(n).count() for n in (5, 3)] == [5, 3]
    catalog = {r["column_name"]: tuple(r)[2:] for r in tables.column_catalog(spark, {"t": "safe_swap"}).collect()}
    assert catalog == {"id": ("bigint", "a number", 3, 0), "part": ("bigint", None, 3, 0)}
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("safe_swap_")]


def test_weekly_history_completes_stopped_runs_and_keeps_written_weeks(spark, sf001, monkeypatch):
    run = lambda day: interactions.weekly_rolling_history(spark, sf001, as_of=day, table="safe_history")
    first = run(dt.date(2021, 3, 1))
    files = set(first.inputFiles())
    with monkeypatch.context() as stopping:
        stopping.setattr(interactions, "insert_into", stop)
        with pytest.raises(Stopped):
            run(dt.date(2021, 4, 6))
    after = run(dt.date(2021, 4, 6))
    assert files < set(after.inputFiles()), "weeks of the first run are left as they were"
    written = set(after.inputFiles())
    assert set(run(dt.date(2021, 4, 6)).inputFiles()) == written
    raw = interactions.read_interactions(spark, sf001)
    for monday in (dt.date(2021, 2, 1), dt.date(2021, 4, 5)):
        week = after.where(F.col("calend_dt") == F.lit(monday - dt.timedelta(days=1)))
        expected = interactions.completed_week_totals(raw, monday).select(*week.columns)
        assert week.exceptAll(expected).count() == expected.exceptAll(week).count() == 0 < week.count()
    refreshes = [r["calend_dt"] for r in spark.table("safe_history_refreshes").collect()]
    assert len(refreshes) == len(set(refreshes)) and max(refreshes) == dt.date(2021, 4, 4)


def test_weekly_runs_keep_earlier_weeks(spark, sf001):
    for day in (dt.date(2026, 3, 2), dt.date(2026, 3, 9), dt.date(2026, 3, 9)):
        interactions.weekly_rolling_append(spark, sf001, as_of=day, table="safe_weeks")
    weeks = {r[0] for r in spark.table("safe_weeks").select("calend_dt").distinct().collect()}
    assert weeks == {dt.date(2026, 3, 1), dt.date(2026, 3, 8)}


def test_one_json_object_and_nothing_else(spark):
    texts = {'{"a":1}': True, ' {"a":{"b":[1]}}\n': True, '{"title":"x"} {"title":"y"}': False, '{"title":"x"} junk }': False, '{"a":1},{"b":2}': False, "[1]": False, "{'a':1}": False, '{"a":1,"a":2}': True, '{"a":{"b":1,"b":2}}': True, '{"a":1,"a":2} x': False, '{"a":1,"a":2},{"b":1}': False, '{"a":1,"a":': False}
    rows = spark.createDataFrame([(t,) for t in texts], "payload string").select("payload", F.coalesce(resumes.is_json_object("payload"), F.lit(False)).alias("ok")).collect()
    assert {r["payload"]: r["ok"] for r in rows} == texts


def test_patterns_accept_no_trailing_newline_and_old_dates_do_not_overflow(spark):
    row = spark.sql("SELECT '2024-01-01 10:00:00\n' AS t, '4.37\n' AS d, timestamp_ntz'1900-01-01 00:00:00' AS a, timestamp_ntz'2027-01-01 00:00:00' AS b")
    assert row.select(F.col("t").rlike(TIMESTAMP_TEXT_PATTERN), F.col("d").rlike(PLAIN_DECIMAL_PATTERN), whole_days_between("a", "b")).first()[:] == (False, False, 46386)


def test_arrivals_far_out_of_order_are_kept_and_copies_dropped(spark, sf001, scratch_dir):
    source = read_source(spark, sf001, "interactions").where("started_at is not null").dropDuplicates(["interaction_id"]).orderBy("interaction_id").limit(3).collect()
    schema = read_source(spark, sf001, "interactions").schema
    at = lambda row, day: tuple({**row.asDict(), "loaded_at": day}[c] for c in schema.names)
    june, april = dt.datetime(2026, 6, 1), dt.datetime(2026, 4, 1)
    for delivery in ([at(source[0], june)], [at(source[1], april), at(source[0], june)], [at(source[2], june), at(source[1], april)]):
        spark.createDataFrame(delivery, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        start_interaction_dedup(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/state").awaitTermination()
    found = [r[0] for r in spark.read.parquet(f"{scratch_dir}/out").select("interaction_id").collect()]
    assert sorted(found) == sorted(r["interaction_id"] for r in source)
