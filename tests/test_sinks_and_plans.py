"""Published tables survive reruns, refreshes replace what they should, and plans have the intended shape."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from martforge.plans import interactions, resumes, reviews
from martforge.sources.readers import read_source


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_refresh_replaces_stale_years(spark, sf001):
    root = tempfile.mkdtemp(prefix="martforge-snapshot-")
    responses, courses = read_source(spark, sf001, "responses"), read_source(spark, sf001, "courses")
    old = reviews.review_mart_rows(responses, courses, dt.date(2022, 6, 1), reviews.DEFAULT_LOADED_AT).where(
        F.col("review_year") <= 2022
    )
    reviews.publish_review_mart(spark, old, root, "snapshot_case")
    new = reviews.review_mart_rows(responses, courses, reviews.DEFAULT_AS_OF, reviews.DEFAULT_LOADED_AT).where(
        F.col("review_year") >= 2024
    )
    published = reviews.publish_review_mart(spark, new, root, "snapshot_case", create=False)
    years = {r[0] for r in published.select("review_year").distinct().collect()}
    assert years and min(y for y in years if y is not None) >= 2024
    assert published.exceptAll(new).count() == 0 and new.exceptAll(published).count() == 0
    again = reviews.publish_review_mart(spark, new, root, "snapshot_case", create=False)
    assert again.count() == new.count()


def test_snapshot_check_reports_ok(spark, sf001):
    out = reviews.review_mart_snapshot_check(spark, sf001).collect()
    assert out and all(r["status"] == "ok" for r in out)
    assert all(r["write_jobs"] == 1 for r in out)


def test_snapshot_check_finds_a_stale_mart(spark, sf001):
    reviews.review_mart(spark, sf001, as_of=dt.date(2024, 6, 1), table="stale_reviews")
    out = reviews.review_mart_snapshot_check(spark, sf001, table="stale_reviews", refresh=False).collect()
    assert any(r["status"] != "ok" and r["rows_only_fresh"] > 0 for r in out)


def test_weekly_append_keeps_history_and_is_idempotent(spark, sf001):
    root = tempfile.mkdtemp(prefix="martforge-append-")
    raw = interactions.read_interactions(spark, sf001)
    first = interactions.weekly_rolling_append(spark, sf001, as_of=dt.date(2026, 11, 24), root=root, table="append_case")
    n_first = first.count()
    week2 = interactions.append_completed_week(spark, raw, "append_case", dt.date(2026, 12, 1))
    rows_after = spark.table("append_case").count()
    week2_again = interactions.append_completed_week(spark, raw, "append_case", dt.date(2026, 12, 1))
    assert spark.table("append_case").count() == rows_after == n_first + week2.count()
    assert week2_again.exceptAll(week2).count() == 0
    dates = {r[0] for r in spark.table("append_case").select("calend_dt").distinct().collect()}
    assert dates == {dt.date(2026, 11, 22), dt.date(2026, 11, 29)}


def test_resume_filter_rerun_changes_nothing(spark, sf001):
    root = tempfile.mkdtemp(prefix="martforge-filter-")
    once = resumes.resume_filter(spark, sf001, root=root, table="filter_case")
    rows = sorted(map(tuple, once.collect()), key=str)
    flagged = resumes.routing(resumes.resume_documents(spark, sf001)).where("status = 'flagged'")
    table = spark.table("filter_case")
    again = resumes.filter_hits(table, flagged)
    assert sorted(map(tuple, again.collect()), key=str) == rows


def test_rolling_mart_needs_one_exchange_after_weekly_facts(spark, sf001):
    facts = interactions.weekly_meeting_facts(spark, sf001)
    before = _plan(facts).count("Exchange")
    mart = interactions.rolling_meetings(facts)
    assert _plan(mart).count("Exchange") == before + 1
    assert "BroadcastNestedLoopJoin" not in _plan(mart) and "CartesianProduct" not in _plan(mart)


def test_jobs_have_no_python_evaluation(spark, sf001):
    plans = [
        interactions.carry_forward_meetings(spark, sf001),
        interactions.pair_week_cross_grid(spark, sf001),
        reviews.course_review_branches(spark, sf001),
        resumes.vacancy_english_share(spark, sf001),
        resumes.resume_lang_ngram(spark, sf001),
    ]
    for df in plans:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_resume_jobs_shuffle_no_texts_they_do_not_need(spark, sf001):
    plan = resumes.resume_routing(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert len(grouped) == 1 and "payload" not in grouped[0] and "text" not in grouped[0]
    scans = _plan(resumes.resume_lang_ngram(spark, sf001))
    assert "try_parse_json" not in scans and "payload" not in scans


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = interactions.completed_week_totals(interactions.read_interactions(spark, sf001), dt.date(2026, 12, 1))
    plan = _plan(df)
    pushed = plan.split("PushedFilters: [", 1)[1]
    assert "LessThan(loaded_at,2026-12-01T00:00)" in pushed and "GreaterThanOr" in pushed
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "topic" not in scan and "duration_sec" not in scan


def test_validation_outputs_cover_every_interaction_once(spark, odd):
    root = tempfile.mkdtemp(prefix="martforge-validation-")
    clean = interactions.interaction_validation(spark, odd, root=root)
    quarantine = spark.read.parquet(f"{root}/interaction_quarantine")
    ids = clean.select("interaction_id").unionByName(quarantine.select("interaction_id"))
    raw = read_source(spark, odd, "interactions").select("interaction_id").distinct()
    assert ids.count() == ids.distinct().count() == raw.count()
    assert clean.where("user_id IS NULL OR object_id IS NULL OR started_at IS NULL").count() == 0
    assert {r[0] for r in clean.select("channel").distinct().collect()} <= {"meeting", "call", "chat", "email"}


def test_review_partition_profile_rows_match_the_mart(spark, sf001):
    prof = {r["review_year"]: r for r in reviews.review_mart_partition_profile(spark, sf001).collect()}
    responses, courses = read_source(spark, sf001, "responses"), read_source(spark, sf001, "courses")
    rows = reviews.review_mart_rows(responses, courses, reviews.DEFAULT_AS_OF, reviews.DEFAULT_LOADED_AT)
    expected = {r[0]: r[1] for r in rows.groupBy("review_year").count().collect()}
    assert {k: v["rows"] for k, v in prof.items()} == expected
    assert all(v["files"] >= 1 and v["bytes"] > 0 for v in prof.values())
