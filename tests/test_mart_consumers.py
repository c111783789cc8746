"""Jobs built on the marts: candidates, recommendations, course descriptions and lateness, with rows made up for these tests."""

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F

from martforge.operators.events import valid_interactions
from martforge.plans import catalog, course_descriptions, interactions, recommendations, resumes
from martforge.sources.schemas import COURSES, INTERACTION_ARRIVALS, INTERACTIONS, RESPONSES, RESUME_PAYLOADS
from martforge.streaming import delivery_latency, late_row_drops, start_first_deliveries, start_lateness_counts

T = dt.datetime


def rows(spark, schema, *values):
    """A table with the given columns filled and all others NULL."""
    return spark.createDataFrame([tuple(v.get(name) for name in schema.names) for v in values], schema)


# ---------------------------------------------------------------------------------------------
# Candidates


def test_candidates_count_every_employed_day_once(spark):
    job = lambda start, end=None, **more: {"start": start, "end": end, **more}
    experience = {
        "overlap": ([job("2020-01-01", "2020-01-11"), job("2020-01-06", "2020-01-21")], 2, 20),
        "nested": ([job("2020-01-01", "2020-02-01"), job("2020-01-10", "2020-01-12"), job("2020-01-20", "2020-02-03")], 3, 33),
        "open": ([job("2025-12-22"), {"start": "2025-12-30"}], 2, 10),
        "apart": ([job("2021-01-01", "2021-01-02"), job("2020-01-01", "2020-01-02")], 2, 2),
        "unreal": ([job("2020-02-30"), job("2020-1-1", "2021-01-01"), job("2020-01-01", ""), job("2020-01-05", "2020-01-05"), job(None, "2020-01-01"), {}], 6, 0),
        "none": (None, 0, 0),
        "empty": ([], 0, 0),
    }
    payloads = [{"fetch_id": i, "resume_id": name, "fetched_at": T(2026, 1, 1, 5), "payload": json.dumps({"title": name, "experience": own})} for i, (name, (own, _, _)) in enumerate(experience.items())]
    payloads += [
        {"fetch_id": 50, "resume_id": "broken", "fetched_at": T(2026, 1, 2), "payload": '{"title": "cut'},
        {"fetch_id": 51, "resume_id": "broken", "fetched_at": T(2026, 1, 1), "payload": "{}"},
        {"fetch_id": 52, "resume_id": "bare", "fetched_at": T(2026, 1, 1), "payload": "{}"},
        {"fetch_id": 53, "resume_id": "twice", "fetched_at": T(2026, 1, 1), "payload": '{"title": "a", "title": "b"}'},
    ]
    fetches = resumes.parse_documents(rows(spark, RESUME_PAYLOADS, *payloads)).withColumn("status", F.when(F.col("well_formed"), "ok").otherwise("error"))
    found = [(1003, name) for name in [*experience, "broken", "bare", "twice", "unknown"]] + [(None, "open"), (None, "open"), (1004, "open")]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in resumes.candidate_rows(spark.createDataFrame(found, "vacancy_code bigint, resume_id string"), fetches).collect()}
    assert set(got) == set(found)
    for name, (_, jobs, days) in experience.items():
        assert got[1003, name] == ("ok", name, jobs, days)
    assert got[None, "open"] == got[1004, "open"] == got[1003, "open"]
    assert got[1003, "broken"] == ("error", None, None, None) and got[1003, "unknown"] == ("missing", None, None, None)
    assert got[1003, "bare"] == ("ok", None, 0, 0) and got[1003, "twice"] == ("ok", "b", 0, 0)


def test_candidates_cover_the_cleaned_search_results(spark, sf001):
    got = resumes.vacancy_candidates(spark, sf001)
    expected = spark.table("vacancy_candidates_hits").select("vacancy_code", "resume_id").distinct()
    keys = got.select("vacancy_code", "resume_id")
    assert keys.exceptAll(expected).count() == expected.exceptAll(keys).count() == 0 < got.count()


# ---------------------------------------------------------------------------------------------
# Recommendations


def test_recommendations_find_the_pairs_that_meet(spark, sf001):
    day = recommendations.DEFAULT_AS_OF
    scores = recommendations.contact_recommendations(spark, sf001).toPandas()
    assert scores.meet_score.between(0, 1).all() and not scores.duplicated(["user_id", "object_id"]).any()
    ordered = scores.sort_values(["user_id", "meet_score", "object_id"], ascending=[True, False, True])
    assert (ordered.position == ordered.groupby("user_id").cumcount() + 1).all()

    at = lambda days: F.lit(dt.datetime.combine(day + dt.timedelta(days=days), dt.time()))
    valid = valid_interactions(interactions.read_interactions(spark, sf001), columns=("loaded_at",))
    past = valid.where((F.col("started_at") < at(0)) & (F.col("loaded_at") < at(0)))
    assert past.select("user_id", "object_id").distinct().count() == len(scores)
    recent = past.groupBy("user_id", "object_id").agg(F.max("started_at").alias("last")).where(F.col("last") >= at(-84)).drop("last")
    met = valid.where((F.col("channel") == "meeting") & (F.col("started_at") >= at(0)) & (F.col("started_at") < at(28)))
    judged = recent.join(met.select("user_id", "object_id").distinct().withColumn("met", F.lit(True)), ["user_id", "object_id"], "left").toPandas()
    judged = judged.merge(scores, on=["user_id", "object_id"])
    place, hit = judged.meet_score.rank().to_numpy(), judged.met.notna().to_numpy()
    area = (place[hit].sum() - hit.sum() * (hit.sum() + 1) / 2) / (hit.sum() * (~hit).sum())
    assert hit.sum() >= 50 and area >= 0.65


def test_later_rows_do_not_change_recommendations(spark, sf001, scratch_dir):
    midnight = F.lit(dt.datetime.combine(recommendations.DEFAULT_AS_OF, dt.time()))
    known = interactions.read_interactions(spark, sf001).where((F.col("started_at") < midnight) & (F.col("loaded_at") < midnight))
    known.write.parquet(f"{scratch_dir}/interactions.parquet")
    key = ["user_id", "object_id"]
    whole, cut = (recommendations.contact_recommendations(spark, d).toPandas().sort_values(key) for d in (sf001, scratch_dir))
    assert (whole[key].to_numpy() == cut[key].to_numpy()).all()
    assert np.abs(whole.meet_score.to_numpy() - cut.meet_score.to_numpy()).max() < 1e-4


def test_recommendations_without_known_outcomes(spark, scratch_dir):
    one = {"interaction_id": 1, "user_id": 1, "object_id": 2, "channel": "call", "started_at": T(2026, 10, 4), "loaded_at": T(2026, 10, 4)}
    rows(spark, INTERACTIONS, one).write.parquet(f"{scratch_dir}/interactions.parquet")
    assert [tuple(r) for r in recommendations.contact_recommendations(spark, scratch_dir).collect()] == [(1, 2, 0.0, 1)]


# ---------------------------------------------------------------------------------------------
# Course descriptions

AS_OF = dt.date(2026, 12, 1)


def review(number, course, date, **more):
    return {"response_id": number, "object_id": course, "response_date": date, "comment": f"{number} " + "long enough " * 5, **more}


def ten(first, course, date):
    return [review(first + i, course, date) for i in range(10)]


def test_description_records_hold_tags_scores_and_texts(spark):
    own = ten(100, 7, "2026-11-20 10:00:00")
    own[0] |= {"positive_tags": "b, a,b,, a ,A", "negative_tags": " , ", "general_impression": 5}
    own[1] |= {"positive_tags": "\tb,a", "general_impression": 2}
    own[2] |= {"response_date": None}
    own[3] |= {"response_date": "2026-11-21 00:00:00", "positive_tags": "z"}
    responses = rows(spark, RESPONSES, *own, own[0], own[0], *ten(300, 8, "2026-11-20 10:00:00"))
    courses = rows(spark, COURSES, {"object_id": 7, "rating": "1"}, {"object_id": 7, "rating": "2"})
    found = course_descriptions.description_records(course_descriptions.catalogued_selection(responses, courses, AS_OF)).collect()
    assert [r["course_id"] for r in found] == [7], "course 8 is in no catalog"
    record = found[0]
    assert [tuple(t) for t in record["positive_tags"]] == [("a", 2), ("\tb", 1), ("A", 1), ("b", 1), ("z", 1)]
    # The review without a time isn't recent, and the course has enough recent ones.
    assert record["reviews"] == 9 and record["negative_tags"] == [] and record["avg_impression"] == 3.5 and record["avg_applicability"] is None
    assert [int(t.split()[0]) for t in record["texts"]] == [103, 109, 108, 107, 106, 105, 104, 101, 100]


def test_selection_changes_have_every_status(spark):
    responses = rows(
        spark, RESPONSES,
        *ten(0, 1, "2026-10-05 10:00:00"),
        *ten(100, 2, "2026-10-05 10:00:00"), review(110, 2, "2026-11-15 10:00:00"), review(111, 2, "2026-12-01 00:00:00"),
        *ten(200, 3, "2026-11-15 10:00:00"),
        # Undated reviews rank first, so that recent ones stay out once they are enough to count.
        *[review(1_000 + i, 4, None) for i in range(500)], *ten(400, 4, "2026-10-05 10:00:00")[1:], review(400, 4, "2026-11-15 10:00:00"),
        *ten(300, 5, "2026-10-05 10:00:00"),
    )
    courses = rows(spark, COURSES, *[{"object_id": i} for i in (1, 2, 3, 4)])
    found = {r["course_id"]: tuple(r)[1:] for r in course_descriptions.selection_changes(responses, courses, AS_OF).collect()}
    assert found == {1: (10, 0, 0, "same"), 2: (10, 1, 0, "changed"), 3: (0, 10, 0, "new"), 4: (0, 0, 500, "gone")}


def test_months_before_short_ones():
    assert course_descriptions.month_before(dt.date(2026, 3, 31)) == dt.date(2026, 2, 28)
    assert course_descriptions.month_before(dt.date(2026, 1, 1)) == dt.date(2025, 12, 1)


# ---------------------------------------------------------------------------------------------
# Column catalog


# ---------------------------------------------------------------------------------------------
# Lateness of the log


def meeting(number, user, started, loaded, channel="meeting"):
    return {"interaction_id": number, "user_id": user, "object_id": 2, "channel": channel, "started_at": started, "loaded_at": loaded}


LOG = [
    meeting(1, 1, T(2026, 3, 2, 9), T(2026, 3, 3)),
    meeting(2, 1, T(2026, 3, 4, 9), T(2026, 3, 16), " Meeting"),
    meeting(3, 3, T(2026, 3, 8, 9), T(2026, 3, 15)),
    meeting(4, None, T(2026, 3, 8, 9), T(2026, 3, 15)),
    meeting(5, 1, T(2026, 3, 4, 9), T(2026, 3, 4), "call"),
    meeting(6, 1, T(2099, 3, 4, 9), T(2026, 3, 4)),
]


def test_limits_count_late_meetings_across_restarts(spark, scratch_dir):
    start = lambda: start_lateness_counts(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/state", limits=(0, 7)).awaitTermination()
    for number, delivery in enumerate([[LOG[0], LOG[5]], [LOG[0], LOG[4]], LOG[1:5] + [LOG[2]]]):
        rows(spark, INTERACTIONS, *delivery).write.parquet(f"{scratch_dir}/in/{number}")
        start()
    start()
    found = sorted(map(tuple, late_row_drops(spark, f"{scratch_dir}/out", limits=(0, 7)).collect()))
    week, future = dt.date(2026, 3, 8), dt.date(2099, 3, 8)
    assert found == [(0, week, 3, 2), (0, future, 1, 0), (7, week, 3, 1), (7, future, 1, 0)]


def test_each_delivery_reports_only_its_new_meetings(spark, scratch_dir):
    days = [T(2026, 3, 9, 4), T(2026, 3, 16, 4), T(2026, 3, 23, 4), T(2026, 3, 30, 4)]
    came = [(days[0], [1, 6]), (days[1], [1, 2, 3, 4, 99]), (days[2], [1, 2]), (days[3], [5])]
    start = lambda: start_first_deliveries(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/state").awaitTermination()
    for number, deliveries in enumerate([came[:1], came[1:3], came[3:]]):
        arrivals = [{"arrival_id": i, "interaction_id": i, "delivered_at": day} for day, ids in deliveries for i in ids]
        rows(spark, INTERACTION_ARRIVALS, *arrivals).write.parquet(f"{scratch_dir}/in/{number}")
        start()
    start()
    found = sorted(map(tuple, delivery_latency(spark, f"{scratch_dir}/out", rows(spark, INTERACTIONS, *LOG, LOG[0])).collect()))
    week = dt.date(2026, 3, 8)
    assert found == [(days[0], 2, week, 1), (days[1], 2, week, 8), (days[2], 0, None, None), (days[3], 0, None, None)]
