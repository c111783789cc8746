"""Stream jobs over small deliveries the tests write: copies across batches, restarts, lateness."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from martforge.plans.interactions import meeting_facts
from martforge.plans.resumes import clean_hits, filter_hits
from martforge.sources.schemas import INTERACTIONS, SEARCH_HITS
from martforge.streaming import (
    start_closed_week_counts,
    start_interaction_dedup,
    start_search_hit_filter,
    start_weekly_meeting_counts,
)
from martforge.streaming.interactions import create_weekly_counts_table

T = dt.datetime


def _event(i, user, obj, channel, started, loaded):
    return (i, user, obj, channel, started, 600, None, loaded)


# Made-up interaction deliveries: the second repeats event 2 (a re-delivery), brings a meeting
# that happened long before it was loaded, and rows with missing ids.
FIRST = [
    _event(1, 10, 20, "meeting", T(2025, 9, 1, 10), T(2025, 9, 2)),
    _event(2, 10, 20, " MEETING", T(2025, 9, 2, 10), T(2025, 9, 3)),
    _event(3, 10, 20, "call", T(2025, 9, 3, 10), T(2025, 9, 4)),
    _event(4, 11, 20, "Meeting", T(2025, 9, 8, 10), T(2025, 9, 9)),
]
SECOND = [
    _event(2, 10, 20, " MEETING", T(2025, 9, 2, 10), T(2025, 9, 3)),
    _event(5, 10, 20, "meeting", T(2025, 6, 2, 10), T(2025, 9, 5)),
    _event(6, None, 20, "meeting", T(2025, 9, 9, 10), T(2025, 9, 10)),
    _event(7, 12, 21, "meeting", T(2025, 12, 1, 10), T(2025, 12, 2)),
]


def _deliver(spark, landing, k, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/delivery-{k}")


def _run(query):
    query.awaitTermination()


def test_dedup_landing_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="martforge-stream-")
    _deliver(spark, f"{root}/in", 0, FIRST, INTERACTIONS)
    _run(start_interaction_dedup(spark, f"{root}/in", f"{root}/out", f"{root}/ck"))
    _deliver(spark, f"{root}/in", 1, SECOND, INTERACTIONS)
    _run(start_interaction_dedup(spark, f"{root}/in", f"{root}/out", f"{root}/ck"))
    _run(start_interaction_dedup(spark, f"{root}/in", f"{root}/out", f"{root}/ck"))
    ids = sorted(r[0] for r in spark.read.schema(INTERACTIONS).parquet(f"{root}/out").select("interaction_id").collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7]


def test_weekly_counts_table_equals_batch_facts(spark):
    root = tempfile.mkdtemp(prefix="martforge-stream-")
    create_weekly_counts_table(spark, "stream_counts_case", f"{root}/table")
    for k, rows in enumerate((FIRST, SECOND)):
        _deliver(spark, f"{root}/in", k, rows, INTERACTIONS)
        _run(start_weekly_meeting_counts(spark, f"{root}/in", "stream_counts_case", f"{root}/ck", f"{root}/stage"))
    got = sorted(map(tuple, spark.table("stream_counts_case").select("user_id", "object_id", "report_dt", "num_meetings").collect()))
    batch = meeting_facts(spark.createDataFrame(FIRST + SECOND, INTERACTIONS))
    assert got == sorted(map(tuple, batch.select("user_id", "object_id", "report_dt", "num_meetings").collect()))
    assert (10, 20, dt.date(2025, 9, 7), 2) in got and (10, 20, dt.date(2025, 6, 8), 1) in got


def test_closed_weeks_drop_rows_for_closed_state(spark):
    root = tempfile.mkdtemp(prefix="martforge-stream-")
    for k, rows in enumerate((FIRST, SECOND)):
        _deliver(spark, f"{root}/in", k, rows, INTERACTIONS)
        _run(start_closed_week_counts(spark, f"{root}/in", f"{root}/out", f"{root}/ck", lateness="14 days"))
    got = {(r[0], r[1], r[2]): r[3] for r in spark.read.parquet(f"{root}/out").collect()}
    # The June meeting arrives after its week was closed and is dropped; September weeks close
    # once the December meeting moves the watermark, which itself stays open.
    assert got == {(10, 20, dt.date(2025, 9, 7)): 2, (11, 20, dt.date(2025, 9, 14)): 1}


def test_streamed_hit_filter_equals_batch_filter(spark):
    root = tempfile.mkdtemp(prefix="martforge-stream-")
    # Made-up search hits: a duplicate across deliveries, a NULL code, flagged and other resumes.
    def hit(r, code, status="new"):
        return (r, "42", f"u/{r}", None, code, status, 1)

    first = [hit("66", 10012), hit("66", 1008), hit("67", 1003)]
    second = [hit("66", 1008), hit("68", 1004), hit("69", None), hit("67", 1003, "seen")]
    flagged = spark.createDataFrame([("66",), ("67",), ("69",)], "resume_id string")
    for k, rows in enumerate((first, second)):
        _deliver(spark, f"{root}/in", k, rows, SEARCH_HITS)
        _run(start_search_hit_filter(spark, f"{root}/in", flagged, f"{root}/out", f"{root}/ck"))
    got = sorted(map(tuple, spark.read.parquet(f"{root}/out").collect()), key=str)
    batch = filter_hits(clean_hits(spark.createDataFrame(first + second, SEARCH_HITS)), flagged)
    assert got == sorted(map(tuple, batch.collect()), key=str)
    assert {(r[0], r[4]) for r in got} == {("66", 1008), ("68", 1004), ("69", None)}
