"""Jobs over the interaction log: validation, weekly facts, dense grids and the weekly marts.

Each job reads the source tables from ``tables_dir`` and returns a DataFrame. Jobs that
publish a table write it under ``root`` (a fresh folder below ``spark.checkpoint.dir`` when not
given) and return the table as published.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.dates import month_start, start_of_day, week_end, whole_days_between
from martforge.operators.events import classify_interactions, is_usable, valid_interactions
from martforge.operators.series import carry_forward_bounded, rolling_sum, running_fill
from martforge.operators.weeks import PAIR, activity_bounds, densify_weeks, fold_weeks, scalar, unfold_weeks, week_calendar as calendar_of
from martforge.sources.readers import read_source
from martforge.sources.schemas import INTERACTIONS
from martforge.sources.tables import (
    cluster_for_write,
    compute_statistics,
    create_table,
    insert_into,
    new_run_folder,
    publish_table,
    replace_partitions,
    stage,
)

DEFAULT_AS_OF = dt.date(2026, 12, 1)
CHANNELS = ("meeting", "call", "chat", "email")


def read_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "interactions")


# ---------------------------------------------------------------------------------------------
# Validation


def interaction_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct interactions that cannot enter the marts, with the first failing check and copy count."""
    classified = classify_interactions(read_interactions(spark, tables_dir).select("interaction_id", "user_id", "object_id", "started_at", "loaded_at"))
    return classified.where(F.col("reason").isNotNull()).select("interaction_id", "reason", F.col("copies").cast("bigint"), "loaded_at")


def interaction_validation(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the clean, typed interaction table, and the table ``interactions_rejected`` of the others.

    The rejected rows need few columns, so reading those again is cheaper than keeping the whole
    classified log. Returns the clean table as written.
    """
    root = root or new_run_folder(spark, "interaction_validation")
    rejected = interaction_quarantine(spark, tables_dir)
    create_table(
        spark, "interactions_rejected", rejected.schema, f"{root}/interaction_quarantine",
        comment="Interactions that cannot enter the marts, with the first failing check",
    )
    insert_into(rejected, "interactions_rejected", overwrite=True)
    classified = classify_interactions(read_interactions(spark, tables_dir))
    clean = classified.where(F.col("reason").isNull()).select(
        "interaction_id",
        "user_id",
        "object_id",
        F.lower(F.trim("channel")).alias("channel"),
        "started_at",
        "duration_sec",
        "topic",
        "loaded_at",
        week_end("started_at").alias("report_dt"),
    )
    return stage(clean, f"{root}/interactions_clean")


# ---------------------------------------------------------------------------------------------
# Weekly facts


def meeting_facts(raw: DataFrame) -> DataFrame:
    """Meetings per ordered pair and reporting week (one row per week with at least one)."""
    meetings = valid_interactions(raw, channels=("meeting",))
    return meetings.groupBy(*PAIR, "report_dt").agg(F.count(F.lit(1)).alias("num_meetings"))


def weekly_meeting_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse weekly fact table behind the rolling mart: meetings per pair and week."""
    return meeting_facts(read_interactions(spark, tables_dir))


def call_facts(raw: DataFrame) -> DataFrame:
    """Per pair and week with any contact: the latest call start (NULL without calls) and the contact count."""
    valid = valid_interactions(raw)
    return valid.groupBy(*PAIR, "report_dt").agg(
        F.max(F.when(F.col("channel") == "call", F.col("started_at"))).alias("max_call_dttm"),
        F.count(F.lit(1)).alias("num_interactions"),
    )


def weekly_call_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest call time and contact count per pair and week with any contact."""
    return call_facts(read_interactions(spark, tables_dir))


def pair_activity_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last meeting week and number of meeting weeks per pair."""
    return activity_bounds(weekly_meeting_facts(spark, tables_dir))


def log_calendar(raw: DataFrame) -> DataFrame:
    """Reporting Sundays from the week of the earliest usable interaction to the week of the latest."""
    usable = raw.where(F.col("user_id").isNotNull() & F.col("object_id").isNotNull() & F.col("started_at").isNotNull())
    bounds = usable.agg(week_end(F.min("started_at")).alias("lo"), week_end(F.max("started_at")).alias("hi"))
    return calendar_of(bounds)


def week_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free calendar of reporting Sundays over the log's span with ISO and ordinal week numbers."""
    return log_calendar(read_interactions(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Dense grids


def dense_pair_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Sunday from each pair's first to last meeting week; NULL meetings in gap weeks."""
    facts = weekly_meeting_facts(spark, tables_dir)
    return densify_weeks(facts, measures=["num_meetings"])


def tail_grid(facts: DataFrame, as_of: dt.date, tail_days: int = 28, folded: bool = False) -> DataFrame:
    """Dense grid running ``tail_days`` past each pair's last fact week but never past ``as_of``."""
    if folded:
        return fold_weeks(facts, measures=["num_meetings"], tail_days=tail_days, cap=F.lit(as_of))
    return densify_weeks(
        facts, measures=["num_meetings"], tail_days=tail_days, cap=F.lit(as_of), keep_fact_date=True
    )


def dense_pair_weeks_tail(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Gap-free weekly grid per pair, four weeks past the last meeting, capped at the run date."""
    return tail_grid(weekly_meeting_facts(spark, tables_dir), as_of).select(
        *PAIR, "calend_dt", "report_dt", "num_meetings"
    )


def pair_week_cross_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every meeting pair with every Sunday of the log's calendar, NULL where it had no meeting.

    The calendar bounds enter as scalar subqueries, and each pair's weeks are generated from its
    own facts, so the result needs no cross join and the grid is produced where the pair lives.
    """
    raw = read_interactions(spark, tables_dir)
    usable = raw.where(F.col("user_id").isNotNull() & F.col("object_id").isNotNull() & F.col("started_at").isNotNull())
    bounds = usable.agg(F.struct(week_end(F.min("started_at")).alias("lo"), week_end(F.max("started_at")).alias("hi")).alias("b"))
    span = scalar(bounds, "b")
    return densify_weeks(meeting_facts(raw), measures=["num_meetings"], grid_start=span["lo"], grid_end=span["hi"])


# ---------------------------------------------------------------------------------------------
# Rolling marts

MART_COMMENTS = {
    "user_id": "employee who acted",
    "object_id": "the other employee",
    "calend_dt": "Sunday ending the reporting week",
    "num_meetings": "meetings in the week, NULL when none",
    "sum_num_meetings": "meetings over this and the three preceding weeks",
}


def rolling_meetings(facts: DataFrame) -> DataFrame:
    """Dense weekly rows per pair with the trailing four-week meeting sum."""
    grid = fold_weeks(facts, measures=["num_meetings"])
    return unfold_weeks(rolling_sum(grid, ["num_meetings"], names=["sum_num_meetings"])).drop("report_dt")


def weekly_rolling_mart(
    spark: SparkSession, tables_dir: str, root: str | None = None, table: str = "weekly_rolling_mart"
) -> DataFrame:
    """Build and publish the weekly meeting mart, partitioned by week and sorted by pair.

    From the raw log: one exchange de-duplicates, one aggregates weekly facts, one brings a
    pair's facts together for the grid and both windows; the write is range-partitioned by
    (week, pair) so each task writes a few sorted files.
    """
    root = root or new_run_folder(spark, "weekly_rolling_mart")
    mart = rolling_meetings(weekly_meeting_facts(spark, tables_dir)).select(
        *PAIR, "calend_dt", F.col("num_meetings").cast("bigint"), F.col("sum_num_meetings").cast("bigint")
    )
    comment = "Weekly meetings per employee pair with trailing four-week sums"
    return publish_table(spark, mart, table, root, comment, MART_COMMENTS, partition_by="calend_dt", sort_cols=PAIR)


def last_sunday_before(as_of: dt.date) -> dt.date:
    """The newest complete Monday-to-Sunday week a run on ``as_of`` can report (a Sunday run excludes that day's week)."""
    return as_of - dt.timedelta(days=as_of.weekday() + 1)


def completed_week_totals(raw: DataFrame, as_of: dt.date, weeks: int = 4) -> DataFrame:
    """Rows for the newest complete week W: pairs with a meeting in the ``weeks`` weeks ending W.

    Only rows loaded before ``as_of`` exist for the run, and only the look-back weeks are read:
    both filters are literals, so they reach the Parquet scan.
    """
    w_end = last_sunday_before(as_of)
    first_day = w_end - dt.timedelta(days=7 * weeks - 1)
    window_rows = raw.where(
        (F.col("loaded_at") < F.lit(dt.datetime.combine(as_of, dt.time())))
        & (F.col("started_at") >= F.lit(dt.datetime.combine(first_day, dt.time())))
        & (F.col("started_at") < F.lit(dt.datetime.combine(w_end + dt.timedelta(days=1), dt.time())))
    )
    facts = meeting_facts(window_rows)
    return facts.groupBy(*PAIR).agg(
        F.sum(F.when(F.col("report_dt") == F.lit(w_end), F.col("num_meetings"))).cast("bigint").alias("num_meetings"),
        F.sum("num_meetings").cast("bigint").alias("sum_num_meetings"),
    ).select(*PAIR, F.lit(w_end).alias("calend_dt"), "num_meetings", "sum_num_meetings")


def append_completed_week(spark: SparkSession, raw: DataFrame, table: str, as_of: dt.date) -> DataFrame:
    """Replace the mart's partition for the newest complete week, keeping every other partition."""
    rows = completed_week_totals(raw, as_of)
    replace_partitions(spark, cluster_for_write(rows, "calend_dt", PAIR), table)
    week = spark.table(table).where(F.col("calend_dt") == F.lit(last_sunday_before(as_of)))
    return week.select(*rows.columns)


def weekly_rolling_append(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    root: str | None = None,
    table: str = "weekly_rolling_increment",
) -> DataFrame:
    """Weekly incremental refresh of the rolling mart for the week completed before ``as_of``.

    Publishes into a mart table with dynamic partition overwrite, so only that week's partition
    is replaced and a rerun for the same ``as_of`` leaves the mart unchanged.
    """
    root = root or new_run_folder(spark, "weekly_rolling_append")
    raw = read_interactions(spark, tables_dir)
    schema = completed_week_totals(raw, as_of).schema
    create_table(
        spark, table, schema, f"{root}/{table}", partition_by=["calend_dt"],
        comment="Weekly meetings per employee pair with trailing four-week sums, appended weekly",
        column_comments=MART_COMMENTS, overwrite_mode="dynamic", keep_existing=True,
    )
    week = append_completed_week(spark, raw, table, as_of)
    compute_statistics(spark, table)
    return week


HISTORY_LOG_COMMENTS = {
    "calend_dt": "Sunday ending the week that a refresh added",
    "pairs": "rows that the refresh added",
}


def weekly_totals_as_known(raw: DataFrame, weeks: list[dt.date]) -> DataFrame:
    """For each Sunday W of ``weeks``, the rows that a refresh on the Monday after it gives.

    A meeting counts in its own week and the three after it, in each as soon as it was loaded before that
    week's refresh. All weeks come from one pass over the part of the log that they need.
    """
    first = dt.datetime.combine(min(weeks) - dt.timedelta(days=27), dt.time())
    after = dt.datetime.combine(max(weeks) + dt.timedelta(days=1), dt.time())
    known = raw.where((F.col("started_at") >= F.lit(first)) & (F.col("started_at") < F.lit(after)) & (F.col("loaded_at") < F.lit(after)))
    meetings = valid_interactions(known, columns=("loaded_at",), channels=("meeting",))
    later = F.transform(F.array(*map(F.lit, range(0, 28, 7))), lambda days: F.date_add("report_dt", days))
    counted = meetings.select(*PAIR, "report_dt", "loaded_at", F.explode(later).alias("calend_dt")).where(
        F.col("calend_dt").isin(weeks) & (F.col("loaded_at") < start_of_day(F.date_add("calend_dt", 1)))
    )
    return counted.groupBy(*PAIR, "calend_dt").agg(
        F.sum(F.when(F.col("report_dt") == F.col("calend_dt"), 1)).alias("num_meetings"),
        F.count(F.lit(1)).alias("sum_num_meetings"),
    )


def weekly_rolling_history(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None, table: str | None = None
) -> DataFrame:
    """The weekly meeting mart as each Monday's refresh up to ``as_of`` knew it, weeks already written left as they are.

    Only weeks that no earlier run completed are computed, and a second table, ``<table>_refreshes``, gets a
    row appended for each of them once its partition is in place. A run that was stopped therefore leaves
    weeks that the next one writes again as a whole, and a rerun adds nothing. Each folder of
    source tables has its own history unless ``table`` names one.
    """
    table = table or f"weekly_rolling_history_{zlib.crc32(tables_dir.encode()):08x}"
    root = root or new_run_folder(spark, "weekly_rolling_history")
    raw = read_interactions(spark, tables_dir)
    log, names = f"{table}_refreshes", [*PAIR, "calend_dt", "num_meetings", "sum_num_meetings"]
    mart_schema = T.StructType([T.StructField(n, T.DateType() if n == "calend_dt" else T.LongType()) for n in names])
    create_table(
        spark, table, mart_schema, f"{root}/{table}", ["calend_dt"], "Weekly meetings per employee pair, each week as its refresh knew it",
        MART_COMMENTS, overwrite_mode="dynamic", keep_existing=True,
    )
    log_schema = T.StructType([T.StructField("calend_dt", T.DateType()), T.StructField("pairs", T.LongType())])
    create_table(spark, log, log_schema, f"{root}/{log}", (), "Weeks that refreshes of the meeting mart added", HISTORY_LOG_COMMENTS, keep_existing=True)

    # A refresh can't report before the first meeting was loaded.
    start = raw.where(is_usable()).agg(F.greatest(week_end(F.min("started_at")), week_end(F.date_sub(F.to_date(F.min("loaded_at")), 6)))).first()[0]
    last, done = last_sunday_before(as_of), {r["calend_dt"] for r in spark.table(log).select("calend_dt").distinct().collect()}
    span = range(0, (last - start).days + 1, 7) if start else ()
    missing = [week for days in span if (week := start + dt.timedelta(days=days)) not in done]
    if missing:
        rows = weekly_totals_as_known(raw, missing).select(*names)
        added = replace_partitions(spark, cluster_for_write(rows, "calend_dt", PAIR), table).where(F.col("calend_dt").isin(missing))
        weeks = spark.createDataFrame([(week,) for week in missing], "calend_dt date")
        insert_into(weeks.join(added.groupBy("calend_dt").agg(F.count(F.lit(1)).alias("pairs")), "calend_dt", "left").fillna(0, "pairs").coalesce(1), log)
        spark.catalog.refreshTable(log)
        for name in (table, log):
            compute_statistics(spark, name)
    return spark.table(table).where(F.col("calend_dt") <= F.lit(last)).select(*names)


def channel_facts(raw: DataFrame) -> DataFrame:
    """Interactions per pair and week, counted per channel (0 allowed in an active week)."""
    valid = valid_interactions(raw)
    return valid.groupBy(*PAIR, "report_dt").agg(
        *[F.count(F.when(F.col("channel") == c, F.lit(1))).alias(c + "s") for c in CHANNELS]
    )


def weekly_rolling_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free weekly grid per pair with counts per channel and their trailing four-week sums."""
    measures = [c + "s" for c in CHANNELS]
    grid = fold_weeks(channel_facts(read_interactions(spark, tables_dir)), measures=measures)
    out = unfold_weeks(rolling_sum(grid, measures))
    return out.select(
        *PAIR, "calend_dt", *[F.col(m).cast("bigint") for m in measures], *[F.col(m + "_4w") for m in measures]
    )


# ---------------------------------------------------------------------------------------------
# Carry-forward and recency


def days_since_last_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each active pair-week to the latest call so far, as running maximum and as last value."""
    facts = weekly_call_facts(spark, tables_dir).select(*PAIR, "report_dt", "max_call_dttm")
    filled = running_fill(facts, "max_call_dttm", mode="max", name="last_call_max")
    filled = running_fill(filled, "max_call_dttm", mode="last", name="last_call_last")
    return filled.select(
        *PAIR,
        "report_dt",
        "max_call_dttm",
        "last_call_max",
        F.datediff("report_dt", F.to_date("last_call_max")).alias("days_since_call_max"),
        "last_call_last",
        F.datediff("report_dt", F.to_date("last_call_last")).alias("days_since_call_last"),
    )


def carry_forward_meetings(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Carry each island's rolling meeting sum and start week over its first five grid rows."""
    grid = tail_grid(weekly_meeting_facts(spark, tables_dir), as_of, folded=True)
    rolled = rolling_sum(grid, ["num_meetings"], names=["sum_num_meetings"])
    carried = carry_forward_bounded(rolled, "sum_num_meetings")
    return unfold_weeks(carried).select(
        *PAIR, "calend_dt", "report_dt", "num_meetings", "sum_num_meetings", "island", "rn",
        "island_value", "anchor_dt", "carried_value", "carried_anchor_dt", "new_report_dt",
    )


def pair_call_recency_snapshot(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per pair: last call before the run date, days since it, calls in the last 90 days and in total."""
    raw = read_interactions(spark, tables_dir).where(F.col("started_at") < start_of_day(F.lit(as_of)))
    calls = valid_interactions(raw, channels=("call",))
    recent_from = start_of_day(F.lit(as_of - dt.timedelta(days=90)))
    snap = calls.groupBy(*PAIR).agg(
        F.max("started_at").alias("last_call_dttm"),
        F.count(F.when(F.col("started_at") >= recent_from, F.lit(1))).alias("calls_90d"),
        F.count(F.lit(1)).alias("calls_total"),
    )
    return snap.select(
        *PAIR,
        "last_call_dttm",
        F.datediff(F.lit(as_of), F.to_date("last_call_dttm")).alias("days_since_call"),
        "calls_90d",
        "calls_total",
    )


def late_interaction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week and channel: interactions, those loaded after the Monday refresh, and the largest delay in days."""
    valid = valid_interactions(read_interactions(spark, tables_dir), columns=("loaded_at",))
    refresh = start_of_day(F.date_add("report_dt", 1))
    return valid.groupBy("report_dt", "channel").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count(F.when(F.col("loaded_at") >= refresh, F.lit(1))).alias("late_interactions"),
        F.max(whole_days_between("started_at", "loaded_at")).alias("max_delay_days"),
    )


# ---------------------------------------------------------------------------------------------
# Approximate summaries


def approx_distinct_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct colleagues per employee and month, for network-size dashboards.

    Employees have few colleagues a month, so distinct (employee, month, colleague) rows are far
    smaller than sketches, and the count is exact. Re-delivered copies can't change it.
    """
    usable = read_interactions(spark, tables_dir).where(is_usable())
    contacts = usable.select("user_id", month_start("started_at").alias("month"), "object_id").distinct()
    return contacts.groupBy("user_id", "month").agg(F.count(F.lit(1)).alias("approx_contacts"))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of meeting and call durations per month."""
    valid = valid_interactions(
        read_interactions(spark, tables_dir).where(F.col("duration_sec").isNotNull()),
        columns=("duration_sec",),
        channels=("meeting", "call"),
    )
    q = F.percentile_approx("duration_sec", [0.5, 0.9], accuracy)
    out = valid.groupBy("channel", month_start("started_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return out.select(
        "channel", "month", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


__all__ = [
    "INTERACTIONS",
    "approx_distinct_contacts",
    "approx_duration_quantiles",
    "carry_forward_meetings",
    "days_since_last_call",
    "dense_pair_weeks",
    "dense_pair_weeks_tail",
    "interaction_quarantine",
    "interaction_validation",
    "late_interaction_audit",
    "pair_activity_bounds",
    "pair_call_recency_snapshot",
    "pair_week_cross_grid",
    "week_calendar",
    "weekly_call_facts",
    "weekly_meeting_facts",
    "weekly_rolling_append",
    "weekly_rolling_channels",
    "weekly_rolling_mart",
]


def weekly_rebuild_vs_append(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """For the week a run on ``as_of`` closes, compare a full rebuild of the rolling mart with the append.

    The append saw only what was loaded before ``as_of``; the rebuild runs later and sees the whole log, with
    meetings that arrived late and pairs that met again after a pause. The rebuild has a row for every pair
    whose grid spans the week; the append has one for every pair with a meeting in the four weeks ending
    it. Per pair present in either: both versions of the counts and a status of 'same',
    'different', 'only_rebuild' or 'only_append'.
    """
    week = last_sunday_before(as_of)
    raw = read_interactions(spark, tables_dir)
    rebuilt = (
        rolling_meetings(meeting_facts(raw))
        .where(F.col("calend_dt") == F.lit(week))
        .select(*PAIR, F.col("num_meetings").alias("rebuild_num"), F.col("sum_num_meetings").alias("rebuild_sum"), F.lit(True).alias("_r"))
    )
    appended = completed_week_totals(raw, as_of).select(
        *PAIR, F.col("num_meetings").alias("append_num"), F.col("sum_num_meetings").alias("append_sum"), F.lit(True).alias("_a")
    )
    both = rebuilt.join(appended, list(PAIR), "full")
    same = F.col("rebuild_num").eqNullSafe(F.col("append_num")) & F.col("rebuild_sum").eqNullSafe(F.col("append_sum"))
    status = (
        F.when(F.col("_a").isNull(), "only_rebuild")
        .when(F.col("_r").isNull(), "only_append")
        .when(same, "same")
        .otherwise("different")
    )
    return both.select(
        *PAIR, F.lit(week).alias("calend_dt"), "rebuild_num", "rebuild_sum", "append_num", "append_sum", status.alias("status")
    )
