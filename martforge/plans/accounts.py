"""Accounts that several people use: they sit in several meetings at once.

Such accounts have contacts that no single person has, which distorts the pair marts and what is learned from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.dates import wall_clock_micros
from martforge.operators.events import is_usable, normalized_channel
from martforge.plans.interactions import read_interactions

DAY = 86_400_000_000


def attended_meetings(raw: DataFrame) -> DataFrame:
    """The different meetings of every employee: employee_id, start and end in microseconds, end excluded.

    A meeting with several colleagues has a row for each; equal start and duration make them one.
    """
    held = raw.where(is_usable() & (normalized_channel() == "meeting") & (F.col("duration_sec") > 0))
    start = wall_clock_micros("started_at")
    return held.select(
        F.explode(F.array("user_id", "object_id")).alias("employee_id"), start.alias("start"), (start + F.col("duration_sec").cast("bigint") * 1_000_000).alias("end")
    ).distinct()


def concurrent_meetings(meetings: DataFrame) -> DataFrame:
    """Per employee: meetings, the most that run at once, and the share of meeting time in which several run.

    Starts and ends are added up per moment. The number of running meetings is first summed over whole
    days and then within each day, so that an account with a large share of all meetings is
    spread over many tasks.
    """
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("by"))
    changes = meetings.select("employee_id", F.explode(F.array(change("start", 1), change("end", -1))).alias("c"))
    moments = changes.groupBy("employee_id", F.col("c.at").alias("at")).agg(F.sum("c.by").alias("change"), F.count_if(F.col("c.by") > 0).alias("started"))
    moments = moments.withColumn("day", F.floor(F.col("at") / DAY))
    days = moments.groupBy("employee_id", "day").agg(F.sum("change").alias("change"), F.min("at").alias("first"))
    by_day = Window.partitionBy("employee_id").orderBy("day")
    earlier = F.coalesce(F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.select("employee_id", "day", earlier.alias("before"), F.lead("first").over(by_day).alias("following"))

    in_day = Window.partitionBy("employee_id", "day").orderBy("at")
    running = F.col("before") + F.sum("change").over(in_day)
    until = F.coalesce(F.lead("at").over(in_day), F.col("following"), F.col("at"))
    spans = moments.join(days, ["employee_id", "day"]).select("employee_id", "started", running.alias("running"), (until - F.col("at")).alias("time"))
    time = lambda least: F.sum(F.when(F.col("running") >= least, F.col("time")).otherwise(0))
    return spans.groupBy("employee_id").agg(
        F.sum("started").alias("meetings"), F.max("running").alias("peak_meetings"), (time(2) / time(1)).alias("double_booked_share")
    )


def shared_account_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many meetings every employee attends at once; more than one or two point to a shared account."""
    return concurrent_meetings(attended_meetings(read_interactions(spark, tables_dir)))
