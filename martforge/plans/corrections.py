"""The weekly meeting mart, kept right although meetings arrive late."""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.dates import start_of_day
from martforge.operators.events import valid_interactions
from martforge.operators.series import rolling_sum, trailing
from martforge.operators.weeks import FACT_DAY, PAIR, fold_weeks, unfold_weeks
from martforge.plans.interactions import DEFAULT_AS_OF, MART_COMMENTS, read_interactions
from martforge.sources.tables import cluster_for_write, compute_statistics, create_table, new_run_folder, replace_partitions, stage

COMMENTS = MART_COMMENTS | {"t_changed_dttm": "Monday whose refresh added the row or last changed its numbers"}


def corrected_mart(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """The mart after the last Monday refresh up to ``as_of``, each row with the refresh that last changed it.

    A meeting enters with the first refresh after both its loading and the end of its week, and it can only
    raise numbers. So a row last changed when the latest meeting of its four weeks entered or, if that was
    later, when the pair first had known meetings both up to and from its week. One pass over
    the log gives what running every refresh in turn would.
    """
    meetings = valid_interactions(raw.where(F.col("loaded_at") < F.lit(dt.datetime.combine(as_of, dt.time()))), columns=("loaded_at",), channels=("meeting",))
    refresh = F.greatest(F.next_day(F.to_date("loaded_at"), "Monday"), F.date_add("report_dt", 1))
    facts = meetings.withColumn("refresh", refresh).where(F.col("refresh") <= F.lit(as_of)).groupBy(*PAIR, "report_dt").agg(
        F.count(F.lit(1)).alias("num_meetings"), F.min("refresh").alias("entered"), F.max("refresh").alias("completed")
    )
    grid = rolling_sum(fold_weeks(facts, measures=["num_meetings", "entered", "completed"]), ["num_meetings"], names=["sum_num_meetings"])
    meeting_weeks = Window.partitionBy(*PAIR).orderBy(FACT_DAY)
    first_entered = lambda start, end: F.min(F.get("entered", F.lit(0))).over(meeting_weeks.rowsBetween(start, end))
    dense = unfold_weeks(grid.select(
        "*",
        trailing(F.max, "completed").alias("last_completed"),
        first_entered(Window.unboundedPreceding, Window.currentRow).alias("entered_up_to"),
        first_entered(Window.currentRow, Window.unboundedFollowing).alias("entered_from"),
        first_entered(1, Window.unboundedFollowing).alias("entered_after"),
    ))
    entered_from = F.when(F.col("num_meetings").isNotNull(), F.col("entered_from")).otherwise(F.col("entered_after"))
    changed = F.greatest("last_completed", "entered_up_to", entered_from)
    return dense.select(*PAIR, "calend_dt", "num_meetings", "sum_num_meetings", start_of_day(changed).alias("t_changed_dttm"))


def differing_weeks(new: DataFrame, old: DataFrame) -> list[dt.date]:
    """Weeks of ``new`` whose rows aren't those of ``old``, judged by their number and the sum of their hashes."""
    digest = lambda rows, name: rows.groupBy("calend_dt").agg(
        F.struct(F.count(F.lit(1)), F.sum(F.xxhash64(*new.columns).cast("decimal(38,0)"))).alias(name)
    )
    both = digest(new, "new").join(digest(old, "old"), "calend_dt", "left")
    return [r["calend_dt"] for r in both.where(~F.col("new").eqNullSafe(F.col("old"))).select("calend_dt").collect()]


def weekly_mart_corrections(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None, table: str | None = None
) -> DataFrame:
    """Bring the corrected meeting mart up to the last Monday refresh up to ``as_of``; returns the whole mart.

    Only weeks with new or changed rows are written, each as a whole, so a rerun writes nothing and a run
    after a stopped one finishes its work. ``as_of`` can't lie before a refresh that the mart already
    holds. Each folder of source tables has its own mart unless ``table`` names one.
    """
    table = table or f"weekly_mart_corrections_{zlib.crc32(tables_dir.encode()):08x}"
    root = root or new_run_folder(spark, "weekly_mart_corrections")
    rows = corrected_mart(read_interactions(spark, tables_dir), as_of)
    create_table(
        spark, table, rows.schema, f"{root}/{table}", ["calend_dt"], "Weekly meetings per employee pair, corrected as meetings arrive",
        COMMENTS, overwrite_mode="dynamic", keep_existing=True,
    )
    held = spark.table(table).select(*rows.columns)
    newest = held.agg(F.max("t_changed_dttm")).first()[0]
    if newest and newest.date() > as_of:
        raise ValueError(f"{table} already holds the refresh of {newest.date()}, which is after {as_of}")
    rows = stage(rows, new_run_folder(spark, "weekly_mart_corrections-rows"))
    weeks = differing_weeks(rows, held)
    if weeks:
        replace_partitions(spark, cluster_for_write(rows.where(F.col("calend_dt").isin(weeks)), "calend_dt", PAIR), table)
        compute_statistics(spark, table)
    return spark.table(table).select(*rows.columns)
