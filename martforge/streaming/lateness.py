"""How late the interaction log arrives, measured while it streams in.

Both jobs keep their totals in the stream's state and write, per micro-batch, the rows that it changed.
``latest_updates`` reads the current value of each row back. A micro-batch that runs again after a stop
overwrites its own rows, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.functions.dates import start_of_day, week_end
from martforge.operators.events import is_usable, normalized_channel, valid_interactions
from martforge.sources.readers import read_stream_source
from martforge.streaming.interactions import drop_redeliveries

LIMIT_DAYS = (7, 14, 28, 56, 112)


def _start_updates(totals: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Write the rows that each micro-batch changed to a folder of their own below ``sink``."""

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={number}")

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def latest_updates(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The newest row of every key."""
    rows = spark.read.parquet(sink)
    values = F.struct(*[c for c in rows.columns if c not in (*keys, "batch")])
    return rows.groupBy(*keys).agg(F.max_by(values, "batch").alias("v")).select(*keys, "v.*")


def start_first_deliveries(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Remember in which delivery each interaction first came, and which deliveries there were.

    The folder ``landing`` receives arrivals (interaction_id and delivered_at).
    """
    arrivals = read_stream_source(spark, landing, "interaction_arrivals", max_files_per_trigger)
    one = F.struct("interaction_id", F.lit(None).cast("timestamp_ntz").alias("delivery"))
    whole = F.struct(F.lit(None).cast("bigint").alias("interaction_id"), F.col("delivered_at").alias("delivery"))
    seen = arrivals.select("delivered_at", F.explode(F.array(one, whole)).alias("of")).select("delivered_at", "of.*")
    first = seen.groupBy("interaction_id", "delivery").agg(F.min("delivered_at").alias("first_delivered"))
    return _start_updates(first, sink, checkpoint, available_now)


def delivery_latency(spark: SparkSession, sink: str, interactions: DataFrame) -> DataFrame:
    """Per delivery: how many pair-weeks its new meetings updated, and how far back the oldest of them lies.

    A meeting counts in the first delivery that brought it. Deliveries without new meetings have 0 and NULLs.
    """
    first = latest_updates(spark, sink, ["interaction_id", "delivery"])
    new = first.where("interaction_id is not null").join(valid_interactions(interactions, channels=("meeting",)), "interaction_id")
    pair_weeks = new.select(F.col("first_delivered").alias("delivered_at"), "user_id", "object_id", "report_dt").distinct()
    updates = pair_weeks.groupBy("delivered_at").agg(F.count(F.lit(1)).alias("updated"), F.min("report_dt").alias("oldest_report_dt"))
    deliveries = first.where("delivery is not null").select(F.col("delivery").alias("delivered_at"))
    return deliveries.join(updates, "delivered_at", "left").select(
        "delivered_at",
        F.coalesce("updated", F.lit(0)).cast("bigint").alias("updated_pair_weeks"),
        "oldest_report_dt",
        F.datediff(F.to_date("delivered_at"), "oldest_report_dt").alias("oldest_age_days"),
    )


def start_lateness_counts(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    limits: tuple[int, ...] = LIMIT_DAYS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Count each week's meetings, and those that came after the week was closed, for several limits at once.

    With a limit of L days a week stays open until L days after its Sunday has ended. Only a meeting's own
    week and arrival decide, so a wrong start time far in the future closes no week.
    """
    events = read_stream_source(spark, landing, "interactions", max_files_per_trigger)
    meetings = drop_redeliveries(events.where(is_usable() & (normalized_channel() == "meeting"))).withColumn("report_dt", week_end("started_at"))
    late = lambda days: F.col("loaded_at") >= start_of_day(F.date_add("report_dt", 1 + days))
    totals = meetings.groupBy("report_dt").agg(
        F.count(F.lit(1)).alias("meetings"), *[F.count(F.when(late(days), F.lit(1))).alias(f"dropped_{days}") for days in limits]
    )
    return _start_updates(totals, sink, checkpoint, available_now)


def late_row_drops(spark: SparkSession, sink: str, limits: tuple[int, ...] = LIMIT_DAYS) -> DataFrame:
    """Per limit and week: all meetings, and those that the limit drops."""
    per_limit = F.array(*[F.struct(F.lit(days).alias("limit_days"), F.col(f"dropped_{days}").alias("dropped")) for days in limits])
    weeks = latest_updates(spark, sink, ["report_dt"]).select("report_dt", "meetings", F.explode(per_limit).alias("of"))
    return weeks.select("of.limit_days", "report_dt", "meetings", "of.dropped")
