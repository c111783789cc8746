"""Structured Streaming jobs over the interaction log as it arrives.

The log arrives as Parquet files in a landing folder, in arrival (``loaded_at``) order.
Re-delivered copies are recognised by their interaction_id, whenever they come. The state holds
every id seen, so that a first arrival is never taken for a copy, however far out of order it is
delivered; use the RocksDB state store for long streams. Lateness of the event itself
(``started_at`` long before ``loaded_at``) does not matter either.

Progress lives in the checkpoint folder; sinks are either Spark's exactly-once file sink or an
idempotent per-week upsert, so a restart after a stop never writes a row twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.functions.dates import utc_instant, week_end
from martforge.operators.events import is_usable, normalized_channel
from martforge.sources.readers import read_stream_source
from martforge.sources.tables import create_table, insert_into, stage

PAIR_WEEK = ["user_id", "object_id", "report_dt"]
WEEKLY_COUNTS_COMMENTS = {
    "user_id": "employee who acted",
    "object_id": "the other employee",
    "report_dt": "Sunday ending the week",
    "num_meetings": "distinct meetings in the week",
}


def drop_redeliveries(events: DataFrame) -> DataFrame:
    """Drop re-delivered copies across all micro-batches."""
    return events.dropDuplicates(["interaction_id"])


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_interaction_dedup(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Land the stream once per event: an append-only Parquet copy without re-deliveries.

    The file sink commits each micro-batch through its metadata log, so together with the
    checkpoint a restart neither skips nor repeats a batch.
    """
    events = read_stream_source(spark, landing, "interactions", max_files_per_trigger)
    writer = (
        drop_redeliveries(events)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


def meeting_counts(events: DataFrame) -> DataFrame:
    """Running meeting count per pair and week (update mode): one state entry per pair-week."""
    valid = drop_redeliveries(events.where(is_usable())).where(normalized_channel() == "meeting")
    return valid.groupBy("user_id", "object_id", week_end("started_at").alias("report_dt")).agg(
        F.count(F.lit(1)).alias("num_meetings")
    )


def create_weekly_counts_table(spark: SparkSession, table: str, location: str) -> None:
    """The updatable sink: pair-week counts partitioned by week, replaced partition by partition."""
    schema = "user_id BIGINT, object_id BIGINT, num_meetings BIGINT, report_dt DATE"
    df = spark.createDataFrame([], schema)
    create_table(
        spark, table, df.schema, location, partition_by=["report_dt"],
        comment="Meetings per pair and week, maintained from the interaction stream",
        column_comments=WEEKLY_COUNTS_COMMENTS, overwrite_mode="dynamic",
    )


def upsert_weekly_counts(table: str, staging: str):
    """foreachBatch function: merge a batch of updated pair-week counts into ``table``.

    The weeks touched by the batch are rebuilt from the table's other rows plus the updated
    rows, staged, and swapped in with dynamic partition overwrite. Counts arrive as full new
    values, so replaying a batch after a failure gives the same table.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        updated = batch.select("user_id", "object_id", "report_dt", F.col("num_meetings").cast("bigint")).persist()
        try:
            if updated.isEmpty():
                return
            weeks = updated.select("report_dt").distinct()
            current = spark.table(table).join(weeks, "report_dt", "left_semi")
            kept = current.join(updated.select(*PAIR_WEEK), PAIR_WEEK, "left_anti")
            merged = kept.select(*PAIR_WEEK, "num_meetings").unionByName(updated)
            staged = stage(merged, f"{staging}/epoch-{epoch_id}-{uuid.uuid4().hex[:8]}")
            insert_into(staged, table, overwrite=True)
            spark.catalog.refreshTable(table)
        finally:
            updated.unpersist()

    return apply


def start_weekly_meeting_counts(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    staging: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain meeting counts per pair and week in ``table`` from the arriving log."""
    events = read_stream_source(spark, landing, "interactions", max_files_per_trigger)
    writer = (
        meeting_counts(events)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_weekly_counts(table, staging))
    )
    return _run(writer, available_now)


def closed_week_counts(events: DataFrame, lateness: str = "28 days") -> DataFrame:
    """Meeting counts per pair and week emitted once the week is closed by the event-time watermark.

    The event time is the moment a row's week closes (the Monday after it), but never later than the end
    of the week in which the row was loaded: a wrong start time in the future closes no other week. The
    watermark is the latest such moment seen minus ``lateness``; a row whose week closed before the watermark
    arrives after its state was emitted and dropped, and is itself dropped. The stream reports
    how many rows in its progress metrics (numRowsDroppedByWatermark). State is bounded by
    ``lateness``.
    """
    meetings = events.where(is_usable()).where(normalized_channel() == "meeting")
    closes = F.date_add(F.least("report_dt", week_end("loaded_at")), 1)
    closing = meetings.withColumn("report_dt", week_end("started_at")).withColumn("_week_closes", utc_instant(closes.cast("timestamp_ntz")))
    valid = closing.withWatermark("_week_closes", lateness).dropDuplicates(["interaction_id", "_week_closes"])
    weekly = valid.groupBy("user_id", "object_id", "report_dt", "_week_closes").agg(F.count(F.lit(1)).alias("num_meetings"))
    return weekly.select("user_id", "object_id", "report_dt", "num_meetings")


def start_closed_week_counts(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    lateness: str = "28 days",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each closed week's counts to a Parquet sink (exactly once through the checkpoint)."""
    events = read_stream_source(spark, landing, "interactions", max_files_per_trigger)
    writer = (
        closed_week_counts(events, lateness)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)
