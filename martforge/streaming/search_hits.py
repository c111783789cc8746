"""Streaming exclusion of English resumes from arriving search results.

Hits stream in; the resume flags are a static table computed from the fetched resumes. Exact
duplicate hits are dropped across micro-batches (state keeps each distinct hit once; search
results carry no event time to bound it, so a RocksDB state store suits large volumes), and a
stream-static anti join removes hits that pair a flagged resume with a restricted vacancy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martforge.operators.joins import scoped_anti_join
from martforge.plans.resumes import HIT_COLUMNS, RESTRICTED_CODES, clean_hits
from martforge.sources.readers import read_stream_source


def filter_hit_stream(hits: DataFrame, flagged: DataFrame, codes: tuple[int, ...] = RESTRICTED_CODES) -> DataFrame:
    """Distinct, typed hits minus those pairing a flagged resume with a restricted code."""
    return scoped_anti_join(clean_hits(hits), flagged, "resume_id", "vacancy_code", codes).select(*HIT_COLUMNS)


def start_search_hit_filter(
    spark: SparkSession,
    landing: str,
    flagged: DataFrame,
    sink: str,
    checkpoint: str,
    codes: tuple[int, ...] = RESTRICTED_CODES,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the kept hits to a Parquet sink; the checkpoint makes a restart write no hit twice."""
    hits = read_stream_source(spark, landing, "search_hits", max_files_per_trigger)
    writer = (
        filter_hit_stream(hits, flagged, codes)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
