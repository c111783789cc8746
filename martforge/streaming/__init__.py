"""Structured Streaming jobs: de-duplicated landing, weekly counts and the search-hit filter."""

from martforge.streaming.interactions import (
    closed_week_counts,
    drop_redeliveries,
    meeting_counts,
    start_closed_week_counts,
    start_interaction_dedup,
    start_weekly_meeting_counts,
    upsert_weekly_counts,
)
from martforge.streaming.lateness import delivery_latency, late_row_drops, start_first_deliveries, start_lateness_counts
from martforge.streaming.search_hits import filter_hit_stream, start_search_hit_filter

__all__ = [
    "closed_week_counts",
    "delivery_latency",
    "drop_redeliveries",
    "filter_hit_stream",
    "late_row_drops",
    "meeting_counts",
    "start_closed_week_counts",
    "start_first_deliveries",
    "start_interaction_dedup",
    "start_lateness_counts",
    "start_search_hit_filter",
    "start_weekly_meeting_counts",
    "upsert_weekly_counts",
]
