"""Cleaning of the raw interaction log: re-deliveries, unusable rows, channel spelling and week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.dates import week_end

ID_COLUMNS = ("user_id", "object_id", "started_at")

# Checks in the order they are reported; the first failing one names the reason.
QUARANTINE_CHECKS = (
    ("null_user_id", "user_id"),
    ("null_object_id", "object_id"),
    ("null_started_at", "started_at"),
)


def normalized_channel(col: str = "channel") -> Column:
    """Channel compared case-insensitively and without surrounding spaces: ' MEETING' -> 'meeting'."""
    return F.lower(F.trim(F.col(col)))


def is_usable(df_cols=ID_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in df_cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_interactions(raw: DataFrame, columns: tuple[str, ...] = (), channels: tuple[str, ...] = ()) -> DataFrame:
    """Distinct, usable interactions with the normalised channel and their reporting week.

    Usable rows have user, object and start time. Re-delivered copies share every column, so
    filtering before de-duplicating is equivalent and lets the filters reach the Parquet scan.
    Only ``columns`` (plus ids, channel and week) are kept before the de-duplicating shuffle.
    With ``channels`` only those normalised channels are kept.
    """
    df = raw.where(is_usable())
    if channels:
        df = df.where(normalized_channel().isin(*channels))
    keep = ["interaction_id", "user_id", "object_id", "started_at", *[c for c in columns if c not in ID_COLUMNS]]
    df = df.select(*keep, normalized_channel().alias("channel"))
    # Copies are equal in every column; grouping by all of them needs no sort, also with text columns.
    return df.distinct().withColumn("report_dt", week_end("started_at"))


def classify_interactions(raw: DataFrame) -> DataFrame:
    """One row per distinct interaction_id with every column, its copy count and the first failing check.

    ``reason`` is NULL for rows that can enter the marts. If rows of one id differ, the lowest one by
    user, object and start time counts, NULLs first, whichever other columns are read.
    """
    cols = [*ID_COLUMNS, *[c for c in raw.columns if c not in ("interaction_id", *ID_COLUMNS)]]
    grouped = raw.groupBy("interaction_id").agg(
        F.min(F.struct(*cols)).alias("_row"),
        F.count(F.lit(1)).alias("copies"),
    )
    reason = None
    for label, col in reversed(QUARANTINE_CHECKS):
        reason = F.when(F.col(f"_row.{col}").isNull(), F.lit(label)).otherwise(reason if reason is not None else F.lit(None))
    return grouped.select("interaction_id", "_row.*", "copies", reason.cast("string").alias("reason"))
