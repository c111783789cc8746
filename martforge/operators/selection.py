"""Newest-first selection within groups, by one plan for groups of every size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows without a time are ranked in blocks of 2^20 consecutive ids.
ID_BLOCK_BITS = 20
UNDATED = 2**31 - 1


def _count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def rank_newest(df: DataFrame, key: str, ts: str, tiebreak: str, cond: Column, counts: dict[str, Column]) -> DataFrame:
    """Rank each group's rows newest first, and count the group's rows that meet conditions.

    Adds ``rn`` (position in the group: NULL times first, then newer times, then larger ``tiebreak``),
    ``rn_2`` (position among the rows that meet ``cond``, 0 for the others) and one column for each
    entry of ``counts``. Rows with a NULL ``key`` are left out.

    Every day of a group is ranked on its own, and so is every block of ids among its rows without a
    time; one small row per day tells how many rows are newer. No task sorts a whole group.
    """
    undated = F.col(ts).isNull()
    day = F.coalesce(F.unix_date(F.to_date(ts)), F.lit(UNDATED))
    block = F.when(undated, F.coalesce(F.shiftright(F.col(tiebreak).cast("bigint"), ID_BLOCK_BITS), F.lit(-(2**62)))).otherwise(F.lit(0))
    rows = df.select("*", day.alias("_day"), block.cast("bigint").alias("_block"))
    part = [key, "_day", "_block"]

    ordered = Window.partitionBy(*part).orderBy(F.col(ts).desc_nulls_first(), F.col(tiebreak).desc())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = rows.select("*", F.row_number().over(ordered).alias("_rn"), _count_where(cond).over(running).alias("_rn_2"), cond.alias("_cond"))

    days = rows.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_rows"), _count_where(cond).alias("_matching"), *[_count_where(c).alias(n) for n, c in counts.items()]
    )
    newer = Window.partitionBy(key).orderBy(F.desc("_day"), F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.sum(name).over(newer), F.lit(0))
    shifts = days.select(
        *part, before("_rows").alias("_newer"), before("_matching").alias("_newer_2"),
        *[F.sum(n).over(Window.partitionBy(key)).alias(n) for n in counts],
    )
    return ranked.join(shifts, part).select(
        *df.columns,
        (F.col("_rn") + F.col("_newer")).cast("bigint").alias("rn"),
        F.when(F.col("_cond"), F.col("_rn_2") + F.col("_newer_2")).otherwise(F.lit(0)).cast("bigint").alias("rn_2"),
        *counts,
    )
