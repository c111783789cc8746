"""Per-key time-series windows: trailing sums, running fills and carry-forward islands.

All windows of one job share the partitioning by key, so after the first exchange Spark only
sorts within tasks. Frames are counted in rows, which equal weeks on a dense weekly grid.
Trailing sums and islands also take a folded grid (``weeks.fold_weeks``) and then give a folded one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.weeks import FACT_DAY, PAIR


def trailing(aggregate: Callable[[Column], Column], col: str, keys: Sequence[str] = PAIR, rows: int = 4) -> Column:
    """For a folded grid: an aggregate of a measure over each week and the ``rows - 1`` weeks before it.

    The fact's own week looks back furthest past the fact; later ones lose a week each, until none is left.
    """
    facts = Window.partitionBy(*keys).orderBy(FACT_DAY)
    return F.array(*[aggregate(F.get(col, F.lit(0))).over(facts.rangeBetween(-7 * back, 0)) for back in range(rows - 1, -1, -1)])


def rolling_sum(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = PAIR,
    order: str = "calend_dt",
    rows: int = 4,
    suffix: str = "_4w",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Sum each column over the current row and the ``rows - 1`` preceding rows of its key.

    NULLs are skipped and a frame with only NULLs sums to NULL, not 0. The first rows of a key
    sum over fewer rows.
    """
    names = list(names) if names is not None else [c + suffix for c in cols]
    if FACT_DAY in df.columns:
        return df.select("*", *[trailing(F.sum, c, keys, rows).cast("array<bigint>").alias(n) for c, n in zip(cols, names)])
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    return df.select("*", *[F.sum(c).over(w).cast("bigint").alias(n) for c, n in zip(cols, names)])


def running_fill(
    df: DataFrame,
    col: str,
    keys: Sequence[str] = PAIR,
    order: str = "report_dt",
    mode: str = "max",
    name: str | None = None,
) -> DataFrame:
    """Fill each row with the key's value so far: the running maximum, or the last non-NULL value.

    The two modes agree while values never decrease. Rows before the first value stay NULL.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if mode == "max":
        expr = F.max(col).over(w)
    elif mode == "last":
        expr = F.last(col, ignorenulls=True).over(w)
    else:
        raise ValueError(f"unknown fill mode {mode!r}")
    return df.select("*", expr.alias(name or f"{col}_{mode}"))


def carry_forward_bounded(
    df: DataFrame,
    value: str,
    anchor: str = "report_dt",
    keys: Sequence[str] = PAIR,
    order: str = "calend_dt",
    max_rows: int = 5,
) -> DataFrame:
    """Carry an island's largest value and start date over its first ``max_rows`` rows.

    An island starts at every row whose ``anchor`` is not NULL and runs to the next such row;
    ``island`` is the running count of anchors (0 before the first). ``rn`` numbers rows in the
    island from 1. Rows after the ``max_rows``-th keep their island columns but get NULL carried
    values.
    """
    if FACT_DAY in df.columns:
        return _carry_forward_folded(df, value, anchor, keys, order, max_rows)
    by_key = Window.partitionBy(*keys).orderBy(order)
    running = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_island = df.select("*", F.count(F.col(anchor)).over(running).cast("bigint").alias("island"))
    island_keys = [*keys, "island"]
    in_island = Window.partitionBy(*island_keys).orderBy(order)
    whole_island = Window.partitionBy(*island_keys)
    out = with_island.select(
        "*",
        F.row_number().over(in_island).cast("int").alias("rn"),
        F.max(value).over(whole_island).alias("island_value"),
        F.min(order).over(whole_island).alias("anchor_dt"),
    )
    within = F.col("rn") <= max_rows
    return out.select(
        "*",
        F.when(within, F.col("island_value")).alias("carried_value"),
        F.when(within, F.col("anchor_dt")).alias("carried_anchor_dt"),
        F.when(within, F.col(order)).alias("new_report_dt"),
    )


def _carry_forward_folded(df: DataFrame, value: str, anchor: str, keys: Sequence[str], order: str, max_rows: int) -> DataFrame:
    """The islands of a folded grid, whose rows are islands already: each starts at a fact."""
    running = Window.partitionBy(*keys).orderBy(FACT_DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weeks = F.size(order)
    out = df.select(
        "*",
        F.count(F.get(anchor, F.lit(0))).over(running).cast("bigint").alias("island"),
        F.sequence(F.lit(1), F.greatest(weeks, F.lit(1))).alias("rn"),
        F.array_max(F.slice(value, F.lit(1), weeks)).alias("island_value"),
        F.get(order, F.lit(0)).alias("anchor_dt"),
    )
    return out.select(
        "*",
        F.array_repeat("island_value", max_rows).alias("carried_value"),
        F.array_repeat("anchor_dt", max_rows).alias("carried_anchor_dt"),
        F.slice(order, 1, max_rows).alias("new_report_dt"),
    )
