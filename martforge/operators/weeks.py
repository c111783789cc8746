"""Weekly calendars and gap-free weekly grids.

A dense grid is built from the sparse weekly facts without any join: the facts are
shuffled once by pair, ``lead`` finds each pair's next active week, and ``sequence`` +
``explode`` emit the Sundays up to it. The dense rows are generated inside the tasks that
already hold the pair, so they never cross the network, and the rolling windows that follow
reuse the same partitioning (no further exchange).

A grid can have many times the rows of its facts. Jobs that go on with windows over it therefore keep it
folded, one row per fact with the values of all its weeks, and unfold it at the end: sorting for the
windows then takes memory for the facts only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.dates import as_column, iso_week, ordinal_week, week_span

PAIR = ("user_id", "object_id")

# Only folded grids have this column: the fact's week as a number of days, by which windows order the rows.
FACT_DAY = "_fact_day"


def activity_bounds(facts: DataFrame, keys: Sequence[str] = PAIR, date: str = "report_dt") -> DataFrame:
    """First and last fact date and the number of fact rows per key (partial, then final aggregate)."""
    return facts.groupBy(*keys).agg(
        F.min(date).alias("min_dt"),
        F.max(date).alias("max_dt"),
        F.count(F.lit(1)).alias("n_weeks"),
    )


def week_calendar(bounds: DataFrame, lo: str = "lo", hi: str = "hi", name: str = "calend_dt") -> DataFrame:
    """Every Sunday from ``lo`` to ``hi`` (both Sundays, from a one-row frame), with ISO and ordinal numbers."""
    days = bounds.select(F.explode(week_span(F.col(lo), F.col(hi))).alias(name))
    return days.select(name, iso_week(name).alias("iso_week"), ordinal_week(name).alias("week_num"))


def densify_weeks(
    facts: DataFrame,
    keys: Sequence[str] = PAIR,
    date: str = "report_dt",
    measures: Sequence[str] = (),
    out_date: str = "calend_dt",
    tail_days: int = 0,
    cap: Column | None = None,
    grid_start: Column | None = None,
    grid_end: Column | None = None,
    keep_fact_date: bool = False,
) -> DataFrame:
    """One row per key and Sunday over each key's span, measures NULL in weeks without a fact.

    The span of a key runs from its first fact week (or ``grid_start`` when given) to its last
    fact week plus ``tail_days`` (or ``grid_end`` when given), never past ``cap``.
    ``facts`` must hold at most one row per key and week, dated on Sundays.
    With ``keep_fact_date`` the fact's own date is kept as ``date`` (NULL in gap weeks).
    """
    w = Window.partitionBy(*keys).orderBy(date)
    ordered = facts.select(
        *keys, date, *measures, F.lead(date).over(w).alias("_next"), (F.row_number().over(w) == 1).alias("_first")
    )
    last_end = grid_end if grid_end is not None else F.date_add(F.col(date), tail_days)
    seg_end = F.coalesce(F.date_sub("_next", 7), last_end)
    if cap is not None:
        seg_end = F.least(seg_end, as_column(cap))
    seg_start = F.col(date) if grid_start is None else F.when(F.col("_first"), grid_start).otherwise(F.col(date))
    # Segment bounds become columns first, so bounds given as scalar subqueries run once.
    bounded = ordered.select(*keys, date, *measures, seg_start.alias("_start"), seg_end.alias("_end"))
    spans = bounded.select(*keys, date, *measures, week_span(F.col("_start"), F.col("_end")).alias("_weeks"))
    # explode_outer plus a filter after it: a plain explode makes Catalyst infer a non-empty
    # filter below the projections, which would copy the span bounds (and their subqueries).
    dense = spans.select(*keys, date, *measures, F.explode_outer("_weeks").alias(out_date)).where(
        F.col(out_date).isNotNull()
    )
    hit = F.col(out_date) == F.col(date)
    cols = [*keys, out_date]
    if keep_fact_date:
        cols.append(F.when(hit, F.col(date)).alias(date))
    cols += [F.when(hit, F.col(m)).alias(m) for m in measures]
    return dense.select(*cols)


def fold_weeks(
    facts: DataFrame,
    keys: Sequence[str] = PAIR,
    date: str = "report_dt",
    measures: Sequence[str] = (),
    out_date: str = "calend_dt",
    tail_days: int = 0,
    cap: Column | None = None,
) -> DataFrame:
    """The grid of ``densify_weeks`` (with the fact's date) as one row per fact, for the weeks from it to the next fact.

    Arrays have an entry for each of these weeks, the fact's own first, and count as NULL past their end.
    Other columns hold for all of them. ``unfold_weeks`` gives the rows of the grid.
    """
    days = facts.select(*keys, date, *measures, F.unix_date(date).alias(FACT_DAY))
    ordered = days.select("*", F.lead(date).over(Window.partitionBy(*keys).orderBy(FACT_DAY)).alias("_next"))
    end = F.coalesce(F.date_sub("_next", 7), F.date_add(date, tail_days))
    if cap is not None:
        end = F.least(end, as_column(cap))
    return ordered.select(*keys, FACT_DAY, week_span(F.col(date), end).alias(out_date), *[F.array(c).alias(c) for c in (date, *measures)])


def unfold_weeks(folded: DataFrame, out_date: str = "calend_dt") -> DataFrame:
    """One row per week of a folded grid."""
    weeks = folded.select("*", F.posexplode_outer(out_date).alias("_place", "_week")).where(F.col("_week").isNotNull())

    def of_week(field: T.StructField) -> Column:
        if field.name == out_date:
            return F.col("_week").alias(out_date)
        return F.get(field.name, F.col("_place")).alias(field.name) if isinstance(field.dataType, T.ArrayType) else F.col(field.name)

    return weeks.select(*[of_week(f) for f in folded.schema if f.name != FACT_DAY])


def scalar(df: DataFrame, column: str) -> Column:
    """The single value of a one-row frame as a scalar subquery column (evaluated once, no join)."""
    return df.select(column).scalar()


def attach_calendar(
    bounds: DataFrame,
    calendar: DataFrame,
    lo: str = "min_dt",
    hi: str = "max_dt",
    calendar_date: str = "calend_dt",
) -> DataFrame:
    """Rows of ``bounds`` joined to every row of a supplied weekly calendar with lo <= date <= hi.

    A range join would be planned as a nested loop; instead each row generates the Sundays of its
    range and joins the calendar on equality, so the calendar may carry its own columns (week
    numbers, holidays) and the join is an ordinary hash or broadcast join. ``lo`` and ``hi`` must
    be Sundays, like the calendar's dates.
    """
    weeks = bounds.withColumn(calendar_date, F.explode_outer(week_span(F.col(lo), F.col(hi)))).where(
        F.col(calendar_date).isNotNull()
    )
    return weeks.join(calendar, calendar_date, "inner")
