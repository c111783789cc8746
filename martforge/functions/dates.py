"""Date and time expressions shared by the weekly marts and the review mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reporting weeks run Monday to Sunday and are named by the Sunday that ends them.
# Ordinal week numbers count from the mart's first reporting Sunday.
ORDINAL_ORIGIN = dt.date(2021, 1, 3)

# Text layout of the source systems' timestamps.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"



def as_column(value) -> Column:
    """A column name, a Column, or a Python date/datetime literal as a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        return F.lit(value)
    return F.col(value)


def week_end(day) -> Column:
    """The Sunday on or after the date of ``day`` (a DATE or TIMESTAMP column).

    ``next_day`` alone skips a Sunday to the following one, so it starts from the day before.
    """
    return F.next_day(F.date_sub(F.to_date(as_column(day)), 1), "Sunday")


def last_completed_week(as_of) -> Column:
    """The latest Sunday strictly before ``as_of``: the newest week a run on ``as_of`` can close."""
    d = F.to_date(as_column(as_of))
    # dayofweek: Sunday = 1 ... Saturday = 7; step back 1 day on Monday, ..., 7 days on Sunday.
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7 + 1).cast("int"))


def ordinal_week(day, origin: dt.date = ORDINAL_ORIGIN) -> Column:
    """Week ordinal: 1 for ``origin``, one more per 7 days later, one less per 7 days earlier."""
    return (F.floor(F.datediff(as_column(day), F.lit(origin)) / 7) + 1).cast("int")


def iso_week(day) -> Column:
    """ISO-8601 week number of a date."""
    return F.weekofyear(as_column(day)).cast("int")


def week_span(first, last) -> Column:
    """Array of every Sunday from ``first`` to ``last`` (both Sundays), empty when last < first."""
    first, last = as_column(first), as_column(last)
    return F.when(last >= first, F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).otherwise(F.array().cast("array<date>"))


def parse_timestamp_text(text) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text naming a real calendar time into TIMESTAMP_NTZ.

    Anything else (empty text, other layouts, month 13, 31 February, hour 24) gives NULL,
    so one bad value never stops a load. The result does not depend on the session time zone.
    """
    c = as_column(text)
    return F.when(c.rlike(TIMESTAMP_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def start_of_day(day) -> Column:
    """Midnight of a date as TIMESTAMP_NTZ, for comparing timestamps with day cut-offs."""
    return F.to_date(as_column(day)).cast("timestamp_ntz")


def month_start(ts) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(as_column(ts)), "month")


def _seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)


def whole_days_between(start, end) -> Column:
    """Whole days elapsed from ``start`` to ``end`` (floor of elapsed time over 24 hours).

    Works on wall-clock TIMESTAMP_NTZ values from the calendar parts, so daylight-saving
    shifts of the session time zone cannot move the result.
    """
    s, e = as_column(start), as_column(end)
    elapsed = F.datediff(F.to_date(e), F.to_date(s)).cast("bigint") * 86400 + (_seconds_of_day(e) - _seconds_of_day(s))
    return F.floor(elapsed / F.lit(86400)).cast("bigint")


def utc_instant(ts) -> Column:
    """The TIMESTAMP whose UTC wall clock equals a TIMESTAMP_NTZ value.

    Event-time watermarks need TIMESTAMP; this conversion keeps week boundaries independent
    of the session time zone.
    """
    c = as_column(ts)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.date_part(F.lit("SECOND"), c), F.lit("UTC")
    )


def wall_clock_micros(ts) -> Column:
    """Microseconds from 1970 to a TIMESTAMP_NTZ value as a clock on the wall shows it, whatever the session time zone."""
    c = as_column(ts)
    return ((F.unix_date(F.to_date(c)).cast("bigint") * 86400 + _seconds_of_day(c)) * 1_000_000).cast("bigint")
