"""Column expressions used across the marts."""

from martforge.functions.dates import (
    ORDINAL_ORIGIN,
    as_column,
    iso_week,
    last_completed_week,
    month_start,
    ordinal_week,
    parse_timestamp_text,
    start_of_day,
    week_end,
    week_span,
    whole_days_between,
)
from martforge.functions.text import (
    char_length,
    count_cyrillic,
    count_latin,
    count_matches,
    is_blank,
    join_nonempty,
    plain_decimal,
    safe_ratio,
)

__all__ = [
    "ORDINAL_ORIGIN",
    "as_column",
    "char_length",
    "count_cyrillic",
    "count_latin",
    "count_matches",
    "is_blank",
    "iso_week",
    "join_nonempty",
    "last_completed_week",
    "month_start",
    "ordinal_week",
    "parse_timestamp_text",
    "plain_decimal",
    "safe_ratio",
    "start_of_day",
    "week_end",
    "week_span",
    "whole_days_between",
]
