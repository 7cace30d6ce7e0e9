"""Column expressions: literals, facility filters, label ranks, names and dates."""

from cohortspark.functions.expressions import (
    age_nearest_year,
    at_location,
    blank_if_null,
    day,
    days_between,
    dmy,
    field_rank,
    joined_with_spaces,
    month_start,
    nulls_last_key,
    ts,
)

__all__ = [
    "age_nearest_year",
    "at_location",
    "blank_if_null",
    "day",
    "days_between",
    "dmy",
    "field_rank",
    "joined_with_spaces",
    "month_start",
    "nulls_last_key",
    "ts",
]
