"""Column expressions shared by the operators. All are built-in Spark functions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ts(value: datetime) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def day(value: date | datetime) -> Column:
    """A date literal."""
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")


def at_location(df: DataFrame, location: int | None, column: str = "location_id") -> DataFrame:
    """Rows at one facility, or at any known facility when ``location`` is None.

    A NULL location never matches a facility.
    """
    if location is None:
        return df.filter(F.col(column).isNotNull())
    return df.filter(F.col(column) == F.lit(location))


def field_rank(value: Column, order: tuple[str, ...] | list[str]) -> Column:
    """1-based position of ``value`` in ``order``; 0 when absent or NULL."""
    return F.coalesce(F.array_position(F.array(*[F.lit(v) for v in order]), value), F.lit(0)).cast("int")


def blank_if_null(value: Column) -> Column:
    """The value, or '' when it is NULL."""
    return F.coalesce(value, F.lit(""))


def joined_with_spaces(*parts: Column) -> Column:
    """Parts joined by single spaces, a NULL part read as ''. Nothing is trimmed."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(" "))
        pieces.append(blank_if_null(part))
    return F.concat(*pieces)


def dmy(value: Column) -> Column:
    """``dd/MM/yyyy`` text of a date or timestamp (NULL stays NULL)."""
    return F.date_format(value, "dd/MM/yyyy")


def days_between(later: Column, earlier: Column) -> Column:
    """Calendar days from the date of ``earlier`` to the date of ``later``."""
    return F.datediff(F.to_date(later), F.to_date(earlier))


def age_nearest_year(birthdate: Column, at: Column) -> Column:
    """Days from birth to ``at`` divided by 365 and rounded to the nearest year."""
    return F.round(F.datediff(at, birthdate) / F.lit(365)).cast("int")


def month_start(value: Column) -> Column:
    """First day of the value's calendar month."""
    return F.trunc(F.to_date(value), "month")


def nulls_last_key(value: Column) -> Column:
    """``(value IS NULL, value)`` as a struct, so that min() puts NULLs last."""
    return F.struct(value.isNull().alias("missing"), value.alias("value"))
