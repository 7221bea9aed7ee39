"""Helpers for calendar months and timezone-naive timestamps."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, trunc


def trunc_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a consecutive month number for use in range-based window frames."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_start(base_date: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after ``base_date``."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"timestamps carry no time zone, got {timestamp.isoformat()}")
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
