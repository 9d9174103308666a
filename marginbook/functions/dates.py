"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    explode,
    lit,
    sequence,
    to_date,
    trunc,
)

from marginbook.schemas import TIME


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timezone-naive timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def format_year_month(date_col: Column | str) -> Column:
    """Format the month as a sortable, path-safe string such as ``2025-03``, or ``unknown`` for null."""
    return coalesce(date_format(to_date(date_col), "yyyy-MM"), lit("unknown"))


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date`` inclusive, or no rows if either is null."""
    return explode(sequence(start_date, end_date))


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Return a literal comparable with delivery timestamps, which are stored as timezone-naive UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast(TIME)


def run_timestamp_literal(as_of: datetime | None = None) -> Column:
    """Return the run timestamp as a literal, so it stays constant across repeated reads of a view."""
    return lit(as_of or datetime.now(UTC))
