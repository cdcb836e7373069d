"""Helpers for naive timestamps, independent of the session and system time zones."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    make_interval,
    regexp_extract,
    substring_index,
    translate,
    when,
)

RUN_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"

# Matches supported retention periods, such as "90 days" or "1 Year".
RETENTION_PERIOD_PATTERN = r"(?i)\A *(\d{1,3}) (day|month|year)s? *\z"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. Call once per job so all writes share a timestamp."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: Column | datetime | date) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` column. Dates are treated as midnight."""
    column = timestamp if isinstance(timestamp, Column) else lit(timestamp.isoformat())
    return column.cast("timestamp_ntz")


def format_run_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYYMMDD_HHMMSS``.

    Avoids ``date_format``, which converts through the session time zone and shifts times that fall in a DST gap.
    """
    return translate(substring_index(timestamp.cast("string"), ".", 1), " -:", "_")


def is_late_arrival() -> Column:
    """Return whether the date of ``arrived_at`` is later than ``delivery_date``."""
    return col("arrived_at").cast("date") > col("delivery_date")


def expiry_timestamp(created_at: Column, period: Column) -> Column:
    """Add a retention period in calendar units to ``created_at``. Returns null if the period cannot be parsed."""
    amount = regexp_extract(period, RETENTION_PERIOD_PATTERN, 1).try_cast("int")
    unit = lower(regexp_extract(period, RETENTION_PERIOD_PATTERN, 2))
    return created_at + (
        when(unit == "day", make_interval(days=amount))
        .when(unit == "month", make_interval(months=amount))
        .when(unit == "year", make_interval(years=amount))
    )
