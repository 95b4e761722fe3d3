"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import datetime
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    floor,
    lit,
    month,
    regexp_replace,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
)

from ledgerwind.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

# Timestamps are stored as 64-bit microseconds, which limits them to this many seconds before or after the epoch.
_MAX_EPOCH_SECONDS = 2**63 // 1_000_000

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a ``timestamp_ntz`` in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if invalid."""
    text = as_column(text)
    return when(
        text.rlike(_DATE_PATTERN + r" \d\d:\d\d:\d\d\z"), text.try_cast("timestamp_ntz")
    )


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would shift the value by the system time zone."""
    return lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def epoch_to_utc(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, returning null for values outside the timestamp range."""
    seconds = as_column(seconds)
    return timestamp_seconds(
        when(seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)
    )


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_epoch_day(instant).cast("int"))


def utc_midnight(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return timestamp_seconds(_epoch_day(instant) * SECONDS_PER_DAY)


def period_label(date: ColumnOrName, unit: Literal["month", "day"]) -> Column:
    """Format a date as ``YYYY-MM`` or ``YYYY-MM-DD``, depending on ``unit``."""
    date_str = as_column(date).cast("date").cast("string")
    return date_str if unit == "day" else regexp_replace(date_str, r"-\d\d$", "")


def calendar_features(date: ColumnOrName) -> dict[str, Column]:
    """Return the feature columns ``weekday`` (0 is Monday) and ``month`` (1 is January)."""
    return {"weekday": weekday(date), "month": month(date)}


def future_dates(last_date: ColumnOrName, horizon: int) -> list[Column]:
    """Return the next ``horizon`` dates after ``last_date``."""
    return [date_add(last_date, step) for step in range(1, horizon + 1)]


def duration_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return minutes from ``start`` to ``end``, both truncated to seconds; negative if ``end`` is earlier."""
    return (unix_seconds(end) - unix_seconds(start)) / 60


def _epoch_day(instant: ColumnOrName) -> Column:
    return floor(unix_seconds(instant) / SECONDS_PER_DAY)
