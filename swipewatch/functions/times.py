"""Event-time helpers for history offsets, timestamp parsing and time differences."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    left,
    length,
    lit,
    rint,
    substring,
    timestamp_add,
    timestamp_micros,
    try_add,
    unix_micros,
    unix_seconds,
    when,
)

from swipewatch.functions.numeric import as_column

HISTORY_START = datetime(2024, 1, 1, tzinfo=UTC)
MICROS_PER_SECOND = 1_000_000

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


def history_time(seconds: Column | str) -> Column:
    """Return the timestamp ``seconds`` after ``HISTORY_START``, rounded to the nearest microsecond."""
    offset_micros = rint(as_column(seconds) * MICROS_PER_SECOND).try_cast("bigint")
    return timestamp_micros(
        try_add(offset_micros, lit(int(HISTORY_START.timestamp()) * MICROS_PER_SECOND))
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with optional fractional seconds and UTC offset, returning null if invalid.

    Spark's cast also accepts bare dates, years and keywords such as ``now``; the regex rejects those. The cast does not
    support offsets beyond 18 hours, so those are subtracted manually.
    """
    sign = when(substring(text, -6, 1) == "+", 1).when(
        substring(text, -6, 1) == "-", -1
    )
    offset_minutes = sign * (
        substring(text, -5, 2).try_cast("int") * 60
        + substring(text, -2, 2).try_cast("int")
    )
    fallback = timestamp_add(
        "MINUTE", -offset_minutes, left(text, length(text) - 6).try_cast("timestamp")
    )
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        coalesce(text.try_cast("timestamp"), fallback),
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def to_epoch_minutes(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to whole minutes since the Unix epoch."""
    return floor(unix_seconds(timestamp) / 60)
