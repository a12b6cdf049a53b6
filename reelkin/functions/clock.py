"""Epoch-based time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

DAY_SECONDS = 86_400


def floor_to_multiple(seconds: Column, step: int) -> Column:
    """Round ``seconds`` down to a multiple of ``step``."""
    return seconds - pmod(seconds, lit(step))


def interval_start(timestamp_col: str, interval_seconds: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length interval."""
    return timestamp_seconds(
        floor_to_multiple(unix_seconds(timestamp_col), interval_seconds)
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / DAY_SECONDS).cast("int")
    )
