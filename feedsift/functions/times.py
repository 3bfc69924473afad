"""Helpers for post timestamps. Dates and hours are in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsift.functions.columns import floor_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600

_ISO_TIMESTAMP = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


def parse_iso_timestamp(created_at: Column) -> Column:
    """Parse an ISO 8601 string with a zone offset into a timestamp; return null for anything else."""
    return F.when(created_at.rlike(_ISO_TIMESTAMP), created_at.try_cast("timestamp"))


def to_epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor_div(F.unix_seconds(timestamp), SECONDS_PER_HOUR)


def hour_start(epoch_hour: Column) -> Column:
    """Return the start timestamp of an hour produced by `to_epoch_hour`."""
    return F.timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def to_utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (24 * SECONDS_PER_HOUR)).cast("int")
    )
