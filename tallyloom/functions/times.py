"""UTC date and time helpers that use epoch values to be independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400


def from_epoch(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, truncating fractional seconds."""
    column = col(seconds) if isinstance(seconds, str) else seconds
    return timestamp_seconds(column.try_cast("long"))


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period."""
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def parse_instant(text: str) -> float:
    """Parse an ISO datetime into epoch seconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return (parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)).timestamp()
