"""UTC time bucketing that is independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def utc_hour(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / HOUR_SECONDS) * HOUR_SECONDS
    )


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds. Unlike a day interval, this is unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def parse_utc(timestamp: datetime | str) -> datetime:
    """Convert an ISO string or datetime to UTC. Values without a time zone are treated as UTC."""
    parsed = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)
