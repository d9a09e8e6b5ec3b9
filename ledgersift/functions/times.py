"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, pmod, unix_micros

from ledgersift.functions.numbers import floor_div

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def start_of_day(dt: datetime) -> datetime:
    """Truncate `dt` to midnight UTC."""
    return datetime.combine(as_utc(dt).date(), time.min, UTC)


def instant(dt: datetime) -> Column:
    """Return `dt` as a timestamp literal."""
    return lit(as_utc(dt))


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods of length `duration` between the epoch and `timestamp`."""
    return floor_div(unix_micros(timestamp), to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of `timestamp`, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")
