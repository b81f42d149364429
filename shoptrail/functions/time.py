"""UTC calendar arithmetic on epoch seconds, independent of the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    timestamp_micros,
    unix_seconds,
    weekday,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_long(value: Column | str) -> Column:
    """Cast to long, since the difference of two 32-bit event times can overflow an int."""
    return (col(value) if isinstance(value, str) else value).cast("long")


def period(epoch_seconds: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a time; negative before 1970."""
    return floor(to_long(epoch_seconds) / period_seconds)


def utc_date(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(period(epoch_seconds, DAY).cast("int"))


def week_start(epoch_seconds: Column | str) -> Column:
    """Return the Monday that starts the UTC week containing ``epoch_seconds``."""
    date = utc_date(epoch_seconds)
    return date_sub(date, weekday(date))


def timestamp_to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return utc_date(unix_seconds(timestamp))


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return timestamp_micros(lit((aware_dt - EPOCH) // timedelta(microseconds=1)))


def now() -> datetime:
    """Return the current UTC time, for use as a run timestamp."""
    return datetime.now(UTC)
