"""UTC date and time functions. They use epoch arithmetic, so results do not depend on the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.functions.columns import ColumnOrName, as_column
from swipewatch.functions.numbers import round_down

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if it is invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def wall_clock_as_utc(time: ColumnOrName) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC. A cast would use the session time zone."""
    since_epoch = as_column(time) - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds(since_epoch.cast("decimal(18, 6)"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed microseconds. Subtracting timestamps would be affected by DST in the session time zone."""
    return F.unix_micros(end) - F.unix_micros(start)


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def utc_date(time: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / DAY_SECONDS).cast("int")
    )


def utc_hour(time: ColumnOrName) -> Column:
    return F.floor(F.pmod(F.unix_seconds(time), DAY_SECONDS) / HOUR_SECONDS)


def month_key(time: ColumnOrName) -> Column:
    """Return the UTC year and month as a ``yyyyMM`` integer."""
    day = utc_date(time)
    return F.year(day) * 100 + F.month(day)


def bucket_start(time: ColumnOrName, seconds: int) -> Column:
    """Return the start of the epoch-aligned time bucket that contains ``time``."""
    return F.timestamp_seconds(round_down(F.unix_seconds(time), seconds))


def bucket_millis(time: ColumnOrName, seconds: int) -> Column:
    """Return ``bucket_start`` in epoch milliseconds, for use as a chart's time axis."""
    return F.unix_millis(bucket_start(time, seconds))
