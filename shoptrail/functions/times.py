"""Time expressions. All timestamps are naive UTC and independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The largest epoch millisecond that fits in a 64-bit nanosecond timestamp (year 2262).
MAX_EPOCH_MS = 9_223_372_036_854
MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
EPOCH = datetime(1970, 1, 1)
RUN_ID_FORMAT = "%Y%m%d_%H%M%S"
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC; naive inputs are assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def epoch_ms(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds."""
    return (naive_utc(dt) - EPOCH) // timedelta(milliseconds=1)


def run_id(start_time: datetime) -> str:
    """Format a start time as a run or snapshot ID that sorts chronologically."""
    return naive_utc(start_time).strftime(RUN_ID_FORMAT)


def time_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``F.lit`` would apply the local time zone."""
    return F.lit(naive_utc(dt).isoformat()).cast("timestamp_ntz")


def valid_ms(column: str = "timestamp") -> Column:
    """Return the column's epoch milliseconds, or null if they are out of range."""
    return F.expr(
        f"if({column} >= -{MAX_EPOCH_MS} AND {column} <= {MAX_EPOCH_MS}, {column}, null)"
    )


def to_time(millis: Column) -> Column:
    """Convert valid epoch milliseconds to a timestamp."""
    return F.timestamp_add("MILLISECOND", millis, time_literal(EPOCH))


def to_date(millis: Column) -> Column:
    """Convert valid epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(millis / DAY_MS).cast("int"))


def to_hour(millis: Column) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return (F.pmod(millis, F.lit(DAY_MS)) / HOUR_MS).cast("int")


def to_weekday(millis: Column) -> Column:
    """Return the full English name of the UTC weekday."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(to_date(millis)))


def floor_ms(millis: Column, interval_ms: int) -> Column:
    """Floor epoch milliseconds to a multiple of ``interval_ms``, including times before 1970."""
    return millis - F.pmod(millis, F.lit(interval_ms))


def seconds_between(start: Column, end: Column) -> Column:
    """Return exact decimal seconds between timestamps; ``timestampdiff`` would apply DST."""
    return (end - start).cast("decimal(20,6)")


def whole_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between timestamps; for example, 23:00 to 01:00 gives 0."""
    return (end - start).cast("interval day").cast("long")
