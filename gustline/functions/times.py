"""Arithmetic on timezone-naive UTC timestamps.

`date_trunc`, `date_format` and `timestampdiff` use the session time zone and give wrong results around
DST transitions. This module uses interval arithmetic instead.
"""

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, month, when, year

QUARTER_HOUR = 15 * 60
HOUR = 60 * 60
DAY = 24 * HOUR
WEEK = 7 * DAY
QUARTERS_PER_HOUR = HOUR // QUARTER_HOUR

EPOCH = datetime(1970, 1, 1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(dt: datetime | None) -> Column:
    """Create a `timestamp_ntz` literal that is independent of the session and system time zones."""
    return lit(dt and as_utc(dt).isoformat()).cast("timestamp_ntz")


def is_any_of(ts: Column, datetimes: Iterable[datetime]) -> Column:
    """Check whether the timestamp equals any of the given datetimes."""
    return ts.isin([time_literal(dt) for dt in datetimes])


def add_seconds(ts: Column, seconds: Column | int) -> Column:
    """Add `seconds`, which may be negative, to the timestamp."""
    return ts + expr("INTERVAL '1' SECOND") * seconds


def hours_between(start: Column, end: Column) -> Column:
    """Return the whole hours from `start` to `end`, truncated toward zero."""
    return ((end - start).cast("bigint") / HOUR).cast("bigint")


def lead_hours() -> Column:
    """Return a forecast row's lead time in whole hours, measured from the run that issued it."""
    return hours_between(col("time_of_prediction"), col("forecast_timestamp"))


def slot(ts: Column, seconds: int) -> Column:
    """Return the timestamp's bucket index, for buckets of length `seconds` counted from the Unix epoch."""
    return F.floor((ts - time_literal(EPOCH)).cast("bigint") / seconds)


def slot_start(index: Column, seconds: int) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return add_seconds(time_literal(EPOCH), index * seconds)


def floor_time(ts: Column, seconds: int) -> Column:
    """Round the timestamp down to a multiple of `seconds`."""
    return slot_start(slot(ts, seconds), seconds)


def ceil_time(ts: Column, seconds: int) -> Column:
    """Round the timestamp up to a multiple of `seconds`."""
    floor = floor_time(ts, seconds)
    return when(floor < ts, add_seconds(floor, seconds)).otherwise(floor)


def week_start(ts: Column) -> Column:
    """Truncate the timestamp to the start of its week, Monday at 00:00."""
    epoch_offset = EPOCH.weekday() * DAY
    return add_seconds(floor_time(add_seconds(ts, epoch_offset), WEEK), -epoch_offset)


def year_month(ts: Column) -> Column:
    """Return the year and month as a YYYYMM integer, such as 202006."""
    return year(ts) * 100 + month(ts)
