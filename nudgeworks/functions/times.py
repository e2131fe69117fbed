"""Column expressions for timezone-naive event timestamps (TIMESTAMP_NTZ).

Spark's `timestamp_diff`, `date_trunc` and `date_format` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These helpers use interval arithmetic, which
is unaffected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss' with an optional ' UTC' suffix. Year 0 is not a valid calendar year.
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?: UTC)?\z"

# Start hours of the time-of-day buckets. Earlier hours count as late night.
WORKING_HOURS_START = 7
EVENING_START = 18

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SATURDAY = 5


def parse_time(text: Column) -> Column:
    """Parse a timestamp in the tracker's format. Return null for other formats or invalid dates."""
    return F.when(
        text.rlike(TIMESTAMP_PATTERN),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def utc_now() -> Column:
    """Return the query start time in UTC, regardless of the session time zone."""
    return F.expr(
        f"timestampadd(MICROSECOND, unix_micros(current_timestamp()), {EPOCH})"
    )


def seconds_interval(seconds: int) -> Column:
    """Return an interval of the given number of seconds."""
    return F.expr(f"INTERVAL {seconds:d} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, negative if `end` is earlier."""
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to Unix epoch seconds, as a decimal with microsecond precision."""
    return (timestamp - F.expr(EPOCH)).cast("decimal(18,6)")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert whole Unix epoch seconds to a timestamp."""
    return F.expr(EPOCH) + seconds_interval(1) * seconds


def time_bucket_index(unix_seconds: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing `unix_seconds`."""
    return F.floor(F.floor(unix_seconds).cast("long") / bucket_seconds)


def time_bucket_start(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the start of the fixed-width time bucket containing `timestamp`."""
    return from_epoch_seconds(
        time_bucket_index(epoch_seconds(timestamp), bucket_seconds) * bucket_seconds
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before the date of `timestamp`."""
    date = timestamp.cast("date")
    return F.date_sub(date, F.weekday(date))


def is_weekend(timestamp: Column) -> Column:
    """Return whether `timestamp` falls on a Saturday or Sunday, or null for null input."""
    return F.weekday(timestamp.cast("date")) >= _SATURDAY


def time_of_day(timestamp: Column) -> Column:
    """Return the time-of-day bucket. Null timestamps count as evening."""
    hour = F.hour(timestamp)
    return (
        F.when(hour < WORKING_HOURS_START, "late-night")
        .when(hour < EVENING_START, "working-hours")
        .otherwise("evening")
    )
