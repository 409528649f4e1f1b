"""UTC date and time expressions for event time and load time, independent of the session time zone.

``time`` is the event time in epoch seconds. ``loaded_at`` is when the row was loaded into the feed.
Weeks run from Sunday to Saturday because the refresh is scheduled every Sunday at 00:00.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# 2099-12-31 23:59:59. Larger values come from clients that report milliseconds.
LAST_VALID_TIME = 4_102_444_799


def has_valid_time() -> Column:
    """Check whether ``time`` is in the valid range of epoch seconds; null if ``time`` is null."""
    return F.col("time").between(1, LAST_VALID_TIME)


def min_time_where(condition: Column) -> Column:
    """Aggregate to the earliest ``time`` of the rows that meet the condition."""
    return F.min(F.when(condition, F.col("time")))


def epoch_to_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / DAY).try_cast("int"))


def event_date() -> Column:
    """Return the UTC date of ``time``, or null if the time is invalid."""
    return F.when(has_valid_time(), epoch_to_date(F.col("time")))


def next_refresh_date(day: Column) -> Column:
    """Return the first Sunday after ``day``."""
    return F.next_day(day, "Sunday")


def week_start(day: Column) -> Column:
    """Return the Sunday on or before ``day``."""
    return F.date_sub(next_refresh_date(day), 7)


def epoch_to_week_start(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to the date of the Sunday that starts that week."""
    return week_start(epoch_to_date(epoch_seconds))


def date_to_epoch(day: Column) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return F.unix_date(day).cast("long") * DAY


def load_date() -> Column:
    """Return the date of ``loaded_at``."""
    return F.col("loaded_at").cast("date")


def load_epoch_seconds() -> Column:
    """Return ``loaded_at`` truncated to whole epoch seconds."""
    seconds_of_day = (
        F.hour("loaded_at") * HOUR
        + F.minute("loaded_at") * MINUTE
        + F.second("loaded_at")
    )
    return date_to_epoch(load_date()) + seconds_of_day
