"""Timestamp arithmetic that is independent of the session and system time zones."""

import datetime
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local time is UTC+05:30, with no daylight saving time.
LOCAL_ZONE = "+05:30"
LOCAL_OFFSET_SECONDS = 5 * 3600 + 30 * 60

MICROS_PER_SECOND = 1_000_000
HALF_HOUR_SECONDS = 1800
HOUR_SECONDS = 3600
DAY_SECONDS = 86_400
HALF_HOURS_PER_DAY = DAY_SECONDS // HALF_HOUR_SECONDS

# How long a stream waits for late data before it closes a window.
WATERMARK_SECONDS = 60

# Timestamps are 64-bit microseconds. This limit (285,000 years) leaves headroom for window bounds.
_MAX_WINDOWABLE_MICROS = 9 * 10**18


@dataclass(frozen=True)
class Windows:
    """Event-time windows relative to the Unix epoch; tumbling unless ``slide`` is set."""

    duration: str
    slide: str | None = None
    offset: str = "0 seconds"

    def over(self, time_col: Column | str) -> Column:
        """Return the ``window`` grouping column. Rows with a null timestamp are dropped."""
        return F.window(
            time_col, self.duration, self.slide or self.duration, self.offset
        )


def fits_in_windows(time_col: str) -> Column:
    """Check whether ``Windows.over`` can compute a timestamp's window bounds without overflow."""
    return F.unix_micros(time_col).between(
        -_MAX_WINDOWABLE_MICROS, _MAX_WINDOWABLE_MICROS
    )


HALF_HOURS = Windows("30 minutes")
SLIDING_HALF_HOURS = Windows("30 minutes", slide="15 minutes")
LOCAL_DAYS = Windows("1 day", offset=f"{DAY_SECONDS - LOCAL_OFFSET_SECONDS} seconds")


def truncating_div(dividend: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding toward negative infinity."""
    return truncating_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return F.try_subtract(F.unix_micros(end), F.unix_micros(start))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in whole seconds, truncated toward zero."""
    return truncating_div(micros_between(start, end), MICROS_PER_SECOND)


def add_seconds(time_col: Column | str, seconds: int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return F.timestamp_micros(F.unix_micros(time_col) + seconds * MICROS_PER_SECOND)


def half_hour_index(time_col: Column | str) -> Column:
    """Return the index of a timestamp's half-hour window, counting from 0 at the Unix epoch."""
    return floor_div(F.unix_seconds(time_col), HALF_HOUR_SECONDS)


def half_hour_start(index: Column) -> Column:
    """Return the start timestamp of the half-hour window with the given index."""
    return F.timestamp_seconds(index * HALF_HOUR_SECONDS)


def _local_seconds(time_col: Column | str) -> Column:
    return F.unix_seconds(time_col) + LOCAL_OFFSET_SECONDS


def local_day(time_col: Column | str) -> Column:
    """Return the date in the local time zone."""
    return F.date_from_unix_date(
        floor_div(_local_seconds(time_col), DAY_SECONDS).cast("int")
    )


def local_second_of_day(time_col: Column | str) -> Column:
    """Return the number of whole seconds since local midnight."""
    return F.pmod(_local_seconds(time_col), F.lit(DAY_SECONDS))


def local_hour(time_col: Column | str) -> Column:
    """Return the hour of the local day (0 to 23)."""
    return truncating_div(local_second_of_day(time_col), HOUR_SECONDS).cast("int")


def local_half_hour(time_col: Column | str) -> Column:
    """Return the half-hour index within the local day (0 to 47)."""
    return truncating_div(local_second_of_day(time_col), HALF_HOUR_SECONDS).cast("int")


def local_midnight(day: Column | str) -> Column:
    """Return the start timestamp of a local day."""
    return F.timestamp_seconds(
        F.unix_date(day).cast("long") * DAY_SECONDS - LOCAL_OFFSET_SECONDS
    )


def on_local_days(time_col: str, days: Collection[datetime.date]) -> Column:
    """Check whether a timestamp's local date is in ``days``, with bounds for predicate pushdown."""
    if not days:
        return F.lit(False)
    start = local_midnight(F.lit(min(days)))
    end = local_midnight(F.date_add(F.lit(max(days)), 1))
    return (
        (F.col(time_col) >= start)
        & (F.col(time_col) < end)
        & local_day(time_col).isin(*days)
    )


def is_weekend(day: Column | str) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return F.weekday(day) >= 5
