"""Timestamp arithmetic in epoch microseconds, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sentinel for open-ended intervals: later than any real timestamp, with headroom to avoid overflow in arithmetic.
OPEN_END_MICROS = 2**62


def to_epoch_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the epoch."""
    return (timestamp - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(
        microseconds=1
    )


def interval_end_micros(end: Column | str) -> Column:
    """Return an interval's end in epoch microseconds, or ``OPEN_END_MICROS`` if it is null."""
    return F.coalesce(F.unix_micros(end), F.lit(OPEN_END_MICROS))


def periods(micros: Column, period: int) -> Column:
    """Floor-divide ``micros`` by ``period``, rounding toward negative infinity."""
    divisor = F.lit(period)
    return F.call_function("div", micros - F.pmod(micros, divisor), divisor)


def floor_timestamp(timestamp: Column | str, period: int) -> Column:
    """Round a timestamp down to a multiple of ``period`` since the epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period)))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def sum_durations(micros: Column) -> Column:
    """Aggregate function: sum durations as a decimal, because a large fleet's total overflows 64 bits."""
    return F.sum(micros.cast("decimal(38, 0)"))


def micros_to_hours(micros: Column) -> Column:
    """Convert a duration in microseconds to fractional hours."""
    return micros.cast("double") / HOUR


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(periods(F.unix_micros(timestamp), DAY).cast("int"))


def local_day(timestamp: Column | str, zone: str) -> Column:
    """Return the local date of a timestamp in ``zone``."""
    return utc_day(F.from_utc_timestamp(timestamp, zone))


def local_month(timestamp: Column | str, zone: str) -> Column:
    """Return the first day of a timestamp's local month in ``zone``."""
    return F.trunc(local_day(timestamp, zone), "month")


def day_start(day: Column, zone: str) -> Column:
    """Return the timestamp at which a calendar day begins in ``zone``."""
    return F.to_utc_timestamp(
        F.timestamp_micros(F.unix_date(day).cast("long") * DAY), zone
    )


def format_local_time(
    timestamp: Column | str, zone: str, seconds: bool = False
) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm`` in ``zone``, optionally with ``:ss``."""
    local_timestamp = F.from_utc_timestamp(timestamp, zone)
    micros_of_day = F.pmod(F.unix_micros(local_timestamp), F.lit(DAY))
    units = [HOUR, MINUTE, SECOND] if seconds else [HOUR, MINUTE]
    parts = [
        F.lpad(
            (F.call_function("div", micros_of_day, F.lit(unit)) % 60).cast("string"),
            2,
            "0",
        )
        for unit in units
    ]
    return F.concat(
        utc_day(local_timestamp).cast("string"), F.lit(" "), F.concat_ws(":", *parts)
    )
