"""Time arithmetic on epoch microseconds, keeping results independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)
UNITS_PER_SECOND = {"seconds": 1, "milliseconds": 1000}

# 0001-01-01 00:00:00 and 9999-12-31 23:59:59, in epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799
_SECONDS_PER_DAY = 86_400


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("int")


def instant(epoch_micros: int | None) -> Column:
    """Return a timestamp literal, or null for ``None`` (such as the max timestamp of an empty table)."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("bigint"))


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add an exact duration to ``timestamp``, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def interval_start(timestamp: Column, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned interval."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, to_micros(interval)))


def next_boundary(timestamp: Column, interval: timedelta) -> Column:
    """Return the first interval boundary at or after ``timestamp``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros + F.pmod(-epoch_micros, to_micros(interval)))


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        floor_divide(F.unix_seconds(timestamp), _SECONDS_PER_DAY).cast("int")
    )


def month_label(date: Column) -> Column:
    return F.date_format(date, "yyyyMM")


def epoch_seconds(epoch: Column, unit: str) -> Column:
    """Convert an epoch time in ``seconds`` or ``milliseconds`` to whole seconds, rounding down."""
    if unit not in UNITS_PER_SECOND:
        raise ValueError(
            f"unit must be one of {sorted(UNITS_PER_SECOND)}, not {unit!r}"
        )
    return floor_divide(epoch.cast("bigint"), UNITS_PER_SECOND[unit])


def _local_seconds(epoch: Column, unit: str, time_zone: str) -> Column:
    """Return wall-clock time in ``time_zone`` as seconds since 1970-01-01 00:00, or null outside years 1 to 9999."""
    seconds = epoch_seconds(epoch, unit)
    local_seconds = F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(seconds), time_zone)
    )
    is_convertible = seconds.between(
        _FIRST_SECOND - _SECONDS_PER_DAY, _LAST_SECOND + _SECONDS_PER_DAY
    )
    return F.when(
        is_convertible,
        F.when(local_seconds.between(_FIRST_SECOND, _LAST_SECOND), local_seconds),
    )


def format_epoch(epoch: Column, unit: str, pattern: str, time_zone: str) -> Column:
    """Format an epoch time in ``time_zone`` with a Spark datetime ``pattern``. Return null outside years 1 to 9999."""
    in_range = _local_seconds(epoch, unit, time_zone).isNotNull()
    timestamp = (
        F.timestamp_seconds(epoch) if unit == "seconds" else F.timestamp_millis(epoch)
    )
    # Unlike date_format, to_csv accepts a time zone option. Use a separator that never appears in a pattern.
    options = {"timestampFormat": pattern, "timeZone": time_zone, "sep": "\x01"}
    return F.when(in_range, F.to_csv(F.struct(timestamp), options))


def day_bounds(epoch: Column, unit: str, time_zone: str) -> tuple[Column, Column]:
    """Return the start of the local day containing ``epoch`` and that start plus 86,400, both in epoch seconds."""
    midnight = interval_start(
        F.timestamp_seconds(_local_seconds(epoch, unit, time_zone)), DAY
    )
    start = F.unix_seconds(F.to_utc_timestamp(midnight, time_zone))
    return start, start + _SECONDS_PER_DAY
