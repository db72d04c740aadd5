"""UTC time and calendar parts of epoch seconds, independent of the session time zone.

Sale times are whole seconds since 1970-01-01 00:00:00 UTC on the proleptic
Gregorian calendar with no leap seconds; negative values fall before 1970 and
values far beyond today (milliseconds sent by mistake) are still valid.
Calendar parts are computed from integer day and hour numbers, so no session
time zone or daylight-saving rule can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(value: Column, divisor: int) -> Column:
    # Exact floor division of a BIGINT: subtract the non-negative remainder first.
    return ((value - F.pmod(value, F.lit(divisor))) / divisor).cast("bigint")


def utc_time(epoch_seconds: Column | str) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall-clock time of ``epoch_seconds``."""
    epoch_start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _col(epoch_seconds), epoch_start)


def epoch_hour(epoch_seconds: Column | str) -> Column:
    """Whole hours since the epoch (floor), the finest grain of the rollup."""
    return _floor_div(_col(epoch_seconds), SECONDS_PER_HOUR)


def calendar_parts_of_hour(hour_number: Column | str) -> dict[str, Column]:
    """Year, month (1-12), day of month (1-31) and hour (0-23) of an epoch hour number."""
    hours = _col(hour_number)
    day = F.date_from_unix_date(_floor_div(hours, HOURS_PER_DAY).cast("int"))
    return {
        "year": F.year(day).cast("int"),
        "month": F.month(day).cast("int"),
        "day": F.dayofmonth(day).cast("int"),
        "hour": F.pmod(hours, F.lit(HOURS_PER_DAY)).cast("int"),
    }


def calendar_parts_of_epoch(epoch_seconds: Column | str) -> dict[str, Column]:
    """Year, month, day of month and hour of the UTC time of ``epoch_seconds``."""
    return calendar_parts_of_hour(epoch_hour(epoch_seconds))
