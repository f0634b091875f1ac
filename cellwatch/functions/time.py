"""Time of day and calendar labels for epoch-millisecond times.

All arithmetic is exact integer arithmetic on the epoch value, so results do
not depend on the session time zone, and times off the 10-minute grid fall in
the hour or minute that contains them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(time_ms: str | Column) -> Column:
    """UTC hour of day, 0-23: floor(time_ms / 3600000) mod 24, non-negative."""
    ms_of_day = F.pmod(_col(time_ms), F.lit(MS_PER_DAY))
    return F.floor(ms_of_day / F.lit(MS_PER_HOUR)).cast("int")


def hour_start(time_ms: str | Column) -> Column:
    """Start of the full UTC hour that holds a time, in epoch milliseconds."""
    t = _col(time_ms)
    return F.try_subtract(t, F.pmod(t, F.lit(MS_PER_HOUR)))


def utc_day(time_ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    t = _col(time_ms)
    days = ((t - F.pmod(t, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def clock_label(time_ms: str | Column, zone: str = "UTC") -> Column:
    """Local wall time ``HH:mm`` of an instant in ``zone``; seconds are dropped.

    UTC is computed by arithmetic.  Other zones convert a time-zone-free UTC
    timestamp into the zone's wall time and read hour and minute from it, which
    never consults the session zone.
    """
    t = _col(time_ms)
    if zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        hour = F.floor(F.pmod(t, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR))
        minute = F.floor(F.pmod(t, F.lit(MS_PER_HOUR)) / F.lit(MS_PER_MINUTE))
    else:
        utc_wall = F.timestamp_add("MILLISECOND", t, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
        hour = F.hour(local)
        minute = F.minute(local)
    return F.when(t.isNotNull(), F.format_string("%02d:%02d", hour.cast("int"), minute.cast("int")))
