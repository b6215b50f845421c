"""Time helpers that do not depend on the session time zone.

Partition values are derived from the UTC calendar whatever the session's
time zone is: the day comes from the epoch day number and the hour from the
epoch hour number, both computed on the instant's microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def ingest_hour_values(ts: Column) -> dict[str, Column]:
    """Two-digit UTC ``year``, ``month``, ``day`` and 24-hour ``hour`` strings."""
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))
    hour = F.pmod(F.floor(micros / F.lit(_MICROS_PER_HOUR)), F.lit(24))
    return {
        "year": F.date_format(day, "yy"),
        "month": F.date_format(day, "MM"),
        "day": F.date_format(day, "dd"),
        "hour": F.lpad(hour.cast("string"), 2, "0"),
    }


def hour_start(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    hours = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))


def hour_number(ts: Column) -> Column:
    """Whole hours since the epoch (floor), as a bucket id."""
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))


def plus_interval(ts: Column, interval: str) -> Column:
    """``ts + INTERVAL ...``, such as ``plus_interval(col, "1 hour")``."""
    return ts + F.expr(f"INTERVAL {interval}")


def millis_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later`` (floor)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000)).cast("long")
