"""Clock arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def duration_micros(text: str | int | float) -> int:
    """Parse ``"2 seconds"``, ``"10 seconds"``, ``"5 minutes"`` or a number of seconds."""
    if isinstance(text, (int, float)):
        return int(round(text * MICROS_PER_SECOND))
    amount, unit = text.strip().split()
    unit = unit.lower().rstrip("s")
    scale = {
        "microsecond": 1,
        "millisecond": MICROS_PER_MS,
        "second": MICROS_PER_SECOND,
        "minute": 60 * MICROS_PER_SECOND,
        "hour": MICROS_PER_HOUR,
        "day": MICROS_PER_DAY,
    }[unit]
    return int(round(float(amount) * scale))


def micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def diff_ms(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole milliseconds (rounded toward negative infinity)."""
    return F.floor((micros(later) - micros(earlier)) / MICROS_PER_MS).cast("bigint")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def time_bucket(ts: Column | str, width_micros: int) -> Column:
    """Epoch-aligned bucket number of a timestamp."""
    return F.floor(micros(ts) / F.lit(width_micros)).cast("bigint")
