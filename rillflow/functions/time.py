"""Time expressions that do not depend on the session time zone.

Days, hours and minutes are cut from epoch milliseconds with exact integer
arithmetic, so results are the same whatever ``spark.sql.session.timeZone``
says and however large or negative the numbers are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
#: Timestamps count microseconds in 64 bits.
FURTHEST_MS = (1 << 63) // 1000 - 1


def floor_div(value: Column, divisor: int) -> Column:
    """``floor(value / divisor)`` for a positive ``divisor``, in exact BIGINT arithmetic."""
    if divisor <= 0:
        raise ValueError("divisor must be positive")
    d = F.lit(int(divisor)).cast("bigint")
    v = value.cast("bigint")
    # v - pmod(v, d) is an exact multiple of d, so integral division is exact.
    return F.call_function("div", v - F.pmod(v, d), d).cast("bigint")


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp (sub-millisecond digits are truncated)."""
    return F.unix_millis(ts.cast("timestamp"))


def batch_of_ms(ms: Column, interval_ms: int) -> Column:
    """Index of the fixed-length interval holding ``ms``: ``floor(ms / interval_ms)``."""
    return floor_div(ms, interval_ms)


def utc_day_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int"))


def timestamp_of_ms(ms: Column) -> Column:
    """Timestamp of an epoch-millisecond value; null where it lies beyond what a timestamp can hold."""
    return F.when(ms.between(-FURTHEST_MS, FURTHEST_MS), F.timestamp_millis(ms))


def utc_floor_ts(ms: Column, unit_ms: int) -> Column:
    """Timestamp of ``ms`` floored to a whole multiple of ``unit_ms`` since the epoch."""
    return timestamp_of_ms(floor_div(ms, unit_ms) * F.lit(int(unit_ms)))
