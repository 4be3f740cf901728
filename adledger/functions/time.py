"""Integer time arithmetic that cannot overflow or lose precision.

Event times are 64-bit millisecond counts parsed from untrusted text, so
values near the ends of the range occur. Division through ``double`` would
round above 2**53, and plain ``+``/``-`` raise under ANSI mode on overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value: Column | str, divisor: int) -> Column:
    """``floor(value / divisor)`` for a positive integer divisor, exactly, as bigint."""
    value = _col(value)
    truncated = F.call_function("div", value, F.lit(divisor))
    return F.when((value % divisor) < 0, truncated - 1).otherwise(truncated)


def within_horizon(ts: Column | str, expose_ts: Column | str, horizon_ms: int) -> Column:
    """``ts <= expose_ts <= ts + horizon_ms`` without overflow; false when either is null."""
    ts, expose_ts = _col(ts), _col(expose_ts)
    return F.coalesce((expose_ts >= ts) & (F.try_subtract(expose_ts, ts) <= horizon_ms), F.lit(False))


# Millisecond times whose microsecond value fits a Spark timestamp.
MAX_TIMESTAMP_MS = 9_223_372_036_854_775


def truncate_ms(ms: Column | str, unit_ms: int) -> Column:
    """Epoch milliseconds truncated to a UTC unit (hour, minute), as a timestamp.

    Times outside Spark's timestamp range give null rather than failing.
    """
    bound = MAX_TIMESTAMP_MS - unit_ms
    kept = F.when(_col(ms).between(-bound, bound), _col(ms))
    return F.timestamp_millis(floor_div(kept, unit_ms) * unit_ms)
