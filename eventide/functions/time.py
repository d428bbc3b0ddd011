"""Event-time arithmetic on integer epochs.

Everything here works on integer epoch values and never on the session time zone, so results are
the same whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value: Column | str, divisor: int) -> Column:
    """Exact integer floor division of a bigint column by a positive constant."""
    v = _col(value)
    return ((v - F.pmod(v, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def seconds_to_ts(epoch_seconds: Column | str) -> Column:
    """Epoch seconds (bigint) to a TIMESTAMP instant."""
    return F.timestamp_seconds(_col(epoch_seconds))


def local_day(epoch_seconds: Column | str, utc_offset_seconds: int = 8 * 3600) -> Column:
    """Calendar date of an instant at a fixed UTC offset (default UTC+08:00)."""
    days = floor_div(_col(epoch_seconds) + F.lit(utc_offset_seconds), 86400)
    return F.date_from_unix_date(days.cast("int"))


def window_index_range(t: Column | str, size: int, slide: int) -> tuple[Column, Column]:
    """First and last index ``e`` of the sliding windows ``[e*slide - size, e*slide)`` holding ``t``.

    ``t``, ``size`` and ``slide`` share one unit (seconds or milliseconds). A window ends at
    ``e * slide``; it holds ``t`` when ``t < e*slide <= t + size``. Works for any size and slide,
    including sizes that are not a multiple of the slide.
    """
    tc = _col(t)
    return floor_div(tc, slide) + 1, floor_div(tc + F.lit(size), slide)
