"""Time expressions that do not depend on the session time zone.

Bars and days are UTC and aligned to the epoch; computing them from epoch
microseconds keeps the result the same whatever ``spark.sql.session.timeZone``
the caller runs with.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = {
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}
DAY_MICROS = _MICROS["day"]


_UNITS = {
    "us": "microsecond", "microsecond": "microsecond",
    "ms": "millisecond", "millisecond": "millisecond",
    "s": "second", "sec": "second", "second": "second",
    "m": "minute", "min": "minute", "minute": "minute",
    "h": "hour", "hr": "hour", "hour": "hour",
    "d": "day", "day": "day",
}
_MICROS["microsecond"] = 1


def interval_micros(width: str | int | dt.timedelta) -> int:
    """Length in microseconds of an interval.

    Accepts a timedelta, a count of microseconds, or text such as
    ``"15 minutes"``, ``"1 hour"``, ``"90s"``, ``"1h"`` or ``"INTERVAL 1 DAY"``.
    """
    if isinstance(width, dt.timedelta):
        return int(width / dt.timedelta(microseconds=1))
    if isinstance(width, int):
        return width
    text = width.strip().lower()
    text = text[len("interval"):].strip() if text.startswith("interval") else text
    m = re.fullmatch(r"'?(\d+)'?\s*([a-z]+)", text)
    unit = m and (_UNITS.get(m.group(2)) or _UNITS.get(m.group(2).rstrip("s")))
    if not unit:
        raise ValueError(f"unsupported interval: {width!r}")
    return int(m.group(1)) * _MICROS[unit]


def millis_to_timestamp(col: Column | str) -> Column:
    """Epoch milliseconds (long) to an exact timestamp, with no trip through a double."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def bucket_start(ts: Column | str, width: str | int | dt.timedelta) -> Column:
    """Start of the epoch-aligned window ``[start, start + width)`` holding ``ts``."""
    w = interval_micros(width)
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(w)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    days = ((us - F.pmod(us, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("int")
    return F.date_from_unix_date(days)


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole milliseconds, as a long."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.unix_millis(a) - F.unix_millis(b)


def as_timestamp(value) -> Column:
    """A literal UTC timestamp from a datetime or an ISO text such as ``2026-03-09 12:00:00``."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        epoch = dt.datetime(1970, 1, 1)
        return F.timestamp_micros(F.lit((value - epoch) // dt.timedelta(microseconds=1)))
    raise TypeError(f"not a time: {value!r}")


def as_utc_date(value) -> dt.date:
    """The UTC date of a date, a datetime or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        return value
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc)
    return value.date()
