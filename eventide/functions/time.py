"""Time helpers. Window math runs on integer microseconds, so it is exact and zone-free."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "us": 1, "microsecond": 1, "microseconds": 1,
    "ms": 1_000, "millisecond": 1_000, "milliseconds": 1_000,
    "s": 1_000_000, "sec": 1_000_000, "second": 1_000_000, "seconds": 1_000_000,
    "m": 60_000_000, "min": 60_000_000, "minute": 60_000_000, "minutes": 60_000_000,
    "h": 3_600_000_000, "hour": 3_600_000_000, "hours": 3_600_000_000,
    "d": 86_400_000_000, "day": 86_400_000_000, "days": 86_400_000_000,
}

DAY_US = 86_400_000_000


def to_micros(duration: int | float | str) -> int:
    """Duration in microseconds. Numbers are seconds; text is like ``'5 minutes'`` or ``'10 s'``."""
    if isinstance(duration, (int, float)):
        return int(round(duration * 1_000_000))
    match = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-zA-Z]+)\s*", duration)
    if not match or match.group(2).lower() not in _UNITS:
        raise ValueError(f"cannot read duration {duration!r}")
    return int(round(float(match.group(1)) * _UNITS[match.group(2).lower()]))


def interval_text(duration: int | float | str) -> str:
    """Duration as Spark interval text, e.g. ``'300000000 microseconds'``."""
    return f"{to_micros(duration)} microseconds"


def ts_seconds(col: str | Column) -> Column:
    """Unix seconds to a timestamp (read as seconds, never as milliseconds)."""
    return F.timestamp_seconds(F.col(col) if isinstance(col, str) else col)


def ts_millis(col: str | Column) -> Column:
    """Unix milliseconds to a timestamp with millisecond precision."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def micros(ts: str | Column) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def floor_to(ts: str | Column, size: int | float | str) -> Column:
    """Start of the epoch-aligned bucket of length ``size`` holding ``ts``, in microseconds."""
    us = micros(ts)
    return us - F.pmod(us, F.lit(to_micros(size)))


def bucket_index(ts: str | Column, size: int | float | str) -> Column:
    """Number of the epoch-aligned bucket of length ``size`` holding ``ts``."""
    return F.floor(floor_to(ts, size) / F.lit(to_micros(size))).cast("long")


def tumbling_end(ts: str | Column, size: int | float | str) -> Column:
    """End of the tumbling window ``[start, start + size)`` that holds ``ts``."""
    return F.timestamp_micros(floor_to(ts, size) + F.lit(to_micros(size)))


def tumbling_start(ts: str | Column, size: int | float | str) -> Column:
    return F.timestamp_micros(floor_to(ts, size))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(DAY_US)).cast("int"))


def next_utc_midnight(ts: str | Column) -> Column:
    """The first UTC midnight after ``ts``."""
    return F.timestamp_micros(floor_to(ts, "1 day") + F.lit(DAY_US))


def add_duration(ts: str | Column, duration: int | float | str) -> Column:
    """``ts + duration``, exact to the microsecond."""
    return F.timestamp_micros(micros(ts) + F.lit(to_micros(duration)))


def seconds_between(a: str | Column, b: str | Column) -> Column:
    """``b - a`` in (fractional) seconds."""
    return (micros(b) - micros(a)) / F.lit(1_000_000)


def format_utc(ts: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render a timestamp in UTC whatever the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), col.cast("timestamp_ntz")), pattern)


def from_millis(values: pd.Series) -> pd.Series:
    """UTC timestamps from milliseconds, None where one is missing.

    As floats, which a missing value makes of them, ``to_datetime`` at times reports an overflow that isn't there.
    """
    return pd.to_datetime(values.astype("Int64"), unit="ms", utc=True)
