"""Column-level helpers.

Every helper returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time of day of a bar: H:MM:SS or HH:MM:SS, optionally with a fraction of
# one to six digits.
TIME_RE = r"^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(?:\.([0-9]{1,6}))?$"
# Bar delivery files are named YYYY-MM-DD.csv.
BAR_FILE_RE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"
# Daily risk files are named with a 4-character prefix, then YYYYMMDD.csv.
DAILY_FILE_RE = r"^.{4}([0-9]{8})\.csv$"

_MICROS = 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True for null, NaN and infinite values."""
    x = _col(c)
    return x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))


def finite(c: str | Column) -> Column:
    """The value, or null when it is null, NaN or infinite."""
    x = _col(c)
    return F.when(~is_missing(x), x)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that gives null for a zero or null divisor (never inf or NaN)."""
    return F.try_divide(_col(num), _col(den))


def time_micros(bar_time: str | Column) -> Column:
    """Microseconds since midnight of a bar time; null when malformed.

    One regular-expression test validates the text; the parts are then cut
    out by their places, which costs far less per row than splitting it.
    """
    t = _col(bar_time)
    full = F.when(F.substring(t, 2, 1) == ":", F.concat(F.lit("0"), t)).otherwise(t)
    hour, minute, second = (F.substring(full, at, 2).try_cast("long") for at in (1, 4, 7))
    micros = F.when(F.length(full) > 8, F.rpad(F.substring(full, 10, 6), 6, "0").try_cast("long")).otherwise(F.lit(0))
    return F.when(t.rlike(TIME_RE), ((hour * 60 + minute) * 60 + second) * _MICROS + micros)


def event_ts(trade_date: str | Column, micros: str | Column) -> Column:
    """Event time (timestamp without time zone) from a date and a time of day."""
    return F.timestamp_add("MICROSECOND", _col(micros), _col(trade_date).cast("timestamp_ntz"))


def cutoff_micros(cutoff: str) -> int:
    """Microseconds since midnight of a cutoff written like '15:30:00'."""
    m = re.match(TIME_RE, cutoff)
    if not m:
        raise ValueError(f"cutoff must look like HH:MM:SS, got {cutoff!r}")
    h, mi, s, frac = m.groups()
    us = int((frac or "").ljust(6, "0") or 0)
    return ((int(h) * 60 + int(mi)) * 60 + int(s)) * _MICROS + us


def bar_file_date(file_name: str | Column) -> Column:
    """Delivery date of a bar file named YYYY-MM-DD.csv; null if malformed or not a real date."""
    f = _col(file_name)
    return F.when(f.rlike(BAR_FILE_RE), F.substring(f, 1, 10).try_cast("date"))


def daily_file_date(file_name: str | Column) -> Column:
    """Delivery date of a daily risk file named PPPPYYYYMMDD.csv; null if malformed."""
    f = _col(file_name)
    return F.try_to_date(F.regexp_extract(f, DAILY_FILE_RE, 1), "yyyyMMdd")
