"""Time expressions. The warehouse works in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2024, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

_ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)?)?$"
_OFFSET = r"(Z|z|[+-]\d{2}(:?\d{2})?)$"
_NO_SECONDS = r"([T ]\d{2}:\d{2})(Z|z|[+-]\d{2}(?::?\d{2})?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_literal(as_of=None) -> Column:
    """A timestamp literal for the as-of time (default 2024-07-01 00:00 UTC)."""
    value = DEFAULT_AS_OF if as_of is None else as_of
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def as_of_value(as_of=None) -> dt.datetime:
    """The as-of time as an aware UTC datetime (default 2024-07-01 00:00 UTC)."""
    value = DEFAULT_AS_OF if as_of is None else as_of
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def parse_instant(text) -> Column:
    """ISO 8601 text to a timestamp; a time without offset is UTC; bad text is null.

    Seconds may be missing, and so may the time of day, but not the date.
    """
    t = F.when(_col(text).rlike(_ISO_TIME), F.regexp_replace(_col(text), _NO_SECONDS, "$1:00$2"))
    with_zone = F.when(t.rlike(_OFFSET), t).otherwise(F.concat(t, F.lit("Z")))
    return with_zone.try_cast("timestamp")


def utc_date(ts) -> Column:
    """Calendar day of a timestamp in UTC, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    day_micros = F.lit(86_400_000_000)
    days = F.call_function("div", micros - F.pmod(micros, day_micros), day_micros)
    return F.date_from_unix_date(days.cast("int"))


def day_string(ts) -> Column:
    """UTC calendar day as ``YYYY-MM-DD``."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")
