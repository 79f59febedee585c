"""Durations, look-back cutoffs and time text as Column expressions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(value) -> Column:
    """A UTC instant literal from 'YYYY-MM-DD HH:MM:SS' text or a datetime.

    Naive values are read as UTC whatever the session zone is.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def seconds_between(start, end) -> Column:
    """end - start in whole seconds (negative when the clock went back)."""
    return F.floor((F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(1_000_000)).cast("long")


def duration_text(seconds) -> Column:
    """Seconds as text in the style of Python's timedelta.

    0:05:00, 1 day, 1:05:00, 2 days, 0:00:00, -1 day, 23:55:00.  Days are
    floor(s / 86400); the rest is H:MM:SS with unpadded hours.  NULL stays NULL.
    """
    s = _c(seconds).cast("long")
    days = F.floor(s / F.lit(86400)).cast("long")
    rest = s - days * F.lit(86400)
    clock = F.format_string(
        "%d:%02d:%02d",
        F.floor(rest / F.lit(3600)).cast("long"),
        F.floor((rest % F.lit(3600)) / F.lit(60)).cast("long"),
        (rest % F.lit(60)).cast("long"))
    day_part = F.when(days == 0, F.lit("")).otherwise(
        F.format_string("%d %s, ", days,
                        F.when(F.abs(days) == 1, F.lit("day")).otherwise(F.lit("days"))))
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(F.concat(day_part, clock))


def minus_minutes(now, minutes) -> Column:
    """now - minutes (fractional allowed), to the microsecond."""
    return _shift(now, minutes, 60_000_000)


def minus_hours(now, hours) -> Column:
    """now - hours (fractional allowed), to the microsecond."""
    return _shift(now, hours, 3_600_000_000)


def _shift(now, amount, micros_per_unit: int) -> Column:
    n = now if isinstance(now, Column) else instant(now)
    a = F.lit(amount) if not isinstance(amount, (str, Column)) else _c(amount)
    delta = F.round(a.cast("double") * F.lit(float(micros_per_unit))).cast("long")
    return F.timestamp_micros(F.unix_micros(n.cast("timestamp")) - delta)


def http_date(ts) -> Column:
    """HTTP-date text to the second, e.g. 'Mon, 07 Dec 2026 00:00:00 GMT'.

    Formatting uses the session zone, which the jobs pin to UTC."""
    return F.date_format(_c(ts), "EEE, dd MMM yyyy HH:mm:ss 'GMT'")
