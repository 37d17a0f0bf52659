"""Calendar parts of UTC instants, as used by the load profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday(ts: Column | str) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(ts))


def is_weekend(ts: Column | str) -> Column:
    return weekday(ts) >= 5


def minute_of_day(ts: Column | str) -> Column:
    t = _col(ts)
    return F.hour(t) * 60 + F.minute(t)


def day_name(ts: Column | str) -> Column:
    """English full day name, e.g. 'Monday'."""
    return F.date_format(_col(ts), "EEEE")


def hour_floor(ts: Column | str) -> Column:
    return F.date_trunc("hour", _col(ts))


def hour_ceil(ts: Column | str) -> Column:
    """The instant rounded up to a whole hour (unchanged when already whole)."""
    t = _col(ts)
    f = F.date_trunc("hour", t)
    return F.when(f == t, f).otherwise(f + F.expr("INTERVAL 1 HOUR"))


def slot_start(ts: Column | str, step_seconds: int) -> Column:
    """Start of the fixed slot of ``step_seconds`` holding the instant, aligned to UTC midnight."""
    t = _col(ts)
    day = F.date_trunc("day", t)
    secs = F.unix_micros(t) - F.unix_micros(day)
    return F.timestamp_micros(F.unix_micros(day) + F.floor(secs / (step_seconds * 1_000_000)) * (step_seconds * 1_000_000))


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """All calendar parts, keyed by their output names."""
    t = _col(ts)
    return {
        "date": F.to_date(t),
        "hour": F.hour(t),
        "minute": F.minute(t),
        "day": F.dayofmonth(t),
        "month": F.month(t),
        "weekday": weekday(t),
        "day_name": day_name(t),
        "time_hhmm": F.date_format(t, "HH:mm"),
        "minute_of_day": minute_of_day(t),
        "is_weekend": is_weekend(t),
    }
