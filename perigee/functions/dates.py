"""Date, time and path expressions.

All of them are independent of the session time zone: days are DATE values,
instants are built from epoch microseconds, and text dates are parsed with an
explicit ``yyyy-MM-dd`` pattern.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = "yyyy-MM-dd"
_DAY_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_MICROS_PER_HOUR = 3_600_000_000
_SECONDS_PER_DAY = 86_400


def as_date(value) -> _dt.date:
    """A ``datetime.date`` from a date, a datetime or ``yyyy-MM-dd`` text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def as_utc_datetime(value) -> _dt.datetime:
    """An aware UTC datetime; naive values and text are taken as UTC."""
    if isinstance(value, _dt.datetime):
        moment = value
    elif isinstance(value, _dt.date):
        moment = _dt.datetime(value.year, value.month, value.day)
    else:
        moment = _dt.datetime.fromisoformat(str(value).replace("Z", "+00:00").replace(" UTC", ""))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    return moment.astimezone(_dt.timezone.utc)


def utc_timestamp(value) -> Column:
    """A TIMESTAMP literal for an instant given as text or datetime, read as UTC."""
    moment = as_utc_datetime(value)
    micros = (moment - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def epoch_seconds(ts: Column | None = None) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC; the current time by default."""
    return F.unix_seconds(F.current_timestamp() if ts is None else ts)


def now_whole_seconds() -> Column:
    """The query's current time, truncated to the second."""
    return F.timestamp_seconds(epoch_seconds())


def day_text(day: Column) -> Column:
    """A DATE as ``yyyy-MM-dd`` text."""
    return F.date_format(day, DAY_PATTERN)


def parse_day(text: Column) -> Column:
    """Strict ``yyyy-MM-dd`` text to DATE; NULL for anything else, e.g. ``2026-05`` or ``2026-02-30``."""
    return F.when(text.rlike(_DAY_REGEX), F.try_to_date(text, DAY_PATTERN))


def month_key(day: Column) -> Column:
    """The integer ``yyyyMM`` of a DATE."""
    return (F.year(day) * 100 + F.month(day)).cast("int")


def hours_since_day_start(ts: Column, day: Column) -> Column:
    """Hours from 00:00 UTC of ``day`` to the instant ``ts``."""
    day_start_micros = F.unix_date(day).cast("long") * (_SECONDS_PER_DAY * 1_000_000)
    return (F.unix_micros(ts) - day_start_micros) / F.lit(float(_MICROS_PER_HOUR))


def day_start_seconds(day: Column, plus_days: int = 0) -> Column:
    """Epoch seconds of 00:00 UTC on ``day`` plus ``plus_days``."""
    return (F.unix_date(day).cast("long") + plus_days) * _SECONDS_PER_DAY


def day_path(day: Column, root: str) -> Column:
    """``root/yyyy/MM/dd/yyyy-MM-dd.parquet``: the one-file-per-day raw layout."""
    return F.concat(
        F.lit(root.rstrip("/") + "/"),
        F.date_format(day, "yyyy/MM/dd"),
        F.lit("/"),
        day_text(day),
        F.lit(".parquet"),
    )
