"""Time handling: UTC instants, second truncation and UTC dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
MICROS_PER_DAY = 86_400_000_000
MAX_MILLIS = (2**63 - 1) // 1000


def as_utc(value: dt.datetime | dt.date | str | None) -> dt.datetime | None:
    """Read a start time given as datetime, date or ISO text; naive means UTC."""
    if value is None:
        return None
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def from_micros(micros: int | None) -> dt.datetime | None:
    """The UTC time of epoch microseconds.

    Spark hands timestamps to Python in the local zone of the process, so times that
    leave a DataFrame are fetched as microseconds instead.
    """
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=micros)


def to_micros(value: dt.datetime | str) -> int:
    """Epoch microseconds of an instant."""
    return (as_utc(value) - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)


def as_date(value: dt.datetime | dt.date | str) -> dt.date:
    """The UTC calendar date of a start given as date, datetime or text."""
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, str) and len(value.strip()) == 10:
        return dt.date.fromisoformat(value.strip())
    return as_utc(value).date()


def whole_second(value: dt.datetime | str) -> dt.datetime:
    """A start time with its fraction of a second cut off (UTC)."""
    return as_utc(value).replace(microsecond=0)


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant; safe in any session time zone."""
    return F.lit(as_utc(value)).cast("timestamp")


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(col: Column | str) -> Column:
    """Midnight UTC of a date as a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(F.unix_date(c).cast("long") * F.lit(MICROS_PER_DAY))


def epoch_millis_to_ts(col: Column | str) -> Column:
    """Epoch milliseconds to a timestamp; null, 0 and values no timestamp can hold give null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != 0, millis_to_ts(c))


def millis_to_ts(millis: Column) -> Column:
    """Epoch milliseconds to a timestamp, null outside the range of timestamps."""
    return F.when(millis.between(-MAX_MILLIS, MAX_MILLIS), F.timestamp_millis(millis))
