"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of a validity interval and start of the unknown member's interval.
FAR_FUTURE = dt.date(9999, 12, 31)
FAR_PAST = dt.date(1900, 1, 1)

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zone_date(ts: Column | str, offset_hours: int = 0) -> Column:
    """Calendar date of an instant at a fixed UTC offset."""
    micros = F.unix_micros(_as_col(ts)) + F.lit(offset_hours * _MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return zone_date(ts, 0)


def zone_wall_clock(ts: Column | str, offset_hours: int) -> Column:
    """HH:mm:ss of an instant at a fixed UTC offset."""
    micros = F.unix_micros(_as_col(ts)) + F.lit(offset_hours * _MICROS_PER_HOUR)
    secs = F.pmod(F.floor(micros / F.lit(1_000_000)), F.lit(86_400))
    return F.format_string(
        "%02d:%02d:%02d",
        (secs / 3600).cast("int"),
        ((secs % 3600) / 60).cast("int"),
        (secs % 60).cast("int"),
    )


def file_date(file_name: Column | str) -> Column:
    """Date carried by a landing file name (the first run of 8 digits)."""
    digits = F.regexp_extract(_as_col(file_name), r"(\d{8})", 1)
    return F.try_to_date(digits, "yyyyMMdd")


def date_key(d: Column | str) -> Column:
    """yyyyMMdd as an integer; NULL for a NULL date."""
    c = _as_col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def utc_instant(value: dt.datetime | dt.date) -> Column:
    """Timestamp literal for a UTC wall-clock value, independent of any time zone setting."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    micros = (value - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def as_utc(value: dt.datetime) -> dt.datetime:
    """The instant of a UTC wall-clock value, for rows made on the driver in any time zone."""
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value


def iso_week_start(d: Column | str) -> Column:
    """Monday that starts the ISO week holding date ``d``."""
    c = _as_col(d)
    return F.date_sub(c, F.pmod(F.dayofweek(c) + 5, F.lit(7)))
