"""Column expressions over typed flight legs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A scheduled departure written HHMM: exactly four digits.
HHMM_PATTERN = r"^[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dep_hour(dep_time: Column | str = "dep_time") -> Column:
    """Hour of an ``HHMM`` departure as INT, 0 to 24 (``2400`` gives 24).

    NULL when the time is not four digits or the hour is above 24, so such a
    flight cannot be placed before or after a cutoff hour.
    """
    t = _col(dep_time)
    hour = F.substring(t, 1, 2).try_cast("int")
    return F.when(t.rlike(HHMM_PATTERN) & (hour <= 24), hour)


def format_date(d: Column | str) -> Column:
    return F.date_format(_col(d), "yyyy-MM-dd")


def trip_key(origin: Column | str, via: Column | str, dest: Column | str,
             leg1_date: Column | str) -> Column:
    """Key of a stopover trip: ``X/Y/Z/yyyy-MM-dd`` with the first leg's date."""
    return F.concat_ws("/", _col(origin), _col(via), _col(dest), format_date(leg1_date))


def utc_day_lag(day: Column | str, ts: Column | str) -> Column:
    """Calendar days from a date to the UTC date of a timestamp.

    Computed on epoch days so the session time zone plays no part.
    """
    ts_day = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400))
    return (ts_day - F.unix_date(_col(day))).cast("int")
