"""Timestamp helpers that never depend on the session time zone.

Raw tables hold timestamps without zone. A Python ``datetime`` given to
``lit`` would become a zoned timestamp read in the session's zone, so
literals are built as ``timestamp_ntz`` from their text, and slot arithmetic
counts whole minutes from calendar dates, hours and minutes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def minutes_since(origin: dt.datetime, ts: Column) -> Column:
    """Whole minutes from ``origin`` to ``ts`` (seconds dropped).

    Computed from the calendar date, hour and minute, so it is exact and
    needs no time zone.
    """
    day = F.date_diff(F.to_date(ts), F.lit(origin.date()))
    return day.cast("bigint") * 1440 + F.hour(ts) * 60 + F.minute(ts) - (origin.hour * 60 + origin.minute)


def plus_minutes(origin: dt.datetime, minutes: Column) -> Column:
    """``origin`` plus whole minutes, as ``timestamp_ntz``."""
    return ntz(origin) + F.make_dt_interval(mins=minutes.cast("int"))
