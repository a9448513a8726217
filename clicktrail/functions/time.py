"""Time rules of the daily run, as column expressions.

All day arithmetic is done on epoch microseconds, so results are UTC days
whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
DEFAULT_GRACE = dt.timedelta(hours=2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _micros(delta: dt.timedelta) -> int:
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def as_utc_datetime(day: dt.date | str) -> dt.datetime:
    """Midnight UTC of a date given as ``date`` or ``'YYYY-MM-DD'``."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    if isinstance(day, dt.datetime):
        return day if day.tzinfo else day.replace(tzinfo=dt.timezone.utc)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def as_date(day: dt.date | str) -> dt.date:
    if isinstance(day, str):
        return dt.date.fromisoformat(day)
    if isinstance(day, dt.datetime):
        return day.date()
    return day


def day_cutoff(run_date: dt.date | str) -> Column:
    """The cutoff of a run: 00:00 UTC of its run date, as a timestamp literal."""
    return F.lit(as_utc_datetime(run_date))


def day_index(ts) -> Column:
    """Whole UTC days since 1970-01-01 of a timestamp, rounded down."""
    m = F.unix_micros(_col(ts))
    return ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(day_index(ts))


def day_start(ts) -> Column:
    """00:00 UTC of the day holding a timestamp."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_DAY)))


def deadline(ts, grace: dt.timedelta = DEFAULT_GRACE) -> Column:
    """Time of the first daily run that can close a hit at ``ts``.

    That is the start of the hit's UTC day, plus one day, plus the grace the
    run waits for late arrivals.
    """
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_DAY)) + F.lit(MICROS_PER_DAY + _micros(grace)))


def date_deadline(day, grace: dt.timedelta = DEFAULT_GRACE) -> Column:
    """``deadline`` of any hit on a UTC date."""
    return F.timestamp_micros(
        F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY) + F.lit(MICROS_PER_DAY + _micros(grace))
    )


def epoch_day(day) -> Column:
    """Whole days from 1970-01-01 to a date (or to the UTC date of a timestamp)."""
    return F.unix_date(_col(day)).cast("long")


def day_slot(day, shift: int = 0) -> Column:
    """Alternating storage slot of a day: 0 or 1, never negative.

    ``shift=1`` gives the slot of the neighbouring day, which is the slot a
    run clears.
    """
    return F.pmod(epoch_day(day) + F.lit(shift), F.lit(2)).cast("int")


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, microseconds as the fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def grace_micros(grace: dt.timedelta) -> int:
    return _micros(grace)
