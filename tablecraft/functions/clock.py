"""Clock texts, clock integers and epoch conversions as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.columns import as_column

# Two digits at characters 1-2, 4-5 and 7-8; characters 3 and 6 may be anything.
FIXED_CLOCK = r"^[0-9]{2}[\s\S][0-9]{2}[\s\S][0-9]{2}"
# A time of day written HH:MM:SS with hours 00-23.
TIME_OF_DAY = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"


def fixed_clock_seconds(text) -> Column:
    """Seconds in a fixed-position ``HH:MM:SS[.fraction]`` duration text.

    Hours, minutes and seconds are read from characters 1-2, 4-5 and 7-8;
    the fraction is ignored and hours may exceed 23.  The result is null when
    any of the three pieces is not two digits (a one-digit hour, ``n/a``,
    null).  One anchored pattern checks all three pieces, then plain
    substrings are cast.
    """
    c = as_column(text)
    known = c.rlike(FIXED_CLOCK)
    total = (
        c.substr(1, 2).cast("bigint") * 3600 + c.substr(4, 2).cast("bigint") * 60
        + c.substr(7, 2).cast("bigint")
    )
    return F.when(known, total)


def time_of_day_seconds(text) -> Column:
    """Second of the day of a strict ``HH:MM:SS`` text; null when not a valid time."""
    c = as_column(text)
    total = c.substr(1, 2).cast("int") * 3600 + c.substr(4, 2).cast("int") * 60 + c.substr(7, 2).cast("int")
    return F.when(c.rlike(TIME_OF_DAY), total)


def date_plus_hhmm(date, hhmm) -> Column:
    """UTC timestamp of ``date`` at the clock time ``hhmm`` held as an integer.

    ``hhmm div 100`` hours and ``hhmm mod 100`` minutes are added to midnight,
    so 5 is 00:05 and 2359 is 23:59.
    """
    d, t = as_column(date), as_column(hhmm).cast("bigint")
    hours = F.floor(t / 100)
    minutes = t - hours * 100
    seconds = F.unix_date(d).cast("bigint") * 86400 + hours * 3600 + minutes * 60
    return F.timestamp_seconds(seconds)


def epoch_seconds(ts) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 UTC to ``ts``, rounded down."""
    micros = F.unix_micros(as_column(ts))
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / 1_000_000).cast("bigint")


def from_epoch_seconds(seconds) -> Column:
    """The instant ``seconds`` after the epoch."""
    return F.timestamp_seconds(as_column(seconds))


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(as_column(ts)) / MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_minute_of_day(ts) -> Column:
    """Minutes since UTC midnight of an instant, seconds truncated."""
    micros = F.pmod(F.unix_micros(as_column(ts)), F.lit(MICROS_PER_DAY))
    return F.floor(micros / MICROS_PER_MINUTE).cast("int")


def utc_weekday(ts) -> Column:
    """Day of the week of an instant in UTC, Monday 0 to Sunday 6."""
    return F.weekday(utc_date(ts))
