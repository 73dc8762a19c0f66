"""UTC calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC."""
    # Whole-number arithmetic: as a double, the last moments of far-off days round up to the next day.
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(F.call_function(
        "div", micros - F.pmod(micros, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def iso_weekday(day: Column) -> Column:
    """ISO day of week of a date: 1 Monday to 7 Sunday."""
    return (F.weekday(day) + 1).cast("int")


def as_utc_datetime(value) -> dt.datetime:
    """A date, naive datetime (read as UTC), aware datetime or ISO text, as aware UTC."""
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text) if "T" in text or " " in text else dt.date.fromisoformat(text)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value.astimezone(dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    raise TypeError(f"not a date or time: {value!r}")


def time_or_now(value=None) -> dt.datetime:
    """``value`` as aware UTC; the current time if it is None."""
    return dt.datetime.now(dt.timezone.utc) if value is None else as_utc_datetime(value)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return as_utc_datetime(value).date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def utc_timestamp_lit(value) -> Column:
    """A timestamp literal for an instant given as date, datetime or ISO text (UTC)."""
    instant = as_utc_datetime(value)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (instant - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def day_month_year_text(day: Column) -> Column:
    """'05.01.2023' for 2023-01-05."""
    return F.date_format(day, "dd.MM.yyyy")


def utc_midnight_after(day: Column) -> Column:
    """00:00 UTC of the day after ``day``, as a timestamp."""
    return F.timestamp_micros((F.unix_date(day).cast("bigint") + F.lit(1)) * F.lit(MICROS_PER_DAY))
