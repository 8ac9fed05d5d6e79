"""Time expressions that do not depend on the session time zone.

Log times are written as UTC wall-clock text and results are grouped by UTC
day, so every expression here works on epoch seconds or explicit UTC fields
rather than on the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-padded log time: yyyy-MM-dd HH:mm:ss.
_LOG_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def real_date(year: Column, month: Column, day: Column) -> Column:
    """Whether ``year-month-day`` is a day of the Gregorian calendar (years start at 1).

    Plain integer arithmetic, so no parser setting or ANSI mode changes the answer.
    """
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days_in_month = (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    return (year >= 1) & month.between(1, 12) & (day >= 1) & (day <= days_in_month)


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date ``year-month-day``, or NULL when that day does not exist."""
    return F.when(real_date(year, month, day), F.make_date(year, month, day))


def parse_log_time(col: Column) -> Column:
    """Parse the first 19 characters of ``col`` as a UTC ``yyyy-MM-dd HH:mm:ss``.

    Fields must be zero-padded and form a real calendar time (no February 30,
    hour 24 or second 60).  Anything after the 19th character, such as a
    ``,SSS`` suffix, is ignored.  Returns NULL when the text is not such a time.
    The instant is built from epoch seconds, so the result does not depend on
    the session time zone or parser settings.
    """
    head = F.substring(col, 1, 19)

    def number(start: int, length: int) -> Column:
        return F.substring(head, start, length).try_cast("int")

    year, month, day = number(1, 4), number(6, 2), number(9, 2)
    hour, minute, second = number(12, 2), number(15, 2), number(18, 2)
    ok = head.rlike(_LOG_TIME) & real_date(year, month, day) & (hour < 24) & (minute < 60) & (second < 60)
    secs = F.unix_date(F.make_date(year, month, day)).cast("bigint") * 86400 + hour * 3600 + minute * 60 + second
    return F.when(ok, F.timestamp_seconds(secs))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour (0 to 23) of an instant."""
    return (F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that holds ``ts``."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def day_label(day: Column) -> Column:
    """A date as ``yyyyMMdd`` text."""
    return F.date_format(day, "yyyyMMdd")


def minute_label(ts: Column) -> Column:
    """A UTC instant as ``yyyyMMddHHmm`` text, independent of the session zone."""
    secs = F.unix_seconds(ts)
    minute_of_day = (F.pmod(secs, F.lit(86400)) / 60).cast("int")
    return F.concat(
        day_label(utc_date(ts)),
        F.lpad((minute_of_day / 60).cast("int").cast("string"), 2, "0"),
        F.lpad(F.pmod(minute_of_day, F.lit(60)).cast("string"), 2, "0"),
    )


def parse_day_label(col: Column) -> Column:
    """Read the first 8 characters of ``col`` as a ``yyyyMMdd`` date, else NULL."""
    head = F.substring(col, 1, 8)
    year, month, day = (F.substring(head, start, length).try_cast("int") for start, length in ((1, 4), (5, 2), (7, 2)))
    return F.when(head.rlike(r"^[0-9]{8}\z") & real_date(year, month, day), F.make_date(year, month, day))


def utc_instant(value) -> Column:
    """A time parameter as an instant column, reading text and naive datetimes as UTC.

    Accepts a ``Column``, a ``datetime`` (naive ones are UTC) or text such as
    ``'2024-03-10 12:34:56'`` (UTC unless it names an offset).
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = round(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))
