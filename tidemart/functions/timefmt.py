"""Day and hour expressions.

Event times in the app log are epoch milliseconds; their UTC day and hour are computed
arithmetically, so results do not depend on the session time zone. Order times and
birthdays are text in fixed formats and are validated before they are split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
# Days since 1970-01-01 of 0001-01-01 and 9999-12-31.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896

# Datetime text of order and user rows, and the date text of birthdays and report days.
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def utc_date(epoch_ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time; null outside the years 1 to 9999."""
    day = F.floor(epoch_ms / F.lit(MS_PER_DAY))
    return F.when(day.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(day.try_cast(T.IntegerType())))


def utc_hour(epoch_ms: Column) -> Column:
    """Two-digit UTC hour ('00'..'23') of an epoch-millisecond time."""
    hour = F.floor(F.pmod(epoch_ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR))
    return F.lpad(hour.cast(T.StringType()), 2, "0")


def date_text(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; null for any other form or an impossible date."""
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))
    return F.when(text.rlike(DATE_TEXT) & parsed.isNotNull(), F.to_date(F.substring(text, 1, 10)))


def datetime_date(text: Column) -> Column:
    """Date part of a ``yyyy-MM-dd HH:mm:ss`` text; null if the text does not read."""
    ok = text.rlike(DATETIME_TEXT) & F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when(ok, F.to_date(F.substring(text, 1, 10)))


def datetime_hour(text: Column) -> Column:
    """Two-digit hour of a ``yyyy-MM-dd HH:mm:ss`` text; null if the text does not read."""
    ok = text.rlike(DATETIME_TEXT) & F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when(ok, F.substring(text, 12, 2))


def datetime_ms(text: Column) -> Column:
    """Epoch milliseconds of a ``yyyy-MM-dd HH:mm:ss`` text read as UTC; null if it does not read."""
    part = lambda start: F.substring(text, start, 2).try_cast(T.LongType())
    seconds = part(12) * 3600 + part(15) * 60 + part(18)
    return F.unix_date(datetime_date(text)).cast(T.LongType()) * MS_PER_DAY + seconds * 1000


def completed_years(birthday: Column, as_of: Column) -> Column:
    """Age in completed years: a 29 February birthday is reached on 1 March in other years."""
    before = (F.month(as_of) * 100 + F.dayofmonth(as_of)) < (F.month(birthday) * 100 + F.dayofmonth(birthday))
    years = F.year(as_of) - F.year(birthday) - F.when(before, 1).otherwise(0)
    return years.cast(T.IntegerType())


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or its ``yyyy-MM-dd`` text."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
