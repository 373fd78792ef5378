"""Date expressions: `yyyyMMdd` keys, month starts and the extract's date text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/four-digit year with one- or two-digit month and day, nothing around it.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def datekey(date: Column) -> Column:
    """The `yyyyMMdd` integer of a date; NULL stays NULL."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def datekey_of(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def date_of_key(key: Column) -> Column:
    """The date a `yyyyMMdd` integer spells, or NULL when it is no real day."""
    return F.when(key.between(10_000_000, 99_999_999), F.try_to_date(key.cast("string"), "yyyyMMdd"))


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def parse_us_date(text: Column) -> Column:
    """Parse `M/d/yyyy` text strictly: impossible days such as 2/30 give NULL."""
    return F.when(text.rlike(US_DATE_PATTERN), F.try_to_date(text, "M/d/yyyy"))
