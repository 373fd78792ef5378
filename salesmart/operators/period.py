"""The order-date period: the one filter every period report shares.

A period is two dates, both included, applied to the order date through the
calendar.  A fact line belongs to the period when its order date key has a
calendar row whose date lies in the range; a key missing from the calendar
never matches, even when it looks like a date in range.  An unset bound is
the calendar's own first or last date, and a reversed range matches nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import datekey_of
from salesmart.schema import Star

DateLike = "dt.date | str | None"


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def calendar_role(star: Star, role: str, start=None, end=None) -> DataFrame:
    """The calendar renamed for one role (`order` or `ship`), limited to a period.

    The calendar holds one row per day, so its size is bounded by the years it
    spans; it is broadcast to the fact scan and the join never shuffles the fact.
    """
    start, end = as_date(start), as_date(end)
    cal = star.period.select(F.col("datekey").alias(f"{role}datekey"), F.col("date").alias(f"{role}_date"))
    if role == "order":
        # Only a dated calendar row can place a line in a period.
        cal = cal.where(F.col(f"{role}_date").isNotNull())
    if start is not None:
        cal = cal.where(F.col(f"{role}_date") >= F.lit(start))
    if end is not None:
        cal = cal.where(F.col(f"{role}_date") <= F.lit(end))
    return F.broadcast(cal)


def in_period(star: Star, start=None, end=None) -> DataFrame:
    """Fact lines ordered in the period, each with its `order_date`.

    With `yyyyMMdd` keys the same range is also put on the fact's key (and on
    its year partition), which Parquet turns into skipped row groups and
    folders; the calendar join remains the exact filter.
    """
    start, end = as_date(start), as_date(end)
    fact = star.fact
    if star.datekeys_coded:
        if start is not None:
            fact = fact.where(F.col("orderdatekey") >= F.lit(datekey_of(start)))
            if star.year_partitioned:
                fact = fact.where(F.col("order_year") >= F.lit(start.year))
        if end is not None:
            fact = fact.where(F.col("orderdatekey") <= F.lit(datekey_of(end)))
            if star.year_partitioned:
                fact = fact.where(F.col("order_year") <= F.lit(end.year))
    return fact.join(calendar_role(star, "order", start, end), "orderdatekey")


def period_bounds(star: Star) -> DataFrame:
    """One row: the first and last calendar date (NULL for an empty calendar)."""
    return star.period.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))
