"""Strict parsing of the extract's number text.

Only a plain signed decimal is accepted: no thousands separators, currency,
percent signs, exponents or surrounding spaces.  Spark's own casts would
trim spaces and accept exponents, so the shape is checked first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schema import MONEY

DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def parse_money(text: Column) -> Column:
    """Text to `decimal(18,4)`, rounded half away from zero; NULL when it does not parse."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(MONEY))


def parse_int(text: Column) -> Column:
    """Signed integer text to `int`; NULL when it does not parse or overflows."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)
