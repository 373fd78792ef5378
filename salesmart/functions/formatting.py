"""Display text for money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(amount: Column) -> Column:
    """`1,234,567.50` style text: the nearest double, two decimals, comma groups.

    The value is converted to a double first, so rounding follows the
    double's exact binary value (2.675 is stored below it and gives 2.67).
    """
    return F.format_number(amount.cast("double"), 2)
