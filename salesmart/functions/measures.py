"""Measures of the period reports, each split into a partial and a final step.

Reports aggregate the fact by dimension key first and by attribute second,
so every measure has a partial aggregate over lines and a final aggregate
over partials.  Sums keep SQL semantics: NULLs are skipped and a sum with no
value is NULL, never zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schema import TOTAL


@dataclass(frozen=True)
class Measure:
    """`partial` aggregates lines into column `part`; partials add up by `sum`."""

    name: str
    partial_expr: Column
    result_type: object
    combine: str = "sum"
    """How partials of one group combine: `sum`, `min` or `max`."""

    @property
    def part(self) -> str:
        return f"_p_{self.name}"

    @property
    def partial(self) -> Column:
        return self.partial_expr.alias(self.part)

    @property
    def final(self) -> Column:
        return getattr(F, self.combine)(self.part).cast(self.result_type).alias(self.name)

    @property
    def direct(self) -> Column:
        """The result when each group holds exactly one partial row."""
        return F.col(self.part).cast(self.result_type).alias(self.name)


def money_sum(name: str, column: str) -> Measure:
    return Measure(name, F.sum(column), TOTAL)


def line_count(name: str, column: str | None = None) -> Measure:
    """Lines with a non-NULL `column`, or all lines when `column` is None."""
    return Measure(name, F.count(column) if column else F.count(F.lit(1)), "bigint")


def total_sales() -> Measure:
    return money_sum("total_sales", "sales")


def total_cost() -> Measure:
    return money_sum("total_cost", "cost")


def total_profit() -> Measure:
    return money_sum("total_profit", "profit")


def num_sales() -> Measure:
    """Lines that carry an order id; duplicates count, NULL ids do not."""
    return line_count("num_sales", "orderid")


def statement_measures() -> list[Measure]:
    """The five measures of every statement, in their report order."""
    return [
        total_sales(),
        num_sales(),
        money_sum("total_discount", "discount"),
        total_profit(),
        total_cost(),
    ]


STATEMENT_COLUMNS = ["total_sales", "num_sales", "total_discount", "total_profit", "total_cost"]
