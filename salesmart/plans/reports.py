"""The period reports of the sales dashboard.

Every report takes `(spark, warehouse, start=None, end=None)`: the warehouse
is a `Star` or the folder of one, and the period is two dates, both
included, applied to the order date.  An unset bound is the calendar's own
first or last day, so calling a report with the warehouse alone gives the
dashboard's default page.  Reports return lazy DataFrames; nothing is
collected.

Statements group by attribute values, never by keys: one product id under
two names gives two rows, while postal codes of one city merge.  Each report
joins only the dimensions it names, so a line with an unknown product still
counts in `totals` but not in the category reports.  Money sums are exact
decimals, NULL when nothing is summed.

The `*_SQL` constants state what the reports return over the whole calendar
as plain SQL over tables named like the star's; tests run them on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import (
    STATEMENT_COLUMNS,
    line_count,
    num_sales,
    statement_measures,
    total_cost,
    total_sales,
)
from salesmart.operators.period import calendar_role, in_period, period_bounds
from salesmart.operators.summarize import sorted_nulls_last, summarize
from salesmart.schema import FACT_COLUMNS, TOTAL
from salesmart.sources.star import as_star

PERIOD_LINES_SQL = """
    fct_sale f JOIN dim_period p ON f.orderdatekey = p.datekey AND p.date IS NOT NULL
"""


def max_min_date(spark: SparkSession, warehouse) -> DataFrame:
    """First and last calendar date: the bounds of the default period."""
    return period_bounds(as_star(spark, warehouse))


MAX_MIN_DATE_SQL = "SELECT MIN(date) AS min_date, MAX(date) AS max_date FROM dim_period"


def period_filter(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """The period's fact lines, duplicates kept, with their order date."""
    return in_period(as_star(spark, warehouse), start, end).select(*FACT_COLUMNS, "order_date")


PERIOD_FILTER_SQL = f"""
SELECT f.*, p.date AS order_date FROM {PERIOD_LINES_SQL}
"""


def totals(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """One row: total sales, cost and profit of the period's lines."""
    lines = in_period(as_star(spark, warehouse), start, end)
    return lines.agg(
        F.sum("sales").cast(TOTAL).alias("total_sales"),
        F.sum("cost").cast(TOTAL).alias("total_cost"),
        F.sum("profit").cast(TOTAL).alias("total_profit"),
    )


TOTALS_SQL = f"""
SELECT SUM(f.sales) AS total_sales, SUM(f.cost) AS total_cost, SUM(f.profit) AS total_profit
FROM {PERIOD_LINES_SQL}
"""


def totals_default_period(spark: SparkSession, warehouse) -> DataFrame:
    """Totals over the whole calendar: every line whose order date key has a dated calendar row."""
    return totals(spark, warehouse)


def period_status(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """The empty-period guard: false when total sales is NULL or exactly zero."""
    return totals(spark, warehouse, start, end).select(
        "total_sales", F.coalesce(F.col("total_sales") != 0, F.lit(False)).alias("has_data")
    )


PERIOD_STATUS_SQL = f"""
SELECT total_sales, COALESCE(total_sales <> 0, FALSE) AS has_data FROM ({TOTALS_SQL}) t
"""


def sales_by_date(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Daily sales; days without lines are absent, never zero-filled."""
    star = as_star(spark, warehouse)
    return sorted_nulls_last(summarize(star, ["order_date"], [total_sales()], start, end), ["order_date"])


SALES_BY_DATE_SQL = f"""
SELECT p.date AS order_date, SUM(f.sales) AS total_sales FROM {PERIOD_LINES_SQL}
GROUP BY p.date ORDER BY p.date
"""


def sales_by_state(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Sales per exact (state, abbreviation) pair."""
    star = as_star(spark, warehouse)
    by = ["state", "stateabbreviation"]
    return sorted_nulls_last(summarize(star, by, [total_sales()], start, end), by)


SALES_BY_STATE_SQL = f"""
SELECT r.state, r.stateabbreviation, SUM(f.sales) AS total_sales
FROM {PERIOD_LINES_SQL} JOIN dim_region r ON f.regionkey = r.regionkey
GROUP BY r.state, r.stateabbreviation ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


def sales_by_customersegment(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Sales per customer segment, measure first; row order is open."""
    star = as_star(spark, warehouse)
    return summarize(star, ["segment"], [total_sales()], start, end).select(
        "total_sales", F.col("segment").alias("customer_segment")
    )


SALES_BY_CUSTOMERSEGMENT_SQL = f"""
SELECT SUM(f.sales) AS total_sales, c.segment AS customer_segment
FROM {PERIOD_LINES_SQL} JOIN dim_customer c ON f.customerkey = c.customerkey
GROUP BY c.segment
"""


def sales_by_category(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Number of lines with an order id per product category (a count, despite the name)."""
    star = as_star(spark, warehouse)
    return sorted_nulls_last(summarize(star, ["category"], [num_sales()], start, end), ["category"])


SALES_BY_CATEGORY_SQL = f"""
SELECT d.category, COUNT(f.orderid) AS num_sales
FROM {PERIOD_LINES_SQL} JOIN dim_product d ON f.productkey = d.productkey
GROUP BY d.category ORDER BY 1 NULLS LAST
"""


def cost_by_category(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Stored cost per product category."""
    star = as_star(spark, warehouse)
    return sorted_nulls_last(summarize(star, ["category"], [total_cost()], start, end), ["category"])


COST_BY_CATEGORY_SQL = f"""
SELECT d.category, SUM(f.cost) AS total_cost
FROM {PERIOD_LINES_SQL} JOIN dim_product d ON f.productkey = d.productkey
GROUP BY d.category ORDER BY 1 NULLS LAST
"""

DETAILED_COLUMNS = [
    "orderid",
    "sales",
    "quantity",
    "discount",
    "profit",
    "cost",
    "order_date",
    "city",
    "state",
    "region",
    "postalcode",
    "shipmode",
    "ship_date",
    "customerid",
    "customername",
    "segment",
    "productid",
    "productname",
    "category",
    "subcategory",
]


def detailed_lines(star, start=None, end=None, lines: DataFrame | None = None) -> DataFrame:
    """The period's lines with every dimension attribute; lines with any unknown key drop out.

    `lines`, when given, replaces the period's lines (for example a sample of them).
    """
    lines = in_period(star, start, end) if lines is None else lines
    return (
        lines.join(calendar_role(star, "ship"), "shipdatekey")
        .join(star.customer, "customerkey")
        .join(star.product, "productkey")
        .join(star.region, "regionkey")
        .join(star.shipmode, "shipmodekey")
        .select(*DETAILED_COLUMNS)
    )


def detailed_sales(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Every period line with all its dimension attributes; row order is open."""
    return detailed_lines(as_star(spark, warehouse), start, end)


DETAILED_SALES_SQL = f"""
SELECT f.orderid, f.sales, f.quantity, f.discount, f.profit, f.cost, p.date AS order_date,
       r.city, r.state, r.region, r.postalcode, s.shipmode, p2.date AS ship_date,
       c.customerid, c.customername, c.segment, d.productid, d.productname, d.category, d.subcategory
FROM {PERIOD_LINES_SQL}
JOIN dim_period p2 ON f.shipdatekey = p2.datekey
JOIN dim_customer c ON f.customerkey = c.customerkey
JOIN dim_product d ON f.productkey = d.productkey
JOIN dim_region r ON f.regionkey = r.regionkey
JOIN dim_shipmode s ON f.shipmodekey = s.shipmodekey
"""

STATEMENT_SQL = (
    "SUM(f.sales) AS total_sales, COUNT(f.orderid) AS num_sales, SUM(f.discount) AS total_discount, "
    "SUM(f.profit) AS total_profit, SUM(f.cost) AS total_cost"
)


def statement(spark: SparkSession, warehouse, by: list[str], start=None, end=None, order=None) -> DataFrame:
    """The five standard measures per distinct tuple of `by` attributes, sorted NULL last."""
    star = as_star(spark, warehouse)
    return sorted_nulls_last(
        summarize(star, by, statement_measures(), start, end).select(*by, *STATEMENT_COLUMNS), order or by
    )


def _statement_sql(by: list[str], joins: str, order: list[str] | None = None) -> str:
    keys = ", ".join(by)
    order_by = ", ".join(f"{k} NULLS LAST" for k in (order or by))
    return f"""
SELECT {keys}, {STATEMENT_SQL}
FROM {PERIOD_LINES_SQL} {joins}
GROUP BY {keys} ORDER BY {order_by}
"""


PRODUCT_JOIN = "JOIN dim_product d ON f.productkey = d.productkey"
REGION_JOIN = "JOIN dim_region r ON f.regionkey = r.regionkey"


def report_by_subcategory(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Statement per subcategory; a subcategory under two categories is one row."""
    return statement(spark, warehouse, ["subcategory"], start, end)


REPORT_BY_SUBCATEGORY_SQL = _statement_sql(["subcategory"], PRODUCT_JOIN)


def report_by_product(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Statement per product id and name, sorted by name first."""
    return statement(spark, warehouse, ["productid", "productname"], start, end, ["productname", "productid"])


REPORT_BY_PRODUCT_SQL = _statement_sql(["productid", "productname"], PRODUCT_JOIN, ["productname", "productid"])


def report_by_product_city(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Statement per product and city, the city named with its state."""
    return statement(spark, warehouse, ["productid", "productname", "city", "state"], start, end)


REPORT_BY_PRODUCT_CITY_SQL = _statement_sql(
    ["productid", "productname", "city", "state"], f"{PRODUCT_JOIN} {REGION_JOIN}"
)


def report_by_product_state(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Statement per product and state with its abbreviation."""
    return statement(spark, warehouse, ["productid", "productname", "state", "stateabbreviation"], start, end)


REPORT_BY_PRODUCT_STATE_SQL = _statement_sql(
    ["productid", "productname", "state", "stateabbreviation"], f"{PRODUCT_JOIN} {REGION_JOIN}"
)


def report_by_product_region(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Statement per product and sales region."""
    return statement(spark, warehouse, ["productid", "productname", "region"], start, end)


REPORT_BY_PRODUCT_REGION_SQL = _statement_sql(["productid", "productname", "region"], f"{PRODUCT_JOIN} {REGION_JOIN}")


def report_by_customer(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Statement per customer id, name and segment."""
    return statement(spark, warehouse, ["customerid", "customername", "segment"], start, end)


REPORT_BY_CUSTOMER_SQL = _statement_sql(
    ["customerid", "customername", "segment"], "JOIN dim_customer c ON f.customerkey = c.customerkey"
)


def report_by_shipmode(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Statement per exact ship-mode text."""
    return statement(spark, warehouse, ["shipmode"], start, end)


REPORT_BY_SHIPMODE_SQL = _statement_sql(["shipmode"], "JOIN dim_shipmode s ON f.shipmodekey = s.shipmodekey")


def report_by_category(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Statement per category and subcategory."""
    return statement(spark, warehouse, ["category", "subcategory"], start, end)


REPORT_BY_CATEGORY_SQL = _statement_sql(["category", "subcategory"], PRODUCT_JOIN)


def sales_by_ship_date(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Lines ordered in the period, totalled by the day they shipped."""
    star = as_star(spark, warehouse)
    result = summarize(star, ["ship_date"], [total_sales(), line_count("lines")], start, end)
    return sorted_nulls_last(result, ["ship_date"])


SALES_BY_SHIP_DATE_SQL = f"""
SELECT p2.date AS ship_date, SUM(f.sales) AS total_sales, COUNT(*) AS lines
FROM {PERIOD_LINES_SQL} JOIN dim_period p2 ON f.shipdatekey = p2.datekey
GROUP BY p2.date ORDER BY 1
"""


__all__ = [
    "max_min_date",
    "period_filter",
    "totals",
    "totals_default_period",
    "period_status",
    "sales_by_date",
    "sales_by_state",
    "sales_by_customersegment",
    "sales_by_category",
    "cost_by_category",
    "detailed_sales",
    "report_by_subcategory",
    "report_by_product",
    "report_by_product_city",
    "report_by_product_state",
    "report_by_product_region",
    "report_by_customer",
    "report_by_shipmode",
    "report_by_category",
    "sales_by_ship_date",
]
