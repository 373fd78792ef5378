"""Further period analyses of the sales star: regions, shipping delays, discount bands and new customers.

They follow the reports' rules (period on the order date through the
calendar; each joins only the dimensions it names; exact decimal sums, NULL
when nothing is summed) and aggregate by key before joining attributes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start
from salesmart.functions.measures import STATEMENT_COLUMNS, Measure, line_count, statement_measures
from salesmart.operators.period import calendar_role, in_period
from salesmart.operators.summarize import sorted_nulls_last, summarize, summarize_lines
from salesmart.plans import etl
from salesmart.plans.dashboard import resolve_period
from salesmart.plans.reports import PERIOD_LINES_SQL, STATEMENT_SQL, _statement_sql
from salesmart.schema import TOTAL
from salesmart.sources.extract import read_extract
from salesmart.sources.star import as_star


def report_by_region(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Statement per sales region (East, West, Central, South, as stored)."""
    star = as_star(spark, warehouse)
    result = summarize(star, ["region"], statement_measures(), start, end).select("region", *STATEMENT_COLUMNS)
    return sorted_nulls_last(result, ["region"])


REPORT_BY_REGION_SQL = _statement_sql(["region"], "JOIN dim_region r ON f.regionkey = r.regionkey")


def ship_delay_by_shipmode(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Days from order to shipment per ship mode, over period lines with a known ship date."""
    star = as_star(spark, warehouse)
    lines = in_period(star, start, end).join(calendar_role(star, "ship"), "shipdatekey").where(
        F.col("ship_date").isNotNull()
    )
    lines = lines.withColumn("ship_days", F.datediff("ship_date", "order_date"))
    measures = [
        line_count("lines"),
        Measure("ship_days_total", F.sum("ship_days"), "bigint"),
        Measure("max_ship_days", F.max("ship_days"), "int", combine="max"),
    ]
    result = summarize_lines(star, lines, ["shipmode"], measures).select(
        "shipmode",
        "lines",
        (F.col("ship_days_total") / F.col("lines")).alias("avg_ship_days"),
        "max_ship_days",
    )
    return sorted_nulls_last(result, ["shipmode"])


SHIP_DELAY_BY_SHIPMODE_SQL = f"""
SELECT s.shipmode, COUNT(*) AS lines, AVG(p2.date - p.date)::DOUBLE AS avg_ship_days,
       MAX(p2.date - p.date)::INTEGER AS max_ship_days
FROM {PERIOD_LINES_SQL} JOIN dim_period p2 ON f.shipdatekey = p2.datekey AND p2.date IS NOT NULL
JOIN dim_shipmode s ON f.shipmodekey = s.shipmodekey
GROUP BY s.shipmode ORDER BY 1 NULLS LAST
"""

# Discount bands, as rates: the lower bound is excluded and the upper included.
DISCOUNT_BANDS = [("0", 0, 0), ("(0, 0.2]", 0, 0.2), ("(0.2, 0.4]", 0.2, 0.4), ("(0.4, 1]", 0.4, 1)]


def discount_band(discount):
    band = F.when(discount < 0, F.lit("below 0")).when(discount == 0, F.lit("0"))
    for label, low, high in DISCOUNT_BANDS[1:]:
        band = band.when((discount > low) & (discount <= high), F.lit(label))
    return band.when(discount > 1, F.lit("above 1"))


def discount_band_statement(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """The five standard measures and the loss-making lines per discount band (NULL discount its own band)."""
    star = as_star(spark, warehouse)
    lines = in_period(star, start, end).withColumn("discount_band", discount_band(F.col("discount")))
    measures = [*statement_measures(), Measure("loss_lines", F.count_if(F.col("profit") < 0), "bigint")]
    result = summarize_lines(star, lines, ["discount_band"], measures).select(
        "discount_band", *STATEMENT_COLUMNS, "loss_lines"
    )
    return sorted_nulls_last(result, ["discount_band"])


DISCOUNT_BAND_STATEMENT_SQL = f"""
SELECT CASE WHEN f.discount < 0 THEN 'below 0' WHEN f.discount = 0 THEN '0'
            WHEN f.discount > 0 AND f.discount <= 0.2 THEN '(0, 0.2]'
            WHEN f.discount > 0.2 AND f.discount <= 0.4 THEN '(0.2, 0.4]'
            WHEN f.discount > 0.4 AND f.discount <= 1 THEN '(0.4, 1]'
            WHEN f.discount > 1 THEN 'above 1' END AS discount_band,
       {STATEMENT_SQL}, COUNT(*) FILTER (WHERE f.profit < 0) AS loss_lines
FROM {PERIOD_LINES_SQL} GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def new_customers_by_month(spark: SparkSession, warehouse) -> DataFrame:
    """Customers (by natural customer id) counted in the month of their first order."""
    star = as_star(spark, warehouse)
    first_by_key = in_period(star).groupBy("customerkey").agg(F.min("order_date").alias("first_order"))
    first_by_id = (
        first_by_key.join(star.customer.select("customerkey", "customerid"), "customerkey")
        .where(F.col("customerid").isNotNull())
        .groupBy("customerid")
        .agg(F.min("first_order").alias("first_order"))
    )
    return (
        first_by_id.groupBy(F.trunc("first_order", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
        .orderBy("month")
    )


NEW_CUSTOMERS_BY_MONTH_SQL = f"""
WITH firsts AS (
  SELECT c.customerid, MIN(p.date) AS first_order
  FROM {PERIOD_LINES_SQL} JOIN dim_customer c ON f.customerkey = c.customerkey
  WHERE c.customerid IS NOT NULL GROUP BY c.customerid)
SELECT date_trunc('month', first_order)::DATE AS month, COUNT(*) AS new_customers FROM firsts GROUP BY 1 ORDER BY 1
"""


def report_by_segment(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Statement per customer segment with the five standard measures (NULL segment its own row)."""
    star = as_star(spark, warehouse)
    result = summarize(star, ["segment"], statement_measures(), start, end).select("segment", *STATEMENT_COLUMNS)
    return sorted_nulls_last(result, ["segment"])


REPORT_BY_SEGMENT_SQL = _statement_sql(["segment"], "JOIN dim_customer c ON f.customerkey = c.customerkey")


def sales_by_weekday(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Sales and lines per day of the week of the order date (1 = Monday ... 7 = Sunday)."""
    star = as_star(spark, warehouse)
    lines = in_period(star, start, end).withColumn("weekday", ((F.dayofweek("order_date") + 5) % 7 + 1))
    measures = [*statement_measures()[:1], line_count("lines")]
    result = summarize_lines(star, lines, ["weekday"], measures).select(
        F.col("weekday").cast("int").alias("weekday"), "total_sales", "lines"
    )
    return result.orderBy("weekday")


SALES_BY_WEEKDAY_SQL = f"""
SELECT isodow(p.date)::INTEGER AS weekday, SUM(f.sales) AS total_sales, COUNT(*) AS lines
FROM {PERIOD_LINES_SQL} GROUP BY 1 ORDER BY 1
"""


def customer_retention(spark: SparkSession, warehouse) -> DataFrame:
    """How many customers order again, per month since their first order and by month of that order.

    Customers are natural ids.  Lines are reduced to one row per customer and
    month before anything is compared.
    """
    star = as_star(spark, warehouse)
    lines = in_period(star).groupBy("customerkey", F.trunc("order_date", "month").alias("month")).agg(F.lit(1))
    known = star.customer.where(F.col("customerid").isNotNull()).select("customerkey", "customerid")
    active = lines.join(known, "customerkey").select("customerid", "month").distinct()
    first = active.groupBy("customerid").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (
        active.join(first, "customerid")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count("*").alias("customers"))
    )
    # One row per month and month since then: the calendar bounds its size.
    sizes = counts.where("months_since = 0").select("cohort_month", F.col("customers").alias("cohort_size"))
    return (
        counts.join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "customers",
            (F.col("customers") / F.col("cohort_size")).alias("retention"),
        )
        .orderBy("cohort_month", "months_since")
    )


CUSTOMER_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT c.customerid, date_trunc('month', p.date)::DATE AS month
  FROM fct_sale f JOIN dim_period p ON f.orderdatekey = p.datekey AND p.date IS NOT NULL
  JOIN dim_customer c ON f.customerkey = c.customerkey AND c.customerid IS NOT NULL
),
b AS (SELECT customerid, MIN(month) AS cohort_month FROM a GROUP BY customerid),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM b GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_size,
       COUNT(*) AS customers, COUNT(*) / cohort_size AS retention
FROM a JOIN b USING (customerid) JOIN s USING (cohort_month)
GROUP BY cohort_month, month, cohort_size ORDER BY cohort_month, months_since
"""


def products_bought_together(spark: SparkSession, warehouse) -> DataFrame:
    """Pairs of products found in the same order, and how much more often than chance."""
    star = as_star(spark, warehouse)
    known = star.product.where(F.col("productid").isNotNull()).select("productkey", "productid")
    lines = star.fact.where(F.col("orderid").isNotNull()).select("orderid", "productkey").distinct()
    baskets = lines.join(known, "productkey").select("orderid", "productid").distinct()
    orders = baskets.agg(F.count_distinct("orderid").alias("all_orders"))
    popular = baskets.groupBy("productid").agg(F.count("*").alias("orders"))
    left = baskets.select("orderid", F.col("productid").alias("product_a"))
    right = baskets.select("orderid", F.col("productid").alias("product_b"))
    pairs = (
        left.join(right, "orderid")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_both"))
    )
    lift = F.col("orders_both").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(popular.select(F.col("productid").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(popular.select(F.col("productid").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        # The number of all orders is one row.
        .join(F.broadcast(orders))
        .select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT f.orderid, p.productid FROM fct_sale f
  JOIN dim_product p ON f.productkey = p.productkey AND p.productid IS NOT NULL WHERE f.orderid IS NOT NULL
),
o AS (SELECT productid, COUNT(*) AS orders FROM b GROUP BY productid),
n AS (SELECT COUNT(DISTINCT orderid) AS n FROM b),
t AS (
  SELECT x.productid AS product_a, y.productid AS product_b, COUNT(*) AS orders_both
  FROM b x JOIN b y ON x.orderid = y.orderid AND x.productid < y.productid GROUP BY ALL
)
SELECT product_a, product_b, orders_both, a.orders AS orders_a, c.orders AS orders_b,
       orders_both::DOUBLE * n / (a.orders::DOUBLE * c.orders) AS lift
FROM t JOIN o a ON a.productid = product_a JOIN o c ON c.productid = product_b, n
"""


def month_close_restatement(spark: SparkSession, source, close_after_days: int = 7) -> DataFrame:
    """How each order month's sales changed after the month was closed, through late, corrected and withdrawn lines.

    A month closes at the end of the `close_after_days`th day after its last
    day.  A version of a line is the chosen one from its own arrival until the
    next version's, so one look at the next arrival tells whether it counted
    when its month closed; no cut-off needs a pass of its own.  Copies are
    dropped before the versions of a line meet.
    """
    raw = source if isinstance(source, DataFrame) else read_extract(spark, source)
    typed = etl.typed_extract(raw)
    versions = typed.groupBy("row_id", "ingested_at", "source_file").agg(
        *[F.any_value(name).alias(name) for name in ("order_date", "sales", "is_valid")]
    )
    following = F.lead(F.to_date("ingested_at")).over(Window.partitionBy("row_id").orderBy("ingested_at", "source_file"))
    closing = F.date_add(F.last_day("order_date"), close_after_days)
    dated = versions.withColumn("following", following).where(F.col("is_valid") & F.col("order_date").isNotNull())
    amount = F.coalesce("sales", F.lit(0)).cast(TOTAL)
    in_time = (F.to_date("ingested_at") <= closing) & (F.col("following").isNull() | (F.col("following") > closing))
    lines = (
        dated.groupBy("row_id", month_start(F.col("order_date")).alias("month"))
        .agg(F.sum(F.when(in_time, amount)).alias("closed"), F.sum(F.when(F.col("following").isNull(), amount)).alias("current"))
        .where("closed is not null or current is not null")
    )
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL).alias(name)
    return (
        lines.groupBy("month")
        .agg(
            total(F.col("closed"), "closed_sales"),
            total(F.when(F.col("closed").isNull(), F.col("current")), "added_sales"),
            total(F.when(F.col("current").isNull(), F.col("closed")), "removed_sales"),
            total(F.col("current") - F.col("closed"), "corrected_sales"),
            total(F.col("current"), "current_sales"),
        )
        .orderBy("month")
    )


MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH t AS ({etl.TYPED_EXTRACT_SQL}),
m AS (SELECT DISTINCT date_trunc('month', order_date)::DATE AS month FROM t WHERE order_date IS NOT NULL),
c AS (SELECT m.month, t.*, row_number() OVER (PARTITION BY m.month, row_id ORDER BY ingested_at DESC, source_file DESC) AS version
      FROM m JOIN t ON t.ingested_at < m.month + INTERVAL 1 MONTH + INTERVAL 7 DAY),
a AS (SELECT month, row_id, COALESCE(sales, 0) AS sales FROM c
      WHERE version = 1 AND is_valid AND date_trunc('month', order_date) = month),
b AS (SELECT date_trunc('month', order_date)::DATE AS month, row_id, COALESCE(sales, 0) AS sales
      FROM ({etl.LOADED_LINES_SQL}) l WHERE order_date IS NOT NULL)
SELECT month, COALESCE(SUM(a.sales), 0) AS closed_sales,
       COALESCE(SUM(b.sales) FILTER (WHERE a.row_id IS NULL), 0) AS added_sales,
       COALESCE(SUM(a.sales) FILTER (WHERE b.row_id IS NULL), 0) AS removed_sales,
       COALESCE(SUM(b.sales - a.sales), 0) AS corrected_sales, COALESCE(SUM(b.sales), 0) AS current_sales
FROM a FULL JOIN b USING (month, row_id) GROUP BY month ORDER BY month
"""


def sales_change_drivers(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Why each product's sales changed against the preceding period of equal length: units, price or range.

    More or fewer units count at the earlier price per unit; what is left is a
    change of price.  Where a product was not sold in one of the periods, the
    whole change is one of the range.  Lines without sales, quantity or a known
    product id take no part.
    """
    star = as_star(spark, warehouse)
    start, end = resolve_period(star, start, end)
    # Without a calendar there is no period, and no line lies in one.
    before = start - dt.timedelta(days=(end - start).days + 1) if start and end else None
    lines = in_period(star, before, end).where(F.col("sales").isNotNull() & F.col("quantity").isNotNull())
    current = F.col("order_date") >= F.lit(start)
    sides = {"previous": ~current, "current": current}
    by_key = lines.groupBy("productkey").agg(
        *[F.sum(F.when(when, F.col("sales"))).alias(f"{side}_sales") for side, when in sides.items()],
        *[F.sum(F.when(when, F.col("quantity"))).alias(f"{side}_units") for side, when in sides.items()],
    )
    known = star.product.where(F.col("productid").isNotNull()).select("productkey", "productid")
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    products = by_key.join(known, "productkey").groupBy("productid").agg(
        total("previous_sales", TOTAL), total("current_sales", TOTAL), total("previous_units", "long"), total("current_units", "long")
    )
    change = (F.col("current_sales") - F.col("previous_sales")).cast("double")
    both = (F.col("previous_units") > 0) & (F.col("current_units") > 0)
    price = F.try_divide(F.col("previous_sales").cast("double"), "previous_units")
    volume = F.when(both, (F.col("current_units") - F.col("previous_units")) * price).otherwise(0.0)
    return products.withColumn("volume_change", volume).select(
        "*",
        F.when(both, change - F.col("volume_change")).otherwise(0.0).alias("price_change"),
        F.when(both, 0.0).otherwise(change).alias("range_change"),
    )
