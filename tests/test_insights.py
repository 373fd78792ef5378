"""Further analyses against plain SQL on DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.plans import insights
from salesmart.schema import RAW_EXTRACT_SCHEMA
from salesmart.sources.star import read_star
from tests.oracle import assert_same, data_dir

CASES = [
    ("report_by_region", insights.report_by_region, insights.REPORT_BY_REGION_SQL, True),
    ("ship_delay_by_shipmode", insights.ship_delay_by_shipmode, insights.SHIP_DELAY_BY_SHIPMODE_SQL, True),
    ("discount_band_statement", insights.discount_band_statement, insights.DISCOUNT_BAND_STATEMENT_SQL, True),
    ("new_customers_by_month", insights.new_customers_by_month, insights.NEW_CUSTOMERS_BY_MONTH_SQL, True),
    ("report_by_segment", insights.report_by_segment, insights.REPORT_BY_SEGMENT_SQL, True),
    ("customer_retention", insights.customer_retention, insights.CUSTOMER_RETENTION_SQL, True),
    ("products_bought_together", insights.products_bought_together, insights.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    ("month_close_restatement", insights.month_close_restatement, insights.MONTH_CLOSE_RESTATEMENT_SQL, True),
    ("sales_by_weekday", insights.sales_by_weekday, insights.SALES_BY_WEEKDAY_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_insight_matches_sql(spark, scale, name, job, sql, ordered):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql, ordered=ordered)


def test_retention_of_three_made_up_customers(spark, tmp_path):
    star = read_star(spark, data_dir("odd"))
    days = [(20210105, "2021-01-05"), (20210220, "2021-02-20"), (20210301, "2021-03-01")]
    # a orders in January and March under two keys, b in January only, c first in February.
    lines = [(1, 20210105), (2, 20210301), (3, 20210105), (4, 20210220), (4, 20210220), (9, 20210301)]
    small = star.with_tables(
        fact=spark.createDataFrame(lines, "customerkey long, orderdatekey int"),
        period=spark.createDataFrame(days, "datekey int, date string").withColumn("date", F.to_date("date")),
        customer=spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, None)], "customerkey long, customerid string"),
    )
    found = [(str(r[0]), *tuple(r)[1:]) for r in insights.customer_retention(spark, small).collect()]
    assert found == [("2021-01-01", 0, 2, 2, 1.0), ("2021-01-01", 2, 2, 1, 0.5), ("2021-02-01", 0, 1, 1, 1.0)]


def test_made_up_lines_move_between_months(spark):
    # In order of arrival: row, order date, sales.  January closes with the 7th of February.
    arrivals = [
        (1, "1/5/2021", "10", "2021-01-06 10:00:00"),  # later moved to March
        (2, "1/6/2021", "20", "2021-02-07 23:59:59"),  # arrives just in time, later corrected
        (3, "1/7/2021", "5", "2021-02-08 00:00:00"),  # just too late
        (4, "1/8/2021", "7", "2021-01-09 00:00:00"),  # later withdrawn by an invalid version
        (5, "1/9/2021", "", "2021-01-10 00:00:00"),  # without an amount
        (1, "3/5/2021", "11", "2021-03-06 00:00:00"),
        (2, "1/6/2021", "26", "2021-03-06 00:00:00"),
        (4, "no date", "7", "2021-03-06 00:00:00"),
        (2, "1/6/2021", "26", "2021-03-06 00:00:00"),
    ]
    given = spark.createDataFrame(arrivals, "row_id long, order_date string, sales string, ingested_at string")
    given = given.withColumn("ingested_at", F.col("ingested_at").cast("timestamp_ntz"))
    empty = spark.createDataFrame([], RAW_EXTRACT_SCHEMA)
    months = insights.month_close_restatement(spark, empty.unionByName(given, allowMissingColumns=True)).collect()
    assert [(str(row.month), *map(int, tuple(row)[1:])) for row in months] == [
        ("2021-01-01", 37, 5, 17, 6, 31),
        ("2021-03-01", 11, 0, 0, 0, 11),
    ]


def test_changes_of_three_made_up_products(spark):
    star = read_star(spark, data_dir("odd"))
    days = [(20210101, "2021-01-01"), (20210102, "2021-01-02"), (20201231, "2020-12-31"), (20201230, "2020-12-30")]
    # a: more units at a higher price; b: new; c: gone; lines without an amount or a product do not count.
    lines = [(1, 20201230, 10, 2), (2, 20210102, 40, 4), (2, 20210101, None, 9), (3, 20210101, 5, 1), (4, 20201231, 7, 1), (9, 20210101, 1, 1)]
    small = star.with_tables(
        fact=spark.createDataFrame(lines, "productkey long, orderdatekey int, sales int, quantity int").withColumn("sales", F.col("sales").cast("decimal(18,4)")),
        period=spark.createDataFrame(days, "datekey int, date string").withColumn("date", F.to_date("date")),
        product=spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, None)], "productkey long, productid string"),
    )
    found = insights.sales_change_drivers(spark, small, "2021-01-01", "2021-01-02").orderBy("productid").collect()
    assert [tuple(row) for row in found] == [
        ("a", 10, 40, 2, 4, 10.0, 20.0, 0.0),
        ("b", 0, 5, 0, 1, 0.0, 0.0, 5.0),
        ("c", 7, 0, 1, 0, 0.0, 0.0, -7.0),
    ]
