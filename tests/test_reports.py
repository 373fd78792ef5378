"""Period reports against plain SQL on DuckDB, over the sample and the odd tables."""

from __future__ import annotations

import pytest

from salesmart.plans import reports
from tests.oracle import assert_same

CASES = [
    ("max_min_date", reports.max_min_date, reports.MAX_MIN_DATE_SQL, True),
    ("period_filter", reports.period_filter, reports.PERIOD_FILTER_SQL, False),
    ("totals", reports.totals, reports.TOTALS_SQL, True),
    ("period_status", reports.period_status, reports.PERIOD_STATUS_SQL, True),
    ("sales_by_date", reports.sales_by_date, reports.SALES_BY_DATE_SQL, True),
    ("sales_by_state", reports.sales_by_state, reports.SALES_BY_STATE_SQL, True),
    ("sales_by_customersegment", reports.sales_by_customersegment, reports.SALES_BY_CUSTOMERSEGMENT_SQL, False),
    ("sales_by_category", reports.sales_by_category, reports.SALES_BY_CATEGORY_SQL, True),
    ("cost_by_category", reports.cost_by_category, reports.COST_BY_CATEGORY_SQL, True),
    ("detailed_sales", reports.detailed_sales, reports.DETAILED_SALES_SQL, False),
    ("report_by_subcategory", reports.report_by_subcategory, reports.REPORT_BY_SUBCATEGORY_SQL, True),
    ("report_by_product", reports.report_by_product, reports.REPORT_BY_PRODUCT_SQL, True),
    ("report_by_product_city", reports.report_by_product_city, reports.REPORT_BY_PRODUCT_CITY_SQL, True),
    ("report_by_product_state", reports.report_by_product_state, reports.REPORT_BY_PRODUCT_STATE_SQL, True),
    ("report_by_product_region", reports.report_by_product_region, reports.REPORT_BY_PRODUCT_REGION_SQL, True),
    ("report_by_customer", reports.report_by_customer, reports.REPORT_BY_CUSTOMER_SQL, True),
    ("report_by_shipmode", reports.report_by_shipmode, reports.REPORT_BY_SHIPMODE_SQL, True),
    ("report_by_category", reports.report_by_category, reports.REPORT_BY_CATEGORY_SQL, True),
    ("sales_by_ship_date", reports.sales_by_ship_date, reports.SALES_BY_SHIP_DATE_SQL, True),
]


@pytest.mark.parametrize("name,report,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, scale, name, report, sql, ordered):
    from tests.oracle import data_dir

    folder = data_dir(scale)
    assert_same(report(spark, folder), folder, sql, ordered=ordered)


def test_parameterized_sql_binds_values(spark):
    import datetime as dt

    from salesmart.plans import sql

    from tests.oracle import data_dir

    folder = data_dir("odd")
    got = sql.parameterized_sql(spark, folder, dt.date(2020, 1, 1), dt.date(2020, 12, 31)).collect()
    want = reports.totals(spark, folder, dt.date(2020, 1, 1), dt.date(2020, 12, 31)).collect()
    assert got == want
    # A parameter holding SQL text stays a value: it simply matches no date.
    hostile = sql.run_sql(
        spark, folder, "SELECT COUNT(*) AS n FROM dim_period WHERE CAST(date AS STRING) = :start", {"start": "x' OR '1'='1"}
    ).first()
    assert hostile["n"] == 0
