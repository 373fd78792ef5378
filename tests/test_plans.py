"""Physical plans: pruning reaches the Parquet scan, reports read only the dimensions they
name, nothing runs in Python, and results do not depend on how the data is partitioned."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from salesmart.plans import dashboard, reports
from salesmart.sources.star import read_star, write_star
from tests.oracle import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("star"))
    write_star(read_star(spark, data_dir("sf0.01")), folder)
    return folder


def test_period_prunes_years_and_row_groups(spark, stored):
    text = plan_text(reports.totals(spark, stored, dt.date(2021, 1, 1), dt.date(2021, 6, 30)))
    assert "PartitionFilters: [isnotnull(order_year" in text and "order_year" in text
    assert "GreaterThanOrEqual(orderdatekey,20210101)" in text
    assert "LessThanOrEqual(orderdatekey,20210630)" in text


def test_reports_read_only_their_dimensions(spark, stored):
    text = plan_text(reports.report_by_subcategory(spark, stored, dt.date(2021, 1, 1), dt.date(2021, 12, 31)))
    assert "dim_product.parquet" in text and "dim_period.parquet" in text
    for other in ("dim_customer", "dim_region", "dim_shipmode"):
        assert other not in text
    fact_scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "sales" in line][0]
    assert "customerkey" not in fact_scan and "regionkey" not in fact_scan


@pytest.mark.parametrize(
    "job", [reports.report_by_product_state, reports.detailed_sales, dashboard.segment_share, dashboard.state_map]
)
def test_no_python_in_report_plans(spark, job):
    text = plan_text(job(spark, data_dir("sf0.01")))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.01")
    base = reports.report_by_product_city(spark, folder).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = reports.report_by_product_city(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_adjacent_periods_add_up(spark):
    folder = data_dir("sf0.01")
    first = reports.totals(spark, folder, dt.date(2020, 1, 1), dt.date(2020, 6, 30)).first()
    second = reports.totals(spark, folder, dt.date(2020, 7, 1), dt.date(2020, 12, 31)).first()
    whole = reports.totals(spark, folder, dt.date(2020, 1, 1), dt.date(2020, 12, 31)).first()
    for measure in ("total_sales", "total_cost", "total_profit"):
        assert first[measure] + second[measure] == whole[measure]


def test_breakdown_gaps_are_unknown_key_sales(spark):
    folder = data_dir("odd")
    gaps = {r["breakdown"]: r for r in dashboard.breakdown_reconciliation(spark, folder).collect()}
    subcategories = reports.report_by_subcategory(spark, folder).collect()
    known = sum((r["total_sales"] or 0) for r in subcategories)
    assert gaps["report_by_subcategory"]["breakdown_total"] == known


def test_top_products_limits_each_state_before_the_shuffle(spark):
    text = plan_text(dashboard.top_products_by_state(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_statements_aggregate_by_key_before_joining_attributes(spark):
    text = plan_text(reports.report_by_product(spark, data_dir("sf0.01")))
    assert "Keys [1]: [productkey" in text
    assert "Keys [2]: [productid" in text
