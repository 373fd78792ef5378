"""Repairs of dimensions: nothing is lost, breakdowns add up, and a second run changes nothing."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from salesmart.plans import dashboard, members, reports
from salesmart.sources.star import read_star
from tests.oracle import assert_same, data_dir, normalized


def rows(df):
    return [tuple(row) for row in df.collect()]


def test_merged_customers_keep_all_lines(spark, tmp_path):
    star = read_star(spark, data_dir("odd"))
    merged = members.customer_master_merge(spark, star, str(tmp_path / "once")).collect()
    # Plain search for customers that share an id or a name.
    group = {row.customerkey: row.customerkey for row in star.customer.collect()}
    shared = defaultdict(list)
    for row in star.customer.collect():
        if row.customerid is not None:
            shared["id", row.customerid].append(row.customerkey)
        if row.customername is not None:
            shared["name", " ".join(row.customername.lower().split())].append(row.customerkey)
    for keys in shared.values():
        joined = {group[key] for key in keys}
        group = {key: min(joined) if value in joined else value for key, value in group.items()}
    assert {row.customerkey: row.members for row in merged} == Counter(group.values())
    lines = Counter(group.get(row.customerkey) for row in star.fact.select("customerkey").collect())
    assert all(row.fact_rows == lines[row.customerkey] for row in merged)
    after = read_star(spark, str(tmp_path / "once"))
    assert normalized(rows(reports.totals(spark, after))) == normalized(rows(reports.totals(spark, star)))
    assert after.fact.count() == star.fact.count()
    again = members.customer_master_merge(spark, after, str(tmp_path / "twice"))
    assert normalized(rows(again.drop("members"))) == normalized(tuple(row)[:4] + tuple(row)[5:] for row in merged)
    assert again.where("members != 1").count() == 0


def test_lines_without_members_count_after_repair(spark, tmp_path):
    star = read_star(spark, data_dir("odd"))
    found = {row.table_name: row for row in members.star_unknown_members(spark, star, str(tmp_path / "once")).collect()}
    assert set(found) == {"dim_period", "dim_customer", "dim_product", "dim_region", "dim_shipmode"}
    lost = star.fact.join(star.region, "regionkey", "left_anti").agg(F.count("*"), F.sum("sales")).first()
    assert (found["dim_region"].repaired_lines, found["dim_region"].repaired_sales) == tuple(lost) and lost[0]
    mended = read_star(spark, str(tmp_path / "once"))
    assert dashboard.breakdown_reconciliation(spark, mended).where("gap != 0").count() == 0
    assert mended.fact.count() == star.fact.count()
    second = members.star_unknown_members(spark, mended, str(tmp_path / "twice"))
    assert sorted(rows(second)) == sorted((name, 0, 0, None) for name in found)


def test_customer_history_matches_sql(spark, tmp_path):
    folder = data_dir("odd")
    versions = members.customer_history(spark, folder, str(tmp_path / "history"))
    assert_same(versions.drop("customerkey"), folder, members.CUSTOMER_HISTORY_SQL)
    # The published lines point to the version of their day.
    star = read_star(spark, str(tmp_path / "history"))
    dated = star.fact.join(star.period, F.col("orderdatekey") == F.col("datekey")).join(versions, "customerkey")
    assert dated.where("date < valid_from or date > valid_to").count() == 0
    assert dated.count() == versions.agg(F.sum("lines")).first()[0]
