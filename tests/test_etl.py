"""Extract typing, versions, rejects and the star build, against plain SQL and by construction."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from salesmart.plans import etl
from salesmart.schema import RAW_EXTRACT_SCHEMA
from tests.oracle import assert_same, data_dir

CASES = [
    ("etl_extract", etl.etl_extract, etl.ETL_EXTRACT_SQL),
    ("extract_latest_versions", etl.extract_latest_versions, etl.EXTRACT_LATEST_VERSIONS_SQL),
    ("etl_derive_attributes", etl.etl_derive_attributes, etl.ETL_DERIVE_ATTRIBUTES_SQL),
    ("etl_dim_period", etl.etl_dim_period, etl.ETL_DIM_PERIOD_SQL),
    ("extract_rejects", etl.extract_rejects, etl.EXTRACT_REJECTS_SQL),
    ("extract_reject_summary", etl.extract_reject_summary, etl.EXTRACT_REJECT_SUMMARY_SQL),
    ("late_arrivals", etl.late_arrivals, etl.LATE_ARRIVALS_SQL),
    ("unknown_states", etl.unknown_states, etl.UNKNOWN_STATES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_etl_matches_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)


def _raw(spark, rows):
    # Extract rows made up for the test: dirty values of each kind.
    full = []
    for i, values in enumerate(rows):
        record = {f.name: None for f in RAW_EXTRACT_SCHEMA.fields}
        record.update(row_id=i, source_file="f1.csv", ingested_at=dt.datetime(2024, 1, 1))
        record.update(values)
        full.append(tuple(record[f.name] for f in RAW_EXTRACT_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_EXTRACT_SCHEMA)


def test_parsing_rules(spark):
    raw = _raw(
        spark,
        [
            {"order_date": "1/5/2020", "sales": "120.5", "quantity": "1", "discount": "0.2", "profit": "-10.25"},
            {"order_date": "2/30/2020", "sales": "$ 36.07"},
            {"order_date": "13/4/2020", "sales": "1,234.50", "quantity": "two", "discount": "20%"},
            {"order_date": "", "sales": "", "quantity": None, "ship_date": " 1/5/2020"},
            {"sales": "1.00005", "profit": "-1.00005", "quantity": "1.5", "segment": "", "state": " Texas "},
        ],
    )
    rows = {r["row_id"]: r for r in etl.typed_extract(raw).collect()}
    assert rows[0]["order_date"] == dt.date(2020, 1, 5) and rows[0]["is_valid"]
    assert rows[0]["profit"] == decimal.Decimal("-10.25")
    assert rows[1]["order_date"] is None and rows[1]["sales"] is None and not rows[1]["is_valid"]
    assert rows[2]["bad_order_date"] and rows[2]["bad_sales"] and rows[2]["bad_quantity"] and rows[2]["bad_discount"]
    assert rows[3]["order_date"] is None and not rows[3]["bad_order_date"] and rows[3]["bad_ship_date"]
    assert rows[4]["sales"] == decimal.Decimal("1.0001") and rows[4]["profit"] == decimal.Decimal("-1.0001")
    assert rows[4]["bad_quantity"] and rows[4]["segment"] is None and rows[4]["state"] == " Texas "


def test_star_build_keys_join_back_to_line_attributes(spark):
    folder = data_dir("odd")
    lines = etl.derived_lines(spark, folder)
    star = etl.build_star(lines)
    for name, (key, tuple_map) in etl.DIMENSIONS.items():
        dim = star.table(name)
        assert dim.count() == dim.select(key).distinct().count(), name
        assert dim.count() == lines.select(*tuple_map.values()).distinct().count(), name
    fact = star.fact
    assert fact.count() == lines.count()
    joined = (
        fact.join(star.customer, "customerkey")
        .join(star.product, "productkey")
        .join(star.region, "regionkey")
        .join(star.shipmode, "shipmodekey")
    )
    assert joined.count() == lines.count()
    expected = lines.select(
        F.col("order_id").alias("orderid"), "customer_id", "product_name", "postal_code", "ship_mode", "sales"
    )
    got = joined.select(
        "orderid",
        F.col("customerid").alias("customer_id"),
        F.col("productname").alias("product_name"),
        F.col("postalcode").alias("postal_code"),
        F.col("shipmode").alias("ship_mode"),
        "sales",
    )
    assert expected.exceptAll(got).count() == 0 and got.exceptAll(expected).count() == 0


def test_csv_extract_to_loaded_lines(spark, tmp_path):
    # Export rows made up for the test, with a quoted name, a leading-zero postal code,
    # a state missing from the lookup and an impossible date.
    text = (
        "Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,City,State,Postal Code,Region,"
        "Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit\n"
        'R1,1/5/2020,1/9/2020,Standard,C1,Ana,Consumer,Springfield,Massachusetts,01103,East,P5,Furniture,Tables,'
        '"Desk, 48"" oak",120.5,1,0.2,-10.25\n'
        "R2,12/31/2020,1/2/2021,Express,C2,Bo,Corporate,Nowhere,Atlantis,,West,P1,Office,Fasteners,Stapler,9.99,3,0,4\n"
        "R3,2/30/2020,3/2/2020,Standard,C1,Ana,Consumer,Springfield,Illinois,62701,Central,P1,Office,Fasteners,"
        "Stapler,oops,1,0,1\n"
    )
    path = tmp_path / "export.csv"
    path.write_text(text)
    header = {
        "Order ID": "order_id", "Order Date": "order_date", "Ship Date": "ship_date", "Ship Mode": "ship_mode",
        "Customer ID": "customer_id", "Customer Name": "customer_name", "Segment": "segment", "City": "city",
        "State": "state", "Postal Code": "postal_code", "Region": "region", "Product ID": "product_id",
        "Category": "category", "Sub-Category": "sub_category", "Product Name": "product_name", "Sales": "sales",
        "Quantity": "quantity", "Discount": "discount", "Profit": "profit",
    }
    from salesmart.sources.extract import read_extract_csv

    raw = read_extract_csv(spark, str(path), header, source_file="export.csv")
    typed = {r["order_id"]: r for r in etl.typed_extract(raw).collect()}
    assert typed["R3"]["order_date"] is None and typed["R3"]["sales"] is None and not typed["R3"]["is_valid"]
    codes = spark.createDataFrame([("Illinois", "IL"), ("Massachusetts", "MA")], "state string, stateabbreviation string")
    lines = etl.derive_attributes(etl.loaded_lines(etl.ranked_versions(etl.typed_extract(raw))), codes)
    rows = {r["order_id"]: r for r in lines.collect()}
    assert set(rows) == {"R1", "R2"}
    assert rows["R1"]["postal_code"] == "01103" and rows["R1"]["product_name"] == 'Desk, 48" oak'
    assert rows["R1"]["cost"] == decimal.Decimal("130.75") and rows["R1"]["stateabbreviation"] == "MA"
    assert rows["R2"]["cost"] == decimal.Decimal("5.99") and rows["R2"]["postal_code"] is None
    assert rows["R2"]["stateabbreviation"] is None


def test_broken_records_of_text_files_are_set_aside(spark, tmp_path):
    # Made-up deliveries: fields with commas, quotes, backslashes and line breaks, and two broken records.
    names = [field.name for field in RAW_EXTRACT_SCHEMA.fields]
    record = lambda row_id, name: ",".join({"row_id": row_id, "product_name": name, "sales": "1.5"}.get(n, "") for n in names)
    odd_name = '" a, ""b"" \\ \n c\r\n"'
    folder = tmp_path / "in" / "landing_file=monday.csv"
    folder.mkdir(parents=True)
    lines = [",".join(names), record("1", odd_name), 'short,"x, ""y"""', record("2", "plain") + ",more", record("3", "\\")]
    (folder / "part.txt").write_bytes("\n".join(lines).encode() + b"\n")
    found = etl.extract_from_text_files(spark, str(tmp_path / "in"), str(tmp_path / "broken")).collect()
    assert {row.row_id: row.product_name for row in found if row.is_valid} == {1: ' a, "b" \\ \n c\r\n', 3: "\\"}
    assert all(row.sales == 1.5 for row in found if row.is_valid)
    aside = {(row.source_file, row.record) for row in spark.read.parquet(str(tmp_path / "broken")).collect()}
    assert aside == {("monday.csv", lines[2]), ("monday.csv", lines[3])}
    assert aside == {(row.source_file, row.record) for row in found if not row.is_valid}
