"""Golden results on a small hand-made star that exercises every edge of the report rules:
duplicate lines, NULL ids and measures, unknown keys, one id with two names, one city in two
states, a date key missing from the calendar, and periods that net to zero, NULL or negative."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from salesmart.plans import dashboard, reports
from salesmart.schema import STAR_SCHEMAS, Star

PERIOD = [
    (20200101, "2020-01-01"), (20200102, "2020-01-02"), (20200115, "2020-01-15"), (20200131, "2020-01-31"),
    (20200201, "2020-02-01"), (20200301, "2020-03-01"), (20200401, "2020-04-01"), (20200501, "2020-05-01"),
    (20200610, "2020-06-10"),
]
CUSTOMERS = [(1, "C1", "Ana", "Consumer"), (2, "C2", "Bo", "Corporate"), (3, "C3", "Cy", None)]
PRODUCTS = [
    (1, "P1", "Stapler", "Office", "Fasteners"), (2, "P2", "Chair", "Furniture", "Chairs"),
    (3, "P2", "chair mat", "Furniture", "Misc"), (4, "P3", "Chair", "Office", "Misc"), (5, "P4", "Lamp", None, None),
]
REGIONS = [
    (1, "Springfield", "Illinois", "IL", "Central", "62701"), (2, "Springfield", "Illinois", "IL", "Central", "62702"),
    (3, "Springfield", "Massachusetts", "MA", "East", "01103"),
]
SHIPMODES = [(1, "Standard"), (2, "Express")]
FACTS = """O1,20200101,20200102,1,1,1,1,100,2,0.1,30,70
O1,20200101,20200102,1,1,1,1,100,2,0.1,30,70
O2,20200102,20200131,2,1,2,2,50,1,0.2,-10,60
O3,20200131,20200201,3,2,3,1,200,1,0,80,120
,20200102,20200131,2,3,1,1,40,4,,10,30
O4,20200102,,1,4,3,1,10,1,0,4,6
O5,20200102,20200131,1,99,1,1,7,1,0,2,5
O6,20200102,20200131,2,1,99,1,3,1,0,1,2
O7,20200102,20200131,1,1,3,99,20,1,0.5,5,15
O8,20200102,20200131,99,5,1,1,70,1,0,8,22
O9,20200201,20200301,1,1,1,1,500,5,0,100,400
O10,20200301,20200401,1,1,1,1,25,1,0,5,20
O11,20200301,20200401,1,1,1,1,-25,-1,0,-5,-20
O12,20200401,20200501,1,1,1,1,,1,0,,9
O13,20200501,20200610,1,1,1,1,-8,-1,0,-3,-5
O14,20200120,20200131,1,1,1,1,1000,1,0,1,999"""


def _fact_rows():
    rows = []
    for line in FACTS.splitlines():
        v = [x if x != "" else None for x in line.split(",")]
        money = [decimal.Decimal(x) if x is not None else None for x in (v[7], v[9], v[10], v[11])]
        rows.append(
            (v[0], int(v[1]), int(v[2]) if v[2] else None, int(v[3]), int(v[4]), int(v[5]), int(v[6]),
             money[0], int(v[8]), money[1], money[2], money[3])
        )
    return rows


@pytest.fixture(scope="module")
def star(spark):
    period = [(k, dt.date.fromisoformat(d)) for k, d in PERIOD]
    frames = {
        "fct_sale": _fact_rows(), "dim_period": period, "dim_customer": CUSTOMERS,
        "dim_product": PRODUCTS, "dim_region": REGIONS, "dim_shipmode": SHIPMODES,
    }
    dfs = {name: spark.createDataFrame(rows, STAR_SCHEMAS[name]) for name, rows in frames.items()}
    return Star(
        fact=dfs["fct_sale"], period=dfs["dim_period"], customer=dfs["dim_customer"], product=dfs["dim_product"],
        region=dfs["dim_region"], shipmode=dfs["dim_shipmode"],
    )


JANUARY = (dt.date(2020, 1, 1), dt.date(2020, 1, 31))

EXPECTED = {
    "max_min_date": [["2020-01-01", "2020-06-10"]],
    "totals": [[600, 400, 160]],
    "sales_by_date": [["2020-01-01", 200], ["2020-01-02", 200], ["2020-01-31", 200]],
    "sales_by_state": [["Illinois", "IL", 367], ["Massachusetts", "MA", 230]],
    "sales_by_category": [["Furniture", 1], ["Office", 6], [None, 1]],
    "cost_by_category": [["Furniture", 150], ["Office", 223], [None, 22]],
    "report_by_subcategory": [
        ["Chairs", 200, 1, 0, 80, 120], ["Fasteners", 273, 5, 0.9, 56, 217], ["Misc", 50, 1, 0, 14, 36],
        [None, 70, 1, 0, 8, 22]],
    "report_by_product": [
        ["P2", "Chair", 200, 1, 0, 80, 120], ["P3", "Chair", 10, 1, 0, 4, 6], ["P4", "Lamp", 70, 1, 0, 8, 22],
        ["P1", "Stapler", 273, 5, 0.9, 56, 217], ["P2", "chair mat", 40, 0, None, 10, 30]],
    "report_by_product_city": [
        ["P1", "Stapler", "Springfield", "Illinois", 250, 3, 0.4, 50, 200],
        ["P1", "Stapler", "Springfield", "Massachusetts", 20, 1, 0.5, 5, 15],
        ["P2", "Chair", "Springfield", "Massachusetts", 200, 1, 0, 80, 120],
        ["P2", "chair mat", "Springfield", "Illinois", 40, 0, None, 10, 30],
        ["P3", "Chair", "Springfield", "Massachusetts", 10, 1, 0, 4, 6],
        ["P4", "Lamp", "Springfield", "Illinois", 70, 1, 0, 8, 22]],
    "report_by_product_state": [
        ["P1", "Stapler", "Illinois", "IL", 250, 3, 0.4, 50, 200],
        ["P1", "Stapler", "Massachusetts", "MA", 20, 1, 0.5, 5, 15],
        ["P2", "Chair", "Massachusetts", "MA", 200, 1, 0, 80, 120],
        ["P2", "chair mat", "Illinois", "IL", 40, 0, None, 10, 30],
        ["P3", "Chair", "Massachusetts", "MA", 10, 1, 0, 4, 6],
        ["P4", "Lamp", "Illinois", "IL", 70, 1, 0, 8, 22]],
    "report_by_product_region": [
        ["P1", "Stapler", "Central", 250, 3, 0.4, 50, 200], ["P1", "Stapler", "East", 20, 1, 0.5, 5, 15],
        ["P2", "Chair", "East", 200, 1, 0, 80, 120], ["P2", "chair mat", "Central", 40, 0, None, 10, 30],
        ["P3", "Chair", "East", 10, 1, 0, 4, 6], ["P4", "Lamp", "Central", 70, 1, 0, 8, 22]],
}


def _plain(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_golden_report_in_order(spark, star, name):
    job = getattr(reports, name)
    df = job(spark, star) if name == "max_min_date" else job(spark, star, *JANUARY)
    got = [[_plain(v) for v in row] for row in df.collect()]
    assert got == EXPECTED[name]


def test_segments_unordered(spark, star):
    got = {r["customer_segment"]: float(r["total_sales"]) for r in reports.sales_by_customersegment(spark, star, *JANUARY).collect()}
    assert got == {"Consumer": 237, "Corporate": 93, None: 200}


def test_detailed_sales_rows(spark, star):
    got = sorted(str(r["orderid"]) for r in reports.detailed_sales(spark, star, *JANUARY).collect())
    assert got == ["None", "O1", "O1", "O2", "O3"]


@pytest.mark.parametrize(
    "start,end,total,has_data",
    [
        ("2020-03-01", "2020-03-31", 0, False),
        ("2020-04-01", "2020-04-30", None, False),
        ("2020-05-01", "2020-05-31", -8, True),
        ("2020-06-01", "2020-06-30", None, False),
        ("2020-01-31", "2020-01-01", None, False),
        ("2020-01-01", "2020-06-10", 1092, True),
    ],
)
def test_empty_period_guard(spark, star, start, end, total, has_data):
    row = reports.period_status(spark, star, start, end).first()
    assert _plain(row["total_sales"]) == total and row["has_data"] is has_data


def test_empty_pack_publishes_nothing(spark, star, tmp_path):
    result = dashboard.dashboard_report_pack(spark, star, "2020-03-01", "2020-03-31", target=str(tmp_path / "pack"))
    assert result.count() == 0 and not (tmp_path / "pack").exists()


def test_map_scales_and_keeps_unshaped_states(spark, star):
    shapes = spark.createDataFrame(
        # Boundary features made up for the test: one matching state and one without sales.
        [("IL", "Illinois", "Polygon", '{"type":"Polygon"}'), ("HI", "Hawaii", "MultiPolygon", '{"type":"MultiPolygon"}')],
        "feature_id string, name string, geometry_type string, geometry string",
    )
    rows = {r["stateabbreviation"]: r for r in dashboard.state_map(spark, star, *JANUARY, boundaries=shapes).collect()}
    assert set(rows) == {"IL", "MA"}
    assert rows["IL"]["intensity"] == 1.0 and rows["IL"]["geometry"] is not None
    assert rows["MA"]["intensity"] == 0.0 and rows["MA"]["geometry"] is None


def test_formatted_totals(spark, star):
    row = dashboard.totals_formatted(spark, star, "2020-05-01", "2020-05-31").first()
    assert row["sales_text"] == "-8.00" and row["cost_text"] == "-5.00"
    empty = dashboard.totals_formatted(spark, star, "2020-06-01", "2020-06-30").first()
    assert empty["sales_text"] is None
