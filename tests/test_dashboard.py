"""Dashboard datasets against plain SQL on DuckDB, and the report packs' row counts."""

from __future__ import annotations

import pytest

from salesmart.plans import dashboard, reports
from salesmart.plans.sql import run_sql
from salesmart.sources.star import read_star
from tests.oracle import assert_same, data_dir, duckdb_rows, normalized

CASES = [
    ("totals_formatted", dashboard.totals_formatted, dashboard.TOTALS_FORMATTED_SQL),
    ("segment_share", dashboard.segment_share, dashboard.SEGMENT_SHARE_SQL),
    ("segment_share_by_month", dashboard.segment_share_by_month, dashboard.SEGMENT_SHARE_BY_MONTH_SQL),
    ("state_map", dashboard.state_map, dashboard.STATE_MAP_SQL),
    ("state_map_by_year", dashboard.state_map_by_year, dashboard.STATE_MAP_BY_YEAR_SQL),
    ("totals_by_month", dashboard.totals_by_month, dashboard.TOTALS_BY_MONTH_SQL),
    ("subcategory_report_by_month", dashboard.subcategory_report_by_month, dashboard.SUBCATEGORY_REPORT_BY_MONTH_SQL),
    ("period_comparison", dashboard.period_comparison, dashboard.PERIOD_COMPARISON_SQL),
    ("breakdown_reconciliation", dashboard.breakdown_reconciliation, dashboard.BREAKDOWN_RECONCILIATION_SQL),
    ("top_products_by_state", dashboard.top_products_by_state, dashboard.TOP_PRODUCTS_BY_STATE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dataset_matches_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)


def test_report_pack_counts_match_reports(spark, tmp_path):
    folder = data_dir("odd")
    pack = {r["report"]: r["row_count"] for r in dashboard.dashboard_report_pack(spark, folder, target=str(tmp_path)).collect()}
    assert set(pack) == set(dashboard.PACK_REPORTS)
    for name in dashboard.PACK_REPORTS:
        report = getattr(reports, name)(spark, folder)
        published = spark.read.parquet(str(tmp_path / name))
        assert published.columns == report.columns, name
        rows = normalized(map(tuple, report.collect()))
        assert pack[name] == len(rows) and normalized(map(tuple, published.collect())) == rows, name


def test_a_pack_reads_the_fact_twice(spark):
    pack = dashboard.period_reports(read_star(spark, data_dir("odd")), "2020-01-01", "2021-12-31")
    readers = [name for name, df in pack.items() if "fct_sale" in "".join(df.inputFiles())]
    # The shared sums were one pass; only the detailed lines start from the fact again.
    assert readers == ["detailed_sales"]


def test_reports_without_rows_count_zero_in_each_year(spark, tmp_path):
    star = read_star(spark, data_dir("odd"))
    star = star.with_tables(shipmode=star.shipmode.where("false"))
    counts = dashboard.report_pack_by_year(spark, star, str(tmp_path / "years")).where("year = 2021").collect()
    single = dashboard.dashboard_report_pack(spark, star, "2021-01-01", "2021-12-31", str(tmp_path / "single")).collect()
    assert {row.report: row.row_count for row in counts} == {row.report: row.row_count for row in single}
    assert len(counts) == 12 and ("detailed_sales", 0) in {(row.report, row.row_count) for row in counts}


def test_a_year_that_nets_to_zero_has_no_pack(spark):
    star = read_star(spark, data_dir("odd"))
    empty = star.with_tables(fact=star.fact.where("false"))
    assert dashboard.report_pack_by_year(spark, empty).count() == 0
    assert dashboard.dashboard_report_pack(spark, empty).count() == 0


def test_report_pack_by_year_matches_single_years(spark, tmp_path):
    folder = data_dir("odd")
    by_year = dashboard.report_pack_by_year(spark, folder, target=str(tmp_path / "years")).collect()
    years = sorted({r["year"] for r in by_year})
    assert years
    for year in years[:2]:
        single = dashboard.dashboard_report_pack(
            spark, folder, f"{year}-01-01", f"{year}-12-31", target=str(tmp_path / f"y{year}")
        ).collect()
        assert {(r["report"], r["row_count"]) for r in single} == {
            (r["report"], r["row_count"]) for r in by_year if r["year"] == year
        }


def test_default_page_lists_bounds_and_pack(spark, tmp_path):
    folder = data_dir("odd")
    page = {r["report"]: r["row_count"] for r in dashboard.dashboard_default_page(spark, folder, target=str(tmp_path)).collect()}
    assert page["max_min_date"] == 1 and page["totals_formatted"] == 1
    assert set(page) == {"max_min_date", "totals_formatted", *dashboard.PACK_REPORTS}
    _, rows = duckdb_rows(folder, reports.DETAILED_SALES_SQL)
    assert page["detailed_sales"] == len(rows)


def test_geojson_boundaries_read_as_features(spark, tmp_path):
    from salesmart.sources.boundaries import read_geojson_boundaries

    # Shapes made up for the test: one Polygon and one MultiPolygon feature.
    path = tmp_path / "states.json"
    path.write_text(
        '{"type": "FeatureCollection", "features": ['
        '{"type": "Feature", "id": "IL", "properties": {"name": "Illinois"}, '
        '"geometry": {"type": "Polygon", "coordinates": [[[0,0],[1,0],[1,1],[0,0]]]}},'
        '{"type": "Feature", "id": "HI", "properties": {}, '
        '"geometry": {"type": "MultiPolygon", "coordinates": [[[[2,2],[3,2],[3,3],[2,2]]]]}}]}'
    )
    rows = {r["feature_id"]: r for r in read_geojson_boundaries(spark, str(path)).collect()}
    assert set(rows) == {"IL", "HI"}
    assert rows["IL"]["geometry_type"] == "Polygon" and rows["HI"]["geometry_type"] == "MultiPolygon"
    assert rows["IL"]["name"] == "Illinois" and '"coordinates"' in rows["HI"]["geometry"]


def test_maps_of_a_loaded_star_ask_for_shapes(spark):
    star = read_star(spark, data_dir("odd"))
    with pytest.raises(ValueError, match="boundaries"):
        dashboard.state_map(spark, star)


def test_sql_leaves_the_callers_views_alone(spark):
    spark.range(3).createOrReplaceTempView("fct_sale")
    try:
        assert run_sql(spark, data_dir("odd"), "SELECT COUNT(*) AS n FROM fct_sale").first()["n"] > 3
        assert spark.table("fct_sale").count() == 3
    finally:
        spark.catalog.dropTempView("fct_sale")
    assert "dim_period" not in {table.name for table in spark.catalog.listTables()}
