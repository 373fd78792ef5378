"""Warehouse load, Parquet round trip and incremental merge."""

from __future__ import annotations

import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesmart.plans import etl, reports, warehouse
from salesmart.sources.extract import read_extract, read_state_codes
from salesmart.sources.star import (
    WarehouseChanged,
    current_commit,
    current_snapshot,
    fact_year_folders,
    has_coded_datekeys,
    publish_snapshot,
    read_star,
    table_path,
    write_star,
)
from tests.oracle import data_dir, duckdb_rows


def test_staged_lines_are_read_by_column(spark):
    folder = data_dir("odd")
    lines, rejected = warehouse.stage_loaded_lines(spark, etl.typed_extract(read_extract(spark, folder)), read_state_codes(spark, folder))
    for part in (lines, rejected):
        assert any("ranked-lines" in name for name in part.inputFiles())


def test_load_counts_and_rerun_replaces(spark, tmp_path):
    folder = data_dir("odd")
    target = str(tmp_path / "wh")
    first = dict(map(tuple, warehouse.warehouse_load(spark, folder, target).collect()))
    second = dict(map(tuple, warehouse.warehouse_load(spark, folder, target).collect()))
    assert first == second
    _, loaded = duckdb_rows(folder, f"SELECT COUNT(*) FROM ({etl.LOADED_LINES_SQL}) l")
    _, total = duckdb_rows(folder, "SELECT COUNT(*) FROM order_lines")
    assert first["fct_sale"] == loaded[0][0]
    assert first["rejects"] == total[0][0] - loaded[0][0]
    star = read_star(spark, target)
    assert star.year_partitioned
    assert star.fact.count() == first["fct_sale"]
    for table, key in (("dim_customer", "customerkey"), ("dim_product", "productkey")):
        orphans = star.fact.join(star.table(table), key, "left_anti").count()
        assert orphans == 0, table


def test_parquet_roundtrip_and_year_pruning(spark, tmp_path):
    folder = data_dir("odd")
    target = str(tmp_path / "copy")
    rows = warehouse.warehouse_parquet_roundtrip(spark, folder, target).collect()
    assert len(rows) == 6
    for row in rows:
        assert row["rows_written"] == row["rows_read"] and row["mismatched_rows"] == 0, row
    years = warehouse.read_fact_years(spark, target, [2020, 2021])
    original = read_star(spark, folder).fact.where(F.floor(F.col("orderdatekey") / 10000).isin([2020, 2021]))
    assert years.exceptAll(original).count() == 0 and original.exceptAll(years).count() == 0
    plan = years._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "order_year" in plan


def test_merge_replaces_resent_orders_and_is_idempotent(spark, tmp_path):
    folder = data_dir("odd")
    once = warehouse.warehouse_incremental_merge(spark, folder, str(tmp_path / "m1"))
    merged = read_star(spark, str(tmp_path / "m1"))
    twice = warehouse.warehouse_incremental_merge(spark, str(tmp_path / "m1"), str(tmp_path / "m2"), extract_source=folder)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0
    loaded_ids = once.where(F.col("origin") == "loaded").select("orderid").where(F.col("orderid").isNotNull()).distinct()
    kept_with_loaded_id = once.where(F.col("origin") == "kept").join(loaded_ids, "orderid").count()
    assert kept_with_loaded_id == 0
    original = read_star(spark, folder)
    for name, key in (("dim_customer", "customerkey"), ("dim_product", "productkey")):
        before = original.table(name)
        after = merged.table(name)
        assert before.exceptAll(after).count() == 0, name
        assert after.select(key).distinct().count() == after.count(), name


def test_a_line_without_order_id_replaces_one_equal_row(spark, tmp_path):
    folder = str(tmp_path / "extract")
    raw = spark.read.parquet(f"{data_dir('odd')}/order_lines.parquet")
    # Made-up deliveries in which every line has lost its order id.
    raw.withColumn("order_id", F.lit(None).cast("string")).write.parquet(f"{folder}/order_lines.parquet")
    spark.read.parquet(f"{data_dir('odd')}/state_codes.parquet").write.parquet(f"{folder}/state_codes.parquet")
    star = read_star(spark, data_dir("odd"))
    lines = etl.derived_lines(spark, folder)
    merge = lambda given: warehouse.merge_extract(given, lines)[1].groupBy("origin").count().collect()
    loaded, before = lines.count(), star.fact.count()
    merged, _ = warehouse.merge_extract(star, lines)
    # Two more copies of each loaded row, under other keys with the same attributes.
    again = merged.customer.withColumn("customerkey", F.col("customerkey") + 10**15)
    copies = warehouse.merge_extract(star.with_tables(fact=star.fact.where("false")), lines)[0].fact
    moved = copies.withColumn("customerkey", F.col("customerkey") + 10**15)
    crowded = merged.with_tables(fact=merged.fact.unionByName(copies).unionByName(moved), customer=merged.customer.unionByName(again))
    assert dict(merge(star)) == {"kept": before, "loaded": loaded}
    assert dict(merge(merged)) == {"kept": before, "loaded": loaded}
    assert dict(merge(crowded)) == {"kept": before + 2 * loaded, "loaded": loaded}


def test_merge_in_place_rewrites_only_touched_years(spark, tmp_path):
    folder = data_dir("odd")
    root = str(tmp_path / "wh")
    warehouse.warehouse_load(spark, folder, root)
    before = read_star(spark, root)
    old_folders = fact_year_folders(before.fact, table_path(current_snapshot(spark, root), "fct_sale"))
    # Re-send every order of one year, made up for the test from the loaded lines themselves.
    lines = etl.derived_lines(spark, folder)
    year = lines.where(F.col("order_date").isNotNull()).select(F.year("order_date").alias("y")).first()["y"]
    extract_dir = str(tmp_path / "extract")
    raw = spark.read.parquet(f"{folder}/order_lines.parquet")
    chosen = etl.loaded_lines(etl.ranked_versions(etl.typed_extract(raw))).where(F.year("order_date") == year)
    raw.join(chosen.select("row_id"), "row_id", "left_semi").write.parquet(f"{extract_dir}/order_lines.parquet")
    spark.read.parquet(f"{folder}/state_codes.parquet").write.parquet(f"{extract_dir}/state_codes.parquet")
    incremental = warehouse.warehouse_incremental_merge(spark, root, root, extract_source=extract_dir)
    full = warehouse.warehouse_incremental_merge(spark, root, str(tmp_path / "full"), extract_source=extract_dir)
    after = read_star(spark, root)
    new_folders = json.loads(current_commit(spark, root)["fact_years"])
    untouched = [k for k in old_folders if k in new_folders and new_folders[k] == old_folders[k]]
    assert untouched, "some year folders are reused"
    assert after.fact.count() == incremental.count()
    assert incremental.drop("origin").exceptAll(full.drop("origin")).count() == 0


def test_merge_in_place_does_not_undo_a_load_published_meanwhile(spark, tmp_path, monkeypatch):
    folder, root = data_dir("odd"), str(tmp_path / "wh")
    warehouse.warehouse_load(spark, folder, root)
    merge, others = warehouse.merge_extract, []

    def merge_while_another_job_publishes(star, lines):
        others.append(publish_snapshot(spark, star.with_tables(fact=star.fact.limit(10)), root))
        return merge(star, lines)

    monkeypatch.setattr(warehouse, "merge_extract", merge_while_another_job_publishes)
    with pytest.raises(WarehouseChanged):
        warehouse.warehouse_incremental_merge(spark, root, root, extract_source=folder)
    assert current_snapshot(spark, root) == others[0]
    assert read_star(spark, root).fact.count() == 10
    monkeypatch.undo()
    assert warehouse.warehouse_incremental_merge(spark, root, root, extract_source=folder).count() >= 10


def test_map_reads_shapes_from_the_loaded_warehouse(spark, tmp_path):
    from salesmart.plans import dashboard

    folder = data_dir("odd")
    root = str(tmp_path / "wh")
    warehouse.warehouse_load(spark, folder, root)
    mapped = dashboard.state_map(spark, root)
    assert mapped.count() > 0 and mapped.where(F.col("geometry").isNotNull()).count() > 0


def test_a_load_replaces_plain_tables_in_its_target(spark, tmp_path):
    folder, target = data_dir("odd"), str(tmp_path / "used")
    star = read_star(spark, folder)
    write_star(star.with_tables(fact=star.fact.limit(10)), target)
    rows = warehouse.warehouse_parquet_roundtrip(spark, folder, target).collect()
    assert all(row["rows_written"] == row["rows_read"] for row in rows)
    assert read_star(spark, target).fact.count() == star.fact.count()


def test_merge_gives_a_line_one_member_where_tuples_repeat(spark, tmp_path):
    folder = data_dir("odd")
    star = read_star(spark, folder)
    # Made-up second copy of every customer under a new key.
    again = star.customer.withColumn("customerkey", F.col("customerkey") + 10**15)
    doubled = star.with_tables(customer=star.customer.unionByName(again))
    merge = lambda given, name: warehouse.warehouse_incremental_merge(
        spark, given, str(tmp_path / name), extract_source=folder
    ).count()
    assert merge(doubled, "doubled") == merge(star, "single")


def test_periods_do_not_need_keys_that_spell_dates(spark):
    star = read_star(spark, data_dir("odd"))
    # The same calendar with plain numbers as keys.
    numbers = star.period.select(F.col("datekey").alias("old"), F.datediff("date", F.lit("2000-01-01")).alias("new"), "date")
    renamed = star.fact.join(numbers.select("old", "new"), F.col("orderdatekey") == F.col("old"))
    other = star.with_tables(
        fact=renamed.withColumn("orderdatekey", F.col("new")).drop("old", "new"),
        period=numbers.select(F.col("new").alias("datekey"), "date"),
    )
    assert has_coded_datekeys(star.period) and not has_coded_datekeys(other.period)
    other = replace(other, datekeys_coded=has_coded_datekeys(other.period))
    period = ("2020-01-01", "2020-12-31")
    assert reports.totals(spark, other, *period).collect() == reports.totals(spark, star, *period).collect()
    assert reports.totals(spark, star, *period).first()["total_sales"] is not None


def test_fact_files_are_in_order_of_date(spark, tmp_path):
    star = read_star(spark, data_dir("sf0.01"))
    block = "parquet.block.row.count.limit"
    configuration = spark.sparkContext._jsc.hadoopConfiguration()
    configuration.set(block, "200")
    try:
        write_star(star, str(tmp_path / "star"))
    finally:
        configuration.unset(block)
    ranges = []
    for file in (tmp_path / "star" / "fct_sale.parquet").glob("order_year=2021/*.parquet"):
        about = pq.ParquetFile(file).metadata
        for group in range(about.num_row_groups):
            dates = about.row_group(group).column(about.schema.names.index("orderdatekey")).statistics
            ranges.append((file.name, dates.min, dates.max))
    assert len(ranges) > 5
    # Parts of one file share at most the day on which one ends and the next begins.
    assert all(a[0] != b[0] or a[2] <= b[1] for a, b in zip(sorted(ranges), sorted(ranges)[1:]))
