"""Streaming jobs over landing files cut from the odd extract, against batch SQL and across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesmart.plans import etl, reports, warehouse
from salesmart.plans.dashboard import PACK_REPORTS
from salesmart.sources.extract import read_extract, read_state_codes
from salesmart.sources.star import current_snapshot, read_star, table_path
from salesmart.streaming import ingest, live_star
from tests.oracle import assert_same, data_dir, duckdb_rows


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing") / "files")
    extract = read_extract(spark, data_dir("odd"))
    extract.repartitionByRange(4, "ingested_at").write.parquet(folder)
    return folder


CASES = [
    ("daily", lambda s, l, r, c: ingest.stream_daily_sales(s, l, r), ingest.STREAM_DAILY_SALES_SQL),
    ("state", ingest.stream_state_totals, ingest.STREAM_STATE_TOTALS_SQL),
    ("segment", lambda s, l, r, c: ingest.stream_segment_totals(s, l, r), ingest.STREAM_SEGMENT_TOTALS_SQL),
    ("subcategory", ingest.stream_subcategory_statement, ingest.STREAM_SUBCATEGORY_STATEMENT_SQL),
    ("rejects", lambda s, l, r, c: ingest.stream_reject_counts(s, l, r), ingest.STREAM_REJECT_COUNTS_SQL),
    ("late", lambda s, l, r, c: ingest.stream_late_line_counts(s, l, r), etl.LATE_ARRIVALS_SQL),
    ("files", lambda s, l, r, c: ingest.stream_file_audit(s, l, r), ingest.STREAM_FILE_AUDIT_SQL),
    ("upsert", lambda s, l, r, c: ingest.stream_row_upsert(s, l, r), etl.EXTRACT_LATEST_VERSIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_batch(spark, landing, tmp_path, name, job, sql):
    folder = data_dir("odd")
    result = job(spark, landing, str(tmp_path / "out"), read_state_codes(spark, folder))
    assert_same(result, folder, sql)


def _totals(report, name):
    column = live_star.TOTAL_OF.get(name, "total_sales")
    return tuple(report.agg(F.lit(name), F.count("*"), F.sum(column)).first())


def test_live_star_and_reports_equal_a_full_load(spark, tmp_path):
    folder, root, full = data_dir("odd"), str(tmp_path / "live"), str(tmp_path / "full")
    codes = read_state_codes(spark, folder)
    extract = read_extract(spark, folder).withColumn("part", F.floor(F.rand(5) * 3))
    landing, states = str(tmp_path / "landing"), []
    for part in range(3):
        extract.where(F.col("part") == part).drop("part").write.parquet(os.path.join(landing, f"drop={part}"))
        if part == 1:
            # The first run stops while a batch has changed the star but is not complete.
            def fails(root, batch_id, arrivals, versions, apply=live_star.LiveStar.__call__):
                apply(root, batch_id, arrivals, versions)
                states.append(read_star(spark, root.root).fact.count())
                raise RuntimeError("stopped for the test")

            with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match="stopped for the test"):
                patch.setattr(live_star.LiveStar, "__call__", fails)
                live_star.stream_order_ingest(spark, landing, root, codes)
    assert states[0] > 0, "the warehouse is current while the stream runs"
    refreshed = sorted(map(tuple, live_star.stream_dashboard_refresh(spark, landing, root, codes, files_per_batch=100).collect()))
    counts = live_star.stream_order_ingest(spark, landing, root, codes)
    loaded = warehouse.warehouse_load(spark, folder, full)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, loaded.collect()))
    live, star = read_star(spark, root), read_star(spark, full)
    for name, table in star.tables().items():
        assert table.exceptAll(live.tables()[name]).count() == 0, name
    rejects = spark.read.parquet(table_path(current_snapshot(spark, full), "rejects"))
    assert rejects.exceptAll(live_star.read_rejects(spark, root).select(*rejects.columns)).count() == 0
    assert refreshed == sorted(_totals(getattr(reports, name)(spark, star), name) for name in PACK_REPORTS)


def test_restart_loses_and_repeats_nothing(spark, tmp_path):
    folder = data_dir("odd")
    extract = read_extract(spark, folder).withColumn("part", F.floor(F.rand(7) * 4))
    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    parts = sorted(r[0] for r in extract.select("part").distinct().collect())
    for i, part in enumerate(parts):
        extract.where(F.col("part") == part).drop("part").write.parquet(os.path.join(landing, f"drop={i}"))
        if i % 2 == 1 or i == len(parts) - 1:
            # Each run stops when it has caught up; the next run restarts from the checkpoint.
            result = ingest.stream_daily_sales(spark, landing, root)
    assert_same(result, folder, ingest.STREAM_DAILY_SALES_SQL)


def test_invalid_rows_are_quarantined(spark, landing, tmp_path):
    folder = data_dir("odd")
    root = str(tmp_path / "out")
    ingest.stream_reject_counts(spark, landing, root)
    quarantined = ingest.read_quarantine(spark, root).count()
    _, rows = duckdb_rows(
        folder, f"SELECT COUNT(*) FROM ({etl.TYPED_EXTRACT_SQL}) t WHERE NOT is_valid"
    )
    assert quarantined == rows[0][0]


def test_final_days_hold_all_lines_in_time(spark, landing, tmp_path):
    folder = data_dir("odd")
    for run in ("first", "second"):
        result = ingest.stream_daily_sales_watermarked(spark, landing, str(tmp_path / run))
        assert_same(result, folder, ingest.STREAM_DAILY_SALES_IN_TIME_SQL)


def test_tasks_hold_few_lines_however_many_arrive(spark, landing, tmp_path, monkeypatch):
    folder, root = data_dir("odd"), str(tmp_path / "out")
    lines = read_extract(spark, folder).count()
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", lines // 100)
    partitions = []

    def note(batch_id, arrivals, versions):
        partitions.append(int(arrivals.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    # All lines arrive at once.
    current = ingest.stream_row_upsert(spark, landing, root, files_per_batch=100, then=note)
    assert len(partitions) == 1 and partitions[0] >= 100
    tasks = current.groupBy(F.spark_partition_id()).count()
    assert tasks.agg(F.max("count")).first()[0] < lines / 10
    assert_same(current, folder, etl.EXTRACT_LATEST_VERSIONS_SQL)
    final = ingest.stream_daily_sales_watermarked(spark, landing, str(tmp_path / "final"), files_per_batch=100)
    assert_same(final, folder, ingest.STREAM_DAILY_SALES_IN_TIME_SQL)


def test_a_far_future_order_date_removes_no_other_day(spark, tmp_path):
    extract = read_extract(spark, data_dir("odd"))
    landing = str(tmp_path / "landing")
    # Made-up line that claims an order date years after its arrival.
    future = extract.limit(1).withColumn("row_id", F.lit(-1).cast("long")).withColumn("order_date", F.lit("1/1/2090"))
    future.write.parquet(os.path.join(landing, "drop=0"))
    extract.write.parquet(os.path.join(landing, "drop=1"))
    result = ingest.stream_daily_sales_watermarked(spark, landing, str(tmp_path / "out"))
    assert_same(result, data_dir("odd"), ingest.STREAM_DAILY_SALES_IN_TIME_SQL)


def test_hours_do_not_follow_the_session_time_zone(spark, tmp_path):
    extract = read_extract(spark, data_dir("odd")).limit(1)
    # Made-up arrivals around the hour that a spring clock change skips.
    times = [("2021-03-14 02:30:00", "early"), ("2021-03-14 03:10:00", "late")]
    rows = None
    for time, city in times:
        row = extract.withColumns({"ingested_at": F.lit(time).cast("timestamp_ntz"), "city": F.lit(city)})
        rows = row if rows is None else rows.unionByName(row)
    landing = str(tmp_path / "landing")
    rows.write.parquet(landing)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert ingest.stream_row_upsert(spark, landing, str(tmp_path / "a")).first()["city"] == "late"
        hours = ingest.stream_reject_counts(spark, landing, str(tmp_path / "b")).collect()
        assert [str(row["window_start"]) for row in hours] == ["2021-03-14 02:00:00", "2021-03-14 03:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_compaction_keeps_current_versions(spark, tmp_path):
    folder = data_dir("odd")
    extract = read_extract(spark, folder).withColumn("part", F.floor(F.rand(3) * 3))
    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    for i in range(3):
        extract.where(F.col("part") == i).drop("part").write.parquet(os.path.join(landing, f"drop={i}"))
        ingest.stream_row_upsert(spark, landing, root)
        if i == 1:
            assert ingest.compact_versions(spark, root) is not None
    assert_same(ingest.read_current_versions(spark, root), folder, etl.EXTRACT_LATEST_VERSIONS_SQL)
