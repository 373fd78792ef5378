"""The command line runs a report into Parquet."""

from __future__ import annotations

from salesmart.__main__ import main
from salesmart.plans import reports
from tests.oracle import data_dir


def test_report_command_writes_the_report(spark, tmp_path):
    folder = data_dir("sf0.01")
    out = str(tmp_path / "out")
    main(["report", "report_by_subcategory", "--warehouse", folder, "--start", "2020-01-01", "--end", "2020-12-31",
          "--out", out])
    written = spark.read.parquet(out)
    expected = reports.report_by_subcategory(spark, folder, "2020-01-01", "2020-12-31")
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
