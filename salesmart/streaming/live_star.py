"""A sales star that follows the arriving extract, and dashboard reports that follow the star.

Each micro-batch changes the star in place.  Running counts of lines per
dimension member and per day tell which members and days are in use.  Of the
fact, only the order years of changed lines are written anew; its files carry
`row_id` beside the fact's columns, so that a corrected line finds its earlier
row.  One commit publishes the batch.  A replayed batch takes out the rows it
added before, so a stop at any point changes nothing in the end.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import dashboard, etl
from salesmart.schema import FACT_COLUMNS, STAR_SCHEMAS, Star
from salesmart.sources.star import ORDER_YEAR, current_commit, publish_years, read_fact_folders, read_star, year_folder
from salesmart.streaming.ingest import Running, last_committed, run_to_end, start_ingest

VERSION = ["row_id", "source_file", "ingested_at"]
REPORT_COMMIT = "pack string, committed_at timestamp"
# The column of each report that its total is taken from, where it is not `total_sales`.
TOTAL_OF = {"sales_by_category": "num_sales", "cost_by_category": "total_cost", "detailed_sales": "sales"}


def _in_use() -> list[Running]:
    """Lines per dimension member and per day; what has none is left out."""
    lines = {"lines": F.col("sign")}
    members = [Running(name, [F.col(c) for c in tuple_map.values()], lines) for name, (_, tuple_map) in etl.DIMENSIONS.items()]
    return [*members, *[Running(name, [F.col(name)], lines) for name in ("order_date", "ship_date")]]


class LiveStar:
    """Applies the changes of each micro-batch to the warehouse under `root`."""

    def __init__(self, spark: SparkSession, root: str, state_codes: DataFrame, refresh_reports: bool = False):
        self.spark, self.root, self.state_codes = spark, root.rstrip("/"), state_codes
        self.progress = f"{self.root}/_stream"
        self.refresh_reports = refresh_reports

    def __call__(self, batch_id: int, arrivals: DataFrame, versions: DataFrame) -> None:
        self._set_rejects_aside(batch_id, arrivals, versions)
        self._publish(batch_id, versions)
        if self.refresh_reports:
            refresh_reports(self.spark, self.root)

    def _set_rejects_aside(self, batch_id: int, arrivals: DataFrame, versions: DataFrame) -> None:
        """Writes how many rejects each version gains or loses.

        All arrivals and formerly chosen versions are superseded, less the one
        chosen now.  A chosen version that is invalid is a reject as long as it
        stays chosen.
        """
        replaced = versions.where("sign < 0")
        superseded = (
            arrivals.select(*VERSION, F.lit(1).alias("rows"))
            .unionByName(replaced.select(*VERSION, F.lit(1).alias("rows")))
            .unionByName(versions.where("sign > 0").select(*VERSION, F.lit(-1).alias("rows")))
            .groupBy(*VERSION)
            .agg(F.sum("rows").alias("rows"), F.lit("superseded").alias("reason"), F.array().cast("array<string>").alias("bad_fields"))
        )
        flags = F.array_sort(F.array_compact(F.array(*[F.when(F.col(etl.bad_flag(f)), F.lit(f)) for f in etl.PARSED_FIELDS])))
        invalid = (
            arrivals.where("not is_valid").select(*VERSION, F.lit(0).alias("rows"), flags.alias("bad_fields"))
            .unionByName(versions.where("not is_valid").select(*VERSION, F.col("sign").alias("rows"), F.lit(None).cast("array<string>").alias("bad_fields")))
            .groupBy(*VERSION)
            .agg(F.sum("rows").alias("rows"), F.lit("invalid").alias("reason"), F.max("bad_fields").alias("bad_fields"))
        )
        changes = superseded.unionByName(invalid).where("rows != 0")
        changes.write.mode("overwrite").parquet(f"{self.progress}/rejects/batch={batch_id}")

    def _publish(self, batch_id: int, versions: DataFrame) -> None:
        spark = self.spark
        year = F.year("order_date")
        # Calendar years of the lines that came, changed or went: a short list.
        years = [row["year"] for row in versions.where("is_valid").select(year.alias("year")).distinct().collect()]
        commit = current_commit(spark, self.root)
        folders = json.loads(commit["fact_years"]) if commit else {}
        touched = {name: base for name, base in folders.items() if name in {year_folder(one) for one in years}}
        before = read_fact_folders(spark, touched, carried=("row_id",)) if touched else None
        lines = etl.derive_attributes(versions.where("is_valid and sign > 0"), self.state_codes)
        rows = etl.build_fact(lines, carried=("row_id",))
        rows = rows.withColumn(ORDER_YEAR, F.floor(F.col("orderdatekey") / 10000).cast("int"))
        if before is not None:
            rows = rows.unionByName(before.join(versions.select("row_id").distinct(), "row_id", "left_anti"))
        in_use = {name: spark.read.parquet(f"{self.progress}/{name}/batch={batch_id}") for name in (r.name for r in _in_use())}
        dims = {
            name.removeprefix("dim_"): etl.build_dimension(in_use[name], key, tuple_map)
            for name, (key, tuple_map) in etl.DIMENSIONS.items()
        }
        days = in_use["order_date"].select("order_date", F.lit(None).cast("date").alias("ship_date")).unionByName(
            in_use["ship_date"].select("ship_date"), allowMissingColumns=True
        )
        star = Star(fact=rows.select(*FACT_COLUMNS), period=etl.build_period(days), **dims)
        based_on = commit["load_id"] if commit else None
        publish_years(
            spark, star, self.root, rows, years, folders, extra={"state_codes": self.state_codes}, based_on=based_on
        )


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """All rows that are not in the star under `root`, as a full load would set them aside."""
    progress = f"{root.rstrip('/')}/_stream"
    changes = spark.read.parquet(f"{progress}/rejects").where(F.col("batch") <= last_committed(spark, progress))
    net = changes.groupBy(*VERSION, "reason").agg(F.sum("rows").cast("int").alias("rows"), F.max("bad_fields").alias("bad_fields"))
    return net.where("rows > 0").select(*VERSION, "reason", "bad_fields", F.explode(F.sequence(F.lit(1), "rows")).alias("copy")).drop("copy")


def refresh_reports(spark: SparkSession, root: str) -> None:
    """Publishes the twelve reports of the star as it is now, all at once."""
    folder = f"{root.rstrip('/')}/_reports"
    pack = uuid.uuid4().hex
    published = dashboard.publish_pack(read_star(spark, root), f"{folder}/{pack}")
    # A star without sales has no reports, and says so by a commit without a pack.
    commit = spark.createDataFrame([(pack if published else None,)], "pack string")
    commit.select("pack", F.current_timestamp().alias("committed_at")).write.mode("append").parquet(f"{folder}/_commits")


def read_reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The reports published last, which all describe one state of the star."""
    folder = f"{root.rstrip('/')}/_reports"
    try:
        newest = spark.read.schema(REPORT_COMMIT).parquet(f"{folder}/_commits").orderBy(F.desc("committed_at")).first()
    except AnalysisException:
        return {}
    if newest is None or newest["pack"] is None:
        return {}
    return {name: spark.read.parquet(f"{folder}/{newest['pack']}/{name}") for name in dashboard.PACK_REPORTS}


def start_live_star(
    spark: SparkSession, landing: str, root: str, state_codes: DataFrame, refresh_reports: bool = False, **options
):
    """Start the continuous load of `landing` into the warehouse under `root`, which no other job may write to."""
    live = LiveStar(spark, root, state_codes, refresh_reports)
    return start_ingest(
        spark, landing, live.progress, _in_use(), state_codes=state_codes, keep_versions=True, then=live, **options
    )


def stream_order_ingest(spark: SparkSession, landing: str, root: str, state_codes: DataFrame, **options) -> DataFrame:
    """Take in what has landed; returns the row counts of the warehouse under `root`, which is current after each batch."""
    run_to_end(start_live_star(spark, landing, root, state_codes, **options))
    tables = {**read_star(spark, root).tables(), "rejects": read_rejects(spark, root)}
    rows = [(name, tables[name].count()) for name in [*STAR_SCHEMAS, "rejects"]]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def stream_dashboard_refresh(spark: SparkSession, landing: str, root: str, state_codes: DataFrame, **options) -> DataFrame:
    """Take in what has landed and keep all dashboard reports current; returns each report's rows and total.

    Reports are published anew after every batch, for the whole calendar of the
    warehouse.  Without sales there are none.
    """
    run_to_end(start_live_star(spark, landing, root, state_codes, refresh_reports=True, **options))
    result = spark.createDataFrame([], "report string, row_count bigint, measure_total decimal(38,4)")
    for name, report in read_reports(spark, root).items():
        total = F.sum(TOTAL_OF.get(name, "total_sales")).cast("decimal(38,4)").alias("measure_total")
        result = result.unionByName(report.agg(F.lit(name).alias("report"), F.count("*").alias("row_count"), total))
    return result
