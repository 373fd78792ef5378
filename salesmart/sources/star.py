"""Reading and writing the star as Parquet.

Layout: one folder per table, `<root>/<table>.parquet`.  The fact written by
this library is partitioned by `order_year` (the order date key divided by
10000, NULL keys in their own folder), so period reports read only the years
they cover.  Any folder in the same layout, with or without the partition
column, reads back as a `Star`.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salesmart.functions.dates import datekey
from salesmart.schema import FACT_COLUMNS, STAR_SCHEMAS, Star
from salesmart.session import in_parallel

ORDER_YEAR = "order_year"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """One table of the layout; a declared schema spares reading file footers to infer one."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


COMMITS = "_commits"
SNAPSHOTS = "snapshots"
COMMIT_SCHEMA = "load_id string, committed_at timestamp, fact_years string"
"""One row per published load.  `fact_years`, when set, is a JSON object naming for each
fact year folder (`order_year=2021`) the fact folder that holds it, so a merge can
publish a new load that rewrites only the years it touched."""


class WarehouseChanged(RuntimeError):
    """A load was written but not published, because another was published since its input was read."""


def current_commit(spark: SparkSession, root: str):
    """The newest commit row under `root`, or None for a plain folder."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root.rstrip('/')}/{COMMITS}")
    except AnalysisException:
        return None
    return commits.orderBy(F.col("committed_at").desc(), F.col("load_id").desc()).first()


def replaced_load(spark: SparkSession, source, target: str | None) -> str | None:
    """The current load's id if a job writes back to the warehouse it reads; take it before reading the star."""
    commit = current_commit(spark, source) if isinstance(source, str) and source == target else None
    return commit["load_id"] if commit else None


def load_folder(root: str, load_id: str) -> str:
    return f"{root.rstrip('/')}/{SNAPSHOTS}/{load_id}"


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """The folder of the last committed load under `root`, or None for a plain folder.

    A warehouse written by `publish_snapshot` keeps each load in its own
    folder and appends one row per load to a commit table; the newest commit
    names the current load.  Readers resolve it once, so every report planned
    on the returned star reads the same load even while a new one is written.
    """
    commit = current_commit(spark, root)
    return None if commit is None else load_folder(root, commit["load_id"])


def fact_year_folders(fact: DataFrame, folder: str) -> dict[str, str]:
    """For a year-partitioned fact in one folder: year folder name -> that folder."""
    years = [row[ORDER_YEAR] for row in fact.select(ORDER_YEAR).distinct().collect()]
    return {year_folder(year): folder for year in years}


def year_folder(year: int | None) -> str:
    return f"{ORDER_YEAR}={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"


def read_fact_folders(spark: SparkSession, folders: dict[str, str], carried: tuple[str, ...] = ()) -> DataFrame:
    """The fact assembled from year folders that may live in different loads.

    `carried` names whole-number columns that the files hold beside the fact's own.
    """
    by_base: dict[str, list[str]] = {}
    for year, base in folders.items():
        by_base.setdefault(base, []).append(f"{base}/{year}")
    schema = StructType([*STAR_SCHEMAS["fct_sale"].fields, *[StructField(name, LongType()) for name in carried]])
    parts = [
        spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*FACT_COLUMNS, *carried, ORDER_YEAR)
        for base, paths in sorted(by_base.items())
    ]
    if not parts:
        return spark.createDataFrame([], schema).withColumn(ORDER_YEAR, F.lit(None).cast("int"))
    fact = parts[0]
    for part in parts[1:]:
        fact = fact.unionByName(part)
    return fact


def _read_tables(spark: SparkSession, folder: str, fact: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six tables of one folder in their declared schemas (the fact may come from elsewhere)."""
    frames = {}
    for name, schema in STAR_SCHEMAS.items():
        frames[name] = fact if (name == "fct_sale" and fact is not None) else read_table(spark, folder, name, schema)
    return frames


def read_star(spark: SparkSession, root: str) -> Star:
    """The star stored under `root`, either a committed warehouse or a plain folder of tables.

    A folder with commits resolves to its newest load, also when it still
    holds plain tables from before.
    """
    commit = current_commit(spark, root)
    if commit is None:
        frames = _read_tables(spark, root)
    else:
        folder = load_folder(root, commit["load_id"])
        fact = read_fact_folders(spark, json.loads(commit["fact_years"])) if commit["fact_years"] else None
        frames = _read_tables(spark, folder, fact)
    return Star(
        fact=frames["fct_sale"],
        period=frames["dim_period"],
        customer=frames["dim_customer"],
        product=frames["dim_product"],
        region=frames["dim_region"],
        shipmode=frames["dim_shipmode"],
        datekeys_coded=has_coded_datekeys(frames["dim_period"]),
        year_partitioned=ORDER_YEAR in frames["fct_sale"].columns,
    )


def has_coded_datekeys(period: DataFrame) -> bool:
    """Whether every dated calendar row has the `yyyyMMdd` key of its date, so that keys can stand for dates."""
    dated = period.where("date is not null")
    return dated.where(~F.col("datekey").eqNullSafe(datekey(F.col("date")))).isEmpty()


def as_star(spark: SparkSession, warehouse: "str | Star") -> Star:
    """Accept either a loaded `Star` or the folder of one."""
    return warehouse if isinstance(warehouse, Star) else read_star(spark, warehouse)


def with_order_year(fact: DataFrame) -> DataFrame:
    return fact.select(*FACT_COLUMNS, F.floor(F.col("orderdatekey") / 10000).cast("int").alias(ORDER_YEAR))


def write_fact(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes fact rows (with `order_year`) into year folders, each file in order of date.

    Rows of a year are brought together first, large years over several tasks.
    A report on a short period then skips the parts of a file with other dates.
    """
    together = rows.hint("rebalance", ORDER_YEAR).sortWithinPartitions(ORDER_YEAR, "orderdatekey")
    together.write.mode(mode).partitionBy(ORDER_YEAR).parquet(path)


def write_star(star: Star, root: str, mode: str = "overwrite") -> None:
    """Write the six tables under `root`, the fact partitioned by order year.

    Each table is written in one Spark job whose output is committed by the
    file committer, so a table folder is either the previous or the new
    complete copy.
    """

    def write(name: str, df: DataFrame):
        def action():
            if name == "fct_sale":
                write_fact(with_order_year(df), table_path(root, name), mode)
            else:
                df.write.mode(mode).parquet(table_path(root, name))

        return action

    in_parallel([write(name, df) for name, df in star.tables().items()])


def _commit(
    spark: SparkSession, root: str, load_id: str, fact_years: dict[str, str] | None, based_on: str | None = None
) -> None:
    """Makes a written load current, unless it is `based_on` one that is no longer current.

    Files offer no lock, so two jobs that commit within the same moment can
    still miss each other.
    """
    if based_on is not None and current_commit(spark, root)["load_id"] != based_on:
        raise WarehouseChanged(f"{root} has a newer load than {based_on}; run the job again")
    row = [(load_id, json.dumps(fact_years, sort_keys=True) if fact_years is not None else None)]
    commit = spark.createDataFrame(row, "load_id string, fact_years string").select(
        "load_id", F.current_timestamp().alias("committed_at"), "fact_years"
    )
    commit.write.mode("append").parquet(f"{root.rstrip('/')}/{COMMITS}")


def publish_snapshot(
    spark: SparkSession,
    star: Star,
    root: str,
    extra: dict[str, DataFrame] | None = None,
    check=None,
    based_on: str | None = None,
) -> str:
    """Write the star (and `extra` tables) as a new load under `root`, then commit it.

    The load goes to a folder of its own; only after every table is written
    (and `check`, if given, accepts the written star) is one commit row
    appended.  A run stopped at any point leaves the previous load current,
    and a rerun simply writes and commits a complete new load.  A star made
    from the current load names it in `based_on`; if another load was published
    since, nothing is committed and `WarehouseChanged` is raised.
    """
    load_id = uuid.uuid4().hex
    folder = load_folder(root, load_id)
    write_star(star, folder)
    for name, df in (extra or {}).items():
        df.write.mode("overwrite").parquet(table_path(folder, name))
    if check is not None:
        check(read_star(spark, folder))
    _commit(spark, root, load_id, None, based_on)
    return folder


def publish_years(
    spark: SparkSession,
    star: Star,
    root: str,
    fact_rows: DataFrame,
    years: list[int | None],
    previous: dict[str, str],
    extra: dict[str, DataFrame] | None = None,
    check=None,
    based_on: str | None = None,
) -> str:
    """Publish a load that rewrites only the fact years in `years`.

    `fact_rows` holds the complete new rows of those years (with
    `order_year`); every other year keeps the folder it had in `previous`.
    Dimensions, calendar and `extra` tables are written in full.  As with
    `publish_snapshot`, nothing is visible before the one commit row, and
    nothing is committed if the load in `based_on` is no longer current.
    """
    load_id = uuid.uuid4().hex
    folder = load_folder(root, load_id)
    fact_folder = table_path(folder, "fct_sale")
    write_fact(fact_rows, fact_folder)
    for name, df in star.tables().items():
        if name != "fct_sale":
            df.write.mode("overwrite").parquet(table_path(folder, name))
    for name, df in (extra or {}).items():
        df.write.mode("overwrite").parquet(table_path(folder, name))
    touched = {year_folder(year) for year in years}
    folders = {year: base for year, base in previous.items() if year not in touched}
    try:
        folders.update(fact_year_folders(spark.read.parquet(fact_folder), fact_folder))
    except AnalysisException:
        # The touched years hold no rows any more: the folder has no data files.
        pass
    if check is not None:
        check(star.with_tables(fact=read_fact_folders(spark, folders)))
    _commit(spark, root, load_id, folders, based_on)
    return folder
