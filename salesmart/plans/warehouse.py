"""Warehouse jobs: full load, incremental merge, Parquet round trip and JDBC export.

Loads are published as whole snapshots (see `publish_snapshot`): a load is
written to a folder of its own and becomes current with one appended commit
row, so readers never see half a load and a rerun after a stop leaves the
tables of one clean run.  Intermediate results that several outputs share
are staged as Parquet in the session's shared checkpoint folder, which cuts
their lineage and survives the loss of executors.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import datekey
from salesmart.functions.keys import member_key
from salesmart.plans import etl
from salesmart.plans.audits import key_duplicates
from salesmart.schema import FACT_COLUMNS, STAR_SCHEMAS, Star
from salesmart.session import scratch_path, staged
from salesmart.sources.boundaries import read_boundaries
from salesmart.sources.extract import read_extract, read_state_codes
from salesmart.sources.star import (
    ORDER_YEAR,
    current_commit,
    fact_year_folders,
    load_folder,
    publish_snapshot,
    publish_years,
    read_star,
    table_path,
)

COUNTS_SCHEMA = "table_name string, row_count bigint"
ROUNDTRIP_SCHEMA = "table_name string, rows_written bigint, rows_read bigint, mismatched_rows bigint"


class LoadCheckFailed(RuntimeError):
    """A load was written but not published because its keys are not sound."""


def require_unique_keys(star: Star) -> None:
    """Refuse to publish a star with a NULL or repeated dimension key."""
    bad = key_duplicates(star).limit(5).collect()
    if bad:
        raise LoadCheckFailed(f"dimension keys are not unique: {[tuple(r) for r in bad]}")


def stage_loaded_lines(spark: SparkSession, typed: DataFrame, state_codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed extract rows ranked by version and staged once; returns (derived loaded lines, rejects)."""
    ranked = staged(etl.ranked_versions(typed), "ranked-lines")
    lines = etl.derive_attributes(etl.loaded_lines(ranked), state_codes)
    return lines, etl.rejects(ranked)


def warehouse_load(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Full build from the extract under `source`, published as the current load of `target`.

    Reads the extract with its declared schema, quarantines rejects with
    their reasons, keeps the latest valid version of each line, derives cost
    and state abbreviation, builds calendar, dimensions and fact, checks the
    keys and commits.  Returns the row count of every written table.
    """
    target = target or scratch_path(spark, "warehouse")
    extra = {}
    try:
        # Map shapes travel with the load when the source has them.
        extra["state_boundaries"] = read_boundaries(spark, source)
    except AnalysisException:
        pass
    typed = etl.typed_extract(read_extract(spark, source))
    return publish_lines(spark, typed, read_state_codes(spark, source), target, extra)


def publish_lines(
    spark: SparkSession, typed: DataFrame, state_codes: DataFrame, target: str, extra: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Builds the star from typed extract rows and makes it the current load of `target`; returns row counts."""
    lines, rejected = stage_loaded_lines(spark, typed, state_codes)
    extra = {"rejects": rejected, "state_codes": state_codes, **(extra or {})}
    folder = publish_snapshot(spark, etl.build_star(lines), target, extra=extra, check=require_unique_keys)
    return table_counts(spark, folder, [*STAR_SCHEMAS, "rejects"])


def table_counts(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    rows = [(name, spark.read.parquet(table_path(folder, name)).count()) for name in names]
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def _mismatches(left: DataFrame, right: DataFrame) -> int:
    """Rows of either side without an identical row on the other, with multiplicity."""
    return left.exceptAll(right).count() + right.exceptAll(left).count()


def warehouse_parquet_roundtrip(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Write the star under `source` to a Parquet warehouse and read it back unchanged.

    The fact is partitioned by order year.  The copy becomes the target's
    current load only when every table is written.
    """
    star = read_star(spark, source) if isinstance(source, str) else source
    target = target or scratch_path(spark, "parquet-warehouse")
    folder = publish_snapshot(spark, star, target)
    back = read_star(spark, target)
    rows = []
    for name, written in star.tables().items():
        read = back.tables()[name]
        rows.append((name, written.count(), read.count(), _mismatches(written, read)))
    return spark.createDataFrame(rows, ROUNDTRIP_SCHEMA)


def read_fact_years(spark: SparkSession, warehouse: str, years: list[int]) -> DataFrame:
    """The fact rows of some order years only; other year folders are not read."""
    star = read_star(spark, warehouse)
    fact = star.fact
    if star.year_partitioned:
        return fact.where(F.col(ORDER_YEAR).isin(years)).select(*FACT_COLUMNS)
    return fact.where(F.floor(F.col("orderdatekey") / 10000).isin(years)).select(*FACT_COLUMNS)


# ------------------------------------------------------------------ merge


def _merge_dimension(existing: DataFrame, lines: DataFrame, key: str, tuple_map: dict[str, str]) -> DataFrame:
    """Existing members unchanged, plus a new member per unseen attribute tuple.

    Tuples compare exactly with NULL equal to NULL.  New members get the
    hash key of their tuple; the merged dimension is checked for repeated
    keys before it is published.
    """
    attrs = list(tuple_map)
    incoming = lines.select(*[F.col(src).alias(dst) for dst, src in tuple_map.items()]).distinct()
    match = None
    for a in attrs:
        cond = incoming[a].eqNullSafe(existing[a])
        match = cond if match is None else match & cond
    new = incoming.join(existing, match, "left_anti")
    return existing.select(key, *attrs).unionByName(new.select(member_key(*attrs).alias(key), *attrs))


def _attach_key(lines: DataFrame, dim: DataFrame, key: str, tuple_map: dict[str, str]) -> DataFrame:
    """Give each line the key of its member, matching the tuple with NULL equal to NULL.

    Several members may hold the same tuple; a line takes the smallest key.
    """
    renamed = dim.groupBy(*[F.col(dst).alias(f"_m_{dst}") for dst in tuple_map]).agg(F.min(key).alias(key))
    match = None
    for dst, src in tuple_map.items():
        cond = lines[src].eqNullSafe(renamed[f"_m_{dst}"])
        match = cond if match is None else match & cond
    return lines.join(renamed, match, "left").drop(*[f"_m_{dst}" for dst in tuple_map])


def _extend_calendar(period: DataFrame, lines: DataFrame) -> DataFrame:
    """The calendar plus every missing day from its first day to the latest date the lines use.

    An empty calendar starts at the lines' earliest date.  The sequence of
    days is bounded by the calendar's span, one row per day.
    """
    dates = period.select(F.col("date"), F.col("date").alias("last_used"), F.lit(True).alias("in_calendar"))
    dates = dates.unionByName(
        lines.select(
            F.least("order_date", "ship_date").alias("date"),
            F.greatest("order_date", "ship_date").alias("last_used"),
            F.lit(False).alias("in_calendar"),
        )
    )
    bounds = dates.agg(
        F.min(F.when(F.col("in_calendar"), F.col("date"))).alias("first"),
        F.min(F.when(~F.col("in_calendar"), F.col("date"))).alias("first_used"),
        F.max(F.when(~F.col("in_calendar"), F.col("last_used"))).alias("used"),
    )
    days = bounds.where(F.coalesce("first", "first_used") <= F.col("used")).select(
        F.explode(F.sequence(F.coalesce("first", "first_used"), F.col("used"))).alias("date")
    )
    missing = days.select(datekey(F.col("date")).alias("datekey"), "date").join(period.select("datekey"), "datekey", "left_anti")
    return period.unionByName(missing)


def _without_replaced(existing: DataFrame, loaded: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """`existing` fact rows less one for each equal row of `loaded`, equal in values and dimension attributes.

    Members with the same attributes count as one, known by their smallest key,
    which is the key that loaded rows have.  Equal rows are counted before they
    meet, so very common ones stay few.
    """
    keys = [key for key, _ in etl.DIMENSIONS.values()]
    counted = existing.groupBy(*FACT_COLUMNS).agg(F.count("*").alias("rows"))
    for name, (key, tuple_map) in etl.DIMENSIONS.items():
        same = dims[name].groupBy(*tuple_map).agg(F.min(key).alias(f"same_{key}"), F.collect_set(key).alias(key))
        same = same.where(F.size(key) > 1).select(F.explode(key).alias(key), f"same_{key}")
        counted = counted.join(same, key, "left").withColumn(f"same_{key}", F.coalesce(f"same_{key}", key))
    loaded = loaded.groupBy(*FACT_COLUMNS).agg((-F.count("*")).alias("rows"))
    loaded = loaded.select(
        *[F.lit(None).cast("long").alias(name) if name in keys else F.col(name) for name in FACT_COLUMNS],
        "rows",
        *[F.col(key).alias(f"same_{key}") for key in keys],
    )
    values = [f"same_{name}" if name in keys else name for name in FACT_COLUMNS]
    # Loaded rows come first with a negative count; what they leave over is what stays.
    in_turn = Window.partitionBy(*values).orderBy("rows", *keys).rowsBetween(Window.unboundedPreceding, 0)
    left = F.greatest(F.least(F.sum("rows").over(in_turn), "rows"), F.lit(0)).cast("int")
    remaining = counted.unionByName(loaded).withColumn("left", left).where("left > 0")
    return remaining.select(*FACT_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("left"))).alias("copy")).drop("copy")


def merge_extract(star: Star, lines: DataFrame) -> tuple[Star, DataFrame]:
    """Upsert loaded lines into a star; returns the merged star and its fact with `origin`.

    A loaded order id replaces every existing fact row with that id.  A loaded
    line without an order id replaces one existing row without one that has
    the same dates, dimension attributes and measures, if there is any left.
    All other rows stay, duplicates included.  Merging the same lines again
    therefore changes nothing.
    """
    dims = {}
    keyed = lines
    for name, (key, tuple_map) in etl.DIMENSIONS.items():
        dims[name] = _merge_dimension(star.table(name), lines, key, tuple_map)
        keyed = _attach_key(keyed, dims[name], key, tuple_map)
    loaded = keyed.select(
        F.col("order_id").alias("orderid"),
        datekey(F.col("order_date")).alias("orderdatekey"),
        datekey(F.col("ship_date")).alias("shipdatekey"),
        "customerkey",
        "productkey",
        "regionkey",
        "shipmodekey",
        "sales",
        "quantity",
        "discount",
        "profit",
        "cost",
    )
    resent = lines.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("orderid")).distinct()
    existing = star.fact.select(*FACT_COLUMNS)
    named = existing.where(F.col("orderid").isNotNull()).join(resent, "orderid", "left_anti")
    nameless = _without_replaced(
        existing.where(F.col("orderid").isNull()), loaded.where(F.col("orderid").isNull()), dims
    )
    kept = named.unionByName(nameless)
    fact = kept.withColumn("origin", F.lit("kept")).unionByName(loaded.withColumn("origin", F.lit("loaded")))
    merged = Star(
        fact=fact.select(*FACT_COLUMNS),
        period=_extend_calendar(star.period, lines),
        customer=dims["dim_customer"],
        product=dims["dim_product"],
        region=dims["dim_region"],
        shipmode=dims["dim_shipmode"],
    )
    return merged, fact


MERGE_COLUMNS = [
    "origin",
    "orderid",
    "order_date",
    "customerid",
    "productid",
    "city",
    "state",
    "shipmode",
    "sales",
    "quantity",
    "discount",
    "profit",
    "cost",
]


def described_fact(star: Star, fact: DataFrame) -> DataFrame:
    """Fact rows with the attributes their keys point at (NULL for unknown keys)."""
    cal = star.period.select(F.col("datekey").alias("orderdatekey"), F.col("date").alias("order_date"))
    return (
        fact.join(cal, "orderdatekey", "left")
        .join(star.customer.select("customerkey", "customerid"), "customerkey", "left")
        .join(star.product.select("productkey", "productid"), "productkey", "left")
        .join(star.region.select("regionkey", "city", "state"), "regionkey", "left")
        .join(star.shipmode, "shipmodekey", "left")
        .select(*MERGE_COLUMNS)
    )


def warehouse_incremental_merge(spark: SparkSession, source, target: str | None = None, extract_source=None) -> DataFrame:
    """Upsert the extract into the star under `source`, publishing the merged star to `target`.

    New extract rows are typed and versioned, rejects quarantined, re-sent
    orders replace their fact lines, dimension members are reused or added
    without touching existing keys and the calendar is extended; the merged
    star is committed as one snapshot.  Returns the merged fact rows with
    their origin and attributes.  A merge in place fails with `WarehouseChanged`
    if another load was published while it ran, instead of undoing that load.
    """
    # Taken before the star is read, so that a load published in between is noticed too.
    commit = current_commit(spark, source) if isinstance(source, str) and target == source else None
    star = read_star(spark, source) if isinstance(source, str) else source
    extract_source = extract_source or source
    target = target or scratch_path(spark, "merged-warehouse")
    lines, rejected = stage_loaded_lines(
        spark, etl.typed_extract(read_extract(spark, extract_source)), read_state_codes(spark, extract_source)
    )
    merged, fact = merge_extract(star, lines)
    # Both the published tables and the returned rows come from one computation of the merge.
    fact = staged(fact, "merged-fact")
    merged = merged.with_tables(fact=fact.select(*FACT_COLUMNS))
    in_place = isinstance(source, str) and target == source
    if in_place and commit is None:
        raise ValueError(f"{source} holds plain tables, not committed loads; merge into another target")
    extra = {"rejects": rejected, "state_codes": read_state_codes(spark, extract_source)}
    if isinstance(source, str):
        try:
            # Map shapes stay with the warehouse across merges.
            extra["state_boundaries"] = read_boundaries(spark, source)
        except AnalysisException:
            pass
    if in_place and star.year_partitioned:
        _publish_touched_years(spark, star, merged, fact, lines, target, extra, commit)
    else:
        based_on = commit["load_id"] if commit else None
        publish_snapshot(spark, merged, target, extra=extra, check=require_unique_keys, based_on=based_on)
    return described_fact(merged, fact)


def _publish_touched_years(
    spark, star: Star, merged: Star, fact: DataFrame, lines: DataFrame, root: str, extra: dict[str, DataFrame], commit
) -> None:
    """Publish a merge into our own warehouse by rewriting only the order years it touches.

    Touched years are those of the loaded lines and of the existing rows
    their order ids replace; they are found with one pass over two fact
    columns and collected as a short list.  Untouched years keep their
    folders, so a merge costs the years it changes, not the whole fact.
    """
    year = F.floor(F.col("orderdatekey") / 10000).cast("int")
    resent = lines.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("orderid")).distinct()
    replaced_years = star.fact.join(resent, "orderid", "left_semi").select(F.col(ORDER_YEAR).alias("y"))
    # A row without an order id has the dates of the loaded one that replaces it.
    loaded_years = fact.where(F.col("origin") == "loaded").select(year.alias("y"))
    years = [r["y"] for r in replaced_years.unionByName(loaded_years).distinct().collect()]
    touched = F.col(ORDER_YEAR).isin([y for y in years if y is not None]) | (F.col(ORDER_YEAR).isNull() & F.lit(None in years))
    rows = fact.select(*FACT_COLUMNS, year.alias(ORDER_YEAR)).where(touched)
    previous = json.loads(commit["fact_years"]) if commit["fact_years"] else fact_year_folders(
        star.fact, table_path(load_folder(root, commit["load_id"]), "fct_sale")
    )
    publish_years(
        spark, merged, root, rows, years, previous, extra=extra, check=require_unique_keys, based_on=commit["load_id"]
    )


# ------------------------------------------------------------------- JDBC


def write_star_jdbc(star: Star, url: str, properties: dict[str, str], prefix: str = "") -> None:
    """Write the six tables over JDBC, replacing tables of the same names."""
    for name, df in star.tables().items():
        df.write.mode("overwrite").jdbc(url, f"{prefix}{name}", properties=properties)


JDBC_SPLIT_COLUMNS = {
    "fct_sale": "orderdatekey",
    "dim_period": "datekey",
    "dim_customer": "customerkey",
    "dim_product": "productkey",
    "dim_region": "regionkey",
    "dim_shipmode": "shipmodekey",
}


def read_table_jdbc(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], column: str, partitions: int
) -> DataFrame:
    """A table read in `partitions` parallel ranges of an integer column.

    The range bounds come from one `min`/`max` query pushed to the database.
    """
    bounds_query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    bounds = spark.read.jdbc(url, bounds_query, properties=properties).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=int(bounds[0]),
        upperBound=int(bounds[1]) + 1,
        numPartitions=partitions,
        properties=properties,
    )


def read_star_jdbc(
    spark: SparkSession, url: str, properties: dict[str, str], partitions: int = 8, prefix: str = ""
) -> Star:
    """The star kept in a relational database, each table read in parallel key ranges.

    Columns are cast to the star's schema, whatever case the database gives
    their names.
    """
    frames = {}
    for name, schema in STAR_SCHEMAS.items():
        df = read_table_jdbc(spark, url, f"{prefix}{name}", properties, JDBC_SPLIT_COLUMNS[name], partitions)
        by_lower = {c.lower(): c for c in df.columns}
        frames[name] = df.select(*[F.col(by_lower[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields])
    return Star(
        fact=frames["fct_sale"],
        period=frames["dim_period"],
        customer=frames["dim_customer"],
        product=frames["dim_product"],
        region=frames["dim_region"],
        shipmode=frames["dim_shipmode"],
        datekeys_coded=False,
    )


def warehouse_jdbc_export(
    spark: SparkSession, source, url: str, properties: dict[str, str], partitions: int = 8, prefix: str = ""
) -> DataFrame:
    """Load the star under `source` into a database over JDBC and read it back.

    Connection settings are the caller's.  Decimals compare by value and
    text exactly, as the read-back columns are cast to the star's schema.
    """
    star = read_star(spark, source) if isinstance(source, str) else source
    write_star_jdbc(star, url, properties, prefix)
    back = read_star_jdbc(spark, url, properties, partitions, prefix).tables()
    rows = []
    for name, written in star.tables().items():
        read = back[name]
        rows.append((name, written.count(), read.count(), _mismatches(written, read)))
    return spark.createDataFrame(rows, ROUNDTRIP_SCHEMA)


def shared_star_counts(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Row counts of the six tables of a star built from loaded lines."""
    star = etl.build_star(lines)
    rows = [(name, df.count()) for name, df in star.tables().items()]
    return spark.createDataFrame(rows, COUNTS_SCHEMA)

