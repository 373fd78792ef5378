"""Data-quality audits of the star: keys, calendar, duplicates and stored measures.

Each audit aggregates the fact by the value it inspects before it meets a
dimension, so the large side is reduced map-side first and hot keys (such as
a key account holding a tenth of all lines) cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import date_of_key, datekey, month_start
from salesmart.operators.period import in_period
from salesmart.schema import DIMENSION_KEYS, FACT_COLUMNS, TOTAL, Star
from salesmart.sources.star import as_star

FACT_KEY_DIMENSIONS = {
    "orderdatekey": ("dim_period", "datekey"),
    "shipdatekey": ("dim_period", "datekey"),
    "customerkey": ("dim_customer", "customerkey"),
    "productkey": ("dim_product", "productkey"),
    "regionkey": ("dim_region", "regionkey"),
    "shipmodekey": ("dim_shipmode", "shipmodekey"),
}


def key_duplicates(star: Star) -> DataFrame:
    """Dimension key values that are NULL or held by more than one row."""
    parts = []
    for table, key in DIMENSION_KEYS.items():
        counted = star.table(table).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
        parts.append(
            counted.where(F.col(key).isNull() | (F.col("occurrences") > 1)).select(
                F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "occurrences"
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def dimension_key_duplicates(spark: SparkSession, warehouse) -> DataFrame:
    """Keys that would make a load unpublishable; no rows means every key is unique and filled."""
    return key_duplicates(as_star(spark, warehouse))


DIMENSION_KEY_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, COUNT(*) AS occurrences "
    f"FROM {table} GROUP BY {key} HAVING {key} IS NULL OR COUNT(*) > 1"
    for table, key in DIMENSION_KEYS.items()
)


def star_orphan_keys(spark: SparkSession, warehouse) -> DataFrame:
    """Per fact key column: NULL rows, rows and values with no dimension row, and their sales.

    One pass over the fact turns each line into one (column, key) pair per
    key column, counted before they meet the dimensions' keys.
    """
    star = as_star(spark, warehouse)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("key_column"), F.col(c).cast("long").alias("value")) for c in FACT_KEY_DIMENSIONS]
    )
    per_value = (
        star.fact.select(F.explode(pairs).alias("pair"), "sales")
        .groupBy("pair.key_column", "pair.value")
        .agg(F.count("*").alias("rows"), F.sum("sales").alias("sales"))
    )
    known = None
    for column, (table, key) in FACT_KEY_DIMENSIONS.items():
        keys = star.table(table).select(F.lit(column).alias("key_column"), F.col(key).cast("long").alias("value"))
        known = keys if known is None else known.unionByName(keys)
    known = known.distinct().withColumn("known", F.lit(True))
    orphan = F.col("value").isNotNull() & F.col("known").isNull()
    none = F.lit(0).cast("long")
    found = (
        per_value.join(known, ["key_column", "value"], "left")
        .groupBy("key_column")
        .agg(
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), none).alias("null_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("rows"))), none).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_values"),
            F.sum(F.when(orphan, F.col("sales"))).cast(TOTAL).alias("orphan_sales"),
        )
    )
    columns = spark.createDataFrame([(column,) for column in FACT_KEY_DIMENSIONS], "key_column string")
    counts = [F.coalesce(name, none).alias(name) for name in ("null_rows", "orphan_rows", "orphan_values")]
    return columns.join(found, "key_column", "left").select("key_column", *counts, "orphan_sales")


STAR_ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{column}' AS key_column,
       COUNT(*) FILTER (WHERE f.{column} IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE f.{column} IS NOT NULL AND d.{key} IS NULL) AS orphan_rows,
       COUNT(DISTINCT CASE WHEN f.{column} IS NOT NULL AND d.{key} IS NULL THEN f.{column} END) AS orphan_values,
       SUM(CASE WHEN f.{column} IS NOT NULL AND d.{key} IS NULL THEN f.sales END) AS orphan_sales
FROM fct_sale f LEFT JOIN (SELECT DISTINCT {key} FROM {table}) d ON f.{column} = d.{key}"""
    for column, (table, key) in FACT_KEY_DIMENSIONS.items()
)


def calendar_gaps(spark: SparkSession, warehouse) -> DataFrame:
    """Days missing inside the calendar's span, and fact date keys with no calendar row."""
    star = as_star(spark, warehouse)
    dated = star.period.where(F.col("date").isNotNull())
    bounds = dated.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    # The span is bounded by the calendar: one row per day.
    span = bounds.where(F.col("lo") < F.col("hi")).select(
        F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("day")
    )
    missing = span.join(dated.select(F.col("date").alias("day")), "day", "left_anti").select(
        "day", datekey(F.col("day")).alias("datekey")
    )
    # Each fact row counts once per distinct date key it carries.
    keys = star.fact.select(
        F.explode(F.array_distinct(F.array_compact(F.array("orderdatekey", "shipdatekey")))).alias("datekey")
    )
    key_rows = keys.groupBy("datekey").agg(F.count(F.lit(1)).alias("fact_rows"))
    missing_rows = missing.join(key_rows, "datekey", "left").select(
        F.lit("missing_day").alias("kind"), "day", "datekey", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows")
    )
    unknown = (
        key_rows.join(star.period.select("datekey"), "datekey", "left_anti")
        .join(missing.select("datekey"), "datekey", "left_anti")
        .select(F.lit("unknown_key").alias("kind"), date_of_key(F.col("datekey")).alias("day"), "datekey", "fact_rows")
    )
    return missing_rows.unionByName(unknown).orderBy("kind", "datekey")


CALENDAR_GAPS_SQL = """
WITH dated AS (SELECT * FROM dim_period WHERE date IS NOT NULL),
b AS (SELECT MIN(date) AS lo, MAX(date) AS hi FROM dated),
span AS (SELECT d::DATE AS day FROM b, generate_series(b.lo + 1, b.hi - 1, INTERVAL 1 DAY) g(d) WHERE b.lo < b.hi),
missing AS (SELECT day, (year(day) * 10000 + month(day) * 100 + day(day))::INTEGER AS datekey FROM span
            WHERE day NOT IN (SELECT date FROM dated)),
keys AS (SELECT orderdatekey AS datekey FROM fct_sale WHERE orderdatekey IS NOT NULL
         UNION ALL SELECT shipdatekey FROM fct_sale
         WHERE shipdatekey IS NOT NULL AND (orderdatekey IS NULL OR shipdatekey <> orderdatekey)),
key_rows AS (SELECT datekey, COUNT(*) AS fact_rows FROM keys GROUP BY datekey)
SELECT 'missing_day' AS kind, m.day, m.datekey, COALESCE(k.fact_rows, 0) AS fact_rows
FROM missing m LEFT JOIN key_rows k ON m.datekey = k.datekey
UNION ALL
SELECT 'unknown_key', CASE WHEN k.datekey BETWEEN 10000000 AND 99999999 THEN try_strptime(k.datekey::VARCHAR, '%Y%m%d')::DATE END, k.datekey, k.fact_rows
FROM key_rows k WHERE k.datekey NOT IN (SELECT datekey FROM dim_period) AND k.datekey NOT IN (SELECT datekey FROM missing)
"""


def duplicate_fact_lines(spark: SparkSession, warehouse) -> DataFrame:
    """Fact lines occurring more than once with identical values in every column."""
    star = as_star(spark, warehouse)
    counted = star.fact.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


DUPLICATE_FACT_LINES_SQL = f"""
SELECT {', '.join(FACT_COLUMNS)}, COUNT(*) AS copies FROM fct_sale GROUP BY ALL HAVING COUNT(*) > 1
"""


def cost_profit_mismatch(spark: SparkSession, warehouse) -> DataFrame:
    """Per order month: lines whose stored cost differs from sales minus profit."""
    star = as_star(spark, warehouse)
    lines = in_period(star)
    complete = F.col("sales").isNotNull() & F.col("profit").isNotNull() & F.col("cost").isNotNull()
    difference = F.col("cost") - (F.col("sales") - F.col("profit"))
    mismatched = complete & (difference != 0)
    return (
        lines.groupBy(month_start(F.col("order_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(mismatched).alias("mismatched"),
            F.count_if(~complete).alias("incomplete"),
            F.sum(F.when(mismatched, difference)).cast(TOTAL).alias("mismatch_amount"),
        )
        .orderBy("month")
    )


COST_PROFIT_MISMATCH_SQL = """
WITH l AS (SELECT f.*, p.date FROM fct_sale f JOIN dim_period p ON f.orderdatekey = p.datekey AND p.date IS NOT NULL)
SELECT date_trunc('month', date)::DATE AS month, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE sales IS NOT NULL AND profit IS NOT NULL AND cost IS NOT NULL
                              AND cost <> sales - profit) AS mismatched,
       COUNT(*) FILTER (WHERE sales IS NULL OR profit IS NULL OR cost IS NULL) AS incomplete,
       SUM(CASE WHEN sales IS NOT NULL AND profit IS NOT NULL AND cost IS NOT NULL AND cost <> sales - profit
                THEN cost - (sales - profit) END) AS mismatch_amount
FROM l GROUP BY 1 ORDER BY 1
"""


def customer_id_conflicts(spark: SparkSession, warehouse) -> DataFrame:
    """Customer ids held by several dimension rows, with their names, segments and fact rows."""
    star = as_star(spark, warehouse)
    members = star.customer.where(F.col("customerid").isNotNull())
    conflicted = members.groupBy("customerid").agg(
        F.count(F.lit(1)).alias("members"),
        F.array_sort(F.collect_set("customername")).alias("names"),
        F.array_sort(F.collect_set("segment")).alias("segments"),
    ).where(F.col("members") > 1)
    per_key = star.fact.groupBy("customerkey").agg(F.count(F.lit(1)).alias("rows"))
    per_id = (
        per_key.join(members.select("customerkey", "customerid"), "customerkey")
        .groupBy("customerid")
        .agg(F.sum("rows").alias("fact_rows"))
    )
    return (
        conflicted.join(per_id, "customerid", "left")
        .select("customerid", "members", "names", "segments", F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"))
        .orderBy("customerid")
    )


CUSTOMER_ID_CONFLICTS_SQL = """
WITH c AS (SELECT * FROM dim_customer WHERE customerid IS NOT NULL),
g AS (SELECT customerid, COUNT(*) AS members,
             list_sort(list_distinct(list(customername) FILTER (WHERE customername IS NOT NULL))) AS names,
             list_sort(list_distinct(list(segment) FILTER (WHERE segment IS NOT NULL))) AS segments
      FROM c GROUP BY customerid HAVING COUNT(*) > 1),
r AS (SELECT c.customerid, COUNT(*) AS fact_rows FROM fct_sale f JOIN c ON f.customerkey = c.customerkey GROUP BY 1)
SELECT g.customerid, g.members, g.names, g.segments, COALESCE(r.fact_rows, 0) AS fact_rows
FROM g LEFT JOIN r ON g.customerid = r.customerid ORDER BY 1
"""
