"""Repairs of dimensions after a load: duplicate customers, lines without members, customers that change.

Each job writes a new star and publishes it in one commit, so reports can run
on the result; the star it reads stays as it is.  The fact is only joined to
the keys that change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import datekey
from salesmart.functions.keys import member_key
from salesmart.plans import etl
from salesmart.plans.analytics import customer_identity_groups
from salesmart.plans.warehouse import require_unique_keys, stage_loaded_lines
from salesmart.schema import FACT_COLUMNS, TOTAL
from salesmart.session import checkpoint_dir, scratch_path
from salesmart.sources.extract import read_extract, read_state_codes
from salesmart.sources.star import as_star, publish_snapshot, read_star, replaced_load


def customer_master_merge(spark: SparkSession, warehouse, target: str | None = None) -> DataFrame:
    """One customer row for each real customer, and the fact pointing to it.

    Rows that share an id or a name, directly or through others, are one
    customer.  It keeps the smallest key, and for each attribute the value of
    the first row by key that has one.  Lines without a known customer stay as
    they are.  Returns the new rows with the number of old rows in each, and
    the lines and sales that belong to them.
    """
    based_on = replaced_load(spark, warehouse, target)
    star = as_star(spark, warehouse)
    checkpoint_dir(spark)
    groups = customer_identity_groups(spark, star).select("customerkey", "group_key").checkpoint()
    first = lambda name: F.min_by(name, F.when(F.col(name).isNotNull(), F.col("customerkey"))).alias(name)
    customers = (
        star.customer.join(groups, "customerkey")
        .groupBy("group_key")
        .agg(*map(first, ("customerid", "customername", "segment")), F.count("*").alias("members"))
        .withColumnRenamed("group_key", "customerkey")
        .checkpoint()
    )
    moved = groups.where("customerkey != group_key")
    fact = star.fact.join(moved, "customerkey", "left").withColumn("customerkey", F.coalesce("group_key", "customerkey"))
    target = target or scratch_path(spark, "merged-customers")
    merged = star.with_tables(fact=fact.select(*FACT_COLUMNS), customer=customers.drop("members"))
    publish_snapshot(spark, merged, target, check=require_unique_keys, based_on=based_on)
    lines = read_star(spark, target).fact.groupBy("customerkey").agg(
        F.count("*").alias("fact_rows"), F.sum("sales").cast(TOTAL).alias("total_sales")
    )
    return (
        customers.join(lines, "customerkey", "left")
        .withColumn("fact_rows", F.coalesce("fact_rows", F.lit(0)))
        .select("customerkey", "customerid", "customername", "segment", "members", "fact_rows", "total_sales")
    )


def _missing_days(period: DataFrame) -> DataFrame:
    """The days between the calendar's first and last date that it lacks, if their key is free."""
    bounds = period.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    days = bounds.select(F.explode(F.sequence("first", "last")).alias("date"))
    new = days.join(period, "date", "left_anti").select(datekey(F.col("date")).alias("datekey"), "date")
    return new.join(period, "datekey", "left_anti")


def star_unknown_members(spark: SparkSession, warehouse, target: str | None = None) -> DataFrame:
    """Gives sales lines without a known member one to point to, so that every breakdown adds up to the totals.

    Each dimension that some line misses gains one member without attributes,
    and the calendar gains its missing days.  Lines are summed by key in one
    pass over the fact, and only those sums meet the dimensions.  Returns what
    each table gained, and the lines and sales it now covers.
    """
    based_on = replaced_load(spark, warehouse, target)
    star = as_star(spark, warehouse)
    checkpoint_dir(spark)
    calendar = _missing_days(star.period).checkpoint()
    tables = {"dim_period": "orderdatekey"} | {name: key for name, (key, _) in etl.DIMENSIONS.items()}
    pairs = [F.struct(F.lit(name).alias("table"), F.col(key).cast("long").alias("key")) for name, key in tables.items()]
    used = star.fact.select(F.explode(F.array(*pairs)).alias("of"), "sales").groupBy("of.table", "of.key")
    sums = used.agg(F.count("*").alias("lines"), F.sum("sales").alias("sales"))
    members = None
    for name, key in tables.items():
        own = star.table(name).select(F.lit(name).alias("table"), F.col("datekey" if name == "dim_period" else key).cast("long").alias("key"))
        members = own if members is None else members.unionByName(own)
    unknown = sums.join(members, ["table", "key"], "left_anti").checkpoint()
    days = calendar.select(F.lit("dim_period").alias("table"), F.col("datekey").cast("long").alias("key"))
    repaired = unknown.where("table != 'dim_period'").unionByName(unknown.join(days, ["table", "key"], "left_semi"))
    totals = {row["table"]: row for row in repaired.groupBy("table").agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales")).collect()}

    fact, dims, rows = star.fact.select(*FACT_COLUMNS), {}, []
    for name, (key, attributes) in etl.DIMENSIONS.items():
        found = totals.get(name)
        rows.append((name, int(found is not None), found["lines"] if found else 0, found["sales"] if found else None))
        if found is None:
            continue
        low, high = star.table(name).agg(F.min(key), F.max(key)).first()
        new = 1 if high is None else high + 1 if high < 2**63 - 1 else low - 1
        nothing = spark.range(1).select(F.lit(new).cast("long").alias(key), *[F.lit(None).cast("string").alias(a) for a in attributes])
        dims[name.removeprefix("dim_")] = star.table(name).unionByName(nothing)
        lost = unknown.where((F.col("table") == name) & F.col("key").isNotNull()).select(F.col("key").alias(key), F.lit(True).alias("lost"))
        misses = F.col("lost").isNotNull() | F.col(key).isNull()
        fact = fact.join(lost, key, "left").withColumn(key, F.when(misses, F.lit(new)).otherwise(F.col(key))).drop("lost")
    found = totals.get("dim_period")
    rows.append(("dim_period", calendar.count(), found["lines"] if found else 0, found["sales"] if found else None))
    mended = star.with_tables(fact=fact.select(*FACT_COLUMNS), period=star.period.unionByName(calendar), **dims)
    publish_snapshot(spark, mended, target or scratch_path(spark, "repaired-star"), based_on=based_on)
    result = spark.createDataFrame(rows, "table_name string, added_rows long, repaired_lines long, sales decimal(38,4)")
    return result.select("table_name", "added_rows", "repaired_lines", F.col("sales").cast(TOTAL).alias("repaired_sales"))


def customer_versions(lines: DataFrame) -> DataFrame:
    """`customer_id, order_date` with the key and attributes of the customer's version on that day, and the day's sums.

    A version lasts while name and segment stay the same from one order date to
    the next; those of the line with the greatest `row_id` count for a day.
    Lines are summed by day before a customer's days meet, so a customer with
    very many lines has no more rows than days.
    """
    known = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    days = known.groupBy("customer_id", "order_date").agg(
        F.max_by(F.struct("customer_name", "segment"), "row_id").alias("now"),
        F.count("*").alias("lines"),
        F.sum("sales").alias("sales"),
    )
    in_order = Window.partitionBy("customer_id").orderBy("order_date")
    starts = F.when(~F.col("now").eqNullSafe(F.lag("now").over(in_order)), F.col("order_date"))
    dated = days.withColumn("starts", starts).withColumn("valid_from", F.last("starts", ignorenulls=True).over(in_order))
    return dated.select("*", member_key("customer_id", "valid_from").alias("customerkey"), "now.customer_name", "now.segment").drop("now", "starts")


def customer_history(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """A customer dimension with history, and a star whose lines count under the customer as it was when ordering.

    Reads the extract under `source`.  Returns one row per version of a
    customer, with the days it is valid, its lines and their sales.
    """
    lines, _ = stage_loaded_lines(spark, etl.typed_extract(read_extract(spark, source)), read_state_codes(spark, source))
    days = customer_versions(lines).checkpoint()
    versions = days.groupBy("customerkey", F.col("customer_id").alias("customerid"), "valid_from").agg(
        F.first("customer_name").alias("customername"),
        F.first("segment").alias("segment"),
        F.sum("lines").alias("lines"),
        F.sum("sales").cast(TOTAL).alias("total_sales"),
    )
    following = F.lead("valid_from").over(Window.partitionBy("customerid").orderBy("valid_from"))
    versions = versions.select(
        "customerkey", "customerid", "customername", "segment", "valid_from",
        F.date_sub(following, 1).alias("valid_to"), "lines", "total_sales",
    ).checkpoint()
    dated = lines.join(days.select("customer_id", "order_date", "customerkey"), ["customer_id", "order_date"], "left")
    star = etl.build_star(lines).with_tables(
        fact=etl.build_fact(dated, customerkey=F.col("customerkey")), customer=versions.drop("lines", "total_sales")
    )
    publish_snapshot(spark, star, target or scratch_path(spark, "customer-history"), check=require_unique_keys)
    return versions


CUSTOMER_HISTORY_SQL = f"""
WITH l AS (SELECT * FROM ({etl.LOADED_LINES_SQL}) t WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
d AS (SELECT DISTINCT ON (customer_id, order_date) customer_id, order_date, customer_name, segment
      FROM l ORDER BY customer_id, order_date, row_id DESC),
s AS (SELECT *, (customer_name IS DISTINCT FROM lag(customer_name) OVER w OR segment IS DISTINCT FROM lag(segment) OVER w
                 OR row_number() OVER w = 1) AS starts FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)),
v AS (SELECT customer_id, customer_name, segment, order_date AS valid_from,
             lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) - 1 AS valid_to FROM s WHERE starts)
SELECT v.customer_id AS customerid, v.customer_name AS customername, v.segment, valid_from, valid_to,
       COUNT(*) AS lines, SUM(l.sales) AS total_sales
FROM v JOIN l ON l.customer_id = v.customer_id AND l.order_date >= valid_from AND (valid_to IS NULL OR l.order_date <= valid_to)
GROUP BY ALL
"""
