"""The dashboard's datasets: guard, formatted totals, chart data and report packs.

The charts themselves are drawn elsewhere; these jobs compute what they
show.  The pie chart's segment shares and the map's scaled state totals are
derived from the aggregated reports, so the windows here run over a few rows
per period, never over fact lines.  Report packs publish each report to its
own folder and return what was written, row counts only.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start
from salesmart.functions.formatting import money_text
from salesmart.functions.measures import STATEMENT_COLUMNS, Measure, statement_measures, total_sales
from salesmart.operators.period import as_date, in_period
from salesmart.operators.summarize import attach_attributes, sorted_nulls_last, summarize, summarize_lines
from salesmart.plans import reports
from salesmart.schema import TOTAL, Star
from salesmart.session import checkpoint_dir, in_parallel, scratch_path
from salesmart.sources.boundaries import read_boundaries
from salesmart.sources.star import as_star

PACK_REPORTS = [
    "totals",
    "sales_by_date",
    "sales_by_state",
    "sales_by_customersegment",
    "sales_by_category",
    "cost_by_category",
    "detailed_sales",
    "report_by_subcategory",
    "report_by_product",
    "report_by_product_city",
    "report_by_product_state",
    "report_by_product_region",
]
"""The twelve period reports of one dashboard page, in page order."""


def totals_formatted(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """The three period totals as display text, e.g. `1,234,567.50`; NULL stays NULL."""
    return formatted_totals(reports.totals(spark, warehouse, start, end))


def formatted_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        money_text(F.col("total_sales")).alias("sales_text"),
        money_text(F.col("total_cost")).alias("cost_text"),
        money_text(F.col("total_profit")).alias("profit_text"),
    )


TOTALS_FORMATTED_SQL = f"""
SELECT CASE WHEN total_sales IS NULL THEN NULL ELSE format('{{:,.2f}}', total_sales::DOUBLE) END AS sales_text,
       CASE WHEN total_cost IS NULL THEN NULL ELSE format('{{:,.2f}}', total_cost::DOUBLE) END AS cost_text,
       CASE WHEN total_profit IS NULL THEN NULL ELSE format('{{:,.2f}}', total_profit::DOUBLE) END AS profit_text
FROM ({reports.TOTALS_SQL}) t
"""


def _shares(df: DataFrame, within: list[str]) -> DataFrame:
    """Add `share`: the total over the sum of the non-negative totals of its group."""
    drawable = F.when(F.col("total_sales") >= 0, F.col("total_sales"))
    denominator = F.sum(drawable).over(Window.partitionBy(*within)).cast("double")
    share = F.when(drawable.isNotNull() & (denominator != 0), drawable.cast("double") / denominator)
    return df.withColumn("share", share)


def segment_share(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Each customer segment's fraction of period sales, the data of the pie chart.

    Negative or NULL segment totals cannot be drawn: they get a NULL share and
    stay out of the denominator.
    """
    star = as_star(spark, warehouse)
    by_segment = summarize(star, ["segment"], [total_sales()], start, end)
    return _shares(by_segment, []).select(
        F.col("segment").alias("customer_segment"), "total_sales", "share"
    )


SEGMENT_SHARE_SQL = f"""
WITH s AS ({reports.SALES_BY_CUSTOMERSEGMENT_SQL}),
d AS (SELECT SUM(CASE WHEN total_sales >= 0 THEN total_sales END)::DOUBLE AS den FROM s)
SELECT customer_segment, total_sales,
       CASE WHEN total_sales >= 0 AND den <> 0 THEN total_sales::DOUBLE / den END AS share
FROM s, d
"""


def segment_share_by_month(spark: SparkSession, warehouse) -> DataFrame:
    """Segment shares for every calendar month, each month with its own denominator."""
    star = as_star(spark, warehouse)
    lines = in_period(star).withColumn("month", month_start(F.col("order_date")))
    by_segment = summarize_lines(star, lines, ["month", "segment"], [total_sales()])
    return sorted_nulls_last(
        _shares(by_segment, ["month"]).select(
            "month", F.col("segment").alias("customer_segment"), "total_sales", "share"
        ),
        ["month", "customer_segment"],
    )


SEGMENT_SHARE_BY_MONTH_SQL = """
WITH s AS (
  SELECT date_trunc('month', p.date)::DATE AS month, c.segment AS customer_segment, SUM(f.sales) AS total_sales
  FROM fct_sale f JOIN dim_period p ON f.orderdatekey = p.datekey AND p.date IS NOT NULL
  JOIN dim_customer c ON f.customerkey = c.customerkey
  GROUP BY 1, 2),
d AS (SELECT month, SUM(CASE WHEN total_sales >= 0 THEN total_sales END)::DOUBLE AS den FROM s GROUP BY month)
SELECT s.month, customer_segment, total_sales,
       CASE WHEN total_sales >= 0 AND den <> 0 THEN total_sales::DOUBLE / den END AS share
FROM s JOIN d ON s.month = d.month
"""


def _scaled(df: DataFrame, within: list[str]) -> DataFrame:
    """Add `intensity`: the total scaled to 0-1 between the group's smallest and largest."""
    group = Window.partitionBy(*within)
    low, high = F.min("total_sales").over(group), F.max("total_sales").over(group)
    intensity = F.when(
        F.col("total_sales").isNotNull() & (high != low),
        (F.col("total_sales") - low).cast("double") / (high - low).cast("double"),
    )
    return df.withColumn("intensity", intensity)


def _with_geometry(spark: SparkSession, df: DataFrame, boundaries: DataFrame) -> DataFrame:
    shapes = boundaries.select(F.col("feature_id").alias("stateabbreviation"), "geometry")
    # The shapes table has one row per boundary feature, a fixed set.
    return df.join(F.broadcast(shapes), "stateabbreviation", "left")


def _shapes(spark: SparkSession, warehouse, boundaries: DataFrame | None) -> DataFrame:
    """The given map shapes, or those stored with the warehouse."""
    if boundaries is None and isinstance(warehouse, Star):
        raise ValueError("a loaded star has no map shapes: pass them as `boundaries`")
    return read_boundaries(spark, warehouse) if boundaries is None else boundaries


def state_map(spark: SparkSession, warehouse, start=None, end=None, boundaries: DataFrame | None = None) -> DataFrame:
    """State totals with their boundary shape and a 0-1 intensity, the choropleth's data.

    Shapes match on the exact state abbreviation; a state without a shape
    keeps its row with NULL geometry, and shapes without sales give no row.
    """
    star = as_star(spark, warehouse)
    boundaries = _shapes(spark, warehouse, boundaries)
    by_state = summarize(star, ["state", "stateabbreviation"], [total_sales()], start, end)
    mapped = _with_geometry(spark, _scaled(by_state, []), boundaries)
    return sorted_nulls_last(
        mapped.select("state", "total_sales", "stateabbreviation", "intensity", "geometry"),
        ["state", "stateabbreviation"],
    )


STATE_MAP_SQL = f"""
WITH s AS ({reports.SALES_BY_STATE_SQL}),
b AS (SELECT MIN(total_sales) AS lo, MAX(total_sales) AS hi FROM s)
SELECT s.state, s.total_sales, s.stateabbreviation,
       CASE WHEN s.total_sales IS NOT NULL AND hi <> lo
            THEN (s.total_sales - lo)::DOUBLE / (hi - lo)::DOUBLE END AS intensity,
       g.geometry
FROM s CROSS JOIN b LEFT JOIN state_boundaries g ON g.feature_id = s.stateabbreviation
"""


def state_map_by_year(spark: SparkSession, warehouse, boundaries: DataFrame | None = None) -> DataFrame:
    """The map dataset for every calendar year, scaled within each year."""
    star = as_star(spark, warehouse)
    boundaries = _shapes(spark, warehouse, boundaries)
    lines = in_period(star).withColumn("year", F.year("order_date"))
    by_state = summarize_lines(star, lines, ["year", "state", "stateabbreviation"], [total_sales()])
    mapped = _with_geometry(spark, _scaled(by_state, ["year"]), boundaries)
    return sorted_nulls_last(
        mapped.select("year", "state", "stateabbreviation", "total_sales", "intensity", "geometry"),
        ["year", "state", "stateabbreviation"],
    )


STATE_MAP_BY_YEAR_SQL = """
WITH s AS (
  SELECT year(p.date)::INTEGER AS year, r.state, r.stateabbreviation, SUM(f.sales) AS total_sales
  FROM fct_sale f JOIN dim_period p ON f.orderdatekey = p.datekey AND p.date IS NOT NULL
  JOIN dim_region r ON f.regionkey = r.regionkey GROUP BY 1, 2, 3),
b AS (SELECT year, MIN(total_sales) AS lo, MAX(total_sales) AS hi FROM s GROUP BY year)
SELECT s.year, s.state, s.stateabbreviation, s.total_sales,
       CASE WHEN s.total_sales IS NOT NULL AND hi <> lo
            THEN (s.total_sales - lo)::DOUBLE / (hi - lo)::DOUBLE END AS intensity,
       g.geometry
FROM s JOIN b ON s.year = b.year LEFT JOIN state_boundaries g ON g.feature_id = s.stateabbreviation
"""


def _money_totals(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.sum("sales").cast(TOTAL).alias("total_sales"),
        F.sum("cost").cast(TOTAL).alias("total_cost"),
        F.sum("profit").cast(TOTAL).alias("total_profit"),
    )


def _guard(total: str = "total_sales"):
    return F.coalesce(F.col(total) != 0, F.lit(False))


def totals_by_month(spark: SparkSession, warehouse) -> DataFrame:
    """Totals and the empty-period guard for every calendar month at once."""
    star = as_star(spark, warehouse)
    months = star.period.where(F.col("date").isNotNull()).select(month_start(F.col("date")).alias("month")).distinct()
    lines = in_period(star).withColumn("month", month_start(F.col("order_date")))
    monthly = _money_totals(lines, "month")
    result = months.join(monthly, "month", "left").withColumn("has_data", _guard())
    return result.orderBy("month")


TOTALS_BY_MONTH_SQL = """
WITH m AS (SELECT DISTINCT date_trunc('month', date)::DATE AS month FROM dim_period WHERE date IS NOT NULL),
t AS (SELECT date_trunc('month', p.date)::DATE AS month, SUM(f.sales) AS total_sales, SUM(f.cost) AS total_cost,
             SUM(f.profit) AS total_profit
      FROM fct_sale f JOIN dim_period p ON f.orderdatekey = p.datekey AND p.date IS NOT NULL GROUP BY 1)
SELECT m.month, t.total_sales, t.total_cost, t.total_profit, COALESCE(t.total_sales <> 0, FALSE) AS has_data
FROM m LEFT JOIN t ON m.month = t.month ORDER BY m.month
"""


def subcategory_report_by_month(spark: SparkSession, warehouse) -> DataFrame:
    """The subcategory statement for every calendar month in one result."""
    star = as_star(spark, warehouse)
    lines = in_period(star).withColumn("month", month_start(F.col("order_date")))
    by = ["month", "subcategory"]
    result = summarize_lines(star, lines, by, statement_measures()).select(*by, *STATEMENT_COLUMNS)
    return sorted_nulls_last(result, by)


SUBCATEGORY_REPORT_BY_MONTH_SQL = f"""
SELECT date_trunc('month', p.date)::DATE AS month, d.subcategory, {reports.STATEMENT_SQL}
FROM {reports.PERIOD_LINES_SQL} {reports.PRODUCT_JOIN}
GROUP BY 1, 2
"""


def resolve_period(star: Star, start=None, end=None) -> tuple[dt.date | None, dt.date | None]:
    """Fill unset bounds from the calendar; reads one aggregate row of the calendar."""
    start, end = as_date(start), as_date(end)
    if start is None or end is None:
        bounds = star.period.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
        start = bounds["lo"] if start is None else start
        end = bounds["hi"] if end is None else end
    return start, end


def period_comparison(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """Period totals beside those of the preceding period of equal length.

    Both periods are read in one pass over the fact: the lines from the
    previous period's start to the current end, summed conditionally.
    """
    star = as_star(spark, warehouse)
    start, end = resolve_period(star, start, end)
    if start is None or end is None:
        return spark.createDataFrame([], "measure string, current decimal(28,4), previous decimal(28,4), change decimal(29,4)")
    previous_start = start - dt.timedelta(days=(end - start).days + 1)
    lines = in_period(star, previous_start, end)
    current = F.col("order_date") >= F.lit(start)
    sums = lines.agg(
        *[
            F.sum(F.when(when, F.col(measure))).cast(TOTAL).alias(f"{label}_{measure}")
            for measure in ("sales", "cost", "profit")
            for label, when in (("current", current), ("previous", ~current))
        ]
    )
    stacked = sums.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(measure).alias("measure"),
                        F.col(f"current_{measure}").alias("current"),
                        F.col(f"previous_{measure}").alias("previous"),
                    )
                    for measure in ("sales", "cost", "profit")
                ]
            )
        )
    )
    return stacked.withColumn("change", F.col("current") - F.col("previous"))


PERIOD_COMPARISON_SQL = """
WITH b AS (SELECT MIN(date) AS s, MAX(date) AS e FROM dim_period),
w AS (SELECT s, e, (e - s + 1)::INTEGER AS n FROM b),
l AS (SELECT p.date AS d, f.* FROM fct_sale f JOIN dim_period p ON f.orderdatekey = p.datekey AND p.date IS NOT NULL),
t AS (
  SELECT SUM(CASE WHEN d BETWEEN s AND e THEN sales END) AS cs, SUM(CASE WHEN d BETWEEN s - n AND s - 1 THEN sales END) AS ps,
         SUM(CASE WHEN d BETWEEN s AND e THEN cost END) AS cc, SUM(CASE WHEN d BETWEEN s - n AND s - 1 THEN cost END) AS pc,
         SUM(CASE WHEN d BETWEEN s AND e THEN profit END) AS cp, SUM(CASE WHEN d BETWEEN s - n AND s - 1 THEN profit END) AS pp
  FROM l, w)
SELECT 'sales' AS measure, cs AS current, ps AS previous, cs - ps AS change FROM t
UNION ALL SELECT 'cost', cc, pc, cc - pc FROM t
UNION ALL SELECT 'profit', cp, pp, cp - pp FROM t
"""


def breakdown_reconciliation(spark: SparkSession, warehouse, start=None, end=None) -> DataFrame:
    """How far each breakdown falls short of the period totals because of unknown keys.

    Each line is counted under each of its three keys, in one pass.  Only the
    sums per key meet the dimensions' keys.
    """
    star = as_star(spark, warehouse)
    tables = {"regionkey": star.region, "customerkey": star.customer, "productkey": star.product}
    pairs = F.array(*[F.struct(F.lit(key).alias("name"), F.col(key).cast("long").alias("value")) for key in tables])
    per_key = (
        in_period(star, start, end)
        .select(F.explode(pairs).alias("key"), "sales", "cost")
        .groupBy("key.name", "key.value")
        .agg(F.sum("sales").alias("s"), F.sum("cost").alias("c"))
    )
    members = None
    for key, table in tables.items():
        own = table.select(F.lit(key).alias("name"), F.col(key).cast("long").alias("value"))
        members = own if members is None else members.unionByName(own)
    known = members.distinct().withColumn("known", F.lit(True))
    zero = F.lit(0).cast(TOTAL)

    def total(key: str, measure: str, only_known: bool = True):
        wanted = (F.col("name") == key) & (F.col("known") if only_known else F.lit(True))
        return F.coalesce(F.sum(F.when(wanted, F.col(measure))).cast(TOTAL), zero)

    sums = per_key.join(known, ["name", "value"], "left").agg(
        total("regionkey", "s", False).alias("sales"),
        total("regionkey", "c", False).alias("cost"),
        total("regionkey", "s").alias("sales_by_state"),
        total("customerkey", "s").alias("sales_by_customersegment"),
        total("productkey", "s").alias("report_by_subcategory"),
        total("productkey", "c").alias("cost_by_category"),
    )
    rows = [
        ("sales_by_state", "sales"),
        ("sales_by_customersegment", "sales"),
        ("report_by_subcategory", "sales"),
        ("cost_by_category", "cost"),
    ]
    stacked = sums.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("breakdown"),
                        F.lit(measure).alias("measure"),
                        F.col(name).alias("breakdown_total"),
                        F.col(measure).alias("total"),
                    )
                    for name, measure in rows
                ]
            )
        )
    )
    return stacked.withColumn("gap", (F.col("total") - F.col("breakdown_total")).cast(TOTAL))


BREAKDOWN_RECONCILIATION_SQL = f"""
WITH t AS ({reports.TOTALS_SQL}),
a AS (SELECT SUM(total_sales) AS v FROM ({reports.SALES_BY_STATE_SQL})),
b AS (SELECT SUM(total_sales) AS v FROM ({reports.SALES_BY_CUSTOMERSEGMENT_SQL})),
c AS (SELECT SUM(total_sales) AS v FROM ({reports.REPORT_BY_SUBCATEGORY_SQL})),
d AS (SELECT SUM(total_cost) AS v FROM ({reports.COST_BY_CATEGORY_SQL}))
SELECT 'sales_by_state' AS breakdown, 'sales' AS measure, COALESCE(a.v, 0) AS breakdown_total,
       COALESCE(t.total_sales, 0) AS total, COALESCE(t.total_sales, 0) - COALESCE(a.v, 0) AS gap FROM t, a
UNION ALL SELECT 'sales_by_customersegment', 'sales', COALESCE(b.v, 0), COALESCE(t.total_sales, 0),
       COALESCE(t.total_sales, 0) - COALESCE(b.v, 0) FROM t, b
UNION ALL SELECT 'report_by_subcategory', 'sales', COALESCE(c.v, 0), COALESCE(t.total_sales, 0),
       COALESCE(t.total_sales, 0) - COALESCE(c.v, 0) FROM t, c
UNION ALL SELECT 'cost_by_category', 'cost', COALESCE(d.v, 0), COALESCE(t.total_cost, 0),
       COALESCE(t.total_cost, 0) - COALESCE(d.v, 0) FROM t, d
"""


def top_products_by_state(spark: SparkSession, warehouse, start=None, end=None, top: int = 10) -> DataFrame:
    """The `top` best-selling products of each state, ties broken by product id then name.

    The rank filter over a window lets Spark keep only the best `top` rows of
    each state within every task before the shuffle, so a state's whole
    product list never has to meet in one task.
    """
    star = as_star(spark, warehouse)
    by = ["productid", "productname", "state", "stateabbreviation"]
    ranked_input = summarize(star, by, statement_measures()[:2], start, end).where(F.col("total_sales").isNotNull())
    order = Window.partitionBy("state", "stateabbreviation").orderBy(
        F.col("total_sales").desc(), F.col("productid").asc_nulls_last(), F.col("productname").asc_nulls_last()
    )
    ranked = ranked_input.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return sorted_nulls_last(
        ranked.select(
            "state",
            "stateabbreviation",
            F.col("rank").cast("int"),
            "productid",
            "productname",
            "total_sales",
            "num_sales",
        ),
        ["state", "stateabbreviation", "rank"],
    )


TOP_PRODUCTS_BY_STATE_SQL = f"""
WITH s AS ({reports.REPORT_BY_PRODUCT_STATE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY state, stateabbreviation
                                   ORDER BY total_sales DESC, productid NULLS LAST, productname NULLS LAST) AS rank
      FROM s WHERE total_sales IS NOT NULL)
SELECT state, stateabbreviation, rank::INTEGER AS rank, productid, productname, total_sales, num_sales
FROM r WHERE rank <= 10
"""


# ---------------------------------------------------------------- report packs


# What the shared sums of a pack are grouped by, and Spark's number for each grouping: a bit for every key left out.
PACK_KEYS = ["order_date", "customerkey", "productkey", "regionkey"]
PACK_GROUPINGS = {0b0111: ["order_date"], 0b1011: ["customerkey"], 0b1100: ["productkey", "regionkey"]}


def shared_sums(lines: DataFrame, by: list[str]) -> DataFrame:
    """The statement measures of `lines` per order date, per customer, and per product and location.

    One pass over the lines gives all three, stored once; `grouping` tells
    them apart.  Sums are combined map-side and have one row per key at most.
    """
    sums = lines.groupingSets([[*by, *keys] for keys in PACK_GROUPINGS.values()], *by, *PACK_KEYS).agg(
        F.grouping_id().cast("int").alias("grouping"), *[m.partial for m in statement_measures()]
    )
    path = scratch_path(lines.sparkSession, "report-sums")
    sums.write.partitionBy("grouping").parquet(path)
    return lines.sparkSession.read.schema(sums.schema).parquet(path)


def period_reports(star: Star, start=None, end=None, by: dict[str, Column] | None = None) -> dict[str, DataFrame]:
    """The twelve reports of one dashboard page, planned on one star.

    The fact is read twice, however many reports there are: once for the sums
    that the grouped reports share, and once by the detailed lines.  `by` adds
    group keys made from the order date, such as the year, in front of each
    report's own.
    """
    extra = list(by or {})
    sums = shared_sums(in_period(star, start, end).withColumns(by or {}), extra)
    sales, number, discount, profit, cost = statement_measures()
    statement = [sales, number, discount, profit, cost]

    def report(attributes: list[str], measures: list[Measure], grouping: int = 0b1100) -> DataFrame:
        joined = attach_attributes(star, sums.where(F.col("grouping") == grouping), attributes)
        keys = [*extra, *attributes]
        return sorted_nulls_last(joined.groupBy(*keys).agg(*[m.final for m in measures]), keys)

    segments = report(["segment"], [sales], 0b1011)
    return {
        "totals": sums.where(F.col("grouping") == 0b0111).groupBy(*extra).agg(*[m.final for m in (sales, cost, profit)]),
        "sales_by_date": report(["order_date"], [sales], 0b0111),
        "sales_by_state": report(["state", "stateabbreviation"], [sales]),
        "sales_by_customersegment": segments.select(*extra, "total_sales", F.col("segment").alias("customer_segment")),
        "sales_by_category": report(["category"], [number]),
        "cost_by_category": report(["category"], [cost]),
        "detailed_sales": reports.detailed_lines(star, start, end).withColumns(by or {}),
        "report_by_subcategory": report(["subcategory"], statement),
        "report_by_product": report(["productid", "productname"], statement).orderBy(
            *[F.col(key).asc_nulls_last() for key in (*extra, "productname", "productid")]
        ),
        "report_by_product_city": report(["productid", "productname", "city", "state"], statement),
        "report_by_product_state": report(["productid", "productname", "state", "stateabbreviation"], statement),
        "report_by_product_region": report(["productid", "productname", "region"], statement),
    }


def _publish(reports_by_name: dict[str, DataFrame], target: str) -> list[tuple[str, int]]:
    """Write each report to `<target>/<report>` and count what was written.

    The reports are independent jobs, so they are submitted side by side.
    """

    def publish(name: str, df: DataFrame):
        def action():
            path = f"{target.rstrip('/')}/{name}"
            df.write.mode("overwrite").parquet(path)
            return name, df.sparkSession.read.parquet(path).count()

        return action

    return in_parallel([publish(name, df) for name, df in reports_by_name.items()])


def publish_pack(star: Star, target: str) -> list[tuple[str, int]]:
    """Publish the reports of the whole calendar, or none without sales; returns their row counts."""
    pack = period_reports(star)
    return _publish(pack, target) if pack["totals"].where(_guard()).count() else []


PACK_SCHEMA = "report string, row_count bigint"


def dashboard_report_pack(spark: SparkSession, warehouse, start=None, end=None, target: str | None = None) -> DataFrame:
    """Publish the twelve period reports, or nothing when the period has no sales.

    The guard comes first, on the totals that the reports share.  All reports
    are planned on one `Star`, whose file listing is fixed when it is read, so
    they describe the same load.
    """
    pack = period_reports(as_star(spark, warehouse), start, end)
    if not pack["totals"].where(_guard()).count():
        return spark.createDataFrame([], PACK_SCHEMA)
    return spark.createDataFrame(_publish(pack, target or scratch_path(spark, "report-pack")), PACK_SCHEMA)


def dashboard_default_page(spark: SparkSession, warehouse, target: str | None = None) -> DataFrame:
    """The page with no parameters: calendar bounds, then formatted totals and the pack for them."""
    star = as_star(spark, warehouse)
    target = target or scratch_path(spark, "default-page")
    bounds = reports.max_min_date(spark, star)
    rows = _publish({"max_min_date": bounds}, target)
    start, end = bounds.first()
    pack = period_reports(star, start, end)
    if not pack["totals"].where(_guard()).count():
        rows.append(("period_status", 1))
        return spark.createDataFrame(rows, PACK_SCHEMA)
    rows += _publish({"totals_formatted": formatted_totals(pack["totals"]), **pack}, target)
    return spark.createDataFrame(rows, PACK_SCHEMA)


def report_pack_by_year(spark: SparkSession, warehouse, target: str | None = None) -> DataFrame:
    """The report pack of every calendar year, each year published to its own folder.

    Each report is computed once for all years with `year` as an extra group
    key and written partitioned by year, so the number of Spark jobs does not
    grow with the number of years.  Years failing the guard are left out; a
    report without rows in another year counts 0.
    """
    star = as_star(spark, warehouse)
    target = target or scratch_path(spark, "report-pack-by-year")
    pack = period_reports(star, by={"year": F.year("order_date")})
    # One row per calendar year: a small, bounded table, computed once for all reports.
    checkpoint_dir(spark)
    good_years = F.broadcast(pack["totals"].where(_guard()).select("year").checkpoint())

    def publish(name: str, df: DataFrame):
        def action():
            path = f"{target.rstrip('/')}/{name}"
            kept = df.join(good_years, "year")
            kept.write.mode("overwrite").partitionBy("year").parquet(path)
            # The declared schema reads a folder without data files too.
            written = spark.read.schema(kept.schema).parquet(path).groupBy("year").count()
            return written.select("year", F.lit(name).alias("report"), "count")

        return action

    written = functools.reduce(DataFrame.unionByName, in_parallel([publish(n, df) for n, df in pack.items()]))
    expected = good_years.select("year", F.explode(F.array(*map(F.lit, PACK_REPORTS))).alias("report"))
    return (
        expected.join(written, ["year", "report"], "left")
        .select("year", "report", F.coalesce("count", F.lit(0)).alias("row_count"))
        .orderBy("year", "report")
    )
