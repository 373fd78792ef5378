"""Caller-supplied SQL over the star, with bound parameters.

The six star tables are registered as temporary views under their table
names, and parameters are bound by Spark's parameter markers (`:name`), so
a value is never spliced into the text: a quote or SQL inside it stays a
value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans.dashboard import resolve_period
from salesmart.sources.star import as_star

TOTALS_STATEMENT = """
SELECT SUM(fs.sales) AS total_sales, SUM(fs.cost) AS total_cost, SUM(fs.profit) AS total_profit
FROM fct_sale fs JOIN dim_period dp ON fs.orderdatekey = dp.datekey
WHERE dp.date BETWEEN :start AND :end
"""
"""The dashboard's totals statement, written against the star's table names."""


def run_sql(spark: SparkSession, warehouse, text: str, params: dict | None = None) -> DataFrame:
    """Run `text` over the star's tables with named parameters bound as values.

    The tables are temporary views only while the text is resolved.  Views
    that the caller has under these names are put back.
    """
    tables = as_star(spark, warehouse).tables()
    views = {table.name for table in spark.catalog.listTables() if table.isTemporary}
    own = {name: spark.table(name) for name in tables if name in views}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(text, args=params or {})
    finally:
        for name in tables:
            if name in own:
                own[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def parameterized_sql(spark: SparkSession, warehouse, start=None, end=None, text: str = TOTALS_STATEMENT) -> DataFrame:
    """The totals statement with the period bound as date parameters (calendar bounds by default)."""
    star = as_star(spark, warehouse)
    start, end = resolve_period(star, start, end)
    return run_sql(spark, star, text, {"start": start, "end": end})
