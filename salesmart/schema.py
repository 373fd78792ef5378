"""Table schemas of the sales warehouse and the `Star` bundle that reports run on.

The warehouse is a star: one sales fact (one row per order line) and five
dimensions.  The calendar plays two roles, order date and ship date.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
"""Stored money and rates: sales, discount, profit and cost."""

TOTAL = T.DecimalType(28, 4)
"""Sums of stored money, the width Spark's `sum` gives a `decimal(18,4)`."""

FACT_SCHEMA = T.StructType(
    [
        T.StructField("orderid", T.StringType()),
        T.StructField("orderdatekey", T.IntegerType()),
        T.StructField("shipdatekey", T.IntegerType()),
        T.StructField("customerkey", T.LongType()),
        T.StructField("productkey", T.LongType()),
        T.StructField("regionkey", T.LongType()),
        T.StructField("shipmodekey", T.LongType()),
        T.StructField("sales", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", MONEY),
        T.StructField("profit", MONEY),
        T.StructField("cost", MONEY),
    ]
)

PERIOD_SCHEMA = T.StructType(
    [T.StructField("datekey", T.IntegerType()), T.StructField("date", T.DateType())]
)

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customerkey", T.LongType()),
        T.StructField("customerid", T.StringType()),
        T.StructField("customername", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("productkey", T.LongType()),
        T.StructField("productid", T.StringType()),
        T.StructField("productname", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
    ]
)

REGION_SCHEMA = T.StructType(
    [
        T.StructField("regionkey", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("stateabbreviation", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("postalcode", T.StringType()),
    ]
)

SHIPMODE_SCHEMA = T.StructType(
    [T.StructField("shipmodekey", T.LongType()), T.StructField("shipmode", T.StringType())]
)

STAR_SCHEMAS = {
    "fct_sale": FACT_SCHEMA,
    "dim_period": PERIOD_SCHEMA,
    "dim_customer": CUSTOMER_SCHEMA,
    "dim_product": PRODUCT_SCHEMA,
    "dim_region": REGION_SCHEMA,
    "dim_shipmode": SHIPMODE_SCHEMA,
}
"""The six warehouse tables in load order: fact first, then the dimensions."""

DIMENSION_KEYS = {
    "dim_period": "datekey",
    "dim_customer": "customerkey",
    "dim_product": "productkey",
    "dim_region": "regionkey",
    "dim_shipmode": "shipmodekey",
}

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# The raw extract exactly as it lands: every business field is text.
EXTRACT_TEXT_FIELDS = [
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
    "source_file",
]

RAW_EXTRACT_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in EXTRACT_TEXT_FIELDS]
    + [T.StructField("ingested_at", T.TimestampNTZType())]
)

STATE_CODES_SCHEMA = T.StructType(
    [T.StructField("state", T.StringType()), T.StructField("stateabbreviation", T.StringType())]
)

BOUNDARY_SCHEMA = T.StructType(
    [
        T.StructField("feature_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("geometry_type", T.StringType()),
        T.StructField("geometry", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Star:
    """The six warehouse tables as lazy DataFrames.

    `datekeys_coded` states that every date key is the `yyyyMMdd` integer of
    its calendar date.  Period filters then also put a key range on the fact,
    which Parquet can skip row groups with; the calendar join stays the
    filter of record.  `year_partitioned` states that the fact carries the
    `order_year` partition column of our Parquet layout, so period filters
    prune whole year folders as well.
    """

    fact: DataFrame
    period: DataFrame
    customer: DataFrame
    product: DataFrame
    region: DataFrame
    shipmode: DataFrame
    datekeys_coded: bool = True
    year_partitioned: bool = False

    def table(self, name: str) -> DataFrame:
        return {
            "fct_sale": self.fact,
            "dim_period": self.period,
            "dim_customer": self.customer,
            "dim_product": self.product,
            "dim_region": self.region,
            "dim_shipmode": self.shipmode,
        }[name]

    def tables(self) -> dict[str, DataFrame]:
        """The six tables by name, with the fact in its twelve stored columns."""
        return {
            "fct_sale": self.fact.select(*FACT_COLUMNS),
            "dim_period": self.period,
            "dim_customer": self.customer,
            "dim_product": self.product,
            "dim_region": self.region,
            "dim_shipmode": self.shipmode,
        }

    def with_tables(self, **frames: DataFrame) -> "Star":
        return replace(self, **frames)
