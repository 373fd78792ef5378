"""Grouped statements over the star with the dimensions a report names.

`summarize` is the engine of every period report.  It aggregates the period's
fact lines by the dimension keys first and joins dimension attributes to
those partial aggregates second, then aggregates by the attributes.  The
fact is never shuffled or joined line by line to a large dimension: the
first aggregate is combined map-side (which also flattens hot keys such as a
key account holding a tenth of all lines), and only one partial row per key
meets the dimension.  Because dimension keys are unique this gives exactly
the sums of joining first: lines with an unknown key drop out in the inner
join, and attribute values, not keys, form the groups.

A statement over two dimensions, such as product by state, would have nearly
one group per line if it took both keys.  There the attributes of the second
dimension are attached first, so the first aggregate already has few groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import Measure
from salesmart.operators.period import calendar_role, in_period
from salesmart.schema import Star

# Which dimension supplies each report attribute, and through which fact key.
ATTRIBUTE_SOURCES = {
    "customerid": ("dim_customer", "customerkey"),
    "customername": ("dim_customer", "customerkey"),
    "segment": ("dim_customer", "customerkey"),
    "productid": ("dim_product", "productkey"),
    "productname": ("dim_product", "productkey"),
    "category": ("dim_product", "productkey"),
    "subcategory": ("dim_product", "productkey"),
    "city": ("dim_region", "regionkey"),
    "state": ("dim_region", "regionkey"),
    "stateabbreviation": ("dim_region", "regionkey"),
    "region": ("dim_region", "regionkey"),
    "postalcode": ("dim_region", "regionkey"),
    "shipmode": ("dim_shipmode", "shipmodekey"),
    "ship_date": ("dim_period", "shipdatekey"),
}


def sorted_nulls_last(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def attach_attributes(star: Star, df: DataFrame, attributes: list[str]) -> DataFrame:
    """Inner-join to `df` the dimensions owning `attributes`, on their fact keys."""
    by_key: dict[str, list[str]] = {}
    tables: dict[str, str] = {}
    for attribute in attributes:
        if attribute in ATTRIBUTE_SOURCES:
            table, key = ATTRIBUTE_SOURCES[attribute]
            by_key.setdefault(key, []).append(attribute)
            tables[key] = table
    for key, attrs in by_key.items():
        if tables[key] == "dim_period":
            dim = calendar_role(star, "ship")
        else:
            dim = star.table(tables[key]).select(key, *attrs)
        df = df.join(dim, key)
    return df


def summarize_lines(star: Star, lines: DataFrame, by: list[str], measures: list[Measure]) -> DataFrame:
    """Aggregate period lines by report attributes, keys first and attributes second."""
    owners = {attribute: ATTRIBUTE_SOURCES[attribute][1] for attribute in by if attribute in ATTRIBUTE_SOURCES}
    later = next(iter(owners.values()), None)
    first = [attribute for attribute, key in owners.items() if key != later]
    lines = attach_attributes(star, lines, first)
    keys = list(dict.fromkeys(attribute if owners.get(attribute) != later or later is None else later for attribute in by))
    if keys == by:
        return lines.groupBy(*by).agg(*[m.partial for m in measures]).select(
            *by, *[m.direct for m in measures]
        )
    partial = lines.groupBy(*keys).agg(*[m.partial for m in measures])
    joined = attach_attributes(star, partial, [attribute for attribute in by if attribute not in first])
    return joined.groupBy(*by).agg(*[m.final for m in measures])


def summarize(star: Star, by: list[str], measures: list[Measure], start=None, end=None) -> DataFrame:
    """Measures per distinct attribute tuple over the period's lines."""
    return summarize_lines(star, in_period(star, start, end), by, measures)
