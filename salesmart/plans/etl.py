"""From the raw extract to the star: typing, versions, rejects, dimensions and fact.

The steps, each a lazy DataFrame:

1. `typed_extract` parses dates and numbers strictly; an empty field is NULL,
   a non-empty value that does not parse is NULL and marks the row invalid.
2. `ranked_versions` picks the current delivery of each `row_id` (latest
   `ingested_at`, then greatest `source_file`) with a map-side combined
   aggregation, which serves both the current versions and the rejects.
3. Loaded lines are the current versions that are valid; every other row is
   a reject, `superseded` or `invalid`.
4. `derive_attributes` adds the line cost (sales minus profit) and the state
   abbreviation from the lookup.
5. Dimensions hold one member per distinct attribute tuple, keyed by a hash
   of the tuple, so the fact gets its keys by computing the same hash on each
   line: building the fact needs no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import datekey, month_start, parse_us_date
from salesmart.functions.keys import member_key
from salesmart.functions.parsing import empty_to_null, parse_int, parse_money
from salesmart.schema import MONEY, TOTAL, Star
from salesmart.session import scratch_path
from salesmart.sources.extract import RECORD, read_extract, read_extract_records, read_state_codes

TEXT_FIELDS = [
    "order_id",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
]

PARSED_FIELDS = ["order_date", "ship_date", "sales", "quantity", "discount", "profit"]

TYPED_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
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
    "ingested_at",
    "is_valid",
]

PARSERS = {
    "order_date": parse_us_date,
    "ship_date": parse_us_date,
    "sales": parse_money,
    "quantity": parse_int,
    "discount": parse_money,
    "profit": parse_money,
}

# Dimension member tuples: warehouse column -> loaded-line column.
CUSTOMER_TUPLE = {"customerid": "customer_id", "customername": "customer_name", "segment": "segment"}
PRODUCT_TUPLE = {
    "productid": "product_id",
    "productname": "product_name",
    "category": "category",
    "subcategory": "sub_category",
}
REGION_TUPLE = {
    "city": "city",
    "state": "state",
    "stateabbreviation": "stateabbreviation",
    "region": "region",
    "postalcode": "postal_code",
}
SHIPMODE_TUPLE = {"shipmode": "ship_mode"}

DIMENSIONS = {
    "dim_customer": ("customerkey", CUSTOMER_TUPLE),
    "dim_product": ("productkey", PRODUCT_TUPLE),
    "dim_region": ("regionkey", REGION_TUPLE),
    "dim_shipmode": ("shipmodekey", SHIPMODE_TUPLE),
}


def bad_flag(field: str) -> str:
    return f"bad_{field}"


def typed_extract(raw: DataFrame) -> DataFrame:
    """Parse the extract; keeps `source_file` and one `bad_<field>` flag per parsed field.

    Each value is parsed once: the flags and `is_valid` refer to the parsed
    columns of an earlier projection instead of repeating the parsers.
    """
    texts = raw.select(
        "row_id",
        *[empty_to_null(F.col(field)).alias(field) for field in TEXT_FIELDS],
        *[empty_to_null(F.col(field)).alias(f"_text_{field}") for field in PARSED_FIELDS],
        "ingested_at",
        "source_file",
    )
    parsed = texts.select("*", *[PARSERS[field](F.col(f"_text_{field}")).alias(field) for field in PARSED_FIELDS])
    flagged = parsed.select(
        *[c for c in parsed.columns if not c.startswith("_text_")],
        *[
            (F.col(f"_text_{field}").isNotNull() & F.col(field).isNull()).alias(bad_flag(field))
            for field in PARSED_FIELDS
        ],
    )
    any_bad = F.lit(False)
    for field in PARSED_FIELDS:
        any_bad = any_bad | F.col(bad_flag(field))
    return flagged.withColumn("is_valid", ~any_bad)


def etl_extract(spark: SparkSession, source) -> DataFrame:
    """The typed extract: one row per extract row, copies included."""
    raw = source if isinstance(source, DataFrame) else read_extract(spark, source)
    return typed_extract(raw).select(*TYPED_COLUMNS)


def extract_from_text_files(spark: SparkSession, path: str, quarantine: str | None = None, line_breaks: bool = True) -> DataFrame:
    """The typed extract from delimited files, with broken records set aside instead of lost.

    One row per record.  Broken ones have their exact text in `record`, are not
    valid, and are also written to the table `quarantine`, or to a fresh folder
    under the session's checkpoint folder.  See `read_extract_records` for the
    files.
    """
    raw = read_extract_records(spark, path, line_breaks)
    staged = scratch_path(spark, "text-extract")
    raw.write.parquet(staged)
    raw = spark.read.schema(raw.schema).parquet(staged)
    broken = raw.where(F.col(RECORD).isNotNull())
    broken.select("source_file", RECORD).write.mode("overwrite").parquet(quarantine or scratch_path(spark, "broken-records"))
    whole = typed_extract(raw.where(F.col(RECORD).isNull())).withColumn(RECORD, F.lit(None).cast("string"))
    set_aside = broken.select("source_file", RECORD, F.lit(False).alias("is_valid"))
    return whole.select("source_file", RECORD, *TYPED_COLUMNS).unionByName(set_aside, allowMissingColumns=True)


def ranked_versions(typed: DataFrame) -> DataFrame:
    """Each row with `version_rank` (1 = the current version of its row_id, else 2) and `versions`.

    The current version is found by an aggregation, not a window: per row_id
    the largest (ingested_at, source_file), ties between exact copies broken
    by the smallest row position.  The aggregate combines map-side, so a
    row_id with a huge number of copies never has to meet in one task; the
    join back on row_id is split by adaptive skew handling when one row_id is
    hot.
    """
    rows = typed.withColumn("_position", F.monotonically_increasing_id())
    newest = F.struct("ingested_at", "source_file", (-F.col("_position")).alias("_tie"))
    choice = rows.groupBy("row_id").agg(F.max(newest).alias("_chosen"), F.count(F.lit(1)).alias("versions"))
    return (
        rows.join(choice, "row_id")
        .withColumn(
            "version_rank",
            F.when(F.col("_position") == -F.col("_chosen._tie"), F.lit(1)).otherwise(F.lit(2)),
        )
        .drop("_position", "_chosen")
    )


def latest_versions(typed: DataFrame) -> DataFrame:
    """One current version per row_id, with its source file and number of deliveries."""
    return ranked_versions(typed).where(F.col("version_rank") == 1).select(*TYPED_COLUMNS, "source_file", "versions")


def extract_latest_versions(spark: SparkSession, source) -> DataFrame:
    raw = source if isinstance(source, DataFrame) else read_extract(spark, source)
    return latest_versions(typed_extract(raw))


def loaded_lines(ranked: DataFrame) -> DataFrame:
    """The lines that enter the warehouse: current versions that are valid."""
    return ranked.where((F.col("version_rank") == 1) & F.col("is_valid"))


def rejects(ranked: DataFrame) -> DataFrame:
    """Every row that does not enter the warehouse, with its reason and bad fields."""
    superseded = F.col("version_rank") > 1
    bad_fields = F.array_sort(
        F.array_compact(F.array(*[F.when(F.col(bad_flag(f)), F.lit(f)) for f in PARSED_FIELDS]))
    )
    return ranked.where(superseded | ~F.col("is_valid")).select(
        "row_id",
        "source_file",
        "ingested_at",
        F.when(superseded, F.lit("superseded")).otherwise(F.lit("invalid")).alias("reason"),
        F.when(superseded, F.array().cast("array<string>")).otherwise(bad_fields).alias("bad_fields"),
    )


def extract_rejects(spark: SparkSession, source, quarantine: str | None = None) -> DataFrame:
    """Every extract row that does not enter the warehouse, written to a quarantine table.

    The table goes to `quarantine`, or to a fresh folder under the session's
    checkpoint folder, and the written table is returned.
    """
    raw = source if isinstance(source, DataFrame) else read_extract(spark, source)
    target = quarantine or scratch_path(spark, "quarantine")
    rejects(ranked_versions(typed_extract(raw))).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def extract_reject_summary(spark: SparkSession, source) -> DataFrame:
    """Per landing file: rows, invalid rows, failures per parsed field and the invalid share."""
    raw = source if isinstance(source, DataFrame) else read_extract(spark, source)
    typed = typed_extract(raw)
    summary = typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("is_valid")).alias("invalid_rows"),
        *[F.count_if(F.col(bad_flag(f))).alias(bad_flag(f)) for f in PARSED_FIELDS],
    )
    return summary.withColumn("invalid_share", F.col("invalid_rows") / F.col("rows")).orderBy("source_file")


def late_arrivals(spark: SparkSession, source, late_after_days: int = 7) -> DataFrame:
    """How late lines arrive after their order date, per order month; copies included."""
    raw = source if isinstance(source, DataFrame) else read_extract(spark, source)
    return late_arrival_counts(typed_extract(raw), late_after_days)


def late_arrival_counts(typed: DataFrame, late_after_days: int = 7) -> DataFrame:
    dated = typed.where(F.col("order_date").isNotNull()).withColumn(
        "delay_days", F.datediff(F.to_date("ingested_at"), F.col("order_date"))
    )
    late = F.col("delay_days") > late_after_days
    return (
        dated.groupBy(month_start(F.col("order_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.max("delay_days").cast("int").alias("max_delay_days"),
            F.sum(F.when(late, F.col("sales"))).cast(TOTAL).alias("late_sales"),
        )
        .orderBy("month")
    )


def derive_attributes(lines: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Add `cost` = sales - profit and the exact-match `stateabbreviation`."""
    # The lookup has one row per state: a fixed, small table.
    lookup = F.broadcast(state_codes.select("state", "stateabbreviation"))
    return lines.withColumn("cost", (F.col("sales") - F.col("profit")).cast(MONEY)).join(lookup, "state", "left")


def etl_derive_attributes(spark: SparkSession, source) -> DataFrame:
    lines = derived_lines(spark, source)
    return lines.select("row_id", "cost", "stateabbreviation")


def derived_lines(spark: SparkSession, source) -> DataFrame:
    """Loaded lines of the extract under `source`, with cost and state abbreviation."""
    raw = read_extract(spark, source)
    lines = loaded_lines(ranked_versions(typed_extract(raw)))
    return derive_attributes(lines, read_state_codes(spark, source))


def build_period(lines: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest order or ship date, no gaps."""
    bounds = lines.agg(
        F.least(F.min("order_date"), F.min("ship_date")).alias("d0"),
        F.greatest(F.max("order_date"), F.max("ship_date")).alias("d1"),
    ).where(F.col("d0").isNotNull())
    days = bounds.select(F.explode(F.sequence("d0", "d1")).alias("date"))
    return days.select(datekey(F.col("date")).alias("datekey"), "date")


def _tuple_columns(tuple_map: dict[str, str]) -> list[Column]:
    return [F.col(src).alias(dst) for dst, src in tuple_map.items()]


def build_dimension(lines: DataFrame, key: str, tuple_map: dict[str, str]) -> DataFrame:
    """One member per distinct attribute tuple (NULL equal to NULL), keyed by the tuple's hash."""
    members = lines.select(*_tuple_columns(tuple_map)).distinct()
    return members.select(member_key(*tuple_map).alias(key), *tuple_map)


def build_fact(lines: DataFrame, carried: tuple[str, ...] = (), **given: Column) -> DataFrame:
    """Each loaded line with its six keys and measures; identical lines are all kept.

    Keys are those of `build_dimension`, except for the `given` ones.
    `carried` names further columns of the lines to keep.
    """
    keyed = lines.select(
        F.col("order_id").alias("orderid"),
        datekey(F.col("order_date")).alias("orderdatekey"),
        datekey(F.col("ship_date")).alias("shipdatekey"),
        *[
            F.struct(*_tuple_columns(tuple_map)).alias(f"_{key}")
            for key, tuple_map in DIMENSIONS.values()
        ],
        "sales",
        "quantity",
        "discount",
        "profit",
        "cost",
        *carried,
        *[column.alias(f"_given_{key}") for key, column in given.items()],
    )
    keys = [
        (F.col(f"_given_{key}") if key in given else F.xxhash64(F.to_json(F.col(f"_{key}")))).alias(key)
        for key, _ in DIMENSIONS.values()
    ]
    return keyed.select(
        "orderid",
        "orderdatekey",
        "shipdatekey",
        *keys,
        "sales",
        "quantity",
        "discount",
        "profit",
        "cost",
        *carried,
    )


def build_star(lines: DataFrame) -> Star:
    """The star of loaded lines that carry `cost` and `stateabbreviation`."""
    dims = {name: build_dimension(lines, key, tuple_map) for name, (key, tuple_map) in DIMENSIONS.items()}
    return Star(
        fact=build_fact(lines),
        period=build_period(lines),
        customer=dims["dim_customer"],
        product=dims["dim_product"],
        region=dims["dim_region"],
        shipmode=dims["dim_shipmode"],
    )


def etl_dim_period(spark: SparkSession, source) -> DataFrame:
    return build_period(derived_lines(spark, source))


def etl_dim_customer(spark: SparkSession, source) -> DataFrame:
    return build_dimension(derived_lines(spark, source), *DIMENSIONS["dim_customer"])


def etl_dim_product(spark: SparkSession, source) -> DataFrame:
    return build_dimension(derived_lines(spark, source), *DIMENSIONS["dim_product"])


def etl_dim_region(spark: SparkSession, source) -> DataFrame:
    return build_dimension(derived_lines(spark, source), *DIMENSIONS["dim_region"])


def etl_dim_shipmode(spark: SparkSession, source) -> DataFrame:
    return build_dimension(derived_lines(spark, source), *DIMENSIONS["dim_shipmode"])


def etl_fact_sale(spark: SparkSession, source) -> DataFrame:
    return build_fact(derived_lines(spark, source))


def unknown_states(spark: SparkSession, source) -> DataFrame:
    """Loaded-line state names the lookup does not know, with a trimmed, case-blind suggestion."""
    lines = loaded_lines(ranked_versions(typed_extract(read_extract(spark, source))))
    codes = read_state_codes(spark, source)
    # The lookup has one row per state: a fixed, small table.
    known = F.broadcast(codes.select("state"))
    unknown = lines.where(F.col("state").isNotNull()).join(known, "state", "left_anti")
    counts = unknown.groupBy("state").agg(F.count(F.lit(1)).alias("lines"))

    def folded(c: Column) -> Column:
        return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))

    suggestions = codes.groupBy(folded(F.col("state")).alias("folded")).agg(F.min("state").alias("suggestion"))
    return (
        counts.join(F.broadcast(suggestions), folded(F.col("state")) == F.col("folded"), "left")
        .select("state", "lines", "suggestion")
        .orderBy("state")
    )


def _typed_extract_sql() -> str:
    """Plain SQL for the typed extract with its `bad_<field>` flags."""
    date_shape = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
    money_shape = r"[+-]?[0-9]+(\.[0-9]+)?"
    int_shape = "[+-]?[0-9]+"
    parsed = {
        "order_date": f"CASE WHEN regexp_full_match(order_date, '{date_shape}') "
        "THEN try_strptime(order_date, '%m/%d/%Y')::DATE END",
        "ship_date": f"CASE WHEN regexp_full_match(ship_date, '{date_shape}') "
        "THEN try_strptime(ship_date, '%m/%d/%Y')::DATE END",
        "sales": f"CASE WHEN regexp_full_match(sales, '{money_shape}') THEN TRY_CAST(sales AS DECIMAL(18,4)) END",
        "quantity": f"CASE WHEN regexp_full_match(quantity, '{int_shape}') THEN TRY_CAST(quantity AS INTEGER) END",
        "discount": f"CASE WHEN regexp_full_match(discount, '{money_shape}') "
        "THEN TRY_CAST(discount AS DECIMAL(18,4)) END",
        "profit": f"CASE WHEN regexp_full_match(profit, '{money_shape}') THEN TRY_CAST(profit AS DECIMAL(18,4)) END",
    }
    columns = ["row_id"]
    for name in TYPED_COLUMNS[1:-2]:
        if name in parsed:
            columns.append(f"{parsed[name]} AS {name}")
        else:
            columns.append(f"NULLIF({name}, '') AS {name}")
    flags = [f"(NULLIF({n}, '') IS NOT NULL AND ({parsed[n]}) IS NULL) AS bad_{n}" for n in PARSED_FIELDS]
    return f"""
SELECT {', '.join(columns)}, ingested_at, source_file, {', '.join(flags)},
       NOT ({' OR '.join(f'(NULLIF({n}, {chr(39)}{chr(39)}) IS NOT NULL AND ({parsed[n]}) IS NULL)' for n in PARSED_FIELDS)})
         AS is_valid
FROM order_lines
"""


TYPED_EXTRACT_SQL = _typed_extract_sql()

ETL_EXTRACT_SQL = f"SELECT {', '.join(TYPED_COLUMNS)} FROM ({TYPED_EXTRACT_SQL}) t"

RANKED_VERSIONS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY ingested_at DESC, source_file DESC) AS version_rank,
       COUNT(*) OVER (PARTITION BY row_id) AS versions
FROM ({TYPED_EXTRACT_SQL}) t
"""

EXTRACT_LATEST_VERSIONS_SQL = f"""
SELECT {', '.join(TYPED_COLUMNS)}, source_file, versions FROM ({RANKED_VERSIONS_SQL}) v WHERE version_rank = 1
"""

LOADED_LINES_SQL = f"""
SELECT v.*, (v.sales - v.profit)::DECIMAL(18,4) AS cost, c.stateabbreviation
FROM ({RANKED_VERSIONS_SQL}) v LEFT JOIN state_codes c ON v.state = c.state
WHERE version_rank = 1 AND is_valid
"""

ETL_DERIVE_ATTRIBUTES_SQL = f"SELECT row_id, cost, stateabbreviation FROM ({LOADED_LINES_SQL}) l"

ETL_DIM_PERIOD_SQL = f"""
WITH l AS ({LOADED_LINES_SQL}),
b AS (SELECT LEAST(MIN(order_date), MIN(ship_date)) AS d0, GREATEST(MAX(order_date), MAX(ship_date)) AS d1 FROM l)
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INTEGER AS datekey, d::DATE AS date
FROM b, generate_series(b.d0, b.d1, INTERVAL 1 DAY) AS g(d) WHERE b.d0 IS NOT NULL
"""

EXTRACT_REJECTS_SQL = f"""
SELECT row_id, source_file, ingested_at,
       CASE WHEN version_rank > 1 THEN 'superseded' ELSE 'invalid' END AS reason,
       CASE WHEN version_rank > 1 THEN []::VARCHAR[] ELSE list_sort(list_filter([
         CASE WHEN bad_order_date THEN 'order_date' END, CASE WHEN bad_ship_date THEN 'ship_date' END,
         CASE WHEN bad_sales THEN 'sales' END, CASE WHEN bad_quantity THEN 'quantity' END,
         CASE WHEN bad_discount THEN 'discount' END, CASE WHEN bad_profit THEN 'profit' END], lambda x: x IS NOT NULL))
       END AS bad_fields
FROM ({RANKED_VERSIONS_SQL}) v WHERE version_rank > 1 OR NOT is_valid
"""

EXTRACT_REJECT_SUMMARY_SQL = f"""
SELECT source_file, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT is_valid) AS invalid_rows,
       {', '.join(f'COUNT(*) FILTER (WHERE bad_{n}) AS bad_{n}' for n in PARSED_FIELDS)},
       (COUNT(*) FILTER (WHERE NOT is_valid))::DOUBLE / COUNT(*) AS invalid_share
FROM ({TYPED_EXTRACT_SQL}) t GROUP BY source_file ORDER BY source_file
"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT *, (ingested_at::DATE - order_date) AS delay_days FROM ({TYPED_EXTRACT_SQL}) t
           WHERE order_date IS NOT NULL)
SELECT date_trunc('month', order_date)::DATE AS month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE delay_days > 7) AS late_rows,
       MAX(delay_days)::INTEGER AS max_delay_days, SUM(CASE WHEN delay_days > 7 THEN sales END) AS late_sales
FROM d GROUP BY 1 ORDER BY 1
"""

UNKNOWN_STATES_SQL = f"""
WITH l AS ({LOADED_LINES_SQL}),
u AS (SELECT state, COUNT(*) AS lines FROM l WHERE state IS NOT NULL AND state NOT IN (SELECT state FROM state_codes)
      GROUP BY state),
s AS (SELECT lower(trim(state, ' \t\n\r')) AS folded, MIN(state) AS suggestion FROM state_codes GROUP BY 1)
SELECT u.state, u.lines, s.suggestion FROM u LEFT JOIN s ON lower(trim(u.state, ' \t\n\r')) = s.folded ORDER BY u.state
"""
