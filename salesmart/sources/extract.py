"""Readers for the raw order-line extract.

The extract is read with a declared schema, never an inferred one: every
business field stays text exactly as exported, and typing happens in the
ETL where bad values can be quarantined.  Parquet landings and delimited
text files with any header naming are supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schema import RAW_EXTRACT_SCHEMA, STATE_CODES_SCHEMA
from salesmart.sources.star import read_table


def read_extract(spark: SparkSession, root: str) -> DataFrame:
    """The `order_lines` table stored under `root`, in the declared raw schema."""
    return read_table(spark, root, "order_lines", RAW_EXTRACT_SCHEMA)


def read_state_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "state_codes", STATE_CODES_SCHEMA)


def read_extract_csv(
    spark: SparkSession,
    path: str,
    header_map: dict[str, str],
    source_file: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """A delimited export as raw extract rows.

    `header_map` maps the file's header names to extract field names, e.g.
    `{"Order ID": "order_id", "Sub-Category": "sub_category"}`.  Quoted fields
    may hold commas and doubled quotes.  Every column is read as text, empty
    fields included, so typing rules stay in one place.  Rows get a
    number made from the file's name and their place in it as `row_id`, so rows
    of different files can be put together.  `source_file` is the file's name
    unless given, and `ingested_at` the time of reading.  Without `line_breaks`
    within fields, a large file is read by many tasks.
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name in header_map])
    raw = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("emptyValue", "")
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )
    renamed = raw.select(*[F.col(f"`{src}`").alias(dst) for src, dst in header_map.items()])
    file_name = F.lit(source_file) if source_file else F.element_at(F.split(F.input_file_name(), "/"), -1)
    numbered = renamed.withColumn("row_id", F.xxhash64(file_name, F.monotonically_increasing_id()))
    columns = []
    for field in RAW_EXTRACT_SCHEMA.fields:
        if field.name in numbered.columns:
            columns.append(F.col(field.name).cast(field.dataType))
        elif field.name == "source_file":
            columns.append(file_name.alias("source_file"))
        elif field.name == "ingested_at":
            columns.append(F.localtimestamp().alias("ingested_at"))
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
    return numbered.select(*columns)


LANDING_FILE, RECORD = "landing_file", "record"


def read_extract_records(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Delimited deliveries under `path`, one folder `landing_file=<name>` each, as raw extract rows.

    The files have a header with the extract's own column names.  A record with
    more or fewer fields than that is broken: `record` holds its exact text and
    the extract's columns are NULL, but for `source_file`, which comes from the
    folder.  For all other records `record` is NULL.

    Fields may hold line breaks, for which a file has to be read by one task.
    Without `line_breaks`, large files are split over many.
    """
    fields = [T.StructField(field.name, T.StringType()) for field in RAW_EXTRACT_SCHEMA.fields]
    schema = T.StructType([*fields, T.StructField(RECORD, T.StringType()), T.StructField(LANDING_FILE, T.StringType())])
    read = (
        spark.read.schema(schema)
        .options(header=True, escape='"', multiLine=line_breaks, lineSep="\n", mode="PERMISSIVE")
        .option("columnNameOfCorruptRecord", RECORD)
        .csv(path)
    )
    whole = F.col(RECORD).isNull()
    columns = [
        F.when(whole, F.col(field.name).try_cast(field.dataType)).alias(field.name)
        for field in RAW_EXTRACT_SCHEMA.fields
        if field.name != "source_file"
    ]
    text = F.regexp_replace(RECORD, r"\n\z", "")
    return read.select(*columns, F.col(LANDING_FILE).alias("source_file"), text.alias(RECORD))
