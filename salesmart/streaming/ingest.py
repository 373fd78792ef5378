"""Continuous load of the extract with Structured Streaming.

Landing files are read as a stream with the declared raw schema, in order of
arrival.  Nothing is kept per line in the stream itself.  The chosen version of
a line is the one with the latest `ingested_at`, then the greatest
`source_file`.  A micro-batch looks up the chosen versions of the lines it
brings, withdraws them and adds the new ones, so running totals stay exact when
corrected or invalid versions arrive, however late.  Counts over arrivals
(rejects per hour, lateness) need no look-up at all.

Each micro-batch is applied by `foreachBatch`:

* the chosen versions that changed are appended to a change table, one folder
  per batch, so a line's current version is its row in the latest batch;
* every running aggregate is merged with its previous state and written as a
  new version, one folder per batch;
* a commit row names the batch as complete.

A replayed batch rewrites its own folders and reads the state committed
before it, so restarts after a stop at any point neither lose nor repeat
rows; Spark's checkpoint keeps the stream offsets.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.plans import etl
from salesmart.schema import RAW_EXTRACT_SCHEMA, TOTAL
from salesmart.session import in_parallel

PAYLOAD_COLUMNS = [*etl.TYPED_COLUMNS, "source_file"]
ROWS_PER_RANGE = 1_000_000
ROWS_PER_TASK = 100_000
INSERT, RETRACT = 1, -1
"""A chosen version added, and one withdrawn."""


def read_extract_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Landing folder of extract files as a stream, in the declared raw schema."""
    return (
        spark.readStream.schema(RAW_EXTRACT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def shuffle_partitions(spark: SparkSession, rows: int) -> int:
    """The session's number of shuffle partitions, or more if these would hold many of the `rows` each."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / ROWS_PER_TASK))


def spread_lines(lines: DataFrame, rows: int) -> DataFrame:
    """`lines` split by `row_id` into more partitions than the session has, if these would hold many of the `rows` each."""
    spark = lines.sparkSession
    partitions = shuffle_partitions(spark, rows)
    few = partitions == int(spark.conf.get("spark.sql.shuffle.partitions"))
    return lines if few else lines.repartition(partitions, "row_id")


def newest_versions(rows: DataFrame, columns: list[str] = PAYLOAD_COLUMNS) -> DataFrame:
    """`columns` of the chosen version among `rows` of each line, with the number of versions they stand for."""
    newest = F.max_by(F.struct(*columns), F.struct("ingested_at", "source_file"))
    return (
        rows.groupBy(F.col("row_id").alias("_id"))
        .agg(newest.alias("v"), F.sum("versions").alias("versions"))
        .select("v.*", "versions")
    )


# ------------------------------------------------------------ running aggregates


@dataclass(frozen=True)
class Running:
    """A running aggregate: keys, additive sums, and min/max columns, over one kind of record."""

    name: str
    keys: list[Column]
    sums: dict[str, Column] = field(default_factory=dict)
    mins: dict[str, Column] = field(default_factory=dict)
    maxs: dict[str, Column] = field(default_factory=dict)
    records: str = "loaded"
    """`loaded`: chosen versions that are valid; `versions`: all chosen versions;
    `arrivals`: every arriving row once; `file_rows`: every line once per landing file."""


def _signed(value: Column) -> Column:
    return F.col("sign") * value


def _nonnull(c: str) -> Column:
    return F.when(F.col(c).isNotNull(), F.lit(1)).otherwise(F.lit(0))


def _money(c: str) -> dict[str, Column]:
    return {f"{c}_sum": _signed(F.col(c)).cast(TOTAL), f"{c}_n": _signed(_nonnull(c))}


def daily_sales_running() -> Running:
    return Running(
        "daily_sales",
        [F.col("order_date")],
        {**_money("sales"), "lines": F.col("sign")},
    )


def segment_running() -> Running:
    return Running("segment_totals", [F.col("segment")], {**_money("sales"), "lines": F.col("sign")})


def state_running() -> Running:
    return Running(
        "state_totals",
        [F.col("state"), F.col("stateabbreviation")],
        {**_money("sales"), "lines": F.col("sign")},
    )


def subcategory_running() -> Running:
    return Running(
        "subcategory_statement",
        [F.col("sub_category")],
        {
            **_money("sales"),
            "orders": _signed(_nonnull("order_id")),
            **_money("discount"),
            **_money("profit"),
            **_money("cost"),
            "lines": F.col("sign"),
        },
    )


def hour_start(time: str) -> Column:
    """The hour a zone-free time lies in, computed without any time zone."""
    return F.expr(f"{time} - make_dt_interval(0, 0, minute({time}), extract(SECOND FROM {time}))")


def reject_hours_running() -> Running:
    return Running(
        "reject_hours",
        [hour_start("ingested_at").alias("window_start")],
        {"rows": F.lit(1), "invalid_rows": F.when(~F.col("is_valid"), 1).otherwise(0)},
        records="arrivals",
    )


def late_months_running(late_after_days: int = 7) -> Running:
    delay = F.datediff(F.to_date("ingested_at"), F.col("order_date"))
    late = delay > late_after_days
    return Running(
        "late_months",
        [F.trunc("order_date", "month").alias("month")],
        {
            "rows": F.lit(1),
            "late_rows": F.when(late, 1).otherwise(0),
            "late_sales_sum": F.when(late, F.col("sales")).cast(TOTAL),
            "late_sales_n": F.when(late & F.col("sales").isNotNull(), 1).otherwise(0),
        },
        maxs={"max_delay_days": delay},
        records="arrivals",
    )


def file_arrivals_running() -> Running:
    return Running(
        "file_arrivals",
        [F.col("source_file")],
        {"rows": F.lit(1)},
        mins={"first_arrival": F.col("ingested_at")},
        maxs={"last_arrival": F.col("ingested_at")},
        records="arrivals",
    )


def arrival_span_running() -> Running:
    return Running(
        "arrival_span",
        [F.lit(1).alias("all")],
        {"rows": F.lit(1)},
        maxs={"last_arrival": F.col("ingested_at")},
        records="arrivals",
    )


def file_rows_running() -> Running:
    return Running("file_lines", [F.col("source_file")], {"distinct_row_ids": F.lit(1)}, records="file_rows")


def file_current_running() -> Running:
    """Per landing file, how many lines currently have their chosen version from it."""
    return Running("file_current", [F.col("source_file")], {"current_rows": F.col("sign")}, records="versions")


# ------------------------------------------------------------------ the sink


class IngestSink:
    """Applies each micro-batch of typed rows to the tables under `root`."""

    def __init__(
        self,
        root: str,
        running: list[Running],
        state_codes: DataFrame | None,
        keep_versions: bool,
        quarantine: bool = False,
        keep_arrivals: bool = False,
        then: Callable[[int, DataFrame, DataFrame], None] | None = None,
    ):
        self.root = root.rstrip("/")
        self.running = running
        self.state_codes = state_codes
        self.keep_versions = keep_versions
        self.quarantine = quarantine
        self.keep_arrivals = keep_arrivals
        self.then = then

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrivals = batch.withColumn("sign", F.lit(1)).persist()
        # Spark merges small partitions but splits no large ones for grouping.  The stream has a session of its own.
        spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions(spark, arrivals.count()))
        previous = last_committed(spark, self.root, before=batch_id)
        wanted = {running.records for running in self.running}
        sources = {"arrivals": arrivals}
        if self.keep_versions or wanted & {"loaded", "versions"}:
            versions = self._changed_versions(spark, arrivals, batch_id, previous)
            loaded = versions.where(F.col("is_valid"))
            sources["versions"] = versions
            sources["loaded"] = loaded if self.state_codes is None else etl.derive_attributes(loaded, self.state_codes)
        if "file_rows" in wanted:
            sources["file_rows"] = self._new_file_rows(spark, arrivals, batch_id, previous)
        if self.quarantine:
            invalid = arrivals.where(~F.col("is_valid")).select("row_id", "source_file", "ingested_at")
            invalid.write.mode("overwrite").parquet(f"{self.path('quarantine')}/batch={batch_id}")
        if self.keep_arrivals:
            batch.write.mode("overwrite").parquet(f"{self.path('arrivals')}/batch={batch_id}")
        in_parallel(
            functools.partial(self._merge, spark, running, sources[running.records], batch_id, previous)
            for running in self.running
        )
        if self.then is not None:
            self.then(batch_id, arrivals, sources["versions"])
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(self.path("_commits"))
        arrivals.unpersist()

    def _changed_versions(self, spark, arrivals: DataFrame, batch_id: int, previous: int | None) -> DataFrame:
        """Writes the chosen versions of the lines that arrived; returns them and those they replace, signed."""
        new = newest_versions(arrivals.withColumn("versions", F.lit(1).cast("long")))
        columns = [*PAYLOAD_COLUMNS, "versions"]
        old = None
        if previous is not None:
            ids = arrivals.select("row_id").distinct()
            replaced = f"{self.path('replaced')}/batch={batch_id}"
            found = read_current_versions(spark, self.root, previous, ids).select(*columns)
            found.write.mode("overwrite").parquet(replaced)
            old = spark.read.schema(found.schema).parquet(replaced)
            new = newest_versions(new.select(*columns).unionByName(old))
        path = f"{self.path('versions')}/batch={batch_id}"
        write_by_range(new.select(*columns), path)
        signed = spark.read.schema(new.select(*columns).schema).parquet(path).select(*columns, F.lit(INSERT).alias("sign"))
        return signed if old is None else signed.unionByName(old.withColumn("sign", F.lit(RETRACT)))

    def _new_file_rows(self, spark, arrivals: DataFrame, batch_id: int, previous: int | None) -> DataFrame:
        """Writes and returns the lines that a landing file brings for the first time."""
        pairs = arrivals.select("source_file", "row_id").distinct()
        if previous is not None:
            earlier = spark.read.parquet(self.path("file_rows")).where(F.col("batch") <= previous)
            pairs = pairs.join(earlier, ["source_file", "row_id"], "left_anti")
        path = f"{self.path('file_rows')}/batch={batch_id}"
        pairs.write.mode("overwrite").parquet(path)
        return spark.read.schema(pairs.schema).parquet(path)

    def _merge(self, spark, running: Running, source: DataFrame, batch_id: int, previous: int | None) -> None:
        delta = source.select(
            *running.keys,
            *[c.alias(n) for n, c in running.sums.items()],
            *[c.alias(n) for n, c in running.mins.items()],
            *[c.alias(n) for n, c in running.maxs.items()],
        )
        keys = [c for c in delta.columns if c not in {*running.sums, *running.mins, *running.maxs}]
        if previous is not None:
            delta = delta.unionByName(spark.read.parquet(f"{self.path(running.name)}/batch={previous}"))
        merged = delta.groupBy(*keys).agg(
            *[F.sum(n).alias(n) for n in running.sums],
            *[F.min(n).alias(n) for n in running.mins],
            *[F.max(n).alias(n) for n in running.maxs],
        )
        first_sum = next(iter(running.sums))
        merged = merged.where(F.col("lines" if "lines" in running.sums else first_sum) != 0)
        merged.write.mode("overwrite").parquet(f"{self.path(running.name)}/batch={batch_id}")


def row_range() -> Column:
    """Lines that were numbered together in the source: those that mostly arrive and change together."""
    return F.floor(F.col("row_id") / ROWS_PER_RANGE)


def write_by_range(versions: DataFrame, path: str) -> None:
    """Writes versions split by the range of their `row_id`, so that a batch reads only the ranges it touches."""
    split = versions.withColumn("row_range", row_range()).hint("rebalance", "row_range")
    split.write.mode("overwrite").partitionBy("row_range").parquet(path)


def last_committed(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest batch committed under `root` (before batch `before`, if given)."""
    try:
        commits = spark.read.parquet(f"{root.rstrip('/')}/_commits")
    except AnalysisException:
        return None
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    row = commits.agg(F.max("batch_id")).first()
    return None if row is None or row[0] is None else int(row[0])


def start_ingest(
    spark: SparkSession,
    landing: str,
    root: str,
    running: list[Running],
    state_codes: DataFrame | None = None,
    keep_versions: bool = False,
    quarantine: bool = False,
    keep_arrivals: bool = False,
    then: Callable[[int, DataFrame, DataFrame], None] | None = None,
    checkpoint: str | None = None,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the continuous load of `landing` into the tables under `root`.

    `then` is called for each batch before it counts as complete, with its
    number, its arrivals and the changed versions, and again if it is replayed.
    """
    rows = etl.typed_extract(read_extract_stream(spark, landing, files_per_batch))
    sink = IngestSink(root, running, state_codes, keep_versions, quarantine, keep_arrivals, then)
    writer = rows.writeStream.foreachBatch(sink).option(
        "checkpointLocation", checkpoint or f"{root.rstrip('/')}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ------------------------------------------------------------------- readers


def read_running(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The committed state of one running aggregate."""
    batch = last_committed(spark, root)
    if batch is None:
        raise FileNotFoundError(f"no committed batch under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{name}/batch={batch}")


def read_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """All typed rows of committed batches."""
    batch = last_committed(spark, root)
    return spark.read.parquet(f"{root.rstrip('/')}/arrivals").where(F.col("batch") <= batch).drop("batch")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid rows quarantined by committed batches: row_id, source_file and arrival time."""
    batch = last_committed(spark, root)
    return spark.read.parquet(f"{root.rstrip('/')}/quarantine").where(F.col("batch") <= batch).drop("batch")


def _last_base(spark: SparkSession, root: str, upto: int) -> int | None:
    try:
        bases = spark.read.parquet(f"{root.rstrip('/')}/_bases")
    except AnalysisException:
        return None
    row = bases.where(F.col("upto") <= upto).agg(F.max("upto")).first()
    return None if row is None or row[0] is None else int(row[0])


def read_current_versions(
    spark: SparkSession, root: str, batch: int | None = None, ids: DataFrame | None = None
) -> DataFrame:
    """The chosen version of every line: its row in the latest committed batch that changed it.

    With `batch`, as it was after that batch; with `ids` (`row_id`), only of those lines.

    Reads the newest compacted base (see `compact_versions`) and the change
    batches after it, so the read does not grow with the stream's history.
    """
    root = root.rstrip("/")
    batch = last_committed(spark, root) if batch is None else batch
    base = _last_base(spark, root, batch)
    changes = spark.read.parquet(f"{root}/versions").where(F.col("batch") <= batch)
    if base is not None:
        changes = changes.where(F.col("batch") > base).unionByName(
            spark.read.parquet(f"{root}/versions_base/upto={base}").withColumn("batch", F.lit(base))
        )
    if ids is not None:
        # A short list: one number for each million lines that the ids come from.
        ranges = [row["range"] for row in ids.select(row_range().alias("range")).distinct().collect()]
        changes = changes.where(F.col("row_range").isin(ranges)).join(ids, "row_id", "left_semi")
    else:
        changes = spread_lines(changes, changes.count())
    columns = [*PAYLOAD_COLUMNS, "versions"]
    latest = changes.groupBy("row_id").agg(F.max_by(F.struct(*columns), "batch").alias("v"))
    return latest.select(*[F.col(f"v.{c}").alias(c) for c in columns])


def compact_versions(spark: SparkSession, root: str) -> int | None:
    """Fold all committed change batches into one base table; returns the batch it covers.

    The base is written to its own folder before a row in `_bases` names it,
    so a compaction stopped half-way is ignored and simply redone.
    """
    root = root.rstrip("/")
    batch = last_committed(spark, root)
    if batch is None:
        return None
    write_by_range(read_current_versions(spark, root), f"{root}/versions_base/upto={batch}")
    spark.createDataFrame([(batch,)], "upto long").write.mode("append").parquet(f"{root}/_bases")
    return batch


def _total(prefix: str, name: str) -> Column:
    return F.when(F.col(f"{prefix}_n") > 0, F.col(f"{prefix}_sum")).cast(TOTAL).alias(name)


# ------------------------------------------------------------------- jobs


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_row_upsert(spark: SparkSession, landing: str, root: str, **options) -> DataFrame:
    """Keep the current version of every extract line; returns the current table."""
    run_to_end(start_ingest(spark, landing, root, [], keep_versions=True, **options))
    return read_current_versions(spark, root)


def stream_daily_sales(spark: SparkSession, landing: str, root: str, **options) -> DataFrame:
    """Running daily sales of loaded lines; corrected and invalid versions retract their old day."""
    run_to_end(start_ingest(spark, landing, root, [daily_sales_running()], **options))
    daily = read_running(spark, root, "daily_sales").where(F.col("order_date").isNotNull())
    return daily.select("order_date", _total("sales", "total_sales"), F.col("lines").alias("num_lines")).orderBy(
        "order_date"
    )


def stream_state_totals(spark: SparkSession, landing: str, root: str, state_codes: DataFrame, **options) -> DataFrame:
    """Running sales per state and derived abbreviation, the live bar chart and map."""
    run_to_end(start_ingest(spark, landing, root, [state_running()], state_codes=state_codes, **options))
    return read_running(spark, root, "state_totals").select(
        "state", "stateabbreviation", _total("sales", "total_sales"), "lines"
    )


def stream_segment_totals(spark: SparkSession, landing: str, root: str, **options) -> DataFrame:
    """Running sales per customer segment."""
    run_to_end(start_ingest(spark, landing, root, [segment_running()], **options))
    return read_running(spark, root, "segment_totals").select(
        F.col("segment").alias("customer_segment"), _total("sales", "total_sales"), "lines"
    )


def stream_subcategory_statement(
    spark: SparkSession, landing: str, root: str, state_codes: DataFrame, **options
) -> DataFrame:
    """Running subcategory statement with the five standard measures; cost is sales minus profit."""
    run_to_end(start_ingest(spark, landing, root, [subcategory_running()], state_codes=state_codes, **options))
    return read_running(spark, root, "subcategory_statement").select(
        F.col("sub_category").alias("subcategory"),
        _total("sales", "total_sales"),
        F.col("orders").cast("bigint").alias("num_sales"),
        _total("discount", "total_discount"),
        _total("profit", "total_profit"),
        _total("cost", "total_cost"),
    )


def stream_reject_counts(spark: SparkSession, landing: str, root: str, **options) -> DataFrame:
    """Arriving and invalid rows per hour of arrival."""
    run_to_end(start_ingest(spark, landing, root, [reject_hours_running()], quarantine=True, **options))
    return read_running(spark, root, "reject_hours").select(
        "window_start",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("invalid_rows").cast("bigint").alias("invalid_rows"),
    ).orderBy("window_start")


def stream_late_line_counts(spark: SparkSession, landing: str, root: str, **options) -> DataFrame:
    """Per order month: arriving rows, rows more than a week late, the longest delay and late sales."""
    run_to_end(start_ingest(spark, landing, root, [late_months_running()], **options))
    return (
        read_running(spark, root, "late_months")
        .where(F.col("month").isNotNull())
        .select(
            "month",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("late_rows").cast("bigint").alias("late_rows"),
            F.col("max_delay_days").cast("int").alias("max_delay_days"),
            _total("late_sales", "late_sales"),
        )
        .orderBy("month")
    )


def stream_file_audit(spark: SparkSession, landing: str, root: str, **options) -> DataFrame:
    """Per landing file: arrival span, rows, distinct row ids and rows that are current versions."""
    run_to_end(start_ingest(spark, landing, root, [file_arrivals_running(), file_rows_running(), file_current_running()], **options))
    files = read_running(spark, root, "file_arrivals")
    current = read_running(spark, root, "file_current")
    lines = read_running(spark, root, "file_lines")
    return (
        files.join(lines, "source_file", "left")
        .join(current, "source_file", "left")
        .select(
            "source_file",
            "first_arrival",
            "last_arrival",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("distinct_row_ids").cast("bigint").alias("distinct_row_ids"),
            F.coalesce("current_rows", F.lit(0)).cast("bigint").alias("current_rows"),
        )
        .orderBy("source_file")
    )


def stream_daily_sales_watermarked(
    spark: SparkSession, landing: str, root: str, lateness_days: int = 7, **options
) -> DataFrame:
    """Daily sales of lines that arrived in time, for the days that are final.

    A line is in time if it arrives at most `lateness_days` days after its
    order date.  Later lines and later versions are ignored.  A day is final
    once some arrival is more than that many days after it, so its result no
    longer changes.  Each line counts with its last version in time.
    """
    run_to_end(start_ingest(spark, landing, root, [arrival_span_running()], keep_arrivals=True, **options))
    arrived = read_arrivals(spark, root)
    in_time = F.datediff(F.to_date("ingested_at"), "order_date") <= lateness_days
    # One row, the number of arrivals and the latest so far.
    rows, latest = read_running(spark, root, "arrival_span").agg(F.sum("rows"), F.max("last_arrival")).first()
    final = F.col("order_date") < F.date_sub(F.lit(latest).cast("date"), lateness_days)
    arrived = arrived.where(in_time & final).withColumn("versions", F.lit(1).cast("long"))
    current = newest_versions(spread_lines(arrived, rows or 0), ["order_date", "sales", "is_valid"])
    return (
        current.where("is_valid")
        .groupBy("order_date")
        .agg(F.sum("sales").cast(TOTAL).alias("total_sales"), F.count("*").alias("num_lines"))
        .orderBy("order_date")
    )


STREAM_DAILY_SALES_IN_TIME_SQL = f"""
WITH t AS ({etl.TYPED_EXTRACT_SQL}),
in_time AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY row_id ORDER BY ingested_at DESC, source_file DESC) AS version
  FROM t WHERE CAST(ingested_at AS DATE) - order_date <= 7
    AND order_date < (SELECT CAST(MAX(ingested_at) AS DATE) - 7 FROM t)
)
SELECT order_date, SUM(sales) AS total_sales, COUNT(*) AS num_lines
FROM in_time WHERE version = 1 AND is_valid GROUP BY order_date ORDER BY order_date
"""


# What the running tables hold once the whole extract has arrived, as plain SQL.

STREAM_DAILY_SALES_SQL = f"""
SELECT order_date, SUM(sales) AS total_sales, COUNT(*) AS num_lines
FROM ({etl.LOADED_LINES_SQL}) l WHERE order_date IS NOT NULL GROUP BY order_date ORDER BY order_date
"""

STREAM_STATE_TOTALS_SQL = f"""
SELECT state, stateabbreviation, SUM(sales) AS total_sales, COUNT(*) AS lines
FROM ({etl.LOADED_LINES_SQL}) l GROUP BY state, stateabbreviation
"""

STREAM_SEGMENT_TOTALS_SQL = f"""
SELECT segment AS customer_segment, SUM(sales) AS total_sales, COUNT(*) AS lines
FROM ({etl.LOADED_LINES_SQL}) l GROUP BY segment
"""

STREAM_SUBCATEGORY_STATEMENT_SQL = f"""
SELECT sub_category AS subcategory, SUM(sales) AS total_sales, COUNT(order_id) AS num_sales,
       SUM(discount) AS total_discount, SUM(profit) AS total_profit, SUM(cost) AS total_cost
FROM ({etl.LOADED_LINES_SQL}) l GROUP BY sub_category
"""

STREAM_REJECT_COUNTS_SQL = f"""
SELECT date_trunc('hour', ingested_at) AS window_start, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT is_valid) AS invalid_rows
FROM ({etl.TYPED_EXTRACT_SQL}) t GROUP BY 1 ORDER BY 1
"""

STREAM_FILE_AUDIT_SQL = f"""
WITH v AS ({etl.RANKED_VERSIONS_SQL}),
cur AS (SELECT source_file, COUNT(*) AS current_rows FROM v WHERE version_rank = 1 GROUP BY source_file)
SELECT o.source_file, MIN(o.ingested_at) AS first_arrival, MAX(o.ingested_at) AS last_arrival, COUNT(*) AS rows,
       COUNT(DISTINCT o.row_id) AS distinct_row_ids, COALESCE(MAX(cur.current_rows), 0) AS current_rows
FROM order_lines o LEFT JOIN cur ON o.source_file = cur.source_file
GROUP BY o.source_file ORDER BY o.source_file
"""
