"""Web pages as WARC archives, and the capture history read from them.

Pages are written as WARC records through Spark's text writer, with the
format's own record end as line separator, so archives can lie wherever Spark
can write.  A payload that occurs again is written once; the other records
refer to it.

Reading an archive gives one index entry per record.  Entries are sorted into
runs where they are read, of bounded length.  Range partitions by URL key, time
and page then each merge their share of all runs with a loser tree.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.staging import read_table, staged
from salesmart.session import scratch_path

RECORD_END = "\r\n\r\n"
RUN_ENTRIES = 50_000
RANGE_ENTRIES = 100_000
UNKNOWN_TIME = "1970-01-01T00:00:00Z"
ENTRY = (
    "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string"
)
NAMES = [column.split()[0] for column in ENTRY.split(", ")]


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32, as WARC headers give it.

    Five hexadecimal digits are four digits of base 32.
    """
    digits = F.transform(
        F.sequence(F.lit(1), F.lit(36), F.lit(5)),
        lambda at: F.lpad(F.conv(F.sha1(payload).substr(at, F.lit(5)), 16, 32), 4, "0"),
    )
    return F.translate(F.array_join(digits, ""), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, captured_at: str = UNKNOWN_TIME, least_shared: int = 0) -> None:
    """Writes a WARC record per row of `pages` (`page_id`, `url`, `html`) into gzip files under `folder`.

    Of records with equal payloads of at least `least_shared` bytes, the one
    with the largest `page_id` is a response and the others revisit it.  A
    NULL `html` is an empty payload and a NULL `url` an empty target.  The
    time of capture is the text column `captured_at` if `pages` has one,
    otherwise the argument.
    """
    time = F.coalesce("captured_at", F.lit(captured_at)) if "captured_at" in pages.columns else F.lit(captured_at)
    records = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
        time.alias("time"),
    ).withColumn("digest", payload_digest(F.col("html").cast("binary")))
    repeated = staged(
        records.where(F.octet_length("html") >= least_shared)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.min("page_id").alias("first"))
        .where("first < response")
        .drop("first"),
        "repeated-payloads",
    )
    known = records.join(repeated, "digest", "left").withColumn(
        "revisits", F.coalesce((F.col("page_id") < F.col("response")) & (F.octet_length("html") >= least_shared), F.lit(False))
    )
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit("\r\n\r\n"),
        F.when(F.col("revisits"), "").otherwise(F.col("html")),
    )
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("revisits"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.when(F.col("revisits"), F.concat(F.lit("WARC-Refers-To: "), name(F.col("response")))),
        F.when(
            F.col("revisits"),
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Date: "), F.col("time")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("http").cast("string")),
        F.lit(""),
        F.col("http"),
    )
    written = known.withColumn("http", http).select(header.alias("value"))
    written.write.text(folder, compression="gzip", lineSep=RECORD_END)


def url_key(url: str) -> str:
    """A URL with its host names turned round, so that a domain's pages sort together; itself if it has no host."""
    try:
        parts = urlsplit(url.strip().lower())
        host, port = parts.hostname, parts.port
    except ValueError:
        return url
    if not host:
        return url
    labels = ",".join(reversed(host.removeprefix("www.").split(".")))
    port = f":{port}" if port and port not in (80, 443) else ""
    return f"{labels}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, from the stretches between carriage returns.

    A block may hold anything, also record ends, so stretches are put together
    until the block has the length its header gives.  The stretches of a
    record end hold no field and are passed over.
    """
    fields: dict[str, str] = {}
    for piece in pieces:
        if piece != b"\n":
            name, separator, value = piece[1:].decode("utf-8", "replace").partition(": ")
            if separator:
                fields[name] = value
        elif fields:
            length, block = int(fields["Content-Length"]), [next(pieces)[1:]]
            size = len(block[0])
            while size < length:
                block.append(next(pieces))
                size += 1 + len(block[-1])
            yield fields, b"\r".join(block)
            fields = {}


def _entry(fields: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    url, kind, digest = fields.get("WARC-Target-URI", ""), fields["WARC-Type"], fields["WARC-Payload-Digest"][5:]
    size = int(http.rpartition(b"Content-Length: ")[2])
    if kind == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (found, len(payload)) != (digest, size):
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return (url_key(url), fields["WARC-Date"], page("WARC-Record-ID"), url, kind, page("WARC-Refers-To"), size, digest)


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Index entries of all records under `folder`, in sorted runs of bounded length.

    A gzip file is read by one task from start to end and never held whole.
    """

    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, run = hashlib.sha1(), 0, []

        def finished() -> pa.RecordBatch:
            run.sort(key=_order)
            columns = [pa.array(column, kind) for column, kind in zip(zip(*run), TYPES)]
            return pa.RecordBatch.from_arrays([*columns, pa.array([f"{task.hexdigest()}-{number}"] * len(run))], [*NAMES, "run"])

        pieces = (piece.as_buffer().to_pybytes() for batch in batches for piece in batch.column(0))
        for fields, block in _records(pieces):
            run.append(_entry(fields, block))
            task.update(fields["WARC-Record-ID"].encode())
            if len(run) == RUN_ENTRIES:
                yield finished()
                number, run = number + 1, []
        if run:
            yield finished()

    # A payload may end in part of a record end.  Only a separator of one byte is found at the same places whatever is around it.
    lines = spark.read.text(folder, lineSep="\r").select(F.col("value").cast("binary").alias("piece"))
    return lines.mapInArrow(sorted_runs, f"{ENTRY}, run string")


TYPES = [pa.int64() if column.endswith(" long") else pa.string() for column in ENTRY.split(", ")]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs with a loser tree.

    Each inner node holds the run that lost there.  After a run's head leaves,
    its next entry only plays against the losers on its way to the top.
    """
    heads = [iter(run) for run in runs]
    entries = [next(head, None) for head in heads]
    keys = [(entry is None, _order(entry) if entry else ()) for entry in entries]
    count = len(runs)
    losers = [-1] * max(count, 1)
    for run in range(count):
        _play(losers, keys, run, count)
    while count and entries[losers[0]] is not None:
        run = losers[0]
        yield entries[run]
        entries[run] = next(heads[run], None)
        keys[run] = (entries[run] is None, _order(entries[run]) if entries[run] else ())
        _play(losers, keys, run, count)


def _play(losers: list[int], keys: list[tuple], run: int, count: int) -> None:
    """Sends a run up from its leaf; the winner is left in `losers[0]`.

    While the tree is first filled, a run waits at the first empty node.
    """
    node = (run + count) // 2
    while node:
        other = losers[node]
        if other < 0:
            losers[node] = run
            return
        if keys[other] < keys[run]:
            losers[node], run = run, other
        node //= 2
    losers[0] = run


def capture_index(runs: DataFrame) -> DataFrame:
    """All entries of `runs` in order of URL key, time and page, with their `range` and `place` in it.

    Ranges follow each other in order, and a URL with very many captures is
    spread over several.  Repeated records all stay.
    """
    ranges = 1 + runs.count() // RANGE_ENTRIES

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares: dict[str, list[tuple]] = {}
        for batch in batches:
            for *entry, run in zip(*(column.to_pylist() for column in batch.columns)):
                shares.setdefault(run, []).append(tuple(entry))
        for share in shares.values():
            # A share arrives in the order of its run; sorting what is sorted takes one look at each entry.
            share.sort(key=_order)
        merged = list(merge_runs(list(shares.values())))
        for start in range(0, len(merged), 10_000):
            columns = zip(*merged[start : start + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, TYPES)], NAMES)

    order = ["url_key", "captured_at", "page_id"]
    merged = runs.repartitionByRange(ranges, *order).mapInArrow(merge, ENTRY)
    number = F.monotonically_increasing_id()
    return merged.withColumns(
        {"range": F.shiftright(number, 33).cast("int"), "place": F.expr("monotonically_increasing_id() & 8589934591")}
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to archives and read back as one capture history."""
    folder = scratch_path(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    return capture_index(staged(read_runs(spark, folder), "capture-runs"))
