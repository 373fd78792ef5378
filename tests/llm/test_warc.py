"""Round trips of pages through archives, and the merge of sorted runs."""

import base64
import hashlib
import random

from salesmart.llm.warc import capture_index, merge_runs, read_runs, url_key, write_archives
from salesmart.session import scratch_path

SCHEMA = "page_id long, url string, html string, digest string"


def expected(rows, least):
    payloads = [(page, (html or "").encode()) for page, _, html in rows]
    last = {}
    for page, payload in payloads:
        last[payload] = max(last.get(payload, page), page)
    for page, payload in payloads:
        revisit = len(payload) >= least and page < last[payload]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page, len(payload), digest, "revisit" if revisit else "response", last[payload] if revisit else None


def check(spark, rows, least=0):
    folder = scratch_path(spark, "test-archives")
    write_archives(spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA), folder, least_shared=least)
    index = capture_index(read_runs(spark, folder)).orderBy("range", "place").collect()
    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in index]
    assert sorted(found, key=str) == sorted(expected(rows, least), key=str)
    assert [(r.url_key, r.page_id) for r in index] == sorted((r.url_key, r.page_id) for r in index)


def test_made_up_pages_that_look_like_records(spark):
    # Made-up payloads that hold record ends, headers and odd characters.
    rows = [
        (1, "http://b.example/x", "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nb\r\n\r\n"),
        (2, "https://www.a.example:8080/?q=1", "\r\n\r\n"),
        (3, None, None),
        (4, "line\r\nbreak: 1", ""),
        (5, "http://[bad", "é😀\x00\n"),
        (6, "http://b.example/x", "\r\n\r\n"),
        (6, "http://b.example/x", "\r\n\r\n"),
        (7, "http://b.example/x", "long " * 300_000),
    ]
    check(spark, rows)
    check(spark, rows, least=10)
    check(spark, [])


def test_payloads_that_run_into_the_record_end(spark):
    # Made-up payloads that end in parts of a record end, or hold many of them.
    ends = ["\r\n", "\r\n\r\n", "\r\n\r\n\r\n", "\r", "\n", "\r\n\r", "\n\r\n"]
    rows = [(n, "http://b.example/x", start + end) for n, (start, end) in enumerate((s, e) for s in ("", "text") for e in ends)]
    check(spark, rows)
    check(spark, [(1, "http://b.example/x", "\r\r\n\r\n" * 80_000), (2, "http://b.example/y", "text")])


def test_pages_with_missing_values(spark, odd):
    check(spark, [tuple(row) for row in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url", "html").collect()])


def test_merging_runs_equals_sorting():
    pick = random.Random(5)
    for count in range(12):
        runs = [sorted((str(pick.randrange(30)), "", pick.randrange(9)) for _ in range(pick.randrange(40))) for _ in range(count)]
        assert list(merge_runs(runs)) == sorted(entry for run in runs for entry in run)


def test_url_keys_bring_domains_together():
    assert url_key("https://www.News.example.org/a?b=1") == "org,example,news)/a?b=1"
    assert url_key("no host") == "no host"
