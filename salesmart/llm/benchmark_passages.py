"""Passages of benchmark items found in training documents, and documents without them.

Every ten consecutive words of an item are a window.  The distinct windows are
broadcast as a sorted table of hashes, in parts of bounded size.  Documents are
scanned window by window without a shuffle; where a hash is found, the words
themselves are compared.  A document keeps all of its text except for the
passages found, or is left out as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesmart.llm.staging import read_table, staged

WORDS_PER_WINDOW = 10
# Windows that tasks are told about at once, about 200 bytes each.
WINDOWS_PER_PART = 250_000
# Long texts are scanned in pieces of about this many bytes.
PIECE = 1 << 20

# What stands for each byte of a text: letters in lower case, digits and all bytes of other alphabets
# as they are, and a blank for everything between words.
IN_WORDS = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "struct<n_words: long, spans: array<struct<first: long, last: long>>, items: array<string>>"


def words_of(text: Column) -> Column:
    """The words of a text in order, A-Z in lower case: runs of letters, digits and characters beyond ASCII."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), 1)


def windows(items: DataFrame) -> DataFrame:
    """`window, item_id`: the distinct windows of each item's text, words parted by blanks.

    An item with fewer words is one window; one without words has none.
    """
    words = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WORDS_PER_WINDOW + 1, F.lit(1)))
    placed = words.where(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("start"))
    window = F.array_join(F.slice("words", F.col("start"), WORDS_PER_WINDOW), " ")
    return placed.select(window.alias("window"), "item_id").distinct()


@dataclass
class Windows:
    """Windows by number of words and hash, each with the items it occurs in."""

    numbers: dict[bytes, int]
    factors: np.ndarray
    hashes: dict[int, np.ndarray]
    words: dict[int, np.ndarray]
    items: dict[int, list[list[str]]]

    @staticmethod
    def of(rows: pa.Table) -> Windows:
        """Numbers the words from 1 and draws factors under which no two windows have the same hash."""
        by_window: dict[str, list[str]] = {}
        for window, item in zip(rows["window"].to_pylist(), rows["item_id"].to_pylist()):
            by_window.setdefault(window, []).extend([item] if item is not None else [])
        numbers: dict[bytes, int] = {}
        by_length: dict[int, tuple[list, list]] = {}
        for window, items in by_window.items():
            line = [numbers.setdefault(word, len(numbers) + 1) for word in window.encode().split()]
            lines, names = by_length.setdefault(len(line), ([], []))
            lines.append(line)
            names.append(items)
        words = {length: np.array(lines, np.uint64) for length, (lines, _) in by_length.items()}
        random = np.random.default_rng(7)
        while True:
            factors = random.integers(1, 1 << 63, WORDS_PER_WINDOW, np.uint64) | np.uint64(1)
            hashes = {length: (lines * factors[:length]).sum(1) for length, lines in words.items()}
            if all(len(np.unique(some)) == len(some) for some in hashes.values()):
                break
        order = {length: np.argsort(some) for length, some in hashes.items()}
        return Windows(
            numbers,
            factors,
            {length: some[order[length]] for length, some in hashes.items()},
            {length: lines[order[length]] for length, lines in words.items()},
            {length: [by_length[length][1][at] for at in order[length]] for length in words},
        )

    def scan(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, int, list[list[str]]]]:
        """For each window length: where windows start in a text of numbered words, and the items of each window found."""
        sums = np.zeros(len(words), np.uint64)
        for place, factor in enumerate(self.factors[: len(words)]):
            length, count = place + 1, len(words) - place
            sums[:count] += words[place:] * factor
            known = self.hashes.get(length)
            if known is None:
                continue
            at = np.minimum(np.searchsorted(known, sums[:count]), len(known) - 1)
            starts = np.flatnonzero(known[at] == sums[:count])
            at = at[starts]
            same = np.ones(len(starts), bool)
            for step in range(length):
                same &= words[starts + step] == self.words[length][at, step]
            yield starts[same], length, [self.items[length][row] for row in np.unique(at[same])]


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, piece by piece; no word is cut."""
    start = 0
    while start < len(text):
        end = start + PIECE
        piece = text[start:end].translate(IN_WORDS)
        if end < len(text) and b" " in piece:
            end = start + piece.rindex(b" ") + 1
        elif end < len(text):
            # One word fills the piece: take it to its end.
            rest = text[end:].translate(IN_WORDS)
            end = end + rest.index(b" ") if b" " in rest else len(text)
        yield text[start:end].translate(IN_WORDS).split()
        start = end


def find_windows(known: Windows, text: bytes | None, before: dict | None = None) -> dict:
    """Words, hit spans (in words, end exclusive) and items of one text, joined with what was found `before`."""
    number = known.numbers.get
    numbered = [np.array([number(word, 0) for word in piece], np.uint64) for piece in _pieces(text or b"")]
    words = np.concatenate([np.zeros(0, np.uint64), *numbered])
    # One more at each start of a hit and one less behind its end: words within hits have a positive sum.
    edges = np.zeros(len(words) + 1, np.int64)
    items = set(before["items"] if before else ())
    for span in before["spans"] if before else ():
        edges[span["first"]] += 1
        edges[span["last"]] -= 1
    for starts, length, names in known.scan(words):
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + length, -1)
        items.update(*names)
    hit = np.concatenate(([0], np.cumsum(edges) > 0, [0])).astype(np.int8)
    turns = np.flatnonzero(np.diff(hit))
    spans = [{"first": first, "last": last} for first, last in zip(turns[::2].tolist(), turns[1::2].tolist())]
    return {"n_words": len(words), "spans": spans, "items": sorted(items)}


def _scanner(table: DataFrame):
    """A column function that looks texts up in one part of the windows."""
    known = table.sparkSession.sparkContext.broadcast(Windows.of(table.toArrow()))

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        found = [find_windows(known.value, text.as_py(), one.as_py()) for text, one in zip(texts, before)]
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("spans", kind), ("items", pa.list_(pa.string()))]))

    return scan


def with_test_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", found: str = "passages") -> DataFrame:
    """`documents` with `found`: `n_words`, `spans` of words that occur in items of `benchmark`, and those `items`.

    `benchmark` has `item_id` and `text`.  Words are runs of letters, digits
    and characters beyond ASCII, A-Z in lower case.  A span joins all
    overlapping and adjacent windows; its end is exclusive.  `items` are
    distinct ids as sorted strings; items without an id mark words but are not
    listed.  NULL and empty texts have no words.  Every row stays, repeated
    ones too; only a column named `found` is replaced.

    Windows beyond `WINDOWS_PER_PART` are dealt into parts, and the documents
    are scanned once for each part.
    """
    table = staged(windows(benchmark), "benchmark-windows")
    parts = 1 + table.count() // WINDOWS_PER_PART
    part = F.pmod(F.xxhash64("window", "item_id"), F.lit(parts))
    marked = documents.withColumn(found, F.lit(None).cast(FOUND))
    for number in range(parts):
        scan = _scanner(table.where(part == number))
        marked = marked.withColumn(found, scan(F.col(text).cast("binary"), F.col(found)))
        if number + 1 < parts:
            marked = staged(marked, "scanned-documents")
    return marked


def cut_text(text: str | None, spans: list[dict]) -> str | None:
    """A text without the words of its spans and what stands between these words."""
    if not spans:
        return text
    kept, end, words = [], 0, enumerate(WORD.finditer(text))
    for span in spans:
        start = None
        for at, word in words:
            if at == span["first"]:
                start = word.start()
            if at == span["last"] - 1:
                kept.append(text[end:start])
                end = word.end()
                break
    return "".join([*kept, text[end:]])


@F.arrow_udf(StringType())
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([cut_text(text.as_py(), some.as_py()) for text, some in zip(texts, spans)], pa.string())


def without_test_passages(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", whole_documents: bool = False
) -> DataFrame:
    """`documents` without what they share with `benchmark`, in the same columns.

    Passages are cut out of the texts, or with `whole_documents` every document
    that holds one is left out.  Other texts stay as they are, NULL too.
    """
    name = "_passages"
    while name in documents.columns:
        name = f"_{name}"
    marked = with_test_passages(documents, benchmark, text, name)
    if whole_documents:
        return marked.where(F.size(f"{name}.spans") == 0).drop(name)
    return marked.withColumn(text, _cut(F.col(text), F.col(f"{name}.spans"))).drop(name)


def document_test_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document how many of its words lie in passages of benchmark items, and of which items."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    marked = with_test_passages(documents, read_table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("passages.spans", F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"])
    return marked.select(
        "doc_id",
        "passages.n_words",
        n_hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
