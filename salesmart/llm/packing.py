"""Packing documents into fixed-length training sequences with little padding.

Documents longer than a sequence are cut into full sequences and a remainder.
Remainders are packed by minimum bin slack: a subset-sum table over the
lengths still left picks the multiset that comes closest to filling a
sequence.  The plan is made on counts per length, at most one per token of
the sequence, and a fill is repeated as often as the counts allow, so its cost
does not grow with the number of documents.  Pieces find their sequence from
their rank among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.staging import read_table, staged
from salesmart.llm.word_encoder import default_vocabulary, word_encoder

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part long, arrival long"
PLACES = "length long, first_rank long, last_rank long, copies long, first_sequence long, first_offset long"


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Copies to take of each length so that their sum comes closest to `capacity` from below.

    `counts` says how many pieces of each length are left.  The longest piece
    that fits is always taken, so that long pieces do not pile up at the end.
    Bit s of `sums` says that total s can be reached; the tables before each
    length are kept to trace the copies back.
    """
    lengths = sorted((length for length, left in counts.items() if left and length <= capacity), reverse=True)
    if not lengths:
        return {}
    fill = {lengths[0]: 1}
    room = capacity - lengths[0]
    within = (1 << (room + 1)) - 1
    sums, steps = 1, []
    for length in lengths:
        if sums >> room & 1:
            break
        left = min(counts[length] - fill.get(length, 0), room // length)
        step = 1
        while left > 0:
            taken = min(step, left)
            steps.append((length, taken, sums))
            sums |= sums << length * taken & within
            left -= taken
            step *= 2
    total = sums.bit_length() - 1
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            fill[length] = fill.get(length, 0) + taken
            total -= length * taken
    return fill


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple]:
    """Where the pieces of each length go, as rows of `PLACES`.

    The pieces of one length with ranks from `first_rank` to before
    `last_rank` fill sequences from `first_sequence` on, `copies` in each,
    side by side from `first_offset`.
    """
    counts = dict(counts)
    used = dict.fromkeys(counts, 0)
    places, sequence = [], 0
    while fill := closest_fill(counts, capacity):
        times = min(counts[length] // copies for length, copies in fill.items())
        offset = 0
        for length, copies in fill.items():
            places.append((length, used[length], used[length] + times * copies, copies, sequence, offset))
            used[length] += times * copies
            counts[length] -= times * copies
            offset += length * copies
        sequence += times
    return places


def sequences_planned(places: list[tuple]) -> int:
    return max((first + (end - begin) // copies for _, begin, end, copies, first, _ in places), default=0)


def cut_pieces(documents: DataFrame, vocabulary: str, capacity: int, longest: int, end_id: int) -> DataFrame:
    """Each document's ids and then `end_id`, cut at every `capacity` ids and the remainder at every `longest`."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            doc_ids, parts, arrivals = (batch.column(n).to_pylist() for n in (0, 2, 3))
            for doc_id, text, part, arrival in zip(doc_ids, batch.column(1), parts, arrivals):
                ids = memoryview(encoder.encode(text.as_py()) + end)
                total = len(ids) // 4
                full = total - total % capacity
                starts = [*range(0, full, capacity), *range(full, total, longest)]
                for start, stop in zip(starts, [*starts[1:], total]):
                    piece = ids[4 * start : 4 * stop]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total, part, arrival))
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in columns],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "arrival"],
            )

    return documents.mapInArrow(cut, PIECES)


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    text: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    padding: float = 0.01,
    part: Column | None = None,
) -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence it goes.

    Returns `doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset`.  Remainders are cut further only if that saves sequences and more
    than a share of `padding` of them could be saved.  NULL and empty texts
    consist of `end_id` alone; repeated rows are packed once each; an empty
    table gives an empty result.

    Pieces of equal length fill sequences in the order in which their rows
    arrive.  Where that is not the order of the table, as tasks may read its
    files in any order, the number `part` says which rows come first.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(text).alias("text"),
        (F.lit(0) if part is None else part).cast("long").alias("part"),
        F.monotonically_increasing_id().alias("arrival"),
    )
    # Whole remainders keep documents together.  Where their lengths do not combine well, shorter cuts do.
    sequences = None
    for longest in (capacity, capacity // 4, capacity // 16):
        cut = staged(cut_pieces(texts, vocabulary, capacity, longest, end_id), "pieces")
        found = {row["length"]: row["count"] for row in cut.groupBy("length").count().collect()}
        planned = plan_sequences(found, capacity)
        if sequences is None or sequences_planned(planned) < sequences:
            pieces, counts, plan, sequences = cut, found, planned, sequences_planned(planned)
        # The last sequence may stay partly filled, however the others are packed.
        least = -(-sum(length * count for length, count in found.items()) // capacity)
        if sequences - least <= padding * sequences:
            break
    places = spark.createDataFrame(plan, PLACES)

    # Pieces of one length may be a large share of all, so they are ranked within what one task read of one part.
    sliced = pieces.withColumn("task", F.shiftright("arrival", 33))
    earlier = Window.partitionBy("length").orderBy("part", "task").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        sliced.groupBy("length", "part", "task")
        .count()
        .select("length", "part", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("length", "part", "task").orderBy("arrival", "start")
    ranked = (
        sliced.withColumn("position", F.row_number().over(within) - 1)
        .join(before, ["length", "part", "task"])
        .withColumn("rank", F.col("before") + F.col("position"))
    )
    # At most a few places for each possible length: a fixed size, whatever the number of documents.
    place = F.broadcast(places.withColumnRenamed("length", "place_length"))
    nth = F.col("rank") - F.col("first_rank")
    return ranked.join(
        place,
        (F.col("length") == F.col("place_length"))
        & (F.col("rank") >= F.col("first_rank"))
        & (F.col("rank") < F.col("last_rank")),
    ).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (F.col("first_sequence") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
        (F.col("first_offset") + F.pmod(nth, F.col("copies")) * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), default_vocabulary())
