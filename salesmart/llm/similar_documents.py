"""Groups of documents whose word shingles largely agree, found exactly.

Documents with equal shingle sets form one class.  Two classes can only be
similar if the rarest shingles of their sets meet, so each class is looked up
by a prefix of its set, rarest first.  A class whose prefix still holds
frequent shingles would meet very many others.  Its prefix is lengthened, and
that many more of its shingles must be shared before a pair is compared in
full.

In a first step every prefix shingle brings its classes together with one of
them only, so that large groups of near copies are joined by few comparisons.
While many pairs would remain, this is repeated around other classes.  The last
step compares the pairs that are still in different groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.shingles import shingle_sets, text_slices
from salesmart.llm.staging import Temporary, read_table, staged
from salesmart.operators.components import linked_components

# The most frequent shingles that tasks are told about: 16 bytes each, whatever the size of the corpus.
FREQUENT_SHINGLES = 200_000
# Shingles that a task gathers before it counts them: eight bytes each.
SHINGLES_COUNTED_AT_ONCE = 1 << 21
# Size of the filters that tell tasks which documents or shingles matter, as a power of two: four megabytes.
FILTER_BITS = 25
EARLIER_SHINGLES = 12
LOOKUPS = 4
# Classes that share shingles are compared in pairs once they form no more pairs than this for each row.
PAIRS_A_ROW = 16


def repeated_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles and in how many texts they are, counted over stretches of about `SHINGLES_COUNTED_AT_ONCE`.

    A stretch may cover several batches or a part of one, so that memory does
    not grow with them.  Shingles that it holds only once are left out.
    """

    def counted() -> pa.RecordBatch:
        # Sorted in place, so that a stretch takes little more than its hashes.
        hashes = np.concatenate(sets)
        sets.clear()
        hashes.sort()
        shingles, repeats = np.unique(hashes[1:][hashes[1:] == hashes[:-1]], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(repeats + 1)], ["shingle", "count"])

    sets, size = [], 0
    for some in text_slices(batches):
        sets.append(np.concatenate(list(shingle_sets(some.column("text").to_pylist()))))
        size += len(sets[-1])
        if size >= SHINGLES_COUNTED_AT_ONCE:
            yield counted()
            size = 0
    if sets:
        yield counted()


def frequent_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in order of their hash, and how often each was counted.

    Every document is counted.  Shingles that are rare within a task may be
    missed, for their order matters little.
    """
    counted = documents.select("text").mapInArrow(repeated_shingles, "shingle long, count long")
    top = (
        counted.groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .where("count > 3")
        .orderBy(F.desc("count"), "shingle")
        .limit(FREQUENT_SHINGLES)
        .toArrow()
    )
    shingles = top["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], top["count"].to_numpy()[order]


def matches_worth_asking(counts: np.ndarray, length: int) -> int:
    """How many shared prefix shingles to ask for, given how many documents hold each shingle, rarest first.

    A prefix for `n` matches has `length + n - 1` shingles.  Of the documents
    that share one of them, at most an `n`th part of their summed counts can
    share `n`.  Comparing one of those costs about as much as looking up
    `LOOKUPS` shingles.
    """
    held = np.cumsum(counts)[length - 1 :]
    matches = np.arange(1, len(held) + 1)
    return int(np.argmin(held / matches + matches * LOOKUPS)) + 1


def signatures(documents: DataFrame, percent: int) -> DataFrame:
    """Size, digest and prefix of each document's shingle set, and how many prefix shingles a partner must share."""
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_counts = frequent.value
        for batch in text_slices(batches):
            sizes, digests, matches, prefixes = [], [], [], [np.zeros(0, np.uint64)]
            for shingles in shingle_sets(batch.column("text").to_pylist()):
                size = len(shingles)
                # Shingles that are not among the most frequent count as one document's own.
                counts = np.ones(size, np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    counts = np.where(known[at] == shingles, known_counts[at], 1)
                rarest = np.lexsort((shingles, counts))
                overlap = -(-size * percent // 100)
                length = size - overlap + 1 if size else 0
                needed = matches_worth_asking(counts[rarest], length) if size else 1
                sizes.append(size)
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                matches.append(needed)
                prefixes.append(shingles[rarest[: length + needed - 1]])
            offsets = np.cumsum([len(prefix) for prefix in prefixes])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(matches, pa.int32()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.concatenate(prefixes).view(np.int64)),
                ],
                ["doc_id", "n_shingles", "digest", "matches", "prefix"],
            )

    return documents.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, matches int, prefix array<long>")


class Filter:
    """A bit for each of a fixed number of hash ranges, set where one of the given hashes falls.

    Tasks use it to leave out most rows that a join would drop anyway, before
    they are shuffled.  It never leaves out a row that is needed.  The more
    hashes, the more rows it lets through.
    """

    def __init__(self, hashes: DataFrame):
        slot = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - FILTER_BITS)
        words = hashes.select(F.shiftright(slot, 6).cast("int").alias("word"), (slot % 64).cast("int").alias("bit"))
        filled = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
        table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
        table[filled["word"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
        self.table = hashes.sparkSession.sparkContext.broadcast(table)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
        return self.table.value[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1) == 1


def full_sets(documents: DataFrame, needed: DataFrame) -> DataFrame:
    """`id` and `shingles` of the documents in `needed` (`id`), and of few others."""
    wanted = Filter(needed.select(F.xxhash64("id")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            chosen = batch.filter(pa.array(wanted.has(batch.column("hash").to_numpy())))
            sets = [np.zeros(0, np.uint64), *shingle_sets(chosen.column("text").to_pylist())]
            offsets = np.cumsum([len(one) for one in sets])
            shingles = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays([chosen.column("id"), shingles], ["id", "shingles"])

    given = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("id"), "text")
    return given.withColumn("hash", F.xxhash64("id")).mapInArrow(hashed, "id long, shingles array<long>")


def prefix_shingles(signed: DataFrame, leaders: Filter, repeated: Filter | None = None) -> DataFrame:
    """`id, token, place` for the prefix shingles of class leaders, or only those that `repeated` lets through.

    `place` counts from 0 in the order of the prefix, rarest first.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(leaders.has(batch.column("hash").to_numpy())))
            prefixes = chosen.column("prefix")
            tokens = prefixes.flatten().to_numpy()
            lengths = prefixes.value_lengths().to_numpy()
            ids = np.repeat(chosen.column("id").to_numpy(), lengths)
            places = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            if repeated:
                some = repeated.has(tokens)
                ids, tokens, places = ids[some], tokens[some], places[some]
            columns = [pa.array(ids), pa.array(tokens), pa.array(places, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "token", "place"])

    given = signed.where("doc_id is not null and n_shingles > 0").select(F.col("doc_id").alias("id"), "prefix")
    return given.withColumn("hash", F.xxhash64("id")).mapInArrow(spread, "id long, token long, place int")


def _sides(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """`pairs` (`left`, `right`) with the values of both ids as structs `l` and `r`."""
    packed = values.select("id", F.struct(*[c for c in values.columns if c != "id"]).alias("value"))
    left = packed.select(F.col("id").alias("left"), F.col("value").alias("l"))
    right = packed.select(F.col("id").alias("right"), F.col("value").alias("r"))
    return pairs.join(left, "left").join(right, "right")


def _sizes_allow(percent: int) -> Column:
    return F.least("l.size", "r.size") * 100 >= F.greatest("l.size", "r.size") * percent


def _least_in_common(percent: int) -> Column:
    """How many shingles a similar pair of these sizes has in common at least."""
    return F.ceil((F.col("l.size") + F.col("r.size")) * percent / (100 + percent))


def _enough_in_prefix(percent: int) -> Column:
    """Whether a pair shares so many prefix shingles that its full sets can still be similar.

    Of the two prefixes, one ends earlier in the order of shingles.  What the
    pair has in common is in both prefixes or behind the end of that one.
    """
    shared = F.size(F.array_intersect("l.tokens", "r.tokens"))
    behind = [F.ceil(F.col(f"{side}.size") * percent / 100) - F.col(f"{side}.matches") for side in "lr"]
    return shared >= F.greatest(_least_in_common(percent) - F.greatest(*behind), F.least("l.matches", "r.matches"))


def similar_pairs(documents: DataFrame, pairs: DataFrame, briefs: DataFrame, percent: int) -> DataFrame:
    """Those of `pairs` whose full sets are similar; few others are compared in full."""
    promising = _sides(pairs, briefs).where(_sizes_allow(percent) & _enough_in_prefix(percent))
    promising = staged(promising.select("left", "right"), "promising-pairs")
    needed = promising.select(F.col("left").alias("id")).union(promising.select("right")).distinct()
    both = F.size(F.array_intersect("l.shingles", "r.shingles")).cast("long")
    either = F.size("l.shingles") + F.size("r.shingles") - both
    with Temporary(full_sets(documents, needed), "shingle-sets") as sets:
        similar = _sides(promising, sets).where(both * 100 >= either * percent)
        return staged(similar.select("left", "right"), "similar-pairs")


def _edges(pairs: DataFrame) -> DataFrame:
    """Pairs as links: both ids of a pair name the left one."""
    return pairs.select(F.col("right").alias("id"), F.col("left").alias("link")).union(pairs.select("left", "left"))


def _grouped(pairs: DataFrame) -> DataFrame:
    links = _edges(pairs)
    return linked_components(links, links.select("id"), "id")


def _as_pairs(groups: DataFrame) -> DataFrame:
    return groups.select(F.col("component").alias("left"), F.col("id").alias("right"))


def _still_apart(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The classes of each shingle whose classes are in different groups: `token, id, place, group, outside, classes`.

    `outside` tells which are not in the group that most of them are in.
    """
    labelled = shared.join(groups, "id", "left").select(
        "token", "id", "place", F.coalesce("component", "id").alias("group")
    )
    largest = (
        labelled.groupBy("token", "group")
        .agg(F.count("*").alias("members"))
        .groupBy("token")
        .agg(F.max(F.struct("members", "group")).alias("largest"), F.sum("members").alias("classes"))
        .where("largest.members < classes")
    )
    outside = F.col("group") != F.col("largest.group")
    return staged(labelled.join(largest, "token").withColumn("outside", outside).drop("largest"), "shingles-apart")


def _pairs_a_row(apart: DataFrame) -> float:
    """How many pairs the classes of the shingles in `apart` form at most, for each of their rows."""
    return apart.agg(F.sum(F.when(F.col("outside"), F.col("classes"))) / F.count("*")).first()[0] or 0


def _around_another(apart: DataFrame, turn: int) -> DataFrame:
    """Each class outside the largest group of a shingle, paired with one class of that group, another each turn."""
    center = F.min_by("id", F.struct("place", F.xxhash64("id", F.lit(turn))))
    centers = apart.where("not outside").groupBy("token").agg(center.alias("center"))
    pairs = apart.where("outside").join(centers, "token")
    return pairs.select(F.least("id", "center").alias("left"), F.greatest("id", "center").alias("right")).distinct()


def similar_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """`doc_id, n_shingles, component_id` for every row of `documents`.

    Documents are linked when their sets of five-word shingles have at least
    `percent` in common, measured as intersection over union.  `component_id`
    is the smallest key reached by links.  A text with fewer than five words
    is one shingle.  Documents without words are linked with nothing.  Rows
    that repeat a key count as one document; rows without a key are linked
    with nothing and have no `component_id` unless others share their text.
    """
    documents = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    with Temporary(signatures(documents, percent), "signatures") as signed:
        about = staged(signed.drop("prefix"), "documents-signed")
        leaders = staged(about.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("id")), "classes")
        leading = Filter(leaders.where("id is not null").select(F.xxhash64("id")))
        # Most shingles occur once.  They are counted without their documents, and only the others are joined.
        counted = prefix_shingles(signed, leading).groupBy("token").count().where("count > 1")
        tokens = staged(prefix_shingles(signed, leading, Filter(counted.select("token"))), "repeated-shingles")
    # The class with the fewest rarer shingles has hardly any of its own, so it is near to most of the others.
    first = F.min(F.struct("place", "id"))
    lists = tokens.groupBy("token").agg(F.count("*").alias("classes"), first["id"].alias("center"))
    shared = staged(tokens.join(lists.where("classes > 1").drop("classes"), "token"), "shared-shingles")
    sizes = about.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "matches")
    briefs = staged(
        shared.groupBy("id").agg(F.collect_list("token").alias("tokens")).join(sizes, "id").dropDuplicates(["id"]),
        "shared-by-class",
    )

    around = shared.where("id != center").select(F.col("center").alias("left"), F.col("id").alias("right")).distinct()
    groups = staged(_grouped(similar_pairs(documents, around, briefs, percent)), "first-groups")
    apart = _still_apart(shared, groups)
    # Large groups of near copies may still be in parts, and each pair between two parts would be compared.
    turn, formerly, now = 0, math.inf, _pairs_a_row(apart)
    while PAIRS_A_ROW < now < formerly / 2:
        found = similar_pairs(documents, _around_another(apart, turn), briefs, percent)
        if found.isEmpty():
            break
        groups = staged(_grouped(found.unionByName(_as_pairs(groups))), "joined-groups")
        apart = _still_apart(shared, groups)
        turn, formerly, now = turn + 1, now, _pairs_a_row(apart)

    # What is left: classes that share a prefix shingle and are in different groups.
    before = Window.partitionBy("id").orderBy("place").rowsBetween(-EARLIER_SHINGLES, -1)
    left_over = staged(
        apart.withColumn("earlier", F.collect_list("token").over(before)).join(briefs.select("id", "size"), "id"),
        "open-shingles",
    )
    # Of two classes in different groups, one at least is outside the largest group of their shingle.
    row = F.struct("id", "group", "size", "place", "earlier", "outside")
    left = left_over.where("outside").select("token", row.alias("l")).alias("a")
    right = left_over.select("token", row.alias("r")).alias("b")
    # A pair is taken at the first shingle it shares, not again at each later one.  All it has in common
    # comes from there on, so enough shingles have to be left in both sets.
    left_in_both = F.least(F.col("l.size") - F.col("l.place"), F.col("r.size") - F.col("r.place"))
    open_pair = (
        (~F.col("r.outside") | (F.col("l.id") < F.col("r.id")))
        & (F.col("l.group") != F.col("r.group"))
        & (left_in_both >= _least_in_common(percent))
        & ~F.arrays_overlap("l.earlier", "r.earlier")
    )
    rest = (
        left.join(right, (F.col("a.token") == F.col("b.token")) & open_pair)
        .select(F.least("l.id", "r.id").alias("left"), F.greatest("l.id", "r.id").alias("right"))
        .distinct()
    )
    found = similar_pairs(documents, staged(rest, "open-pairs"), briefs, percent)
    joined = _grouped(found.unionByName(_as_pairs(groups)))

    members = about.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
    return (
        members.join(leaders, "digest", "left")
        .join(joined, "id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their group of near copies, at four fifths of five-word shingles in common."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
