"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

Most entries are far from most parts.  Space is divided into coarse cells, and
the first part met in a cell decides which entries can be nearest anywhere in
it: those whose least distance to the cell is not above the greatest distance
of some other entry.  That short list is remembered, and the parts of the cell
are compared with its entries only.  Everything is done in whole numbers, so
codes do not depend on how rows are dealt over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.staging import read_table, staged
from salesmart.llm.vectors import is_finite_vector, matrix

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Cells remembered for each part position before a task starts anew.
CELLS = 50_000
# Components of vectors that are coded together, which bounds the memory of a step.
VALUES_AT_ONCE = 1 << 18


class CellSearch:
    """Finds the nearest of some entries, ties to the lower index."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.side = max(int(entries.std() / 2), 1) if entries.size else 1
        self.cells: dict[bytes, np.ndarray] = {}

    def _remember(self, cells: np.ndarray, names: list[bytes]) -> None:
        """Keeps the entries that can be nearest somewhere in each of the given cells."""
        low = cells[:, None, :] * self.side
        high = low + self.side - 1
        least = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        most = np.maximum(np.abs(self.entries - low), np.abs(self.entries - high))
        near = (least**2).sum(2) <= (most**2).sum(2).min(1)[:, None]
        if len(self.cells) + len(names) > CELLS:
            self.cells.clear()
        self.cells.update(zip(names, (np.flatnonzero(row) for row in near)))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each point's nearest entry, and the squared distance to it."""
        cells = np.ascontiguousarray(points // self.side)
        keys = cells.view(np.dtype((np.void, cells.itemsize * cells.shape[1]))).ravel()
        _, first, cell = np.unique(keys, return_index=True, return_inverse=True)
        names = [key.tobytes() for key in keys[first]]
        known = [self.cells.get(name) for name in names]
        if new := [at for at, entries in enumerate(known) if entries is None]:
            self._remember(cells[first[new]], [names[at] for at in new])
            for at in new:
                known[at] = self.cells[names[at]]
        # Each point once for every entry of its cell.
        lengths = np.array([len(entries) for entries in known])
        starts = np.cumsum(lengths) - lengths
        counts = lengths[cell]
        ends = np.cumsum(counts)
        place = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
        entry = np.concatenate(known)[np.repeat(starts[cell], counts) + place]
        distance = ((np.repeat(points, counts, 0) - self.entries[entry]) ** 2).sum(1)
        best = np.minimum.reduceat(distance * len(self.entries) + entry, ends - counts)
        return best % len(self.entries), best // len(self.entries)


class Codebooks:
    """One list of entries for each part position: an array of parts, entries and components."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def _coded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Batches in slices of bounded size, with their vectors in parts, the codes and the errors of these."""
        parts, _, length = self.entries.shape
        searches = [CellSearch(entries) for entries in self.entries]
        rows = max(VALUES_AT_ONCE // (parts * length), 1)
        for batch in batches:
            for start in range(0, len(batch), rows):
                some = batch.slice(start, rows)
                vectors = matrix(some["vector"], parts * length).astype(np.int64).reshape(-1, parts, length)
                # The greatest squared distance, with an entry's index behind it, has to fit 63 bits.
                furthest = float(max(np.abs(vectors).max(), np.abs(self.entries).max())) * 2
                if furthest**2 * length * self.entries.shape[1] >= 2.0**63:
                    raise ValueError("components are too large for exact distances")
                found = [search.nearest(np.ascontiguousarray(vectors[:, at])) for at, search in enumerate(searches)]
                yield some, vectors, *(np.stack(values, 1) for values in zip(*found))

    def refined(self, whole: DataFrame) -> Codebooks:
        """Codebooks whose entries are the means of the parts they are nearest to, rounded down.

        Entries that are nearest to nothing stay.
        """

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(self.entries), np.zeros(self.entries.shape[:2], np.int64)
            for _, vectors, codes, _ in self._coded(batches):
                for part, code in enumerate(codes.T):
                    np.add.at(sums[part], code, vectors[:, part])
                    counts[part] += np.bincount(code, minlength=len(counts[part]))
            used = np.flatnonzero(counts)
            lists = pa.array(sums.reshape(len(counts.ravel()), -1)[used].tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts.ravel()[used]), lists], ["entry", "count", "sums"])

        # One row for each component of the codebooks, however many vectors there are.
        means = (
            whole.select("vector")
            .mapInArrow(add_up, "entry long, count long, sums array<long>")
            .select("entry", "count", F.posexplode("sums"))
            .groupBy("entry", "pos")
            .agg(F.sum("col").alias("sum"), F.sum("count").alias("count"))
            .toArrow()
        )
        entries = self.entries.copy()
        flat = entries.reshape(-1, entries.shape[2])
        entry, place, total, count = (means[name].to_numpy() for name in ("entry", "pos", "sum", "count"))
        flat[entry, place] = total // count
        return Codebooks(entries)

    def coded(self, whole: DataFrame) -> DataFrame:
        """`whole` with `code`, two hex digits for each part, and `error`, the sum of squared distances."""
        kept = [name for name in whole.columns if name != "vector"]
        schema = whole.select(*kept).withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}).schema

        def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for some, _, codes, errors in self._coded(batches):
                texts = [row.tobytes().hex() for row in codes.astype(np.uint8)]
                columns = [*(some[name] for name in kept), pa.array(texts), pa.array(errors.sum(1))]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "code", "error"])

        return whole.mapInArrow(code, schema)


def fitted_codebooks(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for `whole` (`vec_id`, `vector` of whole numbers), learned from all of it.

    They start as the parts of the vectors with the smallest ids, at most 256
    entries, and are refined `rounds` times.  Vectors that do not divide into
    equal parts, or are shorter than others, count as filled up with zeros.
    """
    first = whole.orderBy("vec_id", "vector").select("vector").limit(entries).toArrow()
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    length = max(-(-width // parts), 1)
    start = matrix(first["vector"], parts * length).astype(np.int64).reshape(-1, parts, length)
    books = Codebooks(np.ascontiguousarray(start.transpose(1, 0, 2)))
    for _ in range(rounds if first.num_rows else 0):
        books = books.refined(whole)
    return books


def compressed_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> tuple[DataFrame, Codebooks]:
    """`vec_id, label, code, error` for each vector, and the codebooks to read the codes with.

    Components are taken as whole numbers of 1/256, rounded down.  NULL and
    empty vectors, and those with NULL or non-finite components, are left out.
    Rows that repeat an id are coded one by one.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * 256))
    usable = vectors.where(is_finite_vector(F.col(vector)))
    taken = staged(
        usable.select(F.col(key).alias("vec_id"), F.col(label).alias("label"), whole.alias("vector")), "whole-vectors"
    )
    books = fitted_codebooks(taken)
    return books.coded(taken), books


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code of every embedding, its error, and the error of all embeddings with its label."""
    coded, books = compressed_vectors(read_table(spark, sf_dir, "embeddings"))
    coded = staged(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
