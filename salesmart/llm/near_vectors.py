"""Near-duplicate vectors by an epsilon grid order join.

For vectors of length one a least cosine is a greatest distance, epsilon.
Vectors are sorted by the epsilon-wide grid cells they lie in, on the leading
principal dimensions first, and cut into blocks along that sequence.  Distance
on some dimensions never exceeds the whole distance, so blocks whose boxes on
the principal dimensions are further apart than epsilon cannot hold a pair.
The other blocks are joined, and halved again and again, leaving out distant
intervals, before vectors are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.staging import read_table, staged
from salesmart.llm.vectors import is_finite_vector, matrix
from salesmart.operators.components import linked_components

LEADING_DIMENSIONS = 8
LEAF = 256
BLOCKS = 16
SMALL_BLOCK, LARGE_BLOCK = 1 << 12, 1 << 16


def block_count(vectors: int) -> int:
    """How many blocks to cut `vectors` into.

    Each block may be sent to every other one, so their number is what the data
    sent is a multiple of.  It stays the same until blocks of `LARGE_BLOCK`
    vectors, two of which a task can hold, are full.
    """
    return max(min(1 + vectors // SMALL_BLOCK, BLOCKS), math.ceil(vectors / LARGE_BLOCK))


def linked_in_blocks(left: dict, right: dict, same: bool, cosine: float, epsilon: float) -> tuple:
    """Links between the rows of two blocks: weight of partners per row, and a spanning set of links.

    A block is a dict of `unit` (rows of length one), `place` (their leading
    dimensions) and `copies`.  Rows of the right block are numbered after
    those of the left.
    """
    shift = 0 if same else len(left["unit"])
    weights = np.zeros(shift + len(right["unit"]), np.int64)
    links = []

    def apart(a: slice, b: slice) -> bool:
        x, y = left["place"][a], right["place"][b]
        gap = np.maximum(np.maximum(x.min(0) - y.max(0), y.min(0) - x.max(0)), 0)
        return float(gap @ gap) > epsilon * epsilon

    def join(a: slice, b: slice) -> None:
        if (same and a.start >= b.stop) or apart(a, b):
            return
        if max(a.stop - a.start, b.stop - b.start) > LEAF:
            halves = [(slice(s.start, (s.start + s.stop) // 2), slice((s.start + s.stop) // 2, s.stop)) for s in (a, b)]
            if a.stop - a.start >= b.stop - b.start:
                join(halves[0][0], b), join(halves[0][1], b)
            else:
                join(a, halves[1][0]), join(a, halves[1][1])
            return
        near = left["unit"][a] @ right["unit"][b].T >= cosine
        if same:
            near &= np.arange(a.start, a.stop)[:, None] < np.arange(b.start, b.stop)
        if near.any():
            weights[a] += near @ right["copies"][b]
            weights[shift + b.start : shift + b.stop] += near.T @ left["copies"][a]
            rows, columns = np.nonzero(near)
            links.append(spanning(np.stack([rows + a.start, columns + b.start + shift])))

    join(slice(0, len(left["unit"])), slice(0, len(right["unit"])))
    return weights, spanning(np.concatenate(links, axis=1)) if links else np.zeros((2, 0), np.int64)


def spanning(links: np.ndarray) -> np.ndarray:
    """Links that connect the same rows, each row to the smallest of its component."""
    rows, ends = np.unique(links, return_inverse=True)
    ends = ends.reshape(2, -1)
    least = np.arange(len(rows))
    while True:
        low = np.minimum(least[ends[0]], least[ends[1]])
        moved = least.copy()
        for end in ends:
            np.minimum.at(moved, least[end], low)
            np.minimum.at(moved, end, low)
        moved = moved[moved]
        if (moved == least).all():
            return np.stack([rows[least], rows])[:, rows[least] != rows]
        least = moved


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """`vec_id, n_links, component_id, kept` for every row of `vectors`.

    Two vectors are linked when their cosine, in double precision, is at
    least `cosine`; `n_links` counts a vector's links and `component_id` is
    the smallest key that links reach.  One vector of each component is
    `kept`.  Vectors that are NULL, empty, zero or hold NULL or non-finite
    components are linked with nothing.  Shorter vectors count as filled up
    with zeros.  Equal vectors are compared once, however many there are.
    """
    epsilon = math.sqrt(2 - 2 * cosine) + 1e-9
    given = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    usable = F.when(is_finite_vector(F.col("vector")), norm).alias("norm")
    rows = given.select("id", "vector", usable).withColumn("taken", F.coalesce(F.col("norm") > 0, F.lit(False)))
    points = staged(
        rows.where("taken and id is not null")
        .groupBy("vector")
        .agg(F.min("id").alias("point"), F.count("*").alias("copies"), F.first("norm").alias("norm")),
        "distinct-vectors",
    )
    width, count = points.agg(F.max(F.size("vector")), F.count("*")).first()
    width = width or 1
    scaled = F.transform("vector", lambda x: x.cast("double") / F.col("norm"))
    filled = F.concat(scaled, F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    unit = points.select("point", "copies", "vector", "norm", filled.alias("unit"))
    if count > 1:
        features = unit.withColumn("features", array_to_vector("unit"))
        leading = PCA(k=min(LEADING_DIMENSIONS, width), inputCol="features", outputCol="leading").fit(features)
        placed = leading.transform(features).withColumn("place", vector_to_array("leading"))
    else:
        placed = unit.withColumn("place", F.array(F.lit(0.0)))
    cells = F.transform("place", lambda x: F.floor(x / epsilon))
    # Vectors travel as they were given, which may be half as wide as at length one.
    in_order = (
        placed.select("point", "copies", "vector", "norm", "place", cells.alias("cells"))
        .repartitionByRange(block_count(count), "cells", "point")
        .sortWithinPartitions("cells", "point")
    )
    numbered = in_order.withColumns({"position": F.monotonically_increasing_id(), "block": F.spark_partition_id()})
    blocks = staged(numbered.drop("cells"), "grid-order")

    pairs = _block_pairs(blocks, epsilon)
    sides = blocks.join(
        pairs.select("pair", F.explode(F.array_distinct(F.array("left", "right"))).alias("block")), "block"
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        number = group["block"].to_numpy()
        parts = [group.filter(pa.array(number == one)) for one in np.unique(number)]
        sides = [
            {
                "unit": matrix(part["vector"], width) / part["norm"].to_numpy()[:, None],
                "place": matrix(part["place"], len(part["place"][0])),
                "copies": part["copies"].to_numpy(),
            }
            for part in parts
        ]
        weights, links = linked_in_blocks(sides[0], sides[-1], len(sides) == 1, cosine, epsilon)
        points = np.concatenate([part["point"].to_numpy() for part in parts])
        some = np.flatnonzero(weights)
        to = points.copy()
        to[links[1]] = points[links[0]]
        return pa.table({"point": points[some], "weight": weights[some], "to": to[some]})

    found = staged(
        sides.groupBy("pair").applyInArrow(compare, "point long, weight long, to long"), "vector-links"
    )
    links = found.select("point", F.col("to").alias("link")).union(found.select("to", "to")).distinct()
    groups = linked_components(links, links.select("point"), "point")
    partners = found.groupBy("point").agg(F.sum("weight").alias("partners"))
    known = (
        points.select("vector", "point", "copies")
        .join(partners, "point", "left")
        .join(groups, "point", "left")
        .select(F.col("vector").alias("of"), "point", "copies", "partners", "component")
    )
    component = F.coalesce("component", "point", "id")
    return rows.join(known, F.col("taken") & (F.col("vector") == F.col("of")), "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("partners", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def _block_pairs(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Blocks that may hold a pair: `pair, left, right`, with left not after right.

    Blocks meet through the grid cells they cover on the first dimension and
    stay if their boxes are within epsilon on all leading dimensions.
    """
    sizes = blocks.select(F.size("place").alias("n")).first()
    dimensions = range(sizes["n"] if sizes else 1)
    boxes = staged(
        blocks.groupBy("block").agg(
            F.array(*[F.min(F.col("place")[n]) for n in dimensions]).alias("low"),
            F.array(*[F.max(F.col("place")[n]) for n in dimensions]).alias("high"),
        ),
        "block-boxes",
    )
    cell = lambda bound, n: F.floor(F.col(bound)[0] / epsilon) + n
    left = boxes.select(F.struct("*").alias("l"), F.explode(F.sequence(cell("low", -1), cell("high", 1))).alias("cell"))
    right = boxes.select(F.struct("*").alias("r"), F.explode(F.sequence(cell("low", 0), cell("high", 0))).alias("cell"))
    gaps = [
        F.greatest(F.col("l.low")[n] - F.col("r.high")[n], F.col("r.low")[n] - F.col("l.high")[n], F.lit(0.0))
        for n in dimensions
    ]
    distance = sum((gap * gap for gap in gaps), F.lit(0.0))
    near = left.join(right, "cell").where((F.col("l.block") <= F.col("r.block")) & (distance <= epsilon * epsilon))
    return near.select(F.col("l.block").alias("left"), F.col("r.block").alias("right")).distinct().withColumn(
        "pair", F.struct("left", "right")
    )


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings with their near duplicates, at a cosine of 0.95 or more."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))
