"""Exact search for the highest inner products with cover trees on both sides.

Queries and candidates are dealt into blocks, and each pair of blocks is
searched by one task.  Both blocks get a tree whose nodes know a center and a
radius that covers everything below them.  A pair of nodes is passed over when
its best possible score is below the worst score that any of its queries
already holds.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.staging import read_table, staged
from salesmart.llm.vectors import is_finite_vector, matrix

CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096
# Rows of a leaf; two leaves are compared as one small matrix product.
LEAF = 256
# Queries lie much less densely than candidates, so few of them are near each other.
QUERY_LEAF = 16
# A node whose leaves would on average be wider than this share of it gains nothing from them, and stays whole.
SEPARATED = 0.6
MOST_CHILDREN = 16
# Whole numbers up to here are exact as doubles.
EXACT = 2.0**53


@dataclass
class Node:
    """Rows within `radius` of `center`, and the nodes they are divided into."""

    rows: np.ndarray
    center: np.ndarray
    radius: float
    length: float
    children: list[Node] = field(default_factory=list)
    # Mean radius of the leaves, weighted by rows.
    reach: float = field(init=False)

    def __post_init__(self):
        self.reach = self.radius


def cover_tree(
    points: np.ndarray, leaf: int = LEAF, rows: np.ndarray | None = None, center: np.ndarray | None = None
) -> Node:
    """A tree over `rows` of `points`, divided until a node has at most `leaf` rows or division does not separate them.

    The centers of the children are far apart: each is the row furthest from
    those before it.  Every row goes to its nearest center, and a child's radius
    is the distance of its furthest row.
    """
    rows = np.arange(len(points)) if rows is None else rows
    center = points[rows[0]] if center is None else center
    distance = np.sqrt(((points[rows] - center) ** 2).sum(1))
    node = Node(rows, center, float(distance.max()), float(np.sqrt(center @ center)))
    if len(rows) <= leaf or node.radius == 0:
        return node
    nearest = np.zeros(len(rows), np.int64)
    centers = [center]
    while len(centers) < MOST_CHILDREN and distance.max() > 0:
        centers.append(points[rows[distance.argmax()]])
        away = np.sqrt(((points[rows] - centers[-1]) ** 2).sum(1))
        nearest[away < distance] = len(centers) - 1
        distance = np.minimum(distance, away)
    members = [rows[nearest == child] for child in range(len(centers))]
    children = [cover_tree(points, leaf, some, middle) for some, middle in zip(members, centers) if len(some)]
    reach = sum(child.reach * len(child.rows) for child in children) / len(rows)
    if reach < SEPARATED * node.radius:
        node.children, node.reach = children, reach
    return node


def best_scores(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple:
    """The `k` best (scores, ids) of each query among `points`, other rows than itself; ties go to smaller ids.

    `ids` are in ascending order.

    Places that stay empty hold a score of minus infinity.
    """
    scores = np.full((len(queries), k), -np.inf)
    found = np.zeros((len(queries), k), np.int64)

    def bound(q: Node, p: Node) -> float:
        return float(q.center @ p.center) + q.length * p.radius + p.length * q.radius + q.radius * p.radius

    turn = count()
    start = (cover_tree(queries, QUERY_LEAF), cover_tree(points))
    waiting = [(-bound(*start), next(turn), *start)]
    while waiting:
        best, _, q, p = heapq.heappop(waiting)
        worst = scores[q.rows, -1].min()
        # A little room for the rounding of centers' distances.
        if -best + 1e-9 * (1 + abs(best)) < worst:
            continue
        if q.children or p.children:
            divide_query = q.children and (q.radius >= p.radius or not p.children)
            pairs = [(child, p) for child in q.children] if divide_query else [(q, child) for child in p.children]
            for pair in pairs:
                heapq.heappush(waiting, (-bound(*pair), next(turn), *pair))
            continue
        # A leaf that could not be divided can have any size.
        for first in range(0, len(p.rows), LEAF):
            _improve(scores, found, queries, query_ids, q.rows, points, ids, np.sort(p.rows[first : first + LEAF]), k)
    return scores, found


def _improve(scores, found, queries, query_ids, asked, points, ids, rows, k) -> None:
    """Enters the candidates `rows` into the best scores of the queries `asked`."""
    for first in range(0, len(asked), LEAF):
        some = asked[first : first + LEAF]
        new = queries[some] @ points[rows].T
        new[query_ids[some][:, None] == ids[rows]] = -np.inf
        better = (new >= scores[some, -1:]).any(1)
        some, new = some[better], new[better]
        top = np.argsort(-new, axis=1, kind="stable")[:, :k]
        all_scores = np.concatenate((scores[some], np.take_along_axis(new, top, 1)), axis=1)
        all_ids = np.concatenate((found[some], ids[rows][top]), axis=1)
        order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        scores[some] = np.take_along_axis(all_scores, order, 1)
        found[some] = np.take_along_axis(all_ids, order, 1)


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The `k` highest inner products of each query with all other rows: `query_id, rank, vec_id, score`.

    Components are taken as whole numbers of 1/256, rounded down.  Ties go to
    the smaller `vec_id`.  A query with fewer other rows gets all of them.
    NULL and empty vectors, and those with NULL or non-finite components, take
    no part, nor do rows without a key; shorter vectors count as filled up
    with zeros.  Rows that repeat a key are one row's other copies and are
    never matched with each other.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * 256))
    usable = vectors.where(is_finite_vector(F.col(vector)) & F.col(key).isNotNull())
    taken = staged(
        usable.select(F.col(key).cast("long").alias("id"), whole.alias("vector"), is_query.alias("asks")), "whole-vectors"
    )
    width, rows, asking = taken.agg(F.max(F.size("vector")), F.count("*"), F.count_if("asks")).first()
    block = lambda size, total: F.pmod(F.xxhash64("id"), F.lit(1 + total // size)).cast("int")
    query_blocks = 1 + asking // QUERIES_PER_BLOCK
    candidates = taken.select(
        "id",
        "vector",
        F.lit(False).alias("asks"),
        block(CANDIDATES_PER_BLOCK, rows).alias("candidates"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("queries"),
    )
    queries = taken.where("asks").select(
        "id",
        "vector",
        "asks",
        F.explode(F.sequence(F.lit(0), F.lit(rows // CANDIDATES_PER_BLOCK))).alias("candidates"),
        block(QUERIES_PER_BLOCK, asking).alias("queries"),
    )

    def search(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        asks = group["asks"].to_numpy()
        sides = [group.filter(pa.array(asks)), group.filter(pa.array(~asks))]
        asked, given = [matrix(side["vector"], width) for side in sides]
        asked_ids, given_ids = [side["id"].to_numpy() for side in sides]
        if not len(asked) or not len(given):
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        if np.abs(asked).sum(1).max() * np.abs(given).max() >= EXACT:
            raise ValueError("components are too large for exact scores")
        scores, found = best_scores(asked, asked_ids, given, given_ids, k)
        some = np.isfinite(scores)
        return pa.table(
            {
                "query_id": np.repeat(asked_ids, some.sum(1)),
                "vec_id": found[some],
                "score": scores[some].astype(np.int64),
            }
        )

    partial = (
        candidates.unionByName(queries)
        .groupBy("candidates", "queries")
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        partial.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def top_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all others."""
    return top_scores(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
