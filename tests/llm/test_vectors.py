"""Vector operators against comparisons of all pairs."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import near_vectors as near_vectors_module
from salesmart.llm import top_scores as top_scores_module
from salesmart.llm.near_vectors import near_vectors
from salesmart.llm.top_scores import top_scores

SCHEMA = "vec_id long, embedding array<float>, copies int, id string"
NAN = float("nan")
ODD = [None, [], [0.0] * 16, [1.0, None] + [0.0] * 14, [NAN] * 16, [float("inf")] * 16]


def made_up(seed, groups=60, width=16):
    """Groups of near copies and exact copies around random centers, and vectors that take no part."""
    random = np.random.default_rng(seed)
    rows = []
    for _ in range(groups):
        center = random.normal(size=width)
        spread = random.choice([0.02, 0.08, 0.12])
        rows += [(center + random.normal(size=width) * spread).astype(np.float32).tolist() for _ in range(random.integers(1, 30))]
    rows += [rows[0]] * 300 + ODD
    return list(zip(random.permutation(len(rows)).tolist(), rows))


def usable(vector):
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


def table(spark, rows):
    return spark.createDataFrame([(*row, 7, "clash") for row in rows], SCHEMA)


def all_links(rows, cosine=0.95):
    group = {key: key for key, _ in rows}
    counts = dict.fromkeys(group, 0)
    good = [(key, np.array(v, float)) for key, v in rows if usable(v) and any(v)]
    ids = [key for key, _ in good]
    unit = np.array([v / np.sqrt(v @ v) for _, v in good])
    near = unit @ unit.T >= cosine
    for a in range(len(ids)):
        counts[ids[a]] = int(near[a].sum()) - 1
        for b in np.flatnonzero(near[a]):
            low, high = sorted((group[ids[a]], group[ids[b]]))
            if low != high:
                group = {key: low if value == high else value for key, value in group.items()}
    return sorted((key, counts[key], group[key], group[key] == key) for key in group)


def test_links_equal_all_pairs(spark):
    rows = made_up(3)
    assert sorted(tuple(row) for row in near_vectors(table(spark, rows)).collect()) == all_links(rows)


def test_links_across_blocks_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors_module, "SMALL_BLOCK", 100)
    rows = made_up(5)
    assert near_vectors_module.block_count(len(rows) - 300) > 5
    assert sorted(tuple(row) for row in near_vectors(table(spark, rows)).collect()) == all_links(rows)


def test_vectors_are_sent_a_bounded_number_of_times():
    blocks = [near_vectors_module.block_count(count) for count in (0, 5_000, 100_000, 1_000_000)]
    assert blocks == [1, 2, 16, 16]
    assert 4_000_000 / near_vectors_module.block_count(4_000_000) <= near_vectors_module.LARGE_BLOCK


@pytest.mark.parametrize("rows", [[], [(1, None)], [(4, [1.0, 2.0])], [(4, [1.0, 2.0]), (2, [1.0, 2.0]), (9, [2.0, 4.0])]])
def test_few_vectors(spark, rows):
    assert sorted(tuple(row) for row in near_vectors(table(spark, rows)).collect()) == all_links(rows)
    found = top_scores(table(spark, rows), F.col("vec_id") == 4).orderBy("rank").collect()
    assert [tuple(row) for row in found] == ([(4, 1, 9, 655360), (4, 2, 2, 327680)] if len(rows) > 1 else [])


def test_top_scores_equal_all_pairs(spark):
    rows = made_up(4, groups=200)
    good = sorted((key, np.floor(np.array(v, float) * 256).astype(int)) for key, v in rows if usable(v))
    expected = []
    for key, query in good:
        if key % 7 == 0:
            scores = sorted((-int(query @ other), name) for name, other in good if name != key)[:5]
            expected += [(key, rank, name, -score) for rank, (score, name) in enumerate(scores, 1)]
    found = top_scores(table(spark, rows), F.col("vec_id") % 7 == 0).collect()
    assert sorted(tuple(row) for row in found) == expected


def test_most_node_pairs_of_clustered_vectors_are_skipped(monkeypatch):
    random = np.random.default_rng(6)
    centers = random.normal(size=(64, 32))
    points = (np.repeat(centers, 256, 0) + random.normal(size=(64 * 256, 32)) * 0.02) * 256 // 1
    ids, queries = np.arange(len(points)), points[::50]
    compared = []
    improve = top_scores_module._improve
    monkeypatch.setattr(top_scores_module, "_improve", lambda *given: (compared.append(len(given[4]) * len(given[7])), improve(*given)))
    scores, found = top_scores_module.best_scores(queries, ids[::50], points, ids, 5)
    assert sum(compared) < 0.2 * len(queries) * len(points)
    for at in range(0, len(queries), 20):
        others = queries[at] @ points.T
        others[at * 50] = -np.inf
        order = np.lexsort((ids, -others))[:5]
        assert found[at].tolist() == ids[order].tolist() and scores[at].tolist() == others[order].tolist()


def test_full_blocks_take_little_memory():
    random = np.random.default_rng(7)
    points = np.floor(random.normal(size=(top_scores_module.CANDIDATES_PER_BLOCK, 64)) * 32)
    queries = points[: top_scores_module.QUERIES_PER_BLOCK]
    ids = np.arange(len(points))
    tracemalloc.start()
    try:
        top_scores_module.best_scores(queries, ids[: len(queries)], points, ids, 5)
        assert tracemalloc.get_traced_memory()[1] < 100_000_000
    finally:
        tracemalloc.stop()
