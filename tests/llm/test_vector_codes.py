"""Vector codes against plain comparisons with every codebook entry."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from salesmart.llm.vector_codes import CellSearch, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code int, same string, vector string"


def expected(rows):
    usable = lambda vector: bool(vector) and all(x is not None and np.isfinite(x) for x in vector)
    kept = sorted((key, [int(np.floor(float(x) * 256)) for x in vector], label) for key, vector, label in rows if usable(vector))
    if not kept:
        return []
    length = len(kept[0][1]) // 16
    cut = lambda vector: [tuple(vector[at * length : (at + 1) * length]) for at in range(16)]
    vectors = [cut(vector) for _, vector, _ in kept]
    books = [[vector[part] for vector in vectors[:64]] for part in range(16)]

    def nearest(part, point):
        return min((sum((a - b) ** 2 for a, b in zip(entry, point)), at) for at, entry in enumerate(books[part]))

    for _ in range(2):
        codes = [[nearest(part, vector[part])[1] for part in range(16)] for vector in vectors]
        for part in range(16):
            for entry in range(len(books[part])):
                mine = [vector[part] for vector, code in zip(vectors, codes) if code[part] == entry]
                if mine:
                    books[part][entry] = tuple(sum(values) // len(mine) for values in zip(*mine))
    found = [[nearest(part, vector[part]) for part in range(16)] for vector in vectors]
    errors = [sum(distance for distance, _ in one) for one in found]
    by_label = Counter()
    for (_, _, label), error in zip(kept, errors):
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [
        (key, "".join(f"{at:02x}" for _, at in one), error, by_label[label], digest)
        for (key, _, label), one, error in zip(kept, found, errors)
    ]


def coded(spark, folder):
    return sorted(tuple(row) for row in vector_codes(spark, folder).collect())


def made_up():
    random = np.random.default_rng(5)
    rows = [(int(key), (random.normal(size=32) / 4).tolist(), int(key) % 3 or None) for key in random.permutation(400)]
    rows += [(500 + at, rows[0][1], 1) for at in range(50)]
    odd = [None, [], [None] * 32, [float("nan")] * 32, [float("inf")] * 32]
    return rows + [(900 + at, vector, 1) for at, vector in enumerate(odd)]


@pytest.mark.parametrize("rows", [[], [(3, None, 1)], made_up()[:5], made_up()], ids=["none", "unusable", "few", "many"])
def test_codes_equal_plain_comparisons(spark, tmp_path, rows):
    table = spark.createDataFrame([(*row, 1, "clash", "clash") for row in rows], SCHEMA)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert coded(spark, str(tmp_path)) == expected(rows)


def test_codes_of_a_whole_table(spark, odd):
    rows = [tuple(row) for row in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert coded(spark, odd) == sorted(expected(rows))


def test_cells_leave_few_entries_to_compare():
    random = np.random.default_rng(1)
    search = CellSearch((random.normal(size=(64, 4)) * 32).astype(np.int64))
    search.nearest((random.normal(size=(5000, 4)) * 32).astype(np.int64))
    assert np.mean([len(entries) for entries in search.cells.values()]) < 20
