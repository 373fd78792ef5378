"""Groups of similar documents against a comparison of all pairs."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from salesmart.llm import shingles
from salesmart.llm import similar_documents as similar
from salesmart.llm.shingles import shingle_sets
from salesmart.llm.similar_documents import similar_documents

SCHEMA = "doc_id long, text string, id string, size int"


def plain_set(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}


def brute_force(rows):
    sets = {key: plain_set(text) for key, text in rows}
    group = {key: key for key in sets}
    keys = sorted(sets)
    for n, a in enumerate(keys):
        for b in keys[n + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((group[a], group[b]))
                group = {key: low if value == high else value for key, value in group.items()}
    return sorted((key, len(sets[key]), group[key]) for key in keys)


def check(spark, rows):
    documents = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA)
    found = similar_documents(documents).collect()
    assert sorted(tuple(row) for row in found) == brute_force(rows)


def near_copies(seed):
    """Made-up texts: chains of edited copies, a passage that many share, and short and empty ones."""
    pick = random.Random(seed)
    word = lambda: f"w{pick.randrange(4000)}É"
    passage = [word() for _ in range(60)]
    texts = [None, "", " \t\n", "one", "ONE", "one two three four", "a b c d e f", "x " * 5000, "x " * 4000]
    for _ in range(12):
        base = [word() for _ in range(pick.choice([6, 30, 120, 400]))]
        for _ in range(pick.choice([1, 2, 12])):
            texts.append(" ".join(base))
            for _ in range(1 + len(base) // 60):
                base[pick.randrange(len(base))] = word()
            if pick.random() < 0.3:
                base = base + [word() for _ in range(len(base) // 12)]
    texts += [" ".join([word() for _ in range(20)] + passage) for _ in range(40)]
    texts += [" ".join(passage[: 50 + n]) for n in range(10)]
    pick.shuffle(texts)
    return list(zip(pick.sample(range(10_000), len(texts)), texts))


def test_groups_equal_all_pairs(spark):
    check(spark, near_copies(1))
    check(spark, near_copies(2))


def test_a_large_group_of_near_copies_takes_few_comparisons(spark, monkeypatch):
    pick = random.Random(4)
    base = [f"w{n}" for n in range(200)]
    rows = []
    # Made-up copies of one text, the first of them changed most.
    for key in range(600):
        words = list(base)
        for place in pick.sample(range(200), 4 if key < 200 else pick.randrange(4)):
            words[place] = f"new{pick.randrange(40)}"
        rows.append((key, " ".join(words)))
    compared = []

    def counted(documents, pairs, *more, compare=similar.similar_pairs):
        compared.append(pairs.count())
        return compare(documents, pairs, *more)

    monkeypatch.setattr(similar, "similar_pairs", counted)
    check(spark, rows)
    assert sum(compared) < 10 * len(rows)


def test_sets_equal_plain_sets(spark, odd):
    texts = [row.text for row in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    assert [len(one) for one in shingle_sets(texts)] == [len(plain_set(text)) for text in texts]


def test_odd_tables(spark):
    rows = [(None, "a b c d e f g"), (5, "a b c d e f g"), (5, "a b c d e f g"), (None, "z"), (7, None)]
    documents = spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    found = sorted((tuple(row) for row in similar_documents(documents).collect()), key=str)
    assert found == sorted([(None, 3, 5), (5, 3, 5), (5, 3, 5), (None, 1, None), (7, 0, 7)], key=str)
    assert similar_documents(documents.limit(0)).count() == 0


def test_pieces_of_long_texts_change_no_hash(monkeypatch):
    chance = np.random.default_rng(2)
    letters = np.array(list("ab É\n\t.Z"))
    texts = ["".join(chance.choice(letters, chance.integers(0, 90))) for _ in range(200)] + ["x" * 100, "x" * 99 + " y", None]
    whole = [found.tolist() for found in shingles.shingle_sets(texts)]
    monkeypatch.setattr(shingles, "BYTES_AT_ONCE", 16)
    assert [found.tolist() for found in shingles.shingle_sets(texts)] == whole


def test_a_very_long_text_takes_little_memory():
    text = " ".join(map(str, range(2_700_000)))
    assert len(text) > 20_000_000
    tracemalloc.start()
    try:
        (found,) = shingles.shingle_sets([text])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == 2_700_000 - 4 and peak < 150_000_000


def test_counting_shingles_takes_bounded_memory_however_many_words_a_batch_has(monkeypatch):
    monkeypatch.setattr(similar, "SHINGLES_COUNTED_AT_ONCE", 1 << 17)
    # Made-up texts of numbered words; each text comes twice.
    texts = [" ".join(str(word) for word in range(n * 2500, n * 2500 + 2500)) for n in range(400)]
    batch = pa.RecordBatch.from_pydict({"text": [text for text in texts for _ in range(2)]})
    found = 0
    tracemalloc.start()
    for counted in similar.repeated_shingles(iter([batch])):
        found += len(counted)
        assert counted.column("count").unique().to_pylist() == [2]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # A text whose copy lies in the next stretch is missed.
    assert 390 * 2496 <= found <= 400 * 2496
    # Counting the whole batch at once takes 57 MB.
    assert peak < 20_000_000
