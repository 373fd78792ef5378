"""Mixture weights on small made-up sources."""

import math
from collections import Counter

from salesmart.llm.mixing import mix_sources

SCHEMA = "doc_id long, source string, text string, epoch int"


def test_small_sources_repeat_up_to_the_limit(spark):
    sizes = {"large": 6000, "middle": 2000, "small": 600, None: 600}
    rows = [(n, source, "two words", 9) for source, size in sizes.items() for n in range(size)]
    documents = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(documents, max_epochs=2.5).orderBy("mix_position").collect()
    counts = Counter(row.source for row in mixed)
    assert counts["large"] == 6000
    assert abs(counts["small"] / 600 - 2.5) < 0.02 and abs(counts[None] / 600 - 2.5) < 0.02
    assert 1 < counts["middle"] / 2000 < 2.5
    assert {(row.doc_id, row.source) for row in mixed} == {(n, source) for n, source, _, _ in rows}
    # Any stretch of the mixture holds the sources at their weights.
    for start in range(0, len(mixed) - 2000, 2000):
        stretch = Counter(row.source for row in mixed[start : start + 2000])
        assert abs(stretch["large"] / 2000 - counts["large"] / len(mixed)) < 0.06


def test_a_tiny_source_does_not_hold_back_others(spark):
    sizes = {"large": 20_000, "small": 2000, "tiny": 2}
    rows = [(n, source, "two words", 9) for source, size in sizes.items() for n in range(size)]
    counts = Counter(row.source for row in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect())
    assert counts["large"] == 20_000 and abs(counts["small"] / 2000 - 1.5) < 0.02 and 2 <= counts["tiny"] <= 4


def test_target_entropy(spark):
    documents = spark.createDataFrame([(n, "ab"[n % 10 == 0], "w", 0) for n in range(5000)], SCHEMA)
    counts = Counter(row.source for row in mix_sources(documents, entropy=1.0).collect())
    assert abs(counts["a"] - counts["b"]) < 100


def test_exponent_reaches_the_entropy_and_no_more(spark):
    documents = spark.createDataFrame([(n, "abbbcccccccccccc"[n % 16], "w", 0) for n in range(16_000)], SCHEMA)
    counts = Counter(row.source for row in mix_sources(documents, entropy=0.9).collect())
    shares = [count / sum(counts.values()) for count in counts.values()]
    assert abs(-sum(share * math.log(share) for share in shares) - 0.9 * math.log(3)) < 0.01


def test_balanced_sources_stay_as_they_are(spark):
    rows = [(n, "abc"[n % 3], "w", 0) for n in range(3000)] + [(n, "c", "w", 0) for n in range(300)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((row.doc_id, row.source) for row in mixed) == sorted(row[:2] for row in rows)


def test_odd_tables(spark):
    rows = [(1, None, None, 0), (1, None, None, 0), (None, "a", "", 0), (2, "a", "x " * 100_000, 0)]
    documents = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(row)[:2] for row in mix_sources(documents).collect()} == {row[:2] for row in rows}
    assert mix_sources(documents.limit(0)).count() == 0
    assert mix_sources(documents.where("doc_id = 1")).count() == 2
