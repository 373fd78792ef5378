"""The corpus pipeline stage by stage."""

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm.mixing import mix_sources
from salesmart.llm.staging import read_table, staged


def test_stages_keep_columns_and_clean_documents(spark, odd):
    docs = read_table(spark, odd, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, odd), "test-stage")
        after = docs.count()
        assert docs.columns == columns, name
        assert 0.7 * before < after < 1.5 * before, name
        before = after
    pieces = corpus_pipeline.pack(spark, docs, odd)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_other_columns_keep_their_values_whatever_their_names(spark, odd):
    names = ["_row", "_plan", "_epoch", "epoch", "mix_position", "secret_spans", "_found", "score", "predicted", "a.b"]
    docs = read_table(spark, odd, "documents").where("doc_id is not null")
    docs = staged(docs.select("*", *[F.concat("doc_id", F.lit(name)).alias(name) for name in names]), "test-names")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = staged(stage(spark, docs, odd), "test-stage")
        assert docs.columns == columns, name
    changed = [~F.col(f"`{name}`").eqNullSafe(F.concat("doc_id", F.lit(name))) for name in names]
    assert docs.count() and docs.where(functools.reduce(Column.__or__, changed)).isEmpty()
    assert corpus_pipeline.pack(spark, docs, odd).count() >= docs.count()


def test_an_empty_table_passes_through(spark, odd):
    docs = read_table(spark, odd, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, odd), "test-empty")
        assert docs.count() == 0


def test_one_row_of_each_group_of_copies_stays(spark):
    # Made-up rows: delivered twice, without an id, with one id for two texts, and without words.
    rows = [(2, "a b c d e f"), (2, "a b c d e f"), (1, "A b c d e f"), (None, "a b c d e f")]
    rows += [(None, "only here and without id"), (None, "only here and without id"), (3, "one text of the id"), (3, "another")]
    rows += [(4, ""), (4, ""), (5, None), (None, " "), (None, " ")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    expected = [(1, "A b c d e f"), (None, "only here and without id"), (3, "one text of the id"), (3, "another")]
    expected += [(4, ""), (5, None), (None, " ")]
    assert sorted(map(tuple, kept), key=str) == sorted(expected, key=str)


def test_sequences_follow_the_mixed_order(spark):
    rows = [(n, "ab"[n % 5 == 0], "one two three") for n in range(3000)]
    docs = staged(spark.createDataFrame(rows, "doc_id long, source string, text string"), "test-documents")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = staged(corpus_pipeline.repeat_small_sources(spark, docs, ""), "test-mixed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(mixed.inputFiles()) > 1
    packed = corpus_pipeline.pack(spark, mixed, "").orderBy("sequence_id", "offset").collect()
    assert [row.doc_id for row in packed] == [row.doc_id for row in mix_sources(docs).orderBy("mix_position").collect()]
