"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, secrets
are masked, small sources are repeated and the result is packed.  Every stage
reads what the one before it wrote.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.mixing import mix_sources
from salesmart.llm.packing import pack_documents
from salesmart.llm.secrets import mask_secrets
from salesmart.llm.similar_documents import similar_documents
from salesmart.llm.staging import read_table, staged
from salesmart.llm.toxicity import fitted_model
from salesmart.llm.word_encoder import default_vocabulary


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def using(*columns: str) -> Callable[[Stage], Stage]:
    """Runs a stage that works on `columns` and keeps all others as they are, whatever their names.

    The others are numbered while the stage runs, so that none of them is
    taken for a column that the stage adds for itself.
    """

    def decorate(stage: Stage) -> Stage:
        @functools.wraps(stage)
        def renamed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
            names = [name if name in columns else f"column_{place}" for place, name in enumerate(docs.columns)]
            return stage(spark, docs.toDF(*names), sf_dir).toDF(*docs.columns)

        return renamed

    return decorate


@using("doc_id", "text")
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic; `labels` in `sf_dir` teach the difference.

    NULL and empty texts are scored like any other.
    """
    return fitted_model(spark, docs, sf_dir).score(docs).where("predicted = 0").select(*docs.columns)


@using("doc_id", "text")
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id, and all documents without near copies.

    Ids may be missing or repeat, so rows are compared under numbers of their
    own.  Documents without words are copies only if they share their id or
    have none.
    """
    numbered = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = similar_documents(numbered, key="_row").withColumnRenamed("doc_id", "_row")
    wordless = F.col("n_shingles") == 0
    first = (
        numbered.select("_row", "doc_id")
        .join(groups, "_row")
        .groupBy(wordless, F.when(wordless, F.col("doc_id")), F.when(~wordless, F.col("component_id")))
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")).alias("first"))
        .select("first._row")
    )
    copies = staged(numbered.select("_row").join(first, "_row", "left_anti"), "near-copies")
    return numbered.join(copies, "_row", "left_anti").select(*docs.columns)


@using("text", "n_chars")
def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked and `n_chars` as it is after that.

    NULL and empty texts stay as they are; `n_chars` is NULL for a NULL text.
    """
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


@using("doc_id", "text", "source")
def repeat_small_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources up to one and a half times, in mixed order.

    NULL and empty texts count as one word; documents without a source form one.
    """
    return mix_sources(docs).orderBy("mix_position").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in sequences of at most 2048 tokens, in the order of the written table.

    A NULL or empty text is one piece that holds the end token alone.
    """
    # Written files are numbered in order, and a large one is read in blocks.
    file = F.regexp_extract(F.input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast("long")
    part = F.shiftleft(F.coalesce(file, F.lit(0)), 40) + F.greatest(F.input_file_block_start(), F.lit(0))
    return pack_documents(docs, default_vocabulary(), part=part)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("source mixing", repeat_small_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Takes the documents in `sf_dir` through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
