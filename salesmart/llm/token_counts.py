"""Token counts of whole documents against a context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.staging import read_table
from salesmart.llm.word_encoder import default_vocabulary, word_encoder


def token_count(vocabulary: str):
    """A column function giving the number of tokens of a text; 0 for NULL and empty texts."""

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = word_encoder(vocabulary)
        for batch in texts:
            yield pd.Series([len(encoder.encode(text)) // 4 for text in batch], dtype="int64")

    return count


def with_token_counts(
    documents: DataFrame, vocabulary: str, text: str = "text", limit: int = 2048
) -> DataFrame:
    """`documents` with `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens).

    Every row stays as it is, repeated ones too; columns of those three names
    are replaced.  One pass without a shuffle.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    return documents.withColumns(
        {"n_bytes": F.octet_length(body).cast("long"), "n_tokens": token_count(vocabulary)(body)}
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return with_token_counts(documents, default_vocabulary()).drop("text")
