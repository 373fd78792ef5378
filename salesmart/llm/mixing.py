"""Mixing document sources at tempered weights.

A source's weight is its share of tokens raised to an exponent between 0
(all sources alike) and 1 (as they come).  The exponent is bisected to the
largest that reaches a target entropy, so sources that are balanced already
stay as they are.  The mixture's budget is the smallest that uses every document, so
large sources are read once and small ones again and again, each up to a limit
of passes.

Each source is dealt into blocks by hash.  Every pass over a source is a new
permutation of its blocks, and the last, partial pass takes blocks until the
source's budget is met.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.staging import read_table, staged

BLOCKS = 1024
BISECTIONS = 30
MAX_EPOCHS = 1.5
# Share of the greatest possible entropy that weights reach, before passes are limited.
ENTROPY = 0.95


def _unit(*parts: Column | str | int) -> Column:
    """A repeatable number from 0 to below 1 for each combination of values."""
    columns = [F.lit(part) if isinstance(part, int) else part for part in parts]
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / F.lit(float(1 << 40))


def tempered_exponent(sources: DataFrame, entropy: float) -> float:
    """The largest exponent at which the weights of `sources` (`tokens`, one row each) reach `entropy`.

    `entropy` is a share of the greatest possible one.
    """
    largest, count = sources.agg(F.max("tokens"), F.count("*")).first()
    if not count or count == 1:
        return 1.0

    def reached(exponent: float) -> bool:
        weight = F.pow(F.col("tokens") / largest, F.lit(exponent))
        total, weighted = sources.agg(F.sum(weight), F.sum(weight * F.ln(weight))).first()
        return math.log(total) - weighted / total >= entropy * math.log(count)

    if reached(1.0):
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        low, high = (middle, high) if reached(middle) else (low, middle)
    return low


def mix_sources(
    documents: DataFrame,
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
    max_epochs: float | None = None,
    entropy: float | None = None,
    seed: int = 17,
) -> DataFrame:
    """`documents` repeated to their sources' weights, with `epoch` and `mix_position`.

    Sorted by `mix_position` (0 to below 1), any stretch of the result holds
    the sources at about their weights.  Every row occurs at least once.  A
    source's tokens are counted as its words, at least one for each row; rows
    with a NULL source form a source.  Repeated rows are mixed as they are.
    Columns named `epoch` or `mix_position` are replaced.

    Weights reach `entropy`, 0.95 unless given, except where a source would be
    read more than `max_epochs` times for that.  This limit is 1.5 if neither is
    given.  It holds for each source by itself, so a tiny source does not keep
    the others at their raw shares.
    """
    if entropy is None:
        max_epochs, entropy = max_epochs or MAX_EPOCHS, ENTROPY
    words = F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)), F.lit(1))
    block = F.floor(_unit(F.col(key), seed) * BLOCKS)
    blocks = staged(
        documents.select(F.col(source).alias("source"), block.alias("block"), words.alias("words"))
        .groupBy("source", "block")
        .agg(F.sum("words").alias("tokens")),
        "source-blocks",
    )
    sources = staged(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    exponent = tempered_exponent(sources, entropy)
    largest = sources.agg(F.max("tokens")).first()[0] or 1
    wanted = F.pow(F.lit(largest) / F.col("tokens"), F.lit(1 - exponent))
    passes = sources.select(F.col("source").alias("of"), F.least(wanted, F.lit(max_epochs)).alias("passes"))
    # The last pass takes blocks in its own order while that brings the source closer to its budget.
    order = Window.partitionBy("source").orderBy(_unit(F.col("block"), F.floor("passes"), seed), "block")
    taken = F.sum("tokens").over(order) - F.col("tokens") / 2
    whole = Window.partitionBy("source")
    plan = staged(
        blocks.join(passes, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("budget", F.sum("tokens").over(whole) * (F.col("passes") - F.floor("passes")))
        .withColumn("again", taken <= F.col("budget"))
        .groupBy("source", "passes")
        .agg(F.collect_list(F.when(F.col("again"), F.col("block"))).alias("again")),
        "mixing-plan",
    ).select(F.struct("source", "passes", "again").alias("_plan"))

    full = F.floor("_plan.passes").cast("int")
    last = full - 1 + F.array_contains("_plan.again", block).cast("int")
    share = F.when(F.col("_epoch") < full, 1.0).otherwise(F.col("_plan.passes") - full)
    place = _unit(block, F.col("_epoch"), seed) + _unit(F.col(key), F.col("_epoch"), seed) / BLOCKS
    position = (F.col("_epoch") + F.pmod(place, F.lit(1.0)) * share) / F.col("_plan.passes")
    return (
        documents.join(plan, F.col(source).eqNullSafe(F.col("_plan.source")))
        .withColumn("_epoch", F.explode(F.sequence(F.lit(0), last)))
        .withColumns({"epoch": F.col("_epoch"), "mix_position": position})
        .drop("_plan", "_epoch")
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, small sources repeated up to one and a half times."""
    return mix_sources(read_table(spark, sf_dir, "documents"))
