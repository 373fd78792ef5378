"""Connected components of rows linked through shared values.

Rows are linked when they share a link value (an id, a normalised name).
Every row points to a row of its component with a key no larger than its own.
In each round a row looks at the rows its link values reach, and at what they
point to in turn.  The smallest key found is taken over by the row itself and
by the row it pointed to before, so whole trees of rows move at once, and
chains of pointers are halved.  Rounds go on until nothing changes; their
number grows with the logarithm of a component's length, whatever the order of
its keys.

A value shared by very many rows is reduced map-side, and the joins back to it
are split by adaptive skew handling.  Pointers are checkpointed every round,
which keeps the plan short and lets a lost executor be recovered from the last
round rather than the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import checkpoint_dir


def linked_components(links: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """`key` and `component` (the smallest key of its component) for every row.

    `links` holds (`key`, `link`) pairs; rows without links are components
    of their own.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select(F.col(key).alias("row"), "link").dropna().distinct().checkpoint()
    points = rows.select(F.col(key).alias("row"), F.col(key).alias("to")).distinct().checkpoint()
    changed = not links.isEmpty()
    while changed:
        onward = points.select(F.col("row").alias("to"), F.col("to").alias("onward"))
        seen = points.join(onward, "to", "left").select("row", "to", F.coalesce("onward", "to").alias("onward"))
        reached = links.join(seen, "row").groupBy("link").agg(F.min("onward").alias("least"))
        found = links.join(reached, "link").groupBy("row").agg(F.min("least").alias("least"))
        offers = seen.join(found, "row", "left").select(
            "row", "to", F.least("to", "onward", F.coalesce("least", "onward")).alias("least")
        )
        passed_on = offers.where("least < to").groupBy(F.col("to").alias("row")).agg(F.min("least").alias("passed"))
        moved = (
            offers.join(passed_on, "row", "left")
            .select("row", F.least("least", F.coalesce("passed", "least")).alias("to"), F.col("to").alias("before"))
            .checkpoint()
        )
        changed = not moved.where("to < before").isEmpty()
        points = moved.select("row", "to")
    return points.select(F.col("row").alias(key), F.col("to").alias("component"))
