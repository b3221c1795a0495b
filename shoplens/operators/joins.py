"""Joins of a large event table with a smaller side.

A side that is small by construction, such as a top-n, is broadcast. Other joins
carry no hint: Spark broadcasts a side by its measured size. Where the key is
skewed, as a brand or category is, the join is spread: beyond that size no task
then gets all rows of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that share the rows of one key in a spread join.
SPREAD = 16


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join with a side whose row count is bounded by construction (such as a top-n)."""
    return big.join(F.broadcast(small), on, how)


def join_spread(big: DataFrame, small: DataFrame, on: str, how: str = "inner", spread: int = SPREAD) -> DataFrame:
    """Join on ``on`` with each key's rows dealt to ``spread`` tasks, for which the small side is repeated.

    Rows are dealt by a hash of all their values, so a task that runs again
    deals them alike.
    """
    part = F.pmod(F.xxhash64(*big.columns), F.lit(spread)).cast("int")
    repeated = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return big.withColumn("_part", part).join(repeated, [on, "_part"], how).drop("_part")
