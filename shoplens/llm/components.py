"""Connected components of a table of links, as repeated joins and minima.

Each pass hangs the larger neighbours of every node on its smallest one, then
the smaller ones, until each component is a star around its smallest node. The
number of passes grows with the logarithm of a component's diameter. Passes are
checkpointed, so a lost executor costs at most one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.storage import shared_dir


def _hang(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links (a > b) from each node's neighbours to the smallest node among them and itself."""
    near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = near.groupBy("a").agg(F.min("b").alias("root")).withColumn("root", F.least("a", "root"))
    hung = near.join(least, "a")
    if both_ways:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
    smaller = hung.where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return smaller.union(least.select("a", F.col("root").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (columns ``a``, ``b`` of one type): ``node`` and ``root``, its component's smallest node.

    Links may repeat, point either way or lead to themselves; those with a null
    end are left out. Nodes without a link to another node are not returned.
    """
    shared_dir(links.sparkSession)
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, before = ordered.distinct().checkpoint(), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        stars = _hang(_hang(stars, both_ways=True), both_ways=False).checkpoint()
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("node", F.col("node").alias("root")))
