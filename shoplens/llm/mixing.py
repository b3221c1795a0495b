"""Mixing sources to target weights by Poisson replication.

Every document is repeated a Poisson-distributed number of times whose mean is
its source's target share divided by its actual share. The draw inverts the
distribution at a number hashed from the document's id and a seed, so it needs
no coordination between tasks and a rerun or a retried task repeats it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.columns import free_name, unit_interval, whole_text
from shoplens.storage import run_dir

SEED = 42
#: Without given weights, a source's weight is its share of all characters to this power.
EVENNESS = 0.5


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Per source: its ``characters``, target ``weight`` and mean ``rate`` of repetition.

    Weights are relative shares of the mixed corpus's characters, which has
    as many characters as the input. Sources without a given weight have weight
    zero; documents without a source form a source of their own (key ``None``).
    """
    sizes = docs.groupBy(F.col(f"`{source_col}`").cast("string").alias("source")).agg(
        F.sum(F.length(whole_text(text_col))).alias("characters")
    )
    if weights is None:
        weight = F.pow(F.col("characters").cast("double"), F.lit(EVENNESS))
    else:
        given = {k: float(v) for k, v in weights.items() if k is not None}
        listed = F.create_map(*[F.lit(x) for pair in given.items() for x in pair]) if given else None
        missing = F.lit(float(weights.get(None, 0.0)))
        known = F.coalesce(F.try_element_at(listed, F.col("source")), F.lit(0.0)) if given else F.lit(0.0)
        weight = F.when(F.col("source").isNull(), missing).otherwise(known)
    # One row per source with text: a source of empty texts has no share to fill.
    weighed = sizes.withColumn("weight", F.when(F.col("characters") > 0, weight).otherwise(0.0))
    everything = Window.partitionBy(F.lit(0))
    share = F.col("weight") / F.nullif(F.sum("weight").over(everything), F.lit(0.0))
    return weighed.select(
        "source",
        "characters",
        F.coalesce(share, F.lit(0.0)).alias("weight"),
        F.coalesce(
            share * F.sum("characters").over(everything) / F.nullif(F.col("characters"), F.lit(0)), F.lit(0.0)
        ).alias("rate"),
    )


def _poisson_steps(rates: DataFrame) -> DataFrame:
    """Per source, the Poisson distribution function at 0, 1, 2, ... until it reaches 1."""
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 20).cast("int")
    so_far = Window.partitionBy("source").orderBy("k")
    terms = rates.select("source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    log_factorial = F.sum(F.log(F.greatest("k", F.lit(1)).cast("double"))).over(so_far)
    power = F.when(F.col("k") == 0, 0.0).otherwise(F.col("k") * F.log("rate"))
    terms = terms.withColumn("p", F.exp(power - F.col("rate") - log_factorial))
    terms = terms.withColumn("up_to", F.sum("p").over(so_far))
    return terms.groupBy("source").agg(F.sort_array(F.collect_list("up_to")).alias("steps"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    seed: int = SEED,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    copy_col: str = "copy",
) -> DataFrame:
    """The mixed corpus in random order: all columns of ``docs`` and the copy's number from 1.

    Rows that repeat an id are repeated equally often. An empty table, or
    weights that name none of its sources, gives an empty result. Where ``docs``
    has a column called ``copy_col``, underscores are appended to the new one.
    """
    spark = docs.sparkSession
    copy_col = free_name(docs, copy_col)
    # Stored first, so that Spark knows how small this table is when it plans the join.
    path = run_dir(spark, "source_rates")
    rates = source_rates(docs, weights, source_col, text_col).where("rate > 0")
    _poisson_steps(rates).write.parquet(path)
    steps = spark.read.parquet(path).select(F.col("source").alias("_mix_source"), F.col("steps").alias("_mix_steps"))

    doc_id = F.col(f"`{id_col}`")
    drawn = F.size(F.filter("_mix_steps", lambda p: p <= unit_interval(doc_id, F.lit(seed))))
    mixed = (
        docs.join(steps, F.col(f"`{source_col}`").cast("string").eqNullSafe(F.col("_mix_source")))
        .withColumn("_mix_copies", drawn)
        .where("_mix_copies > 0")
        .withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))))
        .drop("_mix_source", "_mix_steps", "_mix_copies")
    )
    place = F.xxhash64(doc_id, F.col(copy_col), F.lit(seed + 1))
    return mixed.repartition(place).sortWithinPartitions(place)
