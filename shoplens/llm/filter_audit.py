"""How quality filters interact: what each removes in every order of application, per part of the corpus.

Each document gets a mask with one bit per filter that it fails. Masks are
counted per part, and every order is worked out from these few counts, so the
corpus is read twice however many orders there are.

One filter looks for texts that an earlier document has too. A counting Bloom
sketch finds out which documents can be such copies: three cells per text,
counted over the corpus. A text with a cell that nobody else counted is unique
for certain. Only the other texts are shuffled, whole, to find the smallest id
of each. The sketch holds two bytes per document and never more than
``MOST_CELLS`` bits; on a corpus beyond that size it clears fewer texts and more
of them are shuffled, with the same result.
"""

from __future__ import annotations

import json
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.columns import whole_text
from shoplens.storage import shared_dir

SPACES, SYMBOLS = r"[\x20\x09-\x0D]+", r"[#$%&*|]"
HASHES, CELLS_PER_DOC, LEAST_CELLS, MOST_CELLS = 3, 16, 2**16, 2**31
COPY = "copy"


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """The failure condition of each filter on the text alone; ``words`` are the text's words."""
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike(SYMBOLS),
    }


def _cells(text_hash: Column, size: int) -> list[Column]:
    """The sketch's cells of a text, from 1."""
    return [F.pmod(F.xxhash64(text_hash, F.lit(i)), F.lit(size)) + 1 for i in range(HASHES)]


def shared_cells(hashes: DataFrame, size: int) -> np.ndarray:
    """One bit per cell: whether at least two of the texts, given by their ``hash``, count there.

    Spark adds up the counts of all tasks. What reaches the driver is the
    finished sketch, ``size`` bits at most.
    """
    counts = hashes.select(F.explode(F.array_distinct(F.array(*_cells(F.col("hash"), size)))).alias("cell")).groupBy("cell").count()
    bits = counts.where("count > 1").groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")
    )
    width = 4096
    sketch = np.zeros((size // (8 * width) + 1, width), np.uint8)
    for row in bits.toLocalIterator():
        sketch[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return sketch.reshape(-1)


def repeats_of_earlier(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``known`` with ``copy``: whether a document with a smaller id has the same text.

    ``docs`` holds ``id`` and ``text``, ``known`` the same documents' ``id`` and ``hash``, among other columns.
    """
    spark = docs.sparkSession
    size = min(max(CELLS_PER_DOC * known.count(), LEAST_CELLS), MOST_CELLS)
    sketch = spark.sparkContext.broadcast(shared_cells(known, size))

    @F.pandas_udf("boolean")
    def all_shared(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
        bits, found = sketch.value, True
        for cell in (a, b, c):
            place = cell.to_numpy() - 1
            found = found & (bits[place >> 3] >> (place & 7) & 1).astype(bool)
        return pd.Series(found)

    can_repeat = all_shared(*_cells(F.col("hash"), size))
    repeated = docs.withColumn("hash", F.xxhash64("text")).where(can_repeat)
    firsts = repeated.groupBy("text").agg(F.min("id").alias("id")).select("id", F.xxhash64("text").alias("hash"), F.lit(True).alias("first"))
    later = can_repeat & F.col("first").isNull() & F.col("id").isNotNull()
    return known.join(firsts, ["id", "hash"], "left").withColumn(COPY, later).drop("first")


def _steps(letters: str) -> Column:
    """Every step of every order, with the masks of the filters before it and up to it."""
    steps = []
    for order in permutations(letters):
        before = 0
        for step, letter in enumerate(order, 1):
            place = letters.index(letter)
            after = before | 1 << place
            steps.append({"filter_order": "".join(order), "step": step, "place": place, "own": 1 << place, "before": before, "after": after})
            before = after
    kind = "array<struct<filter_order:string,step:int,place:int,own:int,before:int,after:int>>"
    return F.from_json(F.lit(json.dumps(steps)), kind)


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Per ``part``, order of the filters A to E and step: documents ``kept`` after it, ``removed`` by it and so on.

    ``redundant`` documents fail the step's filter but were removed earlier;
    ``unique_fails`` fail no other. ``good_lost`` and ``toxic_lost`` count the
    removed documents with ``quality`` 1 and ``toxic`` 1 in ``labels``.
    ``shapley`` is what the filter removes, summed over all orders.

    Missing texts and parts count as empty. Every row is a document; rows that
    share an id and a text are no copies of each other, and one without an id is
    no copy of any. A document with several labels is good or toxic if one says
    so. An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), whole_text(text_col).alias("text"), whole_text(part_col).alias("part"))
    split = texts.withColumn("words", F.array_remove(F.split("text", SPACES), ""))
    failures = text_failures(F.col("text"), F.col("words"))
    letters = "".join(failures) + "E"

    def mask(conditions: dict[str, Column]) -> Column:
        return sum((F.when(c, 1 << letters.index(letter)).otherwise(0) for letter, c in conditions.items()), F.lit(0))

    known = split.select("id", "part", F.xxhash64("text").alias("hash"), mask(failures).alias("mask")).checkpoint()
    judged = repeats_of_earlier(texts.select("id", "text"), known)
    marks = labels.groupBy(F.col(f"`{id_col}`").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    counts = judged.join(marks, "id", "left").groupBy("part", (F.col("mask") + mask({"E": F.col(COPY)})).alias("mask")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def passing(column: str) -> Column:
        """Documents that pass all filters of a set, for every set."""
        return F.array(*[F.sum(F.when(F.col("mask").bitwiseAND(s) == 0, F.col(column)).otherwise(0)) for s in range(1 << len(letters))])

    bits = [1 << i for i in range(len(letters))]
    parts = counts.groupBy("part").agg(
        passing("n").alias("n"),
        passing("good").alias("good"),
        passing("toxic").alias("toxic"),
        F.array(*[F.sum(F.when(F.col("mask") == bit, F.col("n")).otherwise(0)) for bit in bits]).alias("alone"),
    )
    steps = parts.select("*", F.inline(_steps(letters)))

    def lost(column: str) -> Column:
        return F.get(column, F.col("before")) - F.get(column, F.col("after"))

    failing = F.get("n", F.lit(0)) - F.get("n", F.col("own"))
    return steps.select(
        "part",
        "filter_order",
        "step",
        F.get("n", F.col("after")).alias("kept"),
        lost("n").alias("removed"),
        (failing - lost("n")).alias("redundant"),
        F.get("alone", F.col("place")).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.sum(lost("n")).over(Window.partitionBy("part", "place")).alias("shapley"),
    )
