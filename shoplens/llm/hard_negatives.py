"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Scores are integer inner products of every anchor with every row. Anchors and
rows are dealt into blocks by a hash of their id, and each pair of blocks is
multiplied in one task by Strassen's recursion, padded with zeros where a side
is odd. Integers make the sums exact, so ties are real and results do not
depend on how rows are dealt.

A task keeps a bounded heap per anchor and hands on only its best rows; Spark
merges the heaps of all blocks. Positives come first. Their scores then bound
the windows in which a second pass looks for negatives.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.storage import shared_dir

#: Vectors become integers by rounding this many times their components down.
SCALE = 256
#: Anchors and rows that meet in one task, and rows multiplied at once.
ANCHORS_PER_BLOCK, ROWS_PER_BLOCK, ROWS_AT_ONCE = 2_048, 8_192, 2_048
#: Sides up to this are multiplied directly.
DIRECT = 32


def _direct_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of integer matrices; in floating point where every sum is small enough to be exact."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def integer_product(a: np.ndarray, b: np.ndarray, direct: int = DIRECT) -> np.ndarray:
    """The exact product of two int64 matrices by Strassen's recursion: seven half-sized products instead of eight."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= direct:
        return _direct_product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    p1 = integer_product(a11 + a22, b11 + b22, direct)
    p2 = integer_product(a21 + a22, b11, direct)
    p3 = integer_product(a11, b12 - b22, direct)
    p4 = integer_product(a22, b21 - b11, direct)
    p5 = integer_product(a11 + a12, b22, direct)
    p6 = integer_product(a21 - a11, b11 + b12, direct)
    p7 = integer_product(a12 - a22, b21 + b22, direct)
    whole = np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])
    return whole[:rows, :columns]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, shorter ones filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> list[tuple[int, int]]:
    """The ``n`` highest scores, each with its negated id; of equal scores the smallest ids. ``ids`` are ascending."""
    if len(scores) > n:
        bar = np.partition(scores, len(scores) - n)[len(scores) - n]
        above = np.flatnonzero(scores > bar)
        chosen = np.concatenate([above, np.flatnonzero(scores == bar)[: n - len(above)]])
        scores, ids = scores[chosen], ids[chosen]
    return list(zip(scores.tolist(), (-ids).tolist()))


def _multiplied(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The scores of all anchors with a run of rows, the rows' ids, ascending, and their labels."""
    width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in (rows, anchors))
    rows = rows.sort_by("id")
    left = _matrix(anchors["vector"], width)
    for at in range(0, rows.num_rows, ROWS_AT_ONCE):
        part = rows.slice(at, ROWS_AT_ONCE)
        right = _matrix(part["vector"], width)
        yield integer_product(left, right.T), part["id"].to_numpy(), part["label"].to_numpy()


def _positives(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best_of_label(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        """Each anchor's best other rows of its label in one block of rows."""
        own, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        heaps: list[list] = [[] for _ in own]
        for scores, ids, others in _multiplied(rows, anchors) if rows.num_rows and len(own) else ():
            for i, (anchor, label) in enumerate(zip(own, labels)):
                fits = (others == label) & (ids != anchor)
                heaps[i] = heapq.nlargest(n, heaps[i] + _best(scores[i, fits], ids[fits], n))
        return _table(((int(a), -key, score) for a, heap in zip(own, heaps) for score, key in heap), "anchor_id", "positive_id", "positive_score")

    return best_of_label


def _negatives(n: int, least_percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best_in_windows(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        """For each anchor and positive, the best rows of other labels in one block that score within the window."""
        own, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        positives = anchors["positives"].to_pylist()
        heaps: dict[tuple, list] = {(i, p["id"], p["score"]): [] for i, found in enumerate(positives) for p in found}
        for scores, ids, others in _multiplied(rows, anchors) if rows.num_rows and len(own) else ():
            for (i, positive, bound), heap in heaps.items():
                line = scores[i]
                fits = (line <= bound) & (100 * line >= least_percent * bound) & (others != labels[i])
                heaps[i, positive, bound] = heapq.nlargest(n, heap + _best(line[fits], ids[fits], n))
        found = ((int(own[i]), p, bound, -key, score) for (i, p, bound), heap in heaps.items() for score, key in heap)
        return _table(found, "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")

    return best_in_windows


def _table(rows: Iterable[tuple], *names: str) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=list(names))


def _longs(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = SCALE,
) -> DataFrame:
    """Per anchor and positive, the ``rank`` 1 to ``negatives`` of the rows of other labels that nearly reach it.

    A row's score is its inner product with the anchor over components
    ``floor(scale * x)``. An anchor's positives are its best other rows of the
    same label. A negative scores at most as much as the positive and at least
    ``least_percent`` hundredths of it; below a negative score there is no such
    window. Higher scores come first, equal ones by smaller id. Scores must fit
    in 64 bits.

    Rows without an id, label or vector, or with a component that is missing or
    not finite, take no part. Of rows that share an id, the one with the largest
    label and vector counts. A shorter vector counts as filled up with zeros. An
    empty table gives an empty result.
    """
    shared_dir(vectors.sparkSession)
    label, vector = F.col(f"`{label_col}`").cast("long"), F.col(f"`{vector_col}`").cast("array<double>")
    known = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), label.alias("label"), vector.alias("vector"), is_anchor.alias("is_anchor"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("long"))
    usable = known.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    row = F.struct("label", whole.alias("vector"), F.coalesce("is_anchor", F.lit(False)).alias("is_anchor"))
    rows = usable.groupBy("id").agg(F.max(row).alias("row")).select("id", "row.*").checkpoint()
    n, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()

    row_blocks, anchor_blocks = -(-n // ROWS_PER_BLOCK) or 1, -(-n_anchors // ANCHORS_PER_BLOCK) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        own_block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own)
        # Both sides come from one table, so each gets columns of its own.
        columns = [F.col(c).alias(c) for c in df.columns]
        return df.select(*columns, own_block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    pairs = ["anchor_block", "row_block"]
    all_rows = dealt(rows.drop("is_anchor"), "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy(*pairs)

    def against_all(anchors: DataFrame, find: Callable, schema: str) -> DataFrame:
        queries = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy(*pairs)
        return all_rows.cogroup(queries).applyInArrow(find, schema)

    def ranked(found: DataFrame, per: list[str], score: str, by: str) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(Window.partitionBy(*per).orderBy(F.desc(score), by)))

    anchors = rows.where("is_anchor").drop("is_anchor")
    close = against_all(anchors, _positives(positives), _longs("anchor_id", "positive_id", "positive_score"))
    kept = ranked(close, ["anchor_id"], "positive_score", "positive_id").where(F.col("rank") <= positives)
    listed = kept.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    columns = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    near = against_all(anchors.join(listed, "id"), _negatives(negatives, least_percent), _longs(*columns))
    best = ranked(near, ["anchor_id", "positive_id"], "negative_score", "negative_id").where(F.col("rank") <= negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
