"""Gradient-boosted trees for several classes, grown from sums that Spark computes.

One tree per round serves all classes: its leaves hold one score per class, and
a split is chosen by what it gains over all of them. Features are put into at
most ``BINS`` bins, after which many rows are equal. They are counted once, so
the table that training passes over grows with the distinct combinations of
bins, not with the rows.

For every level of a tree Spark sums the gradients per node, feature and bin.
Only these sums reach the driver, at most ``2^depth * features * BINS`` rows of
them, and there the next splits are chosen. A class is a value of the label
column; with more than ``MOST_CLASSES`` values the most frequent ones count.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.storage import shared_dir

BINS, MOST_CLASSES = 64, 32
#: What the best of about a thousand splits gains by chance; splits that gain less are not made.
LEAST_GAIN = 15.0


@dataclass
class Node:
    """A split on ``feature`` after ``last_bin``, or a leaf with one score per class."""

    scores: list[float]
    feature: int | None = None
    last_bin: int = 0
    gain: float = 0.0
    children: list[Node] = field(default_factory=list)

    def nodes(self) -> list[Node]:
        return [self, *(n for child in self.children for n in child.nodes())]

    def leaf(self, goes_left: Callable[[Node], Column], numbers: dict[int, int]) -> Column:
        """The number in ``numbers`` of the leaf that a row falls into."""
        if self.feature is None:
            return F.lit(numbers[id(self)])
        left, right = (child.leaf(goes_left, numbers) for child in self.children)
        return F.when(goes_left(self), left).otherwise(right)


@dataclass
class BoostedTrees:
    """A fitted model: bin edges per feature, classes, their starting scores and the trees."""

    edges: dict[str, list[float]]
    classes: list[str]
    start: list[float]
    trees: list[Node]

    def chances(self, rows: DataFrame, name: str = "chances") -> DataFrame:
        """The rows with an array of the chance of each class, in the order of ``classes``."""
        features = list(self.edges.items())

        def goes_left(node: Node) -> Column:
            """The first bin holds missing values; each later one ends at an edge."""
            name, edges = features[node.feature]
            value = F.col(f"`{name}`").cast("double")
            missing = value.isNull() | F.isnan(value)
            return missing | (value <= edges[node.last_bin - 1]) if node.last_bin else missing

        leaves, scores = {}, [F.lit(s) for s in self.start]
        for t, tree in enumerate(self.trees):
            ends = [n for n in tree.nodes() if n.feature is None]
            leaves[f"_leaf{t}"] = tree.leaf(goes_left, {id(n): i for i, n in enumerate(ends)})
            for k in range(len(scores)):
                scores[k] = scores[k] + F.get(F.array(*[F.lit(n.scores[k]) for n in ends]), F.col(f"_leaf{t}"))
        named = {f"_score{k}": s for k, s in enumerate(scores)}
        weights = {f"_weight{k}": F.exp(s) for k, s in enumerate(_shifted([F.col(s) for s in named]))}
        weighed = rows.withColumns(leaves).withColumns(named).withColumns(weights)
        total = sum([F.col(w) for w in weights], F.lit(0.0))
        return weighed.withColumn(name, F.array(*[F.col(w) / total for w in weights])).drop(*leaves, *named, *weights)

    def importance(self) -> dict[str, float]:
        """Each feature's share of what all splits gained."""
        gains, names = Counter(), list(self.edges)
        for node in (n for tree in self.trees for n in tree.nodes() if n.feature is not None):
            gains[names[node.feature]] += node.gain
        total = sum(gains.values())
        return {name: gains[name] / total if total else 0.0 for name in names}


def _bin(value: Column, edges: list[float]) -> Column:
    """0 for a missing value, else 1 and the number of edges below it."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low + 1)
        middle = (low + high) // 2
        return F.when(value <= edges[middle], search(low, middle)).otherwise(search(middle + 1, high))

    return F.when(value.isNull() | F.isnan(value.cast("double")), 0).otherwise(search(0, len(edges)))


def _shifted(scores: list[Column]) -> list[Column]:
    """The scores less the highest, whose exponentials neither overflow nor all vanish."""
    most = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return [s - most for s in scores]


def _grow(cells: np.ndarray, leaves: list[Node], rate: float, l2: float) -> list[Node]:
    """Splits each leaf where it gains most; returns the new leaves.

    ``cells`` holds the sums per leaf, feature and bin, and per class twice: gradients, then curvatures.
    """
    grown = []
    for node, sums in zip(leaves, cells):
        left = sums.cumsum(axis=1)
        right = left[:, -1:] - left

        def worth(part: np.ndarray) -> np.ndarray:
            gradients, curvatures = np.split(part, 2, axis=-1)
            return (gradients**2 / (curvatures + l2)).sum(axis=-1)

        gains = worth(left) + worth(right) - worth(left[:, -1:])
        feature, last_bin = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature, last_bin] > LEAST_GAIN:
            node.feature, node.last_bin, node.gain = int(feature), int(last_bin), float(gains[feature, last_bin])
            for part in (left, right):
                gradients, curvatures = np.split(part[feature, last_bin], 2)
                node.children.append(Node((-rate * gradients / (curvatures + l2)).tolist()))
            grown += node.children
    return grown


def fit(
    rows: DataFrame, features: list[str], label: str, rounds: int = 12, depth: int = 3, rate: float = 0.4, bins: int = BINS, l2: float = 1.0
) -> BoostedTrees | None:
    """A model of ``label`` by numeric ``features``; None where no row has a label.

    Training ends early where no split gains more than chance would give.
    Missing and NaN features have a bin of their own. Rows without a label, or
    with one beyond the ``MOST_CLASSES`` most frequent, are left out.
    """
    shared_dir(rows.sparkSession)
    named = rows.select(F.col(f"`{label}`").cast("string").alias("label"), *[F.col(f"`{f}`").cast("double").alias(f) for f in features])
    named = named.where("label is not null")
    frequent = named.groupBy("label").count().orderBy(F.desc("count"), "label").limit(MOST_CLASSES).collect()
    if not frequent:
        return None
    classes = sorted(row["label"] for row in frequent)
    total, counts = sum(row["count"] for row in frequent), {row["label"]: row["count"] for row in frequent}
    model = BoostedTrees({}, classes, [math.log(counts[c] / total) for c in classes], [])
    if len(classes) == 1:
        model.edges = {f: [] for f in features}
        return model

    parts = [i / bins for i in range(1, bins)]
    found = named.agg(*[F.percentile_approx(F.when(~F.isnan(f), F.col(f)), parts, 10_000).alias(f) for f in features]).first()
    model.edges = {f: sorted(set(found[f] or ())) for f in features}
    names = [f"bin{i}" for i in range(len(features))]
    number = F.array_position(F.array(*map(F.lit, classes)), F.col("label")).cast("int") - 1
    binned = named.select(number.alias("label"), *[_bin(F.col(f), model.edges[f]).alias(n) for f, n in zip(features, names)])
    scores, gradients = [f"score{k}" for k in range(len(classes))], [f"sum{k}" for k in range(2 * len(classes))]
    state = binned.where("label >= 0").groupBy("label", *names).agg(F.count("*").alias("weight"))
    state = state.withColumns({s: F.lit(value) for s, value in zip(scores, model.start)}).checkpoint()

    columns = [F.col(n) for n in names]

    def goes_left(node: Node) -> Column:
        return columns[node.feature] <= node.last_bin

    for _ in range(rounds):
        weights = [F.exp(s) for s in _shifted([F.col(s) for s in scores])]
        chances = [w / sum(weights, F.lit(0.0)) for w in weights]
        slopes = [F.col("weight") * (p - (F.col("label") == k).cast("double")) for k, p in enumerate(chances)]
        slopes += [F.col("weight") * p * (1 - p) for p in chances]
        sloped = state.withColumns(dict(zip(gradients, slopes)))
        tree = Node([0.0] * len(classes))
        leaves = [tree]
        for _ in range(depth):
            numbers = {id(n): -1 for n in tree.nodes()} | {id(n): i for i, n in enumerate(leaves)}
            cells = sloped.select(tree.leaf(goes_left, numbers).alias("node"), F.posexplode(F.array(*columns)).alias("feature", "bin"), *gradients)
            sums = np.zeros((len(leaves), len(features), bins + 1, len(gradients)))
            for node, feature, at, *values in cells.where("node >= 0").groupBy("node", "feature", "bin").agg(*[F.sum(g) for g in gradients]).collect():
                sums[node, feature, at] = values
            leaves = _grow(sums, leaves, rate, l2)
            if not leaves:
                break
        if tree.feature is None:
            break
        model.trees.append(tree)
        ends = [n for n in tree.nodes() if n.feature is None]
        leaf = tree.leaf(goes_left, {id(n): i for i, n in enumerate(ends)})
        gained = {s: F.col(s) + F.get(F.array(*[F.lit(n.scores[k]) for n in ends]), F.col("leaf")) for k, s in enumerate(scores)}
        state = state.withColumn("leaf", leaf).withColumns(gained).drop("leaf").checkpoint()
    return model
