"""A document quality classifier trained by co-training on two views.

One classifier sees a document's content: how often each character occurs and
how its words repeat. The other sees what is recorded about the page: source,
language, length and layout. Starting from the same labelled rows, each round
scores all documents without a label and lets either classifier label those it
is sure about for the other to learn from. Both are calibrated on labelled rows
kept out of training, and their calibrated odds together score every document.

What the classifiers see of the documents is worked out once and stored. Spark
scores it; a fit itself takes a sample of bounded size, and few passes over it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import map_texts
from shoplens.llm.columns import unit_interval
from shoplens.storage import run_dir

#: Expected number of labelled rows that a fit uses at most, and of rows labelled by the other classifier.
LABELLED_ROWS = 12_000
TAUGHT_ROWS = 12_000
ROUNDS = 3
#: Calibrated probability from which a classifier's own label is taken over by the other.
SURE = 0.97
HELD_OUT = 0.25
SEED = 42

PRINTABLE = range(32, 127)
SOURCE_SLOTS, LANGUAGE_SLOTS = 32, 8


def content_view(text: str) -> list[float]:
    """Root shares of each printable character and of others, then word statistics."""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.bincount(data, minlength=256) / max(len(data), 1)
    words = text.split()
    n = max(len(words), 1)
    return [
        *np.sqrt(counts[PRINTABLE.start : PRINTABLE.stop]).tolist(),
        math.sqrt(counts[128:].sum()),
        len(set(words)) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        math.log1p(len(text) / n),
    ]


def page_view(text: str, source: str | None, language: str | None) -> list[float]:
    """Which source and language the page has (by hashed slot), and logs of its length, lines and line length."""
    slots = [0.0] * (SOURCE_SLOTS + LANGUAGE_SLOTS)
    if source is not None:
        slots[zlib.crc32(source.encode()) % SOURCE_SLOTS] = 1.0
    if language is not None:
        slots[SOURCE_SLOTS + zlib.crc32(language.encode()) % LANGUAGE_SLOTS] = 1.0
    lines = text.count("\n") + 1
    return [*slots, math.log1p(len(text)), math.log(lines), math.log1p(len(text) / lines)]


VIEWS = ("content", "page")


class QualityModel(NamedTuple):
    """Per view: weights, intercept, and the slope and offset that calibrate its margin; and the labels' log odds."""

    weights: tuple[np.ndarray, np.ndarray]
    intercepts: tuple[float, float]
    slopes: tuple[float, float]
    offsets: tuple[float, float]
    prior: float

    def log_odds(self, views: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Calibrated log odds of good quality by each view."""
        return [
            (view @ w + b) * slope + offset
            for view, w, b, slope, offset in zip(views, self.weights, self.intercepts, self.slopes, self.offsets)
        ]

    def probabilities(self, views: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Calibrated probability of good quality by each view, then by both together."""
        odds = self.log_odds(views)
        # Each view's odds contain the prior, which counts once.
        return [1 / (1 + np.exp(-np.clip(o, -500, 500))) for o in (*odds, sum(odds) - self.prior)]


def _about(rows: DataFrame, most: int) -> DataFrame:
    """All rows, or about ``most`` of them chosen by the hash of their id."""
    return rows.where(unit_interval("id", F.lit(SEED)) < most / max(rows.count(), 1))


def _seen(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, source_col: str, lang_col: str) -> DataFrame:
    """What both classifiers see of each document with an id, and its label if it has one, from the shared folder."""

    def make():
        return lambda texts, sources, languages: (
            list(map(content_view, texts)),
            list(map(page_view, texts, sources, languages)),
        )

    spark = docs.sparkSession
    seen = map_texts(docs, make, "content array<float>, page array<float>", id_col, text_col, (source_col, lang_col))
    once = seen.where("id is not null").groupBy("id").agg(F.max(F.struct(*VIEWS)).alias("seen")).select("id", "seen.*")
    rows = once.join(labels, "id", "left")
    path = run_dir(spark, "quality_features")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per vector; all have the same length."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1 if len(lists) else 0)


def _scored(rows: DataFrame, model: QualityModel) -> DataFrame:
    """The rows with each view's log odds."""
    schema = ", ".join([*(f"{name} {kind}" for name, kind in rows.dtypes), *(f"{view}_odds double" for view in VIEWS)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                odds = model.log_odds([_matrix(batch.column(view)) for view in VIEWS])
                names = [*batch.schema.names, *(f"{view}_odds" for view in VIEWS)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, odds)], names=names)

    return rows.mapInArrow(run, schema)


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression on standardised columns, by Newton's method."""
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale < 1e-9] = 1.0
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    ridge = np.full(z.shape[1], penalty)
    ridge[-1] = 1e-9  # the intercept is free

    def loss(weights: np.ndarray) -> float:
        margins = z @ weights
        return float((np.logaddexp(0, margins) - y * margins).mean() + (ridge * weights**2).sum() / 2)

    weights = np.zeros(z.shape[1])
    for _ in range(50):
        chances = 1 / (1 + np.exp(-np.clip(z @ weights, -500, 500)))
        slope = z.T @ (chances - y) / len(y) + ridge * weights
        curvature = (z.T * (chances * (1 - chances))) @ z / len(y) + np.diag(ridge)
        step, before = np.linalg.solve(curvature, slope), loss(weights)
        while loss(weights - step) > before and np.abs(step).max() > 1e-6:
            step = step / 2
        weights = weights - step
        if np.abs(step).max() < 1e-5:
            break
    own = weights[:-1] / scale
    return own, float(weights[-1] - own @ mean)


def _taught(unlabelled: DataFrame, model: QualityModel, most: int, turn: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each view's classifier, about ``most`` of all documents that the other is sure about, as it sees them, and their labels."""
    bar = math.log(SURE / (1 - SURE))
    scored = _scored(unlabelled, model)
    sure = [F.abs(f"{view}_odds") > bar for view in VIEWS[::-1]]
    counts = scored.agg(*map(F.count_if, sure)).first()
    draw = unit_interval("id", F.lit(SEED + 2 + turn))
    chosen = [s & (draw < most / max(n, 1)) for s, n in zip(sure, counts)]
    found = scored.where(chosen[0] | chosen[1]).select("*", *[c.alias(f"{view}_learns") for view, c in zip(VIEWS, chosen)]).toArrow()
    lessons = []
    for view, other in (VIEWS, VIEWS[::-1]):
        rows = found.filter(found[f"{view}_learns"])
        lessons.append((_matrix(rows[view]), (rows[f"{other}_odds"].to_numpy() > 0).astype(float)))
    return lessons


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
    label_col: str = "quality",
    labelled_rows: int = LABELLED_ROWS,
    taught_rows: int = TAUGHT_ROWS,
    rounds: int = ROUNDS,
) -> QualityModel | None:
    """Co-trains the two classifiers; None where the labelled documents are not of both kinds.

    Labels other than 0 and 1 and those of unknown documents are left out. A
    document labelled both ways counts as good. Of rows that repeat an id, one
    is learnt from.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("double")).alias("label"))
    rows = _seen(docs, known, id_col, text_col, source_col, lang_col)
    held_out = unit_interval("id", F.lit(SEED + 1)) < HELD_OUT
    sample = _about(rows.where("label is not null"), labelled_rows).select(*VIEWS, "label", held_out.alias("held_out")).toArrow()
    apart, truth = sample["held_out"].to_numpy(), sample["label"].to_numpy()
    if min(len(np.unique(truth[part])) for part in (apart, ~apart)) < 2:
        return None
    views = [_matrix(sample[view]) for view in VIEWS]
    good = truth[apart].mean()
    prior = math.log(good / (1 - good))

    def calibrated(view: np.ndarray, weights: np.ndarray, intercept: float) -> tuple[float, float]:
        """Slope and offset that turn a view's margins into log odds on the held-out rows."""
        (slope,), offset = _fit((view[apart] @ weights + intercept)[:, None], truth[apart])
        # A view that ranks documents the wrong way round knows nothing but the prior.
        return (float(slope), offset) if slope > 0 else (0.0, prior)

    given = [(view[~apart], truth[~apart]) for view in views]
    learnt = given
    for turn in range(rounds + 1):
        weights, intercepts = zip(*(_fit(x, y) for x, y in learnt))
        slopes, offsets = zip(*map(calibrated, views, weights, intercepts))
        model = QualityModel(weights, intercepts, slopes, offsets, prior)
        if turn < rounds:
            lessons = _taught(rows.where("label is null"), model, taught_rows, turn)
            learnt = [(np.vstack([x, more]) if len(more) else x, np.concatenate([y, told])) for (x, y), (more, told) in zip(given, lessons)]
    return model


def score_documents(
    docs: DataFrame,
    model: QualityModel | None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
) -> DataFrame:
    """Per document: ``id``, probability of good quality by ``content``, by ``page`` and by both (``quality``).

    Missing texts count as empty; a missing source or language is no source or
    language. Without a model the probabilities are null. Repeated rows each
    get their own row, and an empty table gives an empty result.
    """

    def make():
        def work(texts: list[str], sources: list, languages: list) -> tuple:
            if model is None:
                return ([None] * len(texts),) * 3
            views = np.array(list(map(content_view, texts))), np.array(list(map(page_view, texts, sources, languages)))
            return tuple(model.probabilities(views))

        return work

    schema = "content double, page double, quality double"
    return map_texts(docs, make, schema, id_col, text_col, (source_col, lang_col))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", least: float = 0.5, **columns: str) -> DataFrame:
    """The documents whose probability of good quality is at least ``least``; all of them without a usable label.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    scores = score_documents(docs, train_quality_model(docs, labels, id_col, **columns), id_col, **columns)
    rejected = scores.where(F.col("quality") < least).select(F.col("id").alias(id_col)).distinct()
    return docs.join(rejected, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
