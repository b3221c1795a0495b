"""Hard negatives against brute force on small made-up vectors."""

import random

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, vector string"


def made_up(n, dims=6):
    rng = random.Random(n)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.3, 1.0]) for _ in range(dims)], rng.randrange(3)) for i in range(n)]
    rows += [(n, None, 1), (n + 1, [1.0, None], 1), (n + 2, [float("nan")] * dims, 1), (n + 3, [float("inf")], 2), (n + 4, [1.0] * dims, None)]
    rows += [(None, [1.0] * dims, 1), (n + 5, [], 1), (n + 6, [2.0], 2), rows[3]]
    return [(*row, 1, "x") for row in rows]


def brute_force(rows, every, n=5, percent=80):
    usable = {}
    for i, vector, label, *_ in rows:
        if None not in (i, vector, label) and all(x is not None and np.isfinite(x) for x in vector):
            usable[i] = ([int(np.floor(256 * float(np.float32(x)))) for x in vector], label)
    found = set()
    for anchor in [i for i in usable if i % every == 0]:
        score = {i: sum(a * b for a, b in zip(usable[anchor][0], v)) for i, (v, _) in usable.items()}
        ranked = sorted((i for i in usable if i != anchor), key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if usable[i][1] == usable[anchor][1]][:n]:
            top = score[positive]
            near = [i for i in ranked if usable[i][1] != usable[anchor][1] and percent * top <= 100 * score[i] <= 100 * top]
            found |= {(anchor, positive, rank, i, top, score[i]) for rank, i in enumerate(near[:n], 1)}
    return found


def mined(df):
    return {tuple(r) for r in hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 7 == 0).collect()}


def test_negatives_equal_brute_force_over_many_blocks(spark, monkeypatch):
    rows = made_up(300)
    expected = brute_force(rows, 7)
    df = spark.createDataFrame(rows, SCHEMA)
    assert len(expected) > 500 and mined(df) == expected
    for name, size in [("ANCHORS_PER_BLOCK", 20), ("ROWS_PER_BLOCK", 90), ("ROWS_AT_ONCE", 13)]:
        monkeypatch.setattr(hard_negatives, name, size)
    assert mined(df) == expected
    assert mined(df.limit(0)) == set() and mined(df.where("vec_id = 7")) == set()


def test_integer_products_are_exact():
    rng = np.random.default_rng(1)
    for rows, inner, columns, top in [(1, 1, 1, 9), (5, 7, 3, 2**20), (33, 64, 71, 2**26), (130, 50, 9, 2**27)]:
        a, b = rng.integers(-top, top, (rows, inner)), rng.integers(-top, top, (inner, columns))
        assert (hard_negatives.integer_product(a, b, direct=4) == a @ b).all()
