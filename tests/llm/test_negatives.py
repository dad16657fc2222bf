"""Hard-negative mining against a plain search over all rows."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shockpanel.llm import negatives

ROWS = "vec_id long, embedding array<float>, label int, block int, kind string"


def by_hand(rows, positives, k, easiest, hardest):
    """Every anchor (a multiple of 10) against all rows."""
    known = {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            known[i] = ([math.floor(256 * float(np.float32(x))) for x in vector], label)
    found = []
    for anchor, (vector, label) in known.items():
        if anchor % 10:
            continue
        scores = {i: sum(a * b for a, b in zip(vector, v, strict=True)) for i, (v, _) in known.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if known[i][1] == label][:positives]:
            score = scores[positive]
            fits = [i for i in order if known[i][1] != label and easiest * score <= 100 * scores[i] <= hardest * score]
            found += [(anchor, positive, rank, i, score, scores[i]) for rank, i in enumerate(fits[:k], 1)]
    return sorted(found)


def mined(spark, rows, **options):
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], ROWS)
    return sorted(tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, **options).collect())


def test_negatives_equal_a_plain_search(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 6))
    rows = [(i, (centres[i % 5] + rng.normal(size=6) / 3).tolist(), int(i % 7 % 3)) for i in range(3000)]
    rows += [(i, [0.5] * 6, i % 2) for i in range(3000, 3300)]  # equal vectors, so ties
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [0.0] * 6]
    rows += [(4000 + 10 * i, vector, 1) for i, vector in enumerate(odd)] + [(5000, [1.0] * 6, None), (None, [1.0] * 6, 1)]
    rows += rows[:40]
    assert mined(spark, rows) == by_hand(rows, 5, 10, 30, 90)
    assert mined(spark, rows, positives=2, k=3, easiest=50, hardest=99) == by_hand(rows, 2, 3, 50, 99)


def test_few_or_no_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 2)]) == []
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 2.0], 2)]
    assert mined(spark, rows) == [(0, 1, 1, 2, 65536, 32768)]


def test_keys_follow_the_hilbert_curve():
    """In key order every cell of a cube is next to the one before it."""
    cells = np.array(list(product(range(8), repeat=3)))
    keys = negatives.hilbert_keys(cells, 3)
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_zones_spare_blocks(spark):
    """An anchor of a tight group reads fewer blocks than there are."""
    groups = np.eye(8)[np.arange(8 * 1024) % 8] * 2
    vectors = groups + np.random.default_rng(0).normal(size=groups.shape) / 100
    frame = pd.DataFrame({"block": range(8), "first": 1, "last": 1})
    frame["low"] = [np.floor(256 * vectors[i::8]).min(0).astype(int) for i in range(8)]
    frame["high"] = [np.floor(256 * vectors[i::8]).max(0).astype(int) for i in range(8)]
    asked = pd.DataFrame({"id": [0], "kind": [1], "vector": [np.floor(256 * vectors[0]).astype(int)], "least": [[100_000]], "most": [[2**62]]})
    assert negatives._blocks_to_read(True)(asked, frame)["blocks"].tolist() == [[0]]
