"""Hard negatives against a comparison of all rows, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfold.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, rank int"


def expected(rows, anchors):
    usable = {i: (label, np.floor(256 * np.array(v, np.float32).astype(float)))
              for i, v, label in rows if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for a in filter(anchors, usable):
        label, vector = usable[a]
        score = {i: int(vector @ v) for i, (_, v) in usable.items()}
        order = sorted(usable, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and usable[i][0] == label][:5]:
            best = [i for i in order if usable[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            found += [(a, p, r + 1, n, score[p], score[n]) for r, n in enumerate(best)]
    return sorted(found)


@pytest.mark.parametrize("spread, shard", [(0.05, 100), (1.0, 1 << 14), (0.0, 64)])
def test_equals_comparison_of_all_rows(spark, monkeypatch, spread, shard):
    monkeypatch.setattr(negatives, "SHARD_ROWS", shard)
    monkeypatch.setattr(negatives, "STEP", 8)  # many lots, so that searches stop early
    dice = np.random.default_rng(5)
    centres = dice.normal(size=(6, 7))
    rows = []
    for i in range(400):
        v = centres[i % 6] + spread * dice.normal(size=7)
        rows.append((i, (v / np.linalg.norm(v)).tolist(), int(dice.integers(0, 3))))
    rows += [(400, None, 1), (450, [0.0] * 7, 1), (500, [math.nan] * 7, 2), (550, [None] * 7, 0), (600, rows[0][1], None), (650, [math.inf] * 7, 1)]
    table = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA)
    found = negatives.mine(table, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: i % 50 == 0)


def test_a_search_leaves_out_cells_that_cannot_hold_better_rows():
    dice = np.random.default_rng(1)
    vectors = np.concatenate([100 * np.eye(8)[i] + dice.normal(size=(100, 8)) for i in range(8)])
    books = negatives.codebook(vectors[:, :4]), negatives.codebook(vectors[:, 4:])
    index = negatives.MultiIndex(np.arange(800), np.zeros(800, int), vectors, books)
    lots = list(index.visit(vectors[0]))
    assert sum(len(rows) for _, rows in lots) == 800
    for k, (bound, _) in enumerate(lots):
        assert all((vectors @ vectors[0])[index.ids[rows]].max() <= bound for _, rows in lots[k:])


def test_repeated_rows_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0], 1), (2, [0.9, 0.1], 2), (2, [0.9, 0.1], 2), (3, [0.9, 0.1], 2), (None, [1.0, 1.0], 2)]
    table = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA)
    found = negatives.mine(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 58880), (0, 1, 2, 3, 65536, 58880)]
    assert negatives.mine(table.limit(0), F.lit(True)).collect() == []
    assert negatives.mine(table.where("vec_id = 0"), F.lit(True)).collect() == []
