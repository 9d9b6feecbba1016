"""Hard negatives against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fanlens.llm import negatives
from fanlens.llm.negatives import hard_negatives


def made_rows() -> list[tuple]:
    draw = np.random.default_rng(6)
    x = draw.normal(0.4, 1, size=(700, 12)).round(2)
    x[100:300] = x[100]  # many equal vectors, under all labels
    x[300:320] = 0
    rows = [(k, v.tolist(), int(draw.integers(0, 4)), "x") for k, v in enumerate(x)]
    bad = [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [], [1.0, 2.0]]
    return rows + [(1000 + 50 * k, v, 1, "x") for k, v in enumerate(bad)] + [
        (None, x[0].tolist(), 1, "x"), (2000, x[0].tolist(), None, "x"), (1301, [3.0, 1.0], 1, None)]


def brute_force(rows: list[tuple]) -> set[tuple]:
    good = {i: (np.floor(256 * np.array(v)).astype(int), c) for i, v, c, _ in rows
            if i is not None and v is not None and None not in v and np.isfinite(v).all() and c is not None}
    found = set()
    for a in (i for i in good if i % 50 == 0):
        x, label = good[a]
        others = sorted((-int(x @ y), i, c == label) for i, (y, c) in good.items() if i != a and len(x) == len(y))
        for p, positive, _ in [o for o in others if o[2]][:5]:
            near = [o for o in others if not o[2] and -50 * p <= -100 * o[0] <= -95 * p][:3]
            found |= {(a, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("block", [8192, 60])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block // 8)
    rows = made_rows()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score string")
    got = [tuple(r) for r in hard_negatives(table, F.col("id") % 50 == 0, F.col("label")).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)
    assert hard_negatives(table.limit(0), F.col("id") % 50 == 0, F.col("label")).count() == 0
