"""Exact and approximate vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fanlens.llm import vectors
from fanlens.llm.impact import exact_top_k


def made_rows(dimension: int = 16, n: int = 900) -> list[tuple]:
    draw = np.random.default_rng(4)
    x = draw.normal(size=(n, dimension)).round(2)
    x[100:400] = x[100]  # many equal vectors
    rows = [(k, v.tolist(), "x") for k, v in enumerate(x)]
    return rows + [(2000, None, "x"), (2010, [None] * dimension, "x"), (None, x[0].tolist(), "x"),
                   (2020, [float("nan")] * dimension, "x"), (2030, [float("inf")] * dimension, "x"),
                   (2040, [0.0] * dimension, "x"), (2050, [1.0, 2.0], "x"), (2060, [3.0, 1.0], "x"),
                   (2070, [], "x"), (0, x[0].tolist(), "again")]


def brute_force(rows, step, k, convert, zeros):
    good = {i: convert(np.array(v, dtype=float)) for i, v, _ in rows
            if i is not None and v and None not in v and np.isfinite(v).all() and (zeros or np.any(v))}
    return {i: sorted(((-(q * x).sum(), j) for j, x in good.items() if j != i and len(x) == len(q)))[:k]
            for i, q in good.items() if i % step == 0}


@pytest.mark.parametrize("block", [2048, 128])
def test_exact_search_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", block // 8)
    rows = made_rows()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = {}
    for r in exact_top_k(table, F.col("id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    as32 = [(i, v and [x if x is None else float(np.float32(x)) for x in v], s) for i, v, s in rows]
    want = brute_force(as32, 10, 5, lambda v: np.floor(256 * v), True)
    assert got == {i: v for i, v in want.items() if v}
    assert exact_top_k(table.limit(0), F.col("id") % 10 == 0).count() == 0
