"""Packing: every token has one place, and sequences are well filled."""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pytest

from fanlens.llm.packing import pack, pack_documents, sequence_cost


def test_every_token_has_one_place(spark):
    rows = [(k, k * 37 % 900, "x") for k in range(3000)] + [
        (5000, 100_000, "x"), (5001, None, "x"), (5002, 8191, "x"), (5003, 8192, "x"), (7, 259, "x"),
        (None, 5, "x")]
    counts = spark.createDataFrame(rows, "doc_id long, n_tokens long, size string")
    placed = pack_documents(counts, shard_pieces=500).collect()
    assert sum(r.size for r in placed) == sum((n or 0) + 1 for _, n, _ in rows)
    docs, sequences = defaultdict(int), defaultdict(list)
    for r in placed:
        docs[r.doc_id] += r.size
        sequences[r.sequence].append(r)
    assert docs[5000] == 100_001 and docs[5001] == 1 and docs[7] == 2 * 260
    for inside in sequences.values():
        inside.sort(key=lambda r: r.offset)
        ends = list(itertools.accumulate(r.size for r in inside))
        assert [r.offset for r in inside] == [0, *ends[:-1]]
        length = inside[0].length
        assert {r.length for r in inside} == {length} and ends[-1] <= length
        assert length == 512 or ends[-1] > length // 2
    room = sum(s[0].length for s in sequences.values())
    assert sum(r.size for r in placed) > 0.97 * room
    assert pack_documents(counts.limit(0)).count() == 0


def test_rows_with_equal_keys_spread_over_shards(spark):
    """Invented counts of rows without a key, half of them with equal counts."""
    rows = [(None, 300 if k % 2 else k) for k in range(8000)]
    placed = pack_documents(spark.createDataFrame(rows, "doc_id long, n_tokens long"), shard_pieces=500)
    sizes = placed.selectExpr("sequence >> 32 AS shard").groupBy("shard").count().collect()
    assert len(sizes) == 16 and max(r["count"] for r in sizes) < 700
    assert sum(r["count"] for r in sizes) == len(rows)


@pytest.mark.parametrize("seed", range(8))
def test_cost_is_near_the_least_possible(seed):
    sizes = np.random.default_rng(seed).integers(1, 9, 6)
    lengths = (4, 8)

    def cheapest(left):
        if not left:
            return 0.0
        best, (first, *others) = np.inf, left
        for k in range(len(others) + 1):
            for chosen in itertools.combinations(range(len(others)), k):
                total = first + sum(others[c] for c in chosen)
                if total <= lengths[-1]:
                    own = sequence_cost(min(n for n in lengths if n >= total))
                    best = min(best, own + cheapest([o for c, o in enumerate(others) if c not in chosen]))
        return best

    bins, _, capacity = pack(sizes, lengths)
    cost = sum(sequence_cost(int(capacity[bins == b][0])) for b in set(bins.tolist()))
    assert cost <= 1.34 * cheapest(sizes.tolist()) + 1e-9
