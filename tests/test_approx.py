"""Sketch-based and sampled jobs against exact or brute-force answers."""

from __future__ import annotations

import hashlib

import pytest

from fanlens.operators.population import (approx_distinct_accounts, approx_distinct_fans,
                                          approx_follower_quantiles)
from fanlens.operators.sampling import baseline_candidates, sample_baseline
from fanlens.sources.tables import read_table

from .conftest import duck, folder


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_distinct_fans_within_bound(spark, data):
    edges = read_table(spark, folder(data), "follow_edges")
    got = {r.uid: r.fans for r in approx_distinct_fans(edges, "20250930").collect()}
    exact = dict(duck(folder(data)).execute(
        "SELECT uid, count(DISTINCT fan_uid) FROM follow_edges WHERE dt = '20250930' "
        "GROUP BY uid").fetchall())
    assert got.keys() == exact.keys()
    for uid, n in exact.items():
        assert abs(got[uid] - n) <= 0.05 * n + 2, (uid, got[uid], n)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_distinct_accounts_within_bound(spark, data):
    edges = read_table(spark, folder(data), "follow_edges")
    got = approx_distinct_accounts(edges, "20250930").first().accounts
    (exact,) = duck(folder(data)).execute(
        "SELECT count(DISTINCT uid) FROM follow_edges WHERE dt = '20250930'").fetchone()
    assert abs(got - exact) <= 0.03 * exact + 2


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_follower_quantiles_rank_error(spark, data):
    totals = read_table(spark, folder(data), "user_totals")
    values = sorted(r.fans_num for r in totals.collect()
                    if r.fans_num is not None and r.fans_num >= 0)
    n = len(values)
    rows = approx_follower_quantiles(totals).collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        assert r.fans_num in set(values)
        below = sum(v < r.fans_num for v in values)
        at_or_below = sum(v <= r.fans_num for v in values)
        assert below <= r.q * n + 0.001 * n
        assert at_or_below >= r.q * n - 0.001 * n


def _draw(uid: int) -> float:
    return int(hashlib.md5(f"42:baseline|{uid}".encode()).hexdigest()[:8], 16) / 2 ** 32


@pytest.mark.parametrize("n", [1, 100, 1080])
def test_baseline_sample_matches_brute_force(spark, n):
    totals = read_table(spark, folder("sf0.01"), "user_totals")
    got = sorted(r.uid for r in sample_baseline(baseline_candidates(totals), n).collect())
    cands = [r.uid for r in totals.collect() if r.fans_num is not None and r.fans_num > 1000]
    want = sorted(sorted(cands, key=lambda u: (_draw(u), u))[:n])
    assert got == want
