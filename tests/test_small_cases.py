"""Cohort jobs on a made-up graph that is small enough to work out by hand.

Four fans follow each account, and only their gender differs.  Of the fans of accounts 10, 11,
20 and 21 three, one, one and none have gender 1.  Account 12 has no fans.
"""

from __future__ import annotations

import math

import pytest

from fanlens.plans import jobs
from fanlens.plans.audience import RunParams
from fanlens.sources.tables import TABLE_SCHEMAS, table_path

from .conftest import duck, folder

DT = "20250930"
EVERYONE = RunParams(fraction=1.0, min_fans=3)
MEN = {10: 3, 11: 1, 20: 1, 21: 0}


def t_tail(t: float, nu: float) -> float:
    """Two-sided p-value by Simpson's rule over Student's density from 0 to t."""
    scale = math.gamma((nu + 1) / 2) / math.sqrt(nu * math.pi) / math.gamma(nu / 2)
    n, t = 2000, abs(t)
    f = [scale * (1 + (k * t / n) ** 2 / nu) ** (-(nu + 1) / 2) for k in range(n + 1)]
    return 1 - 2 * t / n / 3 * (f[0] + f[-1] + 4 * sum(f[1:-1:2]) + 2 * sum(f[2:-1:2]))


# Shares of gender 1: 3/4 and 1/4 against 1/4 and 0; variances 1/8 and 1/32.
ERROR = math.sqrt(1 / 16 + 1 / 64)
T = (1 / 2 - 1 / 8) / ERROR
P = t_tail(T, ERROR ** 4 / (1 / 16 ** 2 + 1 / 64 ** 2))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("graph"))
    edges = [(a, 100 * a + k, DT) for a in MEN for k in range(4)]
    fans = [(fan, "1" if fan % 100 < MEN[a] else "2") for a, fan, _ in edges]
    lists = [(10, "car", "20250901"), *[(a, "car", "20250908") for a in (10, 11, 12)],
             (20, "common", "20250901"), (21, "common", "20250901")]
    tables = {
        "follow_edges": edges, "cohort_members": lists, "field_rosters": lists,
        "user_profile": [(u, g, "2", "11", "1", "1", None, DT) for u, g in fans],
        "relation_counts": [(u, 10, 10, 10, DT) for u, _ in fans],
        "activity_level": [], "birth_decade": [], "zodiac": [], "daily_posts": [],
        "vocab_lines": duck(folder("sf0.001")).execute("SELECT line FROM vocab_lines").fetchall(),
        # The audience of account 10 as exported text, and records of the other cohort.
        "fan_row_lines": [("\x01".join([str(a), str(fan), "1" if fan % 100 < MEN[a] else "2", *["\\N"] * 10,
                                        "0", "0"]),) for a, fan, _ in edges if a < 20],
        "count_record_lines": [("20<>0-1:1,0-2:3",), ("21<>0-1:0,0-2:4",)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(table_path(path, name))
    return path


def _man(rows):
    return next(r for r in rows if r.val == "1" and getattr(r, "feat", "gender") == "gender"
                and getattr(r, "feat_idx", 0) == 0)


def test_exploratory_comparison_is_baseline_minus_target(spark, base):
    rows = jobs.exploratory_comparison(spark, base, params=EVERYONE).collect()
    assert len(rows) == 110
    assert _man(rows).t_val == pytest.approx(-T) and _man(rows).p_val == pytest.approx(P, abs=1e-7)
    woman = next(r for r in rows if r.feat_idx == 0 and r.val == "2")
    assert woman.t_val == pytest.approx(T)
    assert all(r.t_val is None for r in rows if r.feat_idx == 2)  # one province: no variance


def test_models_of_all_list_dates_and_their_change(spark, base):
    rows = jobs.list_backfill(spark, base, params=EVERYONE).collect()
    first, second = (_man([r for r in rows if r.list_dt == dt]) for dt in ("20250901", "20250908"))
    assert (first.cnt_wh, first.mean_wh, first.t_val) == (1, 0.75, None)
    assert (second.cnt_wh, second.mean_wh, second.mean_cu) == (2, 0.5, 0.125)
    assert second.t_val == pytest.approx(T) and second.p_val == pytest.approx(P, abs=1e-7)
    change = _man(jobs.list_drift(spark, base, params=EVERYONE).collect())
    assert (change.prev_list_dt, change.list_dt, change.change) == ("20250901", "20250908", -0.25)


def test_top_features_and_summary(spark, base):
    top = jobs.top_significant_features(spark, base, k=1, alpha=1.0, fields=["car"], params=EVERYONE).collect()
    assert [(r.rank, r.feat, r.val) for r in top] == [(1, "gender", "1")]  # ties by vocabulary order
    assert not jobs.top_significant_features(spark, base, fields=["car"], params=EVERYONE).collect()
    summary = {r.field: tuple(r)[1:] for r in jobs.cohort_audience_summary(spark, base, EVERYONE).collect()}
    assert summary == {"car": ("20250908", 3, 2, 8, 2), "common": ("20250901", 2, 2, 8, 2)}


def test_model_from_records(spark, base):
    man = _man(jobs.model_from_count_records(spark, base).collect())
    assert (man.cnt_wh, man.cnt_cu, man.mean_wh, man.mean_cu) == (2, 2, 0.5, 0.125)
    assert man.t_val == pytest.approx(T) and man.p_val == pytest.approx(P, abs=1e-7)
    assert man.diff == pytest.approx(0.375 / (0.125 * (1 - P) / (1 + P)), rel=1e-6)
