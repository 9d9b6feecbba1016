"""Reach estimates, booking plans and survey panels."""

from __future__ import annotations

from collections import Counter

import pytest

from fanlens.plans import jobs, reach_jobs
from fanlens.plans.audience import ALL_FIELDS

from .conftest import assert_same_rows, duck, folder


@pytest.mark.parametrize("data", ["sf0.01", "odd", "sf0.1"])
def test_reach_is_close_to_the_exact_numbers(spark, data):
    base = folder(data)
    exact = {(r[0], r[1]): r[2:] for r in duck(base).execute(reach_jobs.EXACT_LIST_REACH_SQL).fetchall()}
    got = {(r.field, r.dt): r for r in reach_jobs.list_reach_history(spark, base).collect()}
    assert got.keys() == exact.keys()
    for key, (members, reach, kept, either) in exact.items():
        row = got[key]
        assert row.members == members and abs(row.reach - reach) <= 0.03 * reach + 2
        assert (row.kept is None) == (kept is None)
        assert kept is None or abs(row.kept - kept) <= 0.03 * either + 2


def greedy(fans: dict[int, set[int]], k: int) -> list[tuple]:
    reached, plan = set(), []
    for step in range(1, k + 1):
        uid = min(fans, key=lambda u: (-len(fans[u] - reached), u), default=None)
        if uid is None or not fans[uid] - reached:
            break
        added = len(fans[uid] - reached)
        reached |= fans[uid]
        plan.append((step, uid, len(fans[uid]), added, len(reached)))
    return plan


@pytest.mark.parametrize("data,k", [("sf0.01", 20), ("odd", 4)])
def test_each_booking_adds_the_most_people(spark, data, k):
    base = folder(data)
    rows = duck(base).execute(f"""
        SELECT DISTINCT r.field, e.uid, e.fan_uid FROM field_rosters r JOIN follow_edges e USING (uid)
        WHERE r.field IN {tuple(ALL_FIELDS)} AND e.dt = '20250930' AND e.fan_uid IS NOT NULL
          AND r.dt = (SELECT max(dt) FROM field_rosters x WHERE x.field = r.field)""").fetchall()
    want = []
    for field in ALL_FIELDS:
        fans: dict[int, set[int]] = {}
        for f, uid, fan in rows:
            if f == field:
                fans.setdefault(uid, set()).add(fan)
        want += [(field, *step) for step in greedy(fans, k)]
    got = [tuple(r) for r in reach_jobs.campaign_plan(spark, base, k).collect()]
    assert sorted(got) == sorted(want) and got


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_panels(spark, data):
    base = folder(data)
    panel = [tuple(r) for r in reach_jobs.audience_panel(spark, base).collect()]
    assert_same_rows(panel, duck(base).execute(reach_jobs.AUDIENCE_PANEL_SQL).fetchall())
    weights, sizes = Counter(), {}
    for uid, _, fans, weight in panel:
        weights[uid] += weight
        sizes[uid] = fans
    assert weights == pytest.approx(sizes)
    smaller = {(r.uid, r.fan_uid) for r in reach_jobs.audience_panel(spark, base, 3).collect()}
    assert smaller <= {row[:2] for row in panel}


def test_only_a_few_fans_of_an_account_reach_the_shuffle(spark):
    plan = reach_jobs.audience_panel(spark, folder("sf0.001"))._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job,joined", [(reach_jobs.audience_panel, 3), (jobs.field_audience_segments, 1)])
def test_profiles_are_not_broadcast_however_small_their_files_are(spark, job, joined):
    plan = job(spark, folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == joined
