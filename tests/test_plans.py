"""Plan properties of the flagship comparison: pruning, pushdown, no Python on rows."""

from __future__ import annotations

import pytest

from fanlens.operators.sampling import sample_edges
from fanlens.plans import jobs
from fanlens.plans.audience import Audience

from .conftest import folder


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def model_plan(spark):
    return formatted(jobs.field_cohort_model(spark, folder("sf0.001")))


@pytest.fixture(scope="module")
def edge_plan(spark):
    a = Audience(spark, folder("sf0.001"))
    return formatted(sample_edges(a.account_edges(a.newest_lists(["car", "common"])), 0.1))


def _scan(text: str, table: str) -> str:
    scans = text.split("Scan parquet")[1:]
    return next(s for s in scans if f"{table}.parquet" in s.split("ReadSchema")[0])


def test_no_python_udf_on_rows(model_plan):
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in model_plan


def test_attribute_scans_are_pruned_and_filtered(model_plan):
    profile = _scan(model_plan, "user_profile")
    assert "EqualTo(dt,20250930)" in profile
    posts = _scan(model_plan, "daily_posts")
    assert "logged_at" not in posts.split("ReadSchema")[1].split("\n")[0]
    assert "GreaterThanOrEqual(dt,20250901)" in posts


def test_attribute_tables_are_reduced_to_cohort_fans(model_plan):
    # A short list of fans reduces each of the six tables by a broadcast, before any shuffle.
    assert model_plan.count("BroadcastHashJoin LeftSemi") >= 6


def test_edge_scan_is_pruned_and_sampled_before_any_shuffle(edge_plan):
    edges = _scan(edge_plan, "follow_edges")
    assert "EqualTo(dt,20250930)" in edges
    assert "ReadSchema: struct<uid:bigint,fan_uid:bigint,dt:string>" in edges
    blocks = edge_plan.split("\n\n")
    sample = [b for b in blocks if ") Filter" in b.split("\n")[0] and "md5(" in b]
    assert sample
    assert sample[0].split("Input [")[1].split("]")[0] == "3"
