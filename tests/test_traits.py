"""Stored attributes, day bitmaps and the jobs on audience traits."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from fanlens.functions.student_t import two_sided_p
from fanlens.operators.daybits import active_days_by_date
from fanlens.operators.enrich import active_days, enrich_edges
from fanlens.plans import model_jobs, trait_jobs
from fanlens.plans.audience import Audience, LONG_LISTS
from fanlens.plans.campaign_jobs import long_list_model

from .conftest import assert_same_rows, duck, folder

CASES = {
    "field_affinity": (trait_jobs.field_affinity, trait_jobs.FIELD_AFFINITY_SQL),
    "audience_activity_trend": (trait_jobs.audience_activity_trend, trait_jobs.AUDIENCE_ACTIVITY_TREND_SQL),
    "audience_turnover": (trait_jobs.audience_turnover, trait_jobs.AUDIENCE_TURNOVER_SQL),
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, name, data):
    job, sql = CASES[name]
    got = job(spark, folder(data))
    res = duck(folder(data)).execute(sql)
    assert got.columns == [d[0] for d in res.description]
    rows = got.collect()
    assert rows
    assert_same_rows([tuple(r) for r in rows], res.fetchall(), rel=1e-9)


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_stored_attributes_are_joined_without_a_shuffle(spark):
    base = folder("sf0.001")
    params = trait_jobs.store_profiles(spark, base)
    a, plain = Audience(spark, base, params), Audience(spark, base, LONG_LISTS)
    edges = a.account_edges(a.newest_lists(["car"]))
    rows = enrich_edges(edges, a.attributes())
    assert_same_rows([tuple(r) for r in rows.collect()],
                     [tuple(r) for r in enrich_edges(edges, plain.attributes()).collect()])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(enrich_edges(plain.edges(), a.attributes()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1  # of the edges
    # A later run of one field gives the same rows from the stored profiles.
    again = trait_jobs.field_affinity(spark, base, ["car"], params)
    first = trait_jobs.field_affinity(spark, base).where("field = 'car'")
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in first.collect()])
    model = model_jobs.field_cohort_model(spark, base, params=params)
    assert_same_rows([tuple(r) for r in model.collect()],
                     [tuple(r) for r in long_list_model(spark, base).collect()])


def test_one_pass_gives_the_active_days_of_every_date(spark):
    posts = spark.read.parquet(f"{folder('sf0.01')}/daily_posts.parquet")
    dates = ["20250923", "20251002", "20250930"]
    many = active_days_by_date(posts, dates)
    for day, start in zip(dates, ("20250825", "20250903", "20250901")):
        own = many.where(F.col("as_of") == day).drop("as_of")
        assert_same_rows([tuple(r) for r in own.collect()],
                         [tuple(r) for r in active_days(posts, start, day).collect()])


def test_long_stretches_of_days_take_several_words(spark):
    # Made-up activity: user 1 posts daily for five months, user 2 on one day, user 3 never.
    rows = spark.range(150).selectExpr(
        "1L AS uid", "date_format(date_add(DATE'2025-01-01', cast(id AS int)), 'yyyyMMdd') AS dt",
        "cast(id % 2 AS bigint) AS tran_cnt", "1L AS orig_cnt")
    more = spark.createDataFrame([(2, "20250310", None, 4), (2, "20250310", 3, 0), (3, "20250310", 0, 0)],
                                 "uid long, dt string, tran_cnt long, orig_cnt long")
    posts = rows.unionByName(more).selectExpr("*", "'10000' AS platform_code", "'10000' AS app_class_code")
    got = {(r.uid, r.as_of): (r.tran_days, r.orig_days)
           for r in active_days_by_date(posts, ["20250131", "20250315", "20250531"], 100).collect()}
    assert got == {(1, "20250131"): (15, 31), (1, "20250315"): (37, 74), (2, "20250315"): (1, 1),
                   (1, "20250531"): (50, 99), (2, "20250531"): (1, 1)}


def test_findings_against_repeated_tests(spark):
    base = folder("sf0.01")
    fields = ["car", "design"]
    got = {(r.field, r.feat, r.val): r for r in trait_jobs.robust_findings(spark, base, fields).collect()}
    a = Audience(spark, base, LONG_LISTS)
    shares = a.member_shares(a.newest_lists([*fields, "common"])).collect()
    cells = []

    def moments(x):
        mean = sum(x) / len(x)
        return mean, sum((v - mean) ** 2 for v in x) / (len(x) - 1), len(x)

    def test_of(x, y):
        if len(x) < 2 or len(y) < 2:
            return None
        (m1, v1, n1), (m2, v2, n2) = moments(x), moments(y)
        p1, p2 = v1 / n1, v2 / n2
        if math.sqrt(p1 + p2) < 1e-12:
            return None
        return (m1 - m2) / math.sqrt(p1 + p2), (p1 + p2) ** 2 / (p1 ** 2 / (n1 - 1) + p2 ** 2 / (n2 - 1))

    for v in a.vocab.values:
        known = {c: [r[f"s{v.ord}"] for r in shares if r.cohort == c and r[f"s{v.ord}"] is not None]
                 for c in (*fields, "common")}
        for f in fields:
            x = known[f]
            for k in range(-1, len(x)):
                found = test_of(x if k < 0 else x[:k] + x[k + 1:], known["common"])
                if found:
                    cells.append((f, v.feat, v.val, k, *found))
    frame = spark.createDataFrame(cells, "field string, feat string, val string, k int, t double, nu double")
    p, worst = {}, {}
    for r in frame.withColumn("p", two_sided_p(F.col("t"), F.col("nu"))).collect():
        key = r.field, r.feat, r.val
        if r.k < 0:
            p[key] = r.p
        else:
            worst[key] = max(worst.get(key, 0), r.p)
    assert len(got) == 220 and len(p) > 50
    ordered = sorted(p.values())
    for key, row in got.items():
        if key not in p:
            assert row.p_val is None and row.q_val is None and row.worst_p is None and row.holds is None
            continue
        q = min(1.0, min(len(ordered) * x / sum(y <= x for y in ordered) for x in ordered if x >= p[key] - 1e-12))
        assert row.p_val == pytest.approx(p[key], abs=1e-9) and row.q_val == pytest.approx(q, abs=1e-7)
        assert row.q_val >= row.p_val
        assert row.worst_p == (pytest.approx(worst[key], abs=1e-7) if key in worst else None)
        assert row.holds == (None if row.worst_p is None else row.q_val <= 0.05 and row.worst_p <= 0.05)
