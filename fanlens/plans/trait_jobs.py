"""Jobs on the traits of whole audiences: how far a field's fans differ from all users, how
active they are from day to day, whom accounts gain and lose, and which findings hold up."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fanlens.functions.dates import shift_days
from fanlens.functions.sql import quote
from fanlens.operators.compare import (all_cohort_moments, attach_baseline, compare_moments, share_rows,
                                       vocab_lookup)
from fanlens.operators.counting import count_col, to_long, wide_counts
from fanlens.operators.daybits import COUNTERS, day_bitmaps, days_in_window
from fanlens.operators.features import standardize_features
from fanlens.operators.moments import adjust_for_tests, p_without_one
from fanlens.operators.shares import production_shares, share_col
from fanlens.operators.sizing import broadcast_if_small
from fanlens.plans import reference_sql as ref
from fanlens.plans.audience import (ACTIVITY_DAYS, ALL_FIELDS, Audience, BASELINE_FIELD, COHORT,
                                    DEFAULT_AS_OF, LONG_LISTS, RunParams)
from fanlens.plans.campaign_jobs import fans_by_fields
from fanlens.session import checkpoint_root, run_folder
from fanlens.sources.vocabulary import READ_VOCABULARY_SQL

# Days reported by the activity trend.
TREND_DAYS = ("20250923", "20251002")


def store_profiles(spark: SparkSession, base_dir: str, params: RunParams = LONG_LISTS,
                   out_dir: str | None = None) -> RunParams:
    """Store the attributes of every user once; runs with the returned parameters use them."""
    name = f"fan_attributes_{params.as_of}_{uuid.uuid4().hex[:12]}"
    path = f"{out_dir}/{name}" if out_dir else run_folder(spark, name)
    Audience(spark, base_dir, params).store_attributes(name, path)
    return replace(params, profiles=name)


def field_affinity(spark: SparkSession, base_dir: str, fields: Sequence[str] = ALL_FIELDS,
                   params: RunParams = LONG_LISTS) -> DataFrame:
    """How far each field's audience is above or below all users in every feature value.

    ``affinity`` is 100 where a value is as frequent among the fans as among all users.  Every
    user is profiled once for all fields; with ``params`` from :func:`store_profiles` the
    stored profiles are used again.
    """
    if not params.profiles:
        params = store_profiles(spark, base_dir, params)
    a = Audience(spark, base_dir, params)
    users = a.users().join(fans_by_fields(a, fields), "uid", "left")
    features = standardize_features(users, keys=("uid", "fields"))
    # One row per combination of fields that somebody follows; NULL follows none.
    counts = [count_col(v) for v in a.vocab.values]
    sets = wide_counts(features, a.vocab, ["fields"]).select("fields", *counts)
    nobody = spark.range(1).selectExpr("0L AS fields", *[f"0L AS {c}" for c in counts])
    groups = ", ".join(["named_struct('field', cast(NULL AS string), 'inside', true)"] + [
        f"named_struct('field', {quote(f)}, 'inside', coalesce(fields, 0L) & {1 << i}L > 0)"
        for i, f in enumerate(fields)])
    by_field = (sets.unionByName(nobody).selectExpr(f"inline(array({groups}))", *counts)
                .groupBy("field").agg(*[F.expr(f"sum(if(inside, {c}, 0L)) AS {c}") for c in counts]))
    shares = production_shares(by_field, a.vocab, keys=("field", *counts))
    cells = ", ".join(f"named_struct('ord', {v.ord}, 'fans', {count_col(v)}, 'fan_share', {share_col(v)})"
                      for v in a.vocab.values)
    everyone = F.max(F.when(F.col("field").isNull(), F.col("fan_share"))).over(Window.partitionBy("ord"))
    return (shares.selectExpr("field", f"inline(array({cells}))").withColumn("user_share", everyone)
            .where(F.col("field").isNotNull())
            .select("field", vocab_lookup(a.vocab, "feat").alias("feat"),
                    vocab_lookup(a.vocab, "val").alias("val"), "fans", "fan_share", "user_share",
                    F.try_divide(100 * F.col("fan_share"), "user_share").alias("affinity")))


def audience_activity_trend(spark: SparkSession, base_dir: str, first: str = TREND_DAYS[0],
                            last: str = TREND_DAYS[1], fields: Sequence[str] = ALL_FIELDS,
                            params: RunParams = LONG_LISTS) -> DataFrame:
    """Per field and day, how many of its fans were active in the 30 days up to it.

    The activity table is read once for all days: each user's active days are kept as a
    bitmap, and each day's window counts bits of it.
    """
    days = [first]
    while days[-1] < last:
        days.append(shift_days(days[-1], 1))
    start = shift_days(first, 1 - ACTIVITY_DAYS)
    a = Audience(spark, base_dir, params)
    fans = fans_by_fields(a, fields).join(day_bitmaps(a.tables.daily_posts, start, last), "uid", "left")
    totals, cells = ["count(1) AS fans"], []
    for k, day in enumerate(days):
        names = []
        for name in COUNTERS:
            active = days_in_window(name, start, shift_days(day, 1 - ACTIVITY_DAYS), day)
            totals += [f"count_if({active} > 0) AS {name}_people_{k}", f"sum({active}) AS {name}_days_{k}"]
            names += [f"'{name}_people', {name}_people_{k}", f"'{name}_days', {name}_days_{k}"]
        cells.append(f"named_struct('as_of', {quote(day)}, {', '.join(names)})")
    sets = fans.groupBy("fields").agg(*map(F.expr, totals))
    nobody = spark.range(1).selectExpr("0L AS fields", *[
        f"0L AS {t.rsplit(' ', 1)[1]}" for t in totals])
    inside = ", ".join(f"named_struct('field', {quote(f)}, 'inside', fields & {1 << i}L > 0)"
                       for i, f in enumerate(fields))
    rows = (sets.unionByName(nobody).selectExpr("fields", "fans", f"inline(array({', '.join(cells)}))")
            .selectExpr("*", f"inline(array({inside}))"))
    names = ["fans", *[f"{n}_{x}" for n in COUNTERS for x in ("people", "days")]]
    return (rows.groupBy("field", "as_of")
            .agg(*[F.expr(f"sum(if(inside, {n}, 0L)) AS {n}") for n in names])
            .selectExpr("field", "as_of", "fans", "tran_people AS reposters", "orig_people AS posters",
                        "try_divide(cast(tran_days AS double), fans) AS mean_tran_days",
                        "try_divide(cast(orig_days AS double), fans) AS mean_orig_days"))


def audience_turnover(spark: SparkSession, base_dir: str, before: str = "20250929",
                      fields: Sequence[str] = ALL_FIELDS, params: RunParams = LONG_LISTS) -> DataFrame:
    """What kind of people each listed account gained and lost between two graph snapshots.

    A fan is marked once by the snapshots that it appears in, so counts of the older snapshot
    and the changes to the newer one come from one pass; people are described as they are at
    the as-of date.
    """
    a = Audience(spark, base_dir, params)
    accounts = broadcast_if_small(a.newest_lists(fields).select("uid").distinct())
    edges = (a.tables.follow_edges.where(F.col("dt").isin(before, params.as_of))
             .join(accounts, "uid").groupBy("uid", "fan_uid")
             .agg(F.max(F.col("dt") == before).alias("was"), F.max(F.col("dt") == params.as_of).alias("is")))
    people = a.users().withColumnRenamed("uid", "fan_uid")
    features = standardize_features(edges.join(people, "fan_uid"), keys=("uid", "was", "is"))
    # At most three rows per account: people who stayed, came and left.
    counts = to_long(wide_counts(features, a.vocab, ["uid", "was", "is"]), a.vocab, ["uid", "was", "is"],
                     "c", "cnt")
    return counts.groupBy("uid", "feat", "val").agg(
        *[F.expr(f"sum(if({kind}, cnt, 0L)) AS {name}") for name, kind in (
            ("fans_before", "was"), ("gained", "NOT was"), ("lost", "NOT is"), ("fans_after", "is"))])


def robust_findings(spark: SparkSession, base_dir: str, fields: Sequence[str] = ALL_FIELDS,
                    baseline_field: str = BASELINE_FIELD, alpha: float = 0.05,
                    params: RunParams = LONG_LISTS) -> DataFrame:
    """Which differences from the baseline hold up over all fields and without any one account.

    ``q_val`` is the p-value adjusted for the number of tests (false discovery rate), and
    ``worst_p`` the largest p-value when one influencer at a time is left out.
    """
    a = Audience(spark, base_dir, params)
    checkpoint_root(spark)
    shares = a.member_shares(a.newest_lists([*fields, baseline_field])).checkpoint(eager=True)
    moments = all_cohort_moments(spark, shares, a.vocab, [*fields, baseline_field], COHORT)
    # One row per field and vocabulary value.
    full = attach_baseline(moments, baseline_field, COHORT).checkpoint(eager=True)
    model = compare_moments(full, a.vocab, fields, COHORT).select(COHORT, "ord", "feat", "val", "t_val", "p_val")
    # Accounts with equal shares give equal results, so each share is tested once.
    observed = (share_rows(shares, a.vocab, [COHORT]).where(F.col("share").isNotNull()
                                                            & F.col(COHORT).isin(*fields)).distinct())
    worst = (observed.join(F.broadcast(full), [COHORT, "ord"]).withColumn("p", p_without_one())
             .groupBy(COHORT, "ord").agg(F.max("p").alias("worst_p")))
    tested = adjust_for_tests(model.join(worst, [COHORT, "ord"], "left"), "p_val", "q_val")
    worst_p = F.when(F.col("p_val").isNotNull(), F.col("worst_p"))
    return tested.select(
        F.col(COHORT).alias("field"), "feat", "val", "t_val", "p_val", "q_val", worst_p.alias("worst_p"),
        F.when(F.col("q_val").isNotNull() & worst_p.isNotNull(),
               (F.col("q_val") <= alpha) & (worst_p <= alpha)).alias("holds"))


_LISTS = ref.newest_members_sql(list(ALL_FIELDS), "field_rosters")
_FIELDS = f"SELECT unnest({list(ALL_FIELDS)}) AS field"

FIELD_AFFINITY_SQL = f"""
WITH people AS ({ref.user_features_sql()}),
traits AS (SELECT uid, feat, val FROM (UNPIVOT people ON {ref.FEATURES} INTO NAME feat VALUE val)
           JOIN ({READ_VOCABULARY_SQL}) USING (feat, val)),
fans AS (SELECT DISTINCT l.cohort AS field, e.fan_uid AS uid FROM follow_edges e
         JOIN ({_LISTS}) l ON l.uid = e.uid WHERE e.dt = '20250930'),
n AS (SELECT field, feat, val, count(*) AS n FROM fans JOIN traits USING (uid) GROUP BY ALL),
u AS (SELECT feat, val, count(*) AS n FROM traits GROUP BY ALL),
cells AS (SELECT f.field, v.feat, v.val, coalesce(n.n, 0) AS fans, coalesce(u.n, 0) AS users
          FROM ({_FIELDS}) f CROSS JOIN ({READ_VOCABULARY_SQL}) v
          LEFT JOIN n USING (field, feat, val) LEFT JOIN u USING (feat, val)),
shares AS (SELECT field, feat, val, fans, fans / nullif(sum(fans) OVER w, 0) AS fan_share,
                  users / nullif(sum(users) OVER w, 0) AS user_share
           FROM cells WINDOW w AS (PARTITION BY field, feat))
SELECT *, 100 * fan_share / nullif(user_share, 0) AS affinity FROM shares"""

AUDIENCE_ACTIVITY_TREND_SQL = f"""
WITH fans AS (SELECT DISTINCT l.cohort AS field, e.fan_uid AS uid FROM follow_edges e
              JOIN ({_LISTS}) l ON l.uid = e.uid WHERE e.dt = '20250930' AND e.fan_uid IS NOT NULL),
days AS (SELECT strftime(d, '%Y%m%d') AS as_of, strftime(d - INTERVAL 29 DAY, '%Y%m%d') AS start
         FROM generate_series(DATE '2025-09-23', DATE '2025-10-02', INTERVAL 1 DAY) t(d)),
active AS (SELECT as_of, uid, count(DISTINCT CASE WHEN tran_cnt > 0 THEN dt END) AS tran,
                  count(DISTINCT CASE WHEN orig_cnt > 0 THEN dt END) AS orig
           FROM days JOIN daily_posts ON dt BETWEEN start AND as_of
           WHERE platform_code = '10000' AND app_class_code = '10000' GROUP BY ALL)
SELECT f.field, d.as_of, count(fans.uid) AS fans, count(CASE WHEN tran > 0 THEN 1 END) AS reposters,
       count(CASE WHEN orig > 0 THEN 1 END) AS posters,
       sum(coalesce(tran, 0)) / nullif(count(fans.uid), 0) AS mean_tran_days,
       sum(coalesce(orig, 0)) / nullif(count(fans.uid), 0) AS mean_orig_days
FROM ({_FIELDS}) f CROSS JOIN days d LEFT JOIN fans USING (field)
LEFT JOIN active ON active.uid = fans.uid AND active.as_of = d.as_of GROUP BY ALL"""

AUDIENCE_TURNOVER_SQL = f"""
WITH people AS ({ref.user_features_sql()}),
fans AS (SELECT e.uid, e.fan_uid, bool_or(e.dt = '20250929') AS was, bool_or(e.dt = '20250930') AS now
         FROM follow_edges e WHERE e.dt IN ('20250929', '20250930') AND e.uid IN (SELECT uid FROM ({_LISTS}))
           AND e.fan_uid IN (SELECT uid FROM people) GROUP BY ALL),
traits AS (SELECT uid AS fan_uid, feat, val FROM (UNPIVOT people ON {ref.FEATURES} INTO NAME feat VALUE val)),
n AS (SELECT uid, feat, val, count(CASE WHEN was THEN 1 END) AS b, count(CASE WHEN NOT was THEN 1 END) AS g,
             count(CASE WHEN NOT now THEN 1 END) AS l, count(CASE WHEN now THEN 1 END) AS a
      FROM fans JOIN traits USING (fan_uid) GROUP BY ALL)
SELECT f.uid, v.feat, v.val, coalesce(b, 0) AS fans_before, coalesce(g, 0) AS gained,
       coalesce(l, 0) AS lost, coalesce(a, 0) AS fans_after
FROM (SELECT DISTINCT uid FROM fans) f CROSS JOIN ({READ_VOCABULARY_SQL}) v LEFT JOIN n USING (uid, feat, val)"""
