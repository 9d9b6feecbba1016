"""Jobs on the reach of influencer lists: estimates from stored summaries, a booking plan,
and survey panels of every account's fans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fanlens.functions.sql import quote
from fanlens.operators.enrich import valid_profiles
from fanlens.operators.sampling import edge_draw
from fanlens.operators.sizing import broadcast_if_small
from fanlens.operators.summaries import audience_summaries, list_reach
from fanlens.plans import reference_sql as ref
from fanlens.plans.audience import ALL_FIELDS, Audience, COHORT, DEFAULT_AS_OF, RunParams
from fanlens.plans.outputs import output_path
from fanlens.sources.tables import Tables

BOOKINGS = 20
PANEL_SIZE = 200


def store_audience_summaries(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                             out_dir: str | None = None) -> str:
    """Store one summary per account of the graph and return the folder."""
    path = output_path(spark, f"audience-summaries-{as_of}", out_dir)
    edges = Tables(spark, base_dir).follow_edges.where(F.col("dt") == as_of)
    audience_summaries(edges).write.mode("errorifexists").parquet(path)
    return path


def list_reach_history(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                       summaries: str | None = None) -> DataFrame:
    """How many people each published list reaches, and how many of them the one before did.

    ``summaries`` names a folder of :func:`store_audience_summaries`; without it, summaries
    are stored first.  No edge is read for the lists themselves.
    """
    path = summaries or store_audience_summaries(spark, base_dir, as_of)
    return list_reach(Tables(spark, base_dir).field_rosters, spark.read.parquet(path))


def campaign_plan(spark: SparkSession, base_dir: str, k: int = BOOKINGS, as_of: str = DEFAULT_AS_OF,
                  fields: Sequence[str] = ALL_FIELDS, out_dir: str | None = None) -> DataFrame:
    """For each field, the influencers to book one after another, each adding the most new people.

    Fans who follow the same candidates count as one row, stored once.  Each step reads those
    rows that no booked account has reached and adds them up per candidate; only the best
    candidate of each field comes to the driver.
    """
    a = Audience(spark, base_dir, RunParams(as_of=as_of, lists="field_rosters"))
    members = broadcast_if_small(a.newest_lists(fields))
    path = output_path(spark, "campaign-audiences", out_dir)
    (a.edges().where(F.col("fan_uid").isNotNull()).join(members, "uid")
     .groupBy(F.col(COHORT).alias("field"), "fan_uid").agg(F.sort_array(F.collect_set("uid")).alias("uids"))
     .groupBy("field", "uids").agg(F.count("*").alias("people")).write.mode("errorifexists").parquet(path))
    audiences = spark.read.parquet(path)

    def gains(rows: DataFrame) -> DataFrame:
        return (rows.select("field", F.explode("uids").alias("uid"), "people")
                .groupBy("field", "uid").agg(F.sum("people").alias("fans")))

    booked: dict[str, list[int]] = {f: [] for f in fields}
    plan, reach, open_fields = [], dict.fromkeys(fields, 0), list(fields)
    for step in range(1, k + 1):
        if not open_fields:
            break
        taken = " ".join(f"WHEN {quote(f)} THEN arrays_overlap(uids, array({', '.join(f'{u}L' for u in booked[f])}))"
                         for f in open_fields if booked[f])
        left = audiences.where(F.col("field").isin(*open_fields))
        if taken:
            left = left.where(f"NOT CASE field {taken} ELSE false END")
        best = gains(left).groupBy("field").agg(
            F.max(F.struct("fans", (-F.col("uid")).alias("down"))).alias("best")).collect()
        for row in best:
            uid = -row.best.down
            booked[row.field].append(uid)
            reach[row.field] += row.best.fans
            plan.append((row.field, step, uid, row.best.fans, reach[row.field]))
        open_fields = [row.field for row in best]
    steps = spark.createDataFrame(plan, "field string, step int, uid long, added long, reach long")
    # At most k rows per field.
    return gains(audiences).join(F.broadcast(steps), ["field", "uid"]).select(
        "field", "step", "uid", "fans", "added", "reach")


def audience_panel(spark: SparkSession, base_dir: str, k: int = PANEL_SIZE,
                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """A repeatable panel of up to ``k`` valid fans of every account, with weights.

    The fans with the smallest draws are chosen.  Each task keeps its own ``k`` smallest per
    account before the shuffle, so a very large audience is as cheap as any other.
    """
    t = Tables(spark, base_dir)
    people = valid_profiles(t.user_profile, as_of).select(F.col("uid").alias("fan_uid"))
    fans = (t.follow_edges.where((F.col("dt") == as_of) & F.col("fan_uid").isNotNull())
            .select("uid", "fan_uid").distinct()
            # People and accounts grow with the graph, and Spark judges them by the compressed size of
            # their files: without the hints millions of ids may be broadcast through the driver.
            .join(people.hint("merge"), "fan_uid", "left_semi"))
    drawn = fans.withColumn("u", edge_draw(F.col("uid"), F.col("fan_uid")))
    order = Window.partitionBy("uid").orderBy("u", "fan_uid")
    panel = drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    sizes = fans.groupBy("uid").agg(F.count("*").alias("fans"))
    return panel.join(sizes.hint("merge"), "uid").select(
        "uid", "fan_uid", "fans", (F.col("fans") / F.least("fans", F.lit(k))).alias("weight"))


AUDIENCE_PANEL_SQL = f"""
WITH fans AS (SELECT DISTINCT e.uid, e.fan_uid FROM follow_edges e
              SEMI JOIN (SELECT uid FROM user_profile WHERE dt = '20250930'
                         AND coalesce(user_status, '') NOT IN ('7', '8')) p ON p.uid = e.fan_uid
              WHERE e.dt = '20250930')
SELECT uid, fan_uid, count(*) OVER (PARTITION BY uid) AS fans,
       count(*) OVER (PARTITION BY uid) / least(count(*) OVER (PARTITION BY uid), 200) AS weight
FROM fans
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY {ref.draw_sql('42', 'uid', 'fan_uid')}, fan_uid) <= 200"""

# Exact reach of every list, to hold the estimates against.
EXACT_LIST_REACH_SQL = """
WITH fans AS (SELECT DISTINCT l.field, l.dt, e.fan_uid FROM field_rosters l
              JOIN follow_edges e ON e.uid = l.uid AND e.dt = '20250930' WHERE e.fan_uid IS NOT NULL),
lists AS (SELECT field, dt, count(DISTINCT uid) AS members,
                 lag(dt) OVER (PARTITION BY field ORDER BY dt) AS earlier
          FROM field_rosters GROUP BY field, dt)
SELECT l.field, l.dt, l.members,
       (SELECT count(*) FROM fans f WHERE f.field = l.field AND f.dt = l.dt) AS reach,
       CASE WHEN l.earlier IS NOT NULL THEN (
            SELECT count(*) FROM fans f JOIN fans b ON b.fan_uid = f.fan_uid AND b.field = f.field
            WHERE f.field = l.field AND f.dt = l.dt AND b.dt = l.earlier) END AS kept,
       (SELECT count(DISTINCT fan_uid) FROM fans f
        WHERE f.field = l.field AND f.dt IN (l.dt, l.earlier)) AS either
FROM lists l"""
