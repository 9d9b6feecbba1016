"""Cohort edges and fan enrichment.

A fan row is a follow edge of a cohort account, enriched with 13 raw
attributes of the fan from five dated attribute tables and a 30-day
activity summary.  The attribute tables are keyed by user, so they are
joined together once into one table keyed by user and then meet the edges
in a single join on the fan id.  The edges are shuffled once, on the fan,
which spreads a celebrity account's edges over all partitions; skew on a
very active fan is left to adaptive execution, which splits oversized join
partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.functions.sql import quote
from fanlens.operators.sizing import is_small
from fanlens.sources.text import FAN_ROW_NAMES

# User statuses that mark invalid users; NULL status is kept.
INVALID_STATUSES = ("7", "8")
# Activity statistic type of the monthly activity level.
MONTHLY_STAT_TYPE = "2"
# Snapshot date of the mined zodiac table that enrichment reads, whatever the as-of date.
ZODIAC_DT = "20160113"
# Platform and app-class codes of the main posting channel.
MAIN_CHANNEL = ("10000", "10000")

ATTRIBUTE_COLUMNS = FAN_ROW_NAMES[2:]


def _in_list(values: Sequence[str]) -> str:
    return ", ".join(quote(v) for v in values)


def valid_profiles(user_profile: DataFrame, as_of: str,
                   excluded: Sequence[str] = INVALID_STATUSES) -> DataFrame:
    """Profiles of snapshot ``as_of`` whose status is NULL or not an excluded one."""
    return user_profile.where(f"dt = {quote(as_of)} AND (user_status IS NULL OR "
                              f"user_status NOT IN ({_in_list(excluded)}))")


def active_days(daily_posts: DataFrame, start: str, end: str,
                channel: tuple[str, str] = MAIN_CHANNEL) -> DataFrame:
    """Per user: days in ``[start, end]`` with a repost and with an original post.

    Only the main channel counts.  Each user's days are gathered as sets, at most
    one entry per day of the window, so repeated, late and re-delivered rows add
    nothing beyond their day and one shuffle is enough.  Users with no active
    day in either count are absent.  Also works on a stream of activity rows.
    """
    posts = daily_posts.where(f"dt BETWEEN {quote(start)} AND {quote(end)} "
                              f"AND platform_code = {quote(channel[0])} "
                              f"AND app_class_code = {quote(channel[1])}")
    per_user = posts.groupBy("uid").agg(
        F.expr("cast(size(collect_set(if(tran_cnt > 0, dt, NULL))) AS bigint) AS tran_days"),
        F.expr("cast(size(collect_set(if(orig_cnt > 0, dt, NULL))) AS bigint) AS orig_days"))
    return per_user.where("tran_days > 0 OR orig_days > 0")


def fan_attributes(user_profile: DataFrame, relation_counts: DataFrame,
                   activity_level: DataFrame, birth_decade: DataFrame, zodiac: DataFrame,
                   daily_posts: DataFrame, as_of: str, start: str,
                   zodiac_dt: str = ZODIAC_DT, users: DataFrame | None = None) -> DataFrame:
    """One row per matching combination of a user's attribute rows, keyed by ``uid``.

    A valid profile and a relation-count row at ``as_of`` are required; the
    activity level (monthly statistic at ``as_of``), birth decade (undated),
    zodiac sign (snapshot ``zodiac_dt``) and active-day counts are optional.
    Right sides are filtered before the left joins.  Repeated attribute rows
    repeat the combination, as a join does.

    With ``users`` (a ``uid`` column) only their rows are returned.  A list short
    enough to be broadcast reduces every table before it is shuffled; a longer
    one reduces the profiles, which the other tables then join.
    """
    if users is not None:
        keep = users.select("uid").distinct()
        if is_small(keep):
            keep = F.broadcast(keep)
            relation_counts, activity_level, birth_decade, zodiac, daily_posts = (
                t.join(keep, "uid", "left_semi") for t in (
                    relation_counts, activity_level, birth_decade, zodiac, daily_posts))
        user_profile = user_profile.join(keep, "uid", "left_semi")
    a = quote(as_of)
    profile = valid_profiles(user_profile, as_of).selectExpr(
        "uid", "gender", "user_type_id", "prov_id", "marital_status", "degree")
    relations = relation_counts.where(f"dt = {a}").selectExpr(
        "uid", "filtered_atten_num", "filtered_fans_num", "filtered_recip_num")
    activity = activity_level.where(
        f"dt = {a} AND stat_type = {quote(MONTHLY_STAT_TYPE)}").selectExpr("uid", "actv_freq")
    decades = birth_decade.selectExpr("uid", "age")
    signs = zodiac.where(f"dt = {quote(zodiac_dt)}").selectExpr("uid", "constellation")
    days = active_days(daily_posts, start, as_of)
    attrs = (profile.join(relations, "uid")
             .join(activity, "uid", "left")
             .join(decades, "uid", "left")
             .join(signs, "uid", "left")
             .join(days, "uid", "left"))
    return attrs.selectExpr(
        "uid", "gender", "user_type_id", "prov_id", "marital_status", "degree",
        "actv_freq", "age", "filtered_atten_num", "filtered_fans_num",
        "filtered_recip_num", "constellation",
        "coalesce(tran_days, 0) AS tran_num", "coalesce(orig_days, 0) AS orig_num")


def enrich_edges(edges: DataFrame, attributes: DataFrame,
                 keys: Sequence[str] = ()) -> DataFrame:
    """Fan rows: ``keys..., uid, fan_uid`` and the 13 raw attributes of the fan.

    Inner join on the fan, so edges whose fan has no attribute row (or a
    NULL fan) drop out.
    """
    a = attributes.withColumnRenamed("uid", "fan_uid")
    return edges.join(a, "fan_uid").selectExpr(*keys, "uid", "fan_uid", *ATTRIBUTE_COLUMNS)
