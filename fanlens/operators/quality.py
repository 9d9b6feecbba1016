"""Data checks on the attribute snapshots that enrichment reads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.operators.enrich import MONTHLY_STAT_TYPE, ZODIAC_DT


def repeated_users(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, uid, rows, distinct_rows`` for users with more than one row.

    Rows are first reduced to distinct rows with their counts (partial
    aggregation), then summed per user.
    """
    by_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_user = by_row.groupBy("uid").agg(F.sum("_n").alias("rows"),
                                         F.count(F.lit(1)).alias("distinct_rows"))
    return per_user.where(F.col("rows") > 1).select(
        F.lit(table_name).alias("table_name"), "uid",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"))


def dimension_repeat_check(user_profile: DataFrame, activity_level: DataFrame,
                           birth_decade: DataFrame, relation_counts: DataFrame,
                           zodiac: DataFrame, as_of: str,
                           zodiac_dt: str = ZODIAC_DT) -> DataFrame:
    """Users with several rows in a snapshot that enrichment joins, per table.

    Snapshots as enrichment reads them, without the status filter.
    """
    snaps = [
        ("user_profile", user_profile.where(F.col("dt") == as_of)),
        ("activity_level", activity_level.where((F.col("dt") == as_of)
                                                & (F.col("stat_type") == MONTHLY_STAT_TYPE))),
        ("birth_decade", birth_decade),
        ("relation_counts", relation_counts.where(F.col("dt") == as_of)),
        ("zodiac", zodiac.where(F.col("dt") == zodiac_dt)),
    ]
    return reduce(DataFrame.unionByName, [repeated_users(df, name) for name, df in snaps])
