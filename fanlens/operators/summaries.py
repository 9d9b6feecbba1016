"""Small summaries of audiences (theta sketches) that answer how many people groups reach.

A summary holds the accounts' fans exactly while they are few and a uniform sample of fixed
size beyond.  Summaries can be united and intersected, so the reach of any group of accounts,
and the overlap of two groups, follow from them without reading edges again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2**15 values: a standard error of about 0.6 % and at most 256 KB for a large audience.
SUMMARY_LOG_SIZE = 15


def audience_summaries(edges: DataFrame, log_size: int = SUMMARY_LOG_SIZE) -> DataFrame:
    """``uid, summary``: one row per account with a fan.  Repeated edges change nothing, and each
    task sends one summary per account, whatever the number of its fans."""
    return (edges.where(F.col("fan_uid").isNotNull()).groupBy("uid")
            .agg(F.theta_sketch_agg("fan_uid", log_size).alias("summary")))


def list_reach(lists: DataFrame, summaries: DataFrame, log_size: int = SUMMARY_LOG_SIZE) -> DataFrame:
    """``field, dt, members, reach, kept`` of every list in ``lists(uid, field, dt)``.

    ``reach`` estimates the people who follow a member, ``kept`` those among them whom the
    field's list before reached too; NULL for a field's first list.
    """
    def people(summary: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(summary), F.lit(0)).cast("bigint")

    united = (lists.select("uid", "field", "dt").distinct().join(summaries, "uid", "left")
              .groupBy("field", "dt").agg(F.count("*").alias("members"),
                                          F.theta_union_agg("summary", log_size).alias("summary")))
    before = Window.partitionBy("field").orderBy("dt")
    pairs = united.select("*", F.lag("summary").over(before).alias("earlier"),
                          F.lag("dt").over(before).alias("earlier_dt"))
    return pairs.select("field", "dt", "members", people(F.col("summary")).alias("reach"),
                        F.when(F.col("earlier_dt").isNotNull(), people(
                            F.theta_intersection("summary", "earlier"))).alias("kept"))
