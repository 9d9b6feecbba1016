"""Graph-wide statistics: audience sizes, account counts, follower histograms.

All are grouped aggregations with partial aggregation, so an account with a
third of all edges costs one partial row per task, not a hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bin width and number of regular bins of the follower histogram; the last
# bin holds everything from width * bins upwards.
HISTOGRAM_WIDTH = 500
HISTOGRAM_BINS = 10
# Percentiles reported for choosing follower thresholds.
FOLLOWER_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def snapshot_edges(edges: DataFrame, as_of: str) -> DataFrame:
    return edges.where(F.col("dt") == as_of)


def audience_sizes(edges: DataFrame, as_of: str) -> DataFrame:
    """``uid, fan_rows``: edge rows per account at ``as_of``, repeats and NULL fans included."""
    return snapshot_edges(edges, as_of).groupBy("uid").agg(F.count(F.lit(1)).alias("fan_rows"))


def distinct_accounts(edges: DataFrame, as_of: str) -> DataFrame:
    """One row: ``accounts`` with at least one edge row at ``as_of``."""
    return snapshot_edges(edges, as_of).agg(F.count_distinct("uid").alias("accounts"))


def approx_distinct_accounts(edges: DataFrame, as_of: str, lg_k: int = 16) -> DataFrame:
    """One row: HyperLogLog (DataSketches) estimate of the accounts at ``as_of``.

    ``lg_k`` 16 gives a relative standard error of about 0.4%, so the 3%
    bound lies beyond seven standard errors; small counts are exact.
    """
    sketch = F.hll_sketch_agg("uid", lg_k)
    return snapshot_edges(edges, as_of).agg(
        F.hll_sketch_estimate(sketch).alias("accounts"))


def approx_distinct_fans(edges: DataFrame, as_of: str, lg_k: int = 14) -> DataFrame:
    """``uid, fans``: HyperLogLog (DataSketches) estimate of distinct non-NULL fans per account.

    Repeated edges do not inflate a sketch.  A sketch keeps exact lists while
    an audience is small and grows only for large audiences, so billions of
    small audiences stay cheap in memory and shuffle, and partial sketches
    merge across tasks, so a celebrity account is no hot spot.  ``lg_k`` 14
    gives a relative standard error of about 0.8% (the 5% bound is past six
    standard errors).  An account whose fans are all NULL gets 0.
    """
    sketch = F.hll_sketch_agg("fan_uid", lg_k)
    return snapshot_edges(edges, as_of).groupBy("uid").agg(
        F.hll_sketch_estimate(sketch).alias("fans"))


def largest_audiences(sizes: DataFrame, k: int = 100) -> DataFrame:
    """``rank, uid, fan_rows``: the ``k`` largest audiences, ties by ``uid``.

    Each task keeps its own top ``k`` before the merge, so only ``k`` rows per
    task move; ranks are numbered over those ``k`` rows.
    """
    top = sizes.orderBy(F.col("fan_rows").desc(), F.col("uid").asc()).limit(k)
    w = Window.orderBy(F.col("fan_rows").desc(), F.col("uid").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "uid", "fan_rows")


def follower_histogram(spark: SparkSession, user_totals: DataFrame,
                       width: int = HISTOGRAM_WIDTH, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """``bin, label, users``: left-closed bins of ``width``, then one overflow bin.

    Bin ``i < bins`` holds ``width*i <= fans_num < width*(i+1)`` and reads
    ``'<lo>~<hi>'``; bin ``bins`` holds everything from ``width*bins`` and
    reads ``'><width*bins>'``.  Negative and NULL counts are left out; every
    bin is listed, empty ones with 0.
    """
    n = F.col("fans_num")
    counted = (user_totals.where(n.isNotNull() & (n >= 0))
               .select(F.least(F.floor(n / F.lit(width)), F.lit(bins)).cast("int").alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("users")))
    all_bins = spark.range(bins + 1).select(F.col("id").cast("int").alias("bin"))
    label = F.when(F.col("bin") < bins, F.concat(
        (F.col("bin") * width).cast("string"), F.lit("~"),
        ((F.col("bin") + 1) * width).cast("string"))).otherwise(F.lit(f">{width * bins}"))
    return (all_bins.join(counted, "bin", "left")
            .select("bin", label.alias("label"),
                    F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"))
            .orderBy("bin"))


def approx_follower_quantiles(user_totals: DataFrame,
                              qs: Sequence[float] = FOLLOWER_QUANTILES,
                              accuracy: int = 10_000) -> DataFrame:
    """``q, fans_num``: approximate percentiles of non-negative follower counts.

    ``percentile_approx`` returns values of the data with a rank error of at
    most ``N / accuracy``.
    """
    n = F.col("fans_num")
    probs = F.array(*[F.lit(float(q)) for q in qs])
    pct = (user_totals.where(n.isNotNull() & (n >= 0))
           .agg(F.percentile_approx(n, probs, accuracy).alias("v")))
    return pct.select(F.inline(F.arrays_zip(probs.alias("q"), F.col("v").alias("fans_num"))))
