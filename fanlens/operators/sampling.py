"""Repeatable sampling of edges and accounts, and the audience minimum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanlens.functions.draws import BASELINE_SALT, SEED, uniform_draw

# Default share of edges kept by the count job.
DEFAULT_FRACTION = 0.1
# Accounts need more than this many sampled fan rows to be counted.
DEFAULT_MIN_FANS = 100
# Baseline candidates need more than this many followers.
DEFAULT_MIN_FOLLOWERS = 1000
# Default number of baseline accounts drawn.
DEFAULT_BASELINE_SIZE = 50_000
# Equal ranges of the draw in which baseline candidates are counted.
DRAW_RANGES = 4096


def edge_draw(account: Column, fan: Column, salt: str = SEED) -> Column:
    """Uniform draw per (account, fan); repeated edges share it."""
    return uniform_draw(salt, account, fan)


def sample_edges(edges: DataFrame, fraction: float = DEFAULT_FRACTION,
                 account: str = "uid", fan: str = "fan_uid", salt: str = SEED) -> DataFrame:
    """Bernoulli sample without replacement: keep rows whose draw is below ``fraction``.

    A deterministic filter, so Catalyst pushes it below joins and the result
    does not depend on partitioning or on the run.
    """
    return edges.where(edge_draw(F.col(account), F.col(fan), salt) < F.lit(float(fraction)))


def keep_min_audience(counts: DataFrame, min_fans: int = DEFAULT_MIN_FANS,
                      rows_col: str = "rows") -> DataFrame:
    """Accounts with more than ``min_fans`` (sampled) fan rows."""
    return counts.where(F.col(rows_col) > F.lit(min_fans))


def baseline_candidates(user_totals: DataFrame,
                        min_followers: int = DEFAULT_MIN_FOLLOWERS) -> DataFrame:
    """Users with more than ``min_followers`` followers (NULL is not)."""
    return user_totals.where(F.col("fans_num") > F.lit(min_followers)).select("uid")


def sample_baseline(candidates: DataFrame, n: int = DEFAULT_BASELINE_SIZE,
                    salt: str = BASELINE_SALT) -> DataFrame:
    """The ``n`` candidates with the smallest draw, ties by ``uid``.

    Fewer than ``n`` candidates is an error.  Candidates are first counted per
    range of the draw, so only those up to the range of the ``n``-th are sorted:
    hardly more than ``n`` rows in all, however many candidates there are.
    """
    drawn = candidates.select("uid", uniform_draw(salt, F.col("uid")).alias("_u"))
    in_range = F.floor(F.col("_u") * DRAW_RANGES)
    counts = dict(drawn.groupBy(in_range).count().collect())
    if sum(counts.values()) < n:
        raise ValueError(f"only {sum(counts.values())} baseline candidates, fewer than {n}")
    seen, last = 0, 0
    for last in sorted(counts):
        seen += counts[last]
        if seen >= n:
            break
    return drawn.where(in_range <= last).orderBy("_u", "uid").limit(n).select("uid")
