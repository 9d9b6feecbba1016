"""Size checks before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a join side may have to be broadcast explicitly (about 15 MB of
# account ids with a cohort name).  Larger sides are shuffled, and adaptive
# execution may still broadcast them at run time when their measured size is
# small, or split skewed partitions when it is not.
DEFAULT_BROADCAST_ROWS = 500_000


def is_small(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows."""
    if max_rows is None:
        max_rows = DEFAULT_BROADCAST_ROWS
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Counting stops after ``max_rows + 1`` rows, so the check is cheap even
    when the side turns out to be large.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df
