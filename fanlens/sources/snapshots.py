"""Versioned tables: rows tagged by ``field`` (exact text) and a ``dt`` version.

Fields match exactly, so ``car``, ``Car``, ``car `` and ``carpool`` are four
fields.  Versions order by their ``yyyyMMdd`` text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.operators.sizing import broadcast_if_small
from fanlens.sources.tables import read_table


class SnapshotOutOfRange(IndexError):
    """The n-th newest version was asked for, but fewer versions exist."""

    def __init__(self, field: str, n: int, available: int):
        self.available = available
        super().__init__(f"version {n} of {field!r} asked for, but only {available} "
                         f"version(s) are available")


def scan_snapshot(df: DataFrame, dt: str, field: str | None = None) -> DataFrame:
    """Rows of version ``dt`` (of ``field`` when given); literal filters prune partitions."""
    cond = F.col("dt") == dt
    if field is not None:
        cond = cond & (F.col("field") == field)
    return df.where(cond)


def list_snapshots(df: DataFrame) -> DataFrame:
    """Distinct ``(field, dt)`` versions."""
    return df.select("field", "dt").distinct()


def snapshot_dates(df: DataFrame, field: str) -> list[str]:
    """Versions of ``field``, newest first.

    Returns one small value per version (never data rows) to the driver.
    """
    rows = df.where(F.col("field") == field).select("dt").distinct().collect()
    return sorted((r.dt for r in rows if r.dt is not None), reverse=True)


def nth_latest_date(df: DataFrame, field: str, n: int = 0) -> str:
    """The ``n``-th newest version of ``field``, counted from 0."""
    if n < 0:
        raise ValueError("n must be >= 0")
    dates = snapshot_dates(df, field)
    if n >= len(dates):
        raise SnapshotOutOfRange(field, n, len(dates))
    return dates[n]


def nth_latest_snapshot(df: DataFrame, field: str, n: int = 0) -> DataFrame:
    """Rows of the ``n``-th newest version of ``field``."""
    return scan_snapshot(df, nth_latest_date(df, field, n), field)


def latest_dates(df: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """``(field, dt)``: the newest version of every field (or of ``fields``)."""
    if fields is not None:
        df = df.where(F.col("field").isin(*fields))
    return df.groupBy("field").agg(F.max("dt").alias("dt"))


def latest_snapshot(df: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Rows of each field's newest version, whatever any as-of date is.

    The newest versions are one row per field, found with a partial
    aggregate and broadcast back after a size check, so a field holding a
    large share of all rows is never gathered into one join partition.
    """
    if fields is not None:
        df = df.where(F.col("field").isin(*fields))
    return df.join(broadcast_if_small(latest_dates(df)), ["field", "dt"]).select(*df.columns)


# Registered dataset kinds: influencer accounts, precise audiences, high-activity users,
# strategy-mined accounts, influencer behaviour patterns, fan statistics (published
# models), influencer evaluation standards, goods, quality posts.
DATASET_KINDS = ("USER", "TARGET", "FRQBHV", "STRATEGY", "BHVPATT", "FANSSTAT", "GROWNSTD",
                 "GOODS", "TBLOG")

# Default table of each kind under a base folder; a caller may pass its own mapping.
DEFAULT_REGISTRY: dict[str, str] = {
    "USER": "cohort_members",
    "TARGET": "target_audiences",
    "FRQBHV": "frequent_actors",
    "STRATEGY": "strategy_accounts",
    "BHVPATT": "behaviour_patterns",
    "FANSSTAT": "fan_statistics",
    "GROWNSTD": "growth_standards",
    "GOODS": "goods",
    "TBLOG": "quality_posts",
}


def read_dataset(spark: SparkSession, base_dir: str, kind: str, field: str, n: int = 0,
                 registry: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of the ``n``-th newest version of ``field`` in the table of ``kind``.

    The table is ``<base_dir>/<name>.parquet`` (or a folder of that name),
    where ``name`` is the kind's entry in ``registry``.  An unknown kind is an
    error that lists the known ones.
    """
    reg = dict(DEFAULT_REGISTRY if registry is None else registry)
    if kind not in reg:
        raise KeyError(f"unknown dataset kind {kind!r}; known kinds: {', '.join(reg)}")
    df = read_table(spark, base_dir, reg[kind])
    return nth_latest_snapshot(df, field, n)
