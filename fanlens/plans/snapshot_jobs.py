"""Jobs over the versioned cohort lists and the published model table: scan one
version, list versions, take the newest or the n-th newest, export as text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from fanlens.plans.outputs import output_path
from fanlens.sources import catalog, sinks
from fanlens.sources.snapshots import (latest_snapshot, list_snapshots, nth_latest_snapshot,
                                       read_dataset, scan_snapshot)
from fanlens.sources.tables import Tables

# Input table of each kind of dated list that is kept in the catalogue.
LIST_KINDS = {"USER": "cohort_members", "TARGET": "field_rosters"}


def scan_list_snapshot(spark: SparkSession, base_dir: str, field: str = "car",
                       dt: str = "20250929") -> DataFrame:
    """Members of one dated list of one field."""
    return scan_snapshot(Tables(spark, base_dir).cohort_members, dt, field)


def list_list_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The list dates available for each field."""
    return list_snapshots(Tables(spark, base_dir).cohort_members)


def latest_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members of each field's newest list."""
    return latest_snapshot(Tables(spark, base_dir).cohort_members)


def export_nth_list(spark: SparkSession, base_dir: str, field: str = "car", n: int = 0,
                    out_dir: str | None = None) -> DataFrame:
    """The n-th newest list of a field, exported as tab-separated text."""
    rows = nth_latest_snapshot(Tables(spark, base_dir).cohort_members, field, n)
    path = output_path(spark, f"list-{n}", out_dir)
    sinks.write_tsv(rows.select("uid", "field", "dt"), path)
    text = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", -1)
    return text.select(parts.getItem(0).cast("bigint").alias("uid"),
                       parts.getItem(1).alias("field"), parts.getItem(2).alias("dt"))


def export_dataset(spark: SparkSession, base_dir: str, kind: str = "USER", field: str = "car",
                   n: int = 0, path: str | None = None, table: str | None = None) -> DataFrame:
    """Export every column of the n-th newest version of a field as tab-separated text.

    The rows come from the registered ``kind``, or from the catalogue table named ``table``.
    Returns the exported rows.
    """
    rows = (catalog.catalog_version(spark, table, field, n) if table
            else read_dataset(spark, base_dir, kind, field, n))
    sinks.write_tsv(rows, path or output_path(spark, f"export-{n}", None))
    return rows


def load_lists(spark: SparkSession, base_dir: str, tables: Mapping[str, str],
               path: str | None = None) -> None:
    """Keep the dated lists of each kind in the catalogue table that ``tables`` names for it.

    Tables are created if absent, below ``path`` or in the warehouse; loading again replaces
    each version by itself.
    """
    for kind, table in tables.items():
        rows = getattr(Tables(spark, base_dir), LIST_KINDS[kind])
        catalog.create_versioned_table(rows, table, path and f"{path}/{table}")
        catalog.load_versions(rows, table)


def read_registered_dataset(spark: SparkSession, base_dir: str, kind: str = "USER",
                            field: str = "car", n: int = 0) -> DataFrame:
    """The n-th newest version of a field in a registered dataset kind."""
    return read_dataset(spark, base_dir, kind, field, n)


def published_model_version(spark: SparkSession, table: str, field: str = "car", n: int = 0,
                            out_dir: str | None = None) -> DataFrame:
    """Rows of the n-th newest published version of a field, also written as TSV."""
    rows = nth_latest_snapshot(sinks.read_published(spark, table), field, n)
    path = output_path(spark, f"model-{field}-{n}", out_dir)
    sinks.write_tsv(rows, path)
    return rows


SCAN_SNAPSHOT_SQL = "SELECT uid, field, dt FROM cohort_members WHERE field = 'car' AND dt = '20250929'"


LIST_SNAPSHOTS_SQL = "SELECT DISTINCT field, dt FROM cohort_members"


LATEST_SNAPSHOT_SQL = """
SELECT cm.uid, cm.field, cm.dt FROM cohort_members cm
JOIN (SELECT field, max(dt) AS dt FROM cohort_members GROUP BY field) l
  ON cm.field = l.field AND cm.dt = l.dt"""


EXPORT_NTH_SNAPSHOT_SQL = """
SELECT uid, field, dt FROM cohort_members
WHERE field = 'car' AND dt = (SELECT max(dt) FROM cohort_members WHERE field = 'car')"""


READ_DATASET_SQL = EXPORT_NTH_SNAPSHOT_SQL
