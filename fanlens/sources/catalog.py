"""Versioned tables in Spark's catalogue: one partition per version, that is per field and dt.

Versions are listed from the catalogue without reading a data file, and a version that is
delivered again replaces its own partition only.  The partition column ``version`` holds the
field behind a fixed prefix, because file systems and catalogues cannot tell an empty value
from a missing one; the column ``field`` keeps the text as delivered.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F

from fanlens.functions.sql import ident, quote
from fanlens.session import run_folder
from fanlens.sources.snapshots import SnapshotOutOfRange

PREFIX = "f_"
DYNAMIC_KEY = "spark.sql.sources.partitionOverwriteMode"


def create_versioned_table(rows: DataFrame, table: str, path: str | None = None) -> None:
    """Create ``table`` for rows like ``rows`` (with ``field`` and ``dt``) unless it exists.

    Its files go to ``path``, by default the warehouse.
    """
    columns = ", ".join(f"{ident(f.name)} {f.dataType.simpleString()}" for f in rows.schema if f.name != "dt")
    place = f" LOCATION {quote(path)}" if path else ""
    rows.sparkSession.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, version STRING, dt STRING) "
                          f"USING parquet PARTITIONED BY (version, dt){place}")


def load_versions(rows: DataFrame, table: str) -> None:
    """Write all versions in ``rows`` at once; each replaces the same version of the table."""
    spark = rows.sparkSession
    others = [c for c in rows.columns if c != "dt"]
    marked = rows.select(*others, F.concat(F.lit(PREFIX), "field").alias("version"), "dt")
    before = spark.conf.get(DYNAMIC_KEY)
    spark.conf.set(DYNAMIC_KEY, "dynamic")
    try:
        marked.write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(DYNAMIC_KEY, before)


def replace_version(rows: DataFrame, table: str, field: str, dt: str) -> None:
    """Let ``rows`` be version ``(field, dt)``, also if there are none; no other version changes.

    The rows are stored first, so they may come from the table itself.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "delivered-version")
    columns = [c for c in spark.table(table).columns if c not in ("version", "dt")]
    rows.withColumn("field", F.lit(field)).select(*columns).write.parquet(folder)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (version = {quote(PREFIX + field)}, dt = {quote(dt)}) "
              f"SELECT * FROM {{rows}}", rows=spark.read.parquet(folder))


def catalog_versions(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    """``(field, dt)`` of every version, from the catalogue alone."""
    found = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        version, dt = (unquote(part.split("=", 1)[1]) for part in row.partition.split("/"))
        found.append((version.removeprefix(PREFIX), dt))
    return sorted(found)


def catalog_version(spark: SparkSession, table: str, field: str, n: int = 0) -> DataFrame:
    """Rows of the ``n``-th newest version of ``field``, counted from 0, as they were delivered."""
    dates = sorted((dt for f, dt in catalog_versions(spark, table) if f == field), reverse=True)
    if not 0 <= n < len(dates):
        raise SnapshotOutOfRange(field, n, len(dates))
    return spark.table(table).where((F.col("version") == PREFIX + field)
                                    & (F.col("dt") == dates[n])).drop("version")


def version_report(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """``kind, field, dt, rows, accounts, newest`` of every version of the table of each kind.

    Versions whose last delivery was empty are listed with no rows.
    """
    listed = [(kind, field, dt) for kind, table in tables.items()
              for field, dt in catalog_versions(spark, table)]
    newest = {(kind, field): dt for kind, field, dt in listed}  # in ascending order of dt
    versions = spark.createDataFrame([(*v, newest[v[:2]] == v[2]) for v in listed],
                                     "kind string, field string, dt string, newest boolean")
    held = None
    for kind, table in tables.items():
        own = spark.table(table).select(F.lit(kind).alias("kind"), "field", "dt", "uid")
        held = own if held is None else held.unionByName(own)
    counts = held.groupBy("kind", "field", "dt").agg(F.count("*").alias("rows"),
                                                     F.count_distinct("uid").alias("accounts"))
    none = F.lit(0).cast("bigint")
    return versions.join(counts, ["kind", "field", "dt"], "left").select(
        "kind", "field", "dt", F.coalesce("rows", none).alias("rows"),
        F.coalesce("accounts", none).alias("accounts"), "newest")
