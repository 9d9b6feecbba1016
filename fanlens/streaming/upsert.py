"""An idempotent per-key upsert sink for streaming aggregations.

Each micro-batch of an update-mode aggregation holds the new values of the keys
it changed.  The sink writes them with overwrite to
``<table>/run=<query>/part=<first batch>/batch=<id>``, so a batch replayed after
a restart replaces its own output.  A query started on a fresh checkpoint has a
new id and counts its input anew; readers take the run that started last.

Every :data:`PART_BATCHES` batches a new part begins with the newest value of
every key so far, so a reader needs the last part only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART_BATCHES = 20
_PLACE = ("written", "run", "part", "batch")


def batch_writer(table: str, keys: Sequence[str],
                 part_batches: int = PART_BATCHES) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = f"{table}/run={spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        part = batch_id - batch_id % part_batches
        if part == batch_id > 0:
            before = spark.read.parquet(f"{run}/part={part - part_batches}")
            _write(_newest(before, keys), f"{run}/part={part}/batch={part - 1}")
        _write(batch, f"{run}/part={part}/batch={batch_id}")
    return write


def _write(rows: DataFrame, path: str) -> None:
    rows.withColumn("written", F.current_timestamp()).write.mode("overwrite").parquet(path)


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the values of its newest batch; ``max_by`` aggregates partially."""
    values = [c for c in rows.columns if c not in keys and c not in _PLACE]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_latest(spark: SparkSession, table: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Per key, the newest values of the run that started last."""
    df = spark.read.schema(
        schema + ", written timestamp, run string, part long, batch long").parquet(table)
    last = (df.groupBy("run").agg(F.min("written").alias("started"), F.max("part").alias("part"))
            .orderBy(F.desc("started")).first())
    if last is None:
        return _newest(df, keys)
    return _newest(df.where((F.col("run") == last.run) & (F.col("part") == last.part)), keys)
