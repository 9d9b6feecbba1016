"""Streaming jobs: audience sizes, active days and feature counts kept current.

Each job is a stateful Structured Streaming aggregation whose state and
source offsets live in a checkpoint folder, so a restart after a stop
resumes where it stopped, neither losing nor double-counting input.  Results
go to an upsert table (see :mod:`fanlens.streaming.upsert`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fanlens.operators.counting import long_counts, wide_counts
from fanlens.operators.enrich import active_days
from fanlens.operators.features import PRODUCTION, standardize_features
from fanlens.session import ensure_wide_codegen, run_folder
from fanlens.sources.tables import TABLE_SCHEMAS, read_table
from fanlens.sources.text import parse_fan_rows, rejected_fan_rows
from fanlens.sources.vocabulary import Vocabulary
from fanlens.streaming.upsert import batch_writer, read_latest

FOLLOW_EDGES_SCHEMA = TABLE_SCHEMAS["follow_edges"]
DAILY_POSTS_SCHEMA = TABLE_SCHEMAS["daily_posts"]
LINES_SCHEMA = TABLE_SCHEMAS["fan_row_lines"]


def file_stream(spark: SparkSession, path: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files that land under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_glob(base_dir: str, name: str) -> str:
    """A glob matching exactly the table ``<base_dir>/<name>.parquet``.

    A file stream source needs a folder or a glob; this one matches a single
    file as well as a folder of that name.
    """
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


# State store keeping aggregation state in RocksDB on local disk, so state far larger
# than executor memory (one entry per account or per user and day) stays workable.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Choose the RocksDB state store unless the session already names a provider.

    A restarted query keeps the provider recorded in its checkpoint, so this
    only affects queries started on a fresh checkpoint.
    """
    current = spark.conf.get(_PROVIDER_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


def _start(agg: DataFrame, table: str, checkpoint: str, name: str,
           available_now: bool) -> StreamingQuery:
    use_rocksdb_state(agg.sparkSession)
    writer = (agg.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(table, ["uid"])).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start()


# --- audience sizes ---------------------------------------------------------

def audience_size_stream(edges: DataFrame, as_of: str) -> DataFrame:
    """Edge rows per account of snapshot ``as_of``, as a streaming aggregation."""
    return (edges.where(F.col("dt") == as_of).groupBy("uid")
            .agg(F.count(F.lit(1)).alias("fan_rows")))


def start_audience_sizes(edges: DataFrame, table: str, checkpoint: str, as_of: str,
                         available_now: bool = True) -> StreamingQuery:
    return _start(audience_size_stream(edges, as_of), table, checkpoint,
                  "audience_sizes", available_now)


def read_audience_sizes(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, ["uid"], "uid bigint, fan_rows bigint")


# --- active days --------------------------------------------------------------

def start_active_days(posts: DataFrame, table: str, checkpoint: str, start: str, end: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the active-day stream.

    The state holds each user's days of the window, so late rows count whenever
    they land and re-delivered rows change nothing.
    """
    return _start(active_days(posts, start, end), table, checkpoint, "active_days", available_now)


def read_active_days(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, ["uid"], "uid bigint, tran_days bigint, orig_days bigint")


# --- feature counts -------------------------------------------------------------

def feature_count_stream(lines: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Dense per-account counts of production features over well-formed fan-row lines."""
    rows = parse_fan_rows(lines).where(F.col("uid").isNotNull())
    return wide_counts(standardize_features(rows, PRODUCTION), vocab, ["uid"])


def start_feature_counts(lines: DataFrame, vocab: Vocabulary, table: str, quarantine: str,
                         checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the count aggregation and the quarantine of malformed lines."""
    counts = _start(feature_count_stream(lines, vocab), table, f"{checkpoint}/counts",
                    "feature_counts", available_now)
    rejected = (rejected_fan_rows(lines).writeStream.outputMode("append").format("parquet")
                .option("checkpointLocation", f"{checkpoint}/quarantine")
                .queryName("feature_count_quarantine"))
    rejected = rejected.trigger(availableNow=True) if available_now else \
        rejected.trigger(processingTime="10 seconds")
    return [counts, rejected.start(quarantine)]


def read_feature_counts(spark: SparkSession, table: str, vocab: Vocabulary) -> DataFrame:
    schema = "uid bigint, rows bigint, " + ", ".join(f"c{v.ord} bigint" for v in vocab.values)
    return long_counts(read_latest(spark, table, ["uid"], schema), vocab)


# --- runnable jobs over a folder of tables ----------------------------------------

def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def streamed_audience_sizes(spark: SparkSession, base_dir: str, as_of: str = "20250930",
                            work_dir: str | None = None) -> DataFrame:
    """Audience sizes kept by a stream over the follow-edge table, read when it has caught up."""
    work = work_dir or run_folder(spark, "stream-audience-sizes")
    edges = file_stream(spark, table_glob(base_dir, "follow_edges"), FOLLOW_EDGES_SCHEMA)
    table = os.path.join(work, "table")
    _await([start_audience_sizes(edges, table, os.path.join(work, "checkpoint"), as_of)])
    return read_audience_sizes(spark, table)


def streamed_active_days(spark: SparkSession, base_dir: str, start: str = "20250901",
                         end: str = "20250930", work_dir: str | None = None) -> DataFrame:
    """Active-day counts kept by a stream over the daily activity table."""
    work = work_dir or run_folder(spark, "stream-active-days")
    posts = file_stream(spark, table_glob(base_dir, "daily_posts"), DAILY_POSTS_SCHEMA)
    table = os.path.join(work, "table")
    _await([start_active_days(posts, table, os.path.join(work, "checkpoint"), start, end)])
    return read_active_days(spark, table)


def streamed_feature_counts(spark: SparkSession, base_dir: str,
                            work_dir: str | None = None) -> DataFrame:
    """Dense feature counts kept by a stream over the exported fan-row lines."""
    ensure_wide_codegen(spark)
    work = work_dir or run_folder(spark, "stream-feature-counts")
    vocab = Vocabulary.from_lines(read_table(spark, base_dir, "vocab_lines"))
    lines = file_stream(spark, table_glob(base_dir, "fan_row_lines"), LINES_SCHEMA)
    table = os.path.join(work, "table")
    _await(start_feature_counts(lines, vocab, table, os.path.join(work, "quarantine"),
                                os.path.join(work, "checkpoint")))
    return read_feature_counts(spark, table, vocab)
