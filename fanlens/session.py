"""Spark session and working-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Counts and shares carry one column per feature value (110) plus keys; whole-stage
# code generation is skipped for plans wider than spark.sql.codegen.maxFields.
WIDE_CODEGEN_FIELDS = 400


def build_session(master: str | None = None, app_name: str = "fanlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Adaptive execution stays on so Spark coalesces small shuffle partitions,
    turns joins whose runtime side is small into broadcast joins and splits
    skewed join partitions (one account may hold a third of all edges).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               # Checkpointed cohort edges are deleted once their DataFrame is gone.
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    builder = builder.config("spark.sql.codegen.maxFields", str(WIDE_CODEGEN_FIELDS))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def ensure_wide_codegen(spark: SparkSession, fields: int = WIDE_CODEGEN_FIELDS) -> None:
    """Let whole-stage code generation cover the one-column-per-value plans."""
    key = "spark.sql.codegen.maxFields"
    if int(spark.conf.get(key, "100")) < fields:
        spark.conf.set(key, str(fields))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, because a folder on one
    machine is not visible to the executors.  In local mode, where it is
    often unset, a fresh folder under the system temp directory is created
    and registered as the checkpoint directory.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; set it to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="fanlens-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder, unique to this call, under the checkpoint root.

    Jobs write their outputs and streaming checkpoints there, so a run never
    touches the files of an earlier run.
    """
    root = checkpoint_root(spark)
    return os.path.join(root, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
