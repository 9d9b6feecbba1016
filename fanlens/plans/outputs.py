"""Where jobs write their outputs, and the model column order.

Jobs that write outputs (fan-row text, count records, reports, the published
model table) write them under a new folder of the checkpoint root, or under
``out_dir`` when one is given, and return what they wrote read back from
storage, which also cuts the lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fanlens.operators.compare import MODEL_COLUMNS
from fanlens.session import run_folder


def output_path(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """``<out_dir>/<name>``, or a new folder of this run under the checkpoint root."""
    return os.path.join(out_dir, name) if out_dir else run_folder(spark, name)


def model_in_order(model: DataFrame, *leading: str) -> DataFrame:
    """Model rows in vocabulary order (after ``leading`` keys), with the model columns."""
    return model.orderBy(*leading, "ord").select(*leading, *MODEL_COLUMNS)
