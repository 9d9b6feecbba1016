"""Publishing models into the partitioned result table."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fanlens.operators.compare import MODEL_COLUMNS
from fanlens.sources import sinks
from fanlens.sources.snapshots import nth_latest_snapshot


def _model(spark, value):
    rows = [(f"f{i}", str(i), value, 1.0, 0.5, 0.5, 0.1, 0.1, 1.0, 0.3, 0.2, "null")
            for i in range(3)]
    return spark.createDataFrame(rows, sinks.MODEL_SCHEMA)


def test_republish_replaces_only_its_partition(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="fanlens-publish-"), "models")
    sinks.publish_model(_model(spark, 1.0), table, "car", "20251001")
    sinks.publish_model(_model(spark, 2.0), table, "design", "20251001")
    sinks.publish_model(_model(spark, 3.0), table, "car", "20251008")
    sinks.publish_model(_model(spark, 4.0), table, "car", "20251001")
    sinks.publish_model(_model(spark, 4.0), table, "car", "20251001")
    pub = sinks.read_published(spark, table)
    got = {(r.field, r.dt): (r.n, r.v) for r in pub.groupBy("field", "dt").agg(
        F.count("*").alias("n"), F.max("cnt_wh").alias("v")).collect()}
    assert got == {("car", "20251001"): (3, 4.0), ("design", "20251001"): (3, 2.0),
                   ("car", "20251008"): (3, 3.0)}
    assert nth_latest_snapshot(pub, "car", 0).first().dt == "20251008"
    assert nth_latest_snapshot(pub, "car", 1).first().cnt_wh == 4.0
    assert pub.columns == [*MODEL_COLUMNS, "field", "dt"]
