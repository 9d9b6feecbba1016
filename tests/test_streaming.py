"""Streaming jobs: input arrives in pieces, the query stops and restarts, and the
final result equals the batch job over the whole table."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from fanlens.operators.counting import long_counts, wide_counts
from fanlens.operators.enrich import active_days
from fanlens.operators.features import standardize_features
from fanlens.operators.population import audience_sizes
from fanlens.sources.tables import read_table
from fanlens.sources.text import parse_fan_rows
from fanlens.sources.vocabulary import Vocabulary
from fanlens.streaming import jobs as st
from fanlens.streaming.upsert import batch_writer

from .conftest import assert_same_rows, folder


def _arrive(df, order_col, pieces, landing):
    """Write ``df`` as ``pieces`` files into ``landing``, in ``order_col`` order."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, pieces + 1):
        part = os.path.join(landing, f"part-{i:03d}")
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(part)
        paths.append(part)
    return paths


def _run_in_two_steps(spark, df, order_col, schema, start_fn):
    work = tempfile.mkdtemp(prefix="fanlens-stream-")
    staged = os.path.join(work, "staged")
    _arrive(df, order_col, 4, staged)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    table, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    for step in ([1, 2], [3, 4], []):
        for i in step:
            src = os.path.join(staged, f"part-{i:03d}")
            for f in os.listdir(src):
                if f.endswith(".parquet"):
                    os.link(os.path.join(src, f), os.path.join(landing, f"{i:03d}-{f}"))
        stream = st.file_stream(spark, landing, schema, max_files_per_trigger=1)
        for q in start_fn(stream, table, checkpoint, work):
            q.awaitTermination()
    return table, work


def test_audience_sizes_survive_restart(spark):
    edges = read_table(spark, folder("odd"), "follow_edges")
    table, _ = _run_in_two_steps(
        spark, edges, "fan_uid", st.FOLLOW_EDGES_SCHEMA,
        lambda s, t, c, w: [st.start_audience_sizes(s, t, c, "20250930")])
    got = st.read_audience_sizes(spark, table).collect()
    assert_same_rows(got, audience_sizes(edges, "20250930").collect())


def test_active_days_take_late_rows_once(spark):
    posts = read_table(spark, folder("odd"), "daily_posts")
    table, _ = _run_in_two_steps(
        spark, posts, "logged_at", st.DAILY_POSTS_SCHEMA,
        lambda s, t, c, w: [st.start_active_days(s, t, c, "20250901", "20250930")])
    got = st.read_active_days(spark, table).collect()
    assert_same_rows(got, active_days(posts, "20250901", "20250930").collect())


def test_feature_counts_survive_restart(spark):
    lines = read_table(spark, folder("odd"), "fan_row_lines")
    vocab = Vocabulary.from_lines(read_table(spark, folder("odd"), "vocab_lines"))
    table, work = _run_in_two_steps(
        spark, lines.withColumn("_o", F.xxhash64("line")), "_o", st.LINES_SCHEMA,
        lambda s, t, c, w: st.start_feature_counts(s.select("line"), vocab, t,
                                                   os.path.join(w, "quarantine"), c))
    got = st.read_feature_counts(spark, table, vocab).collect()
    rows = parse_fan_rows(lines).where("uid IS NOT NULL")
    want = long_counts(wide_counts(standardize_features(rows), vocab, ["uid"]), vocab)
    assert_same_rows(got, want.collect())
    quarantined = spark.read.parquet(os.path.join(work, "quarantine"))
    assert quarantined.count() == lines.where(
        F.size(F.split("line", "\\x01", -1)) != 15).count()


def test_a_fresh_checkpoint_counts_anew_and_parts_carry_over(spark):
    work = tempfile.mkdtemp(prefix="fanlens-stream-")
    landing, table = os.path.join(work, "landing"), os.path.join(work, "table")
    edges = spark.range(12).selectExpr("id % 2 AS uid", "id AS fan_uid", "'20250930' AS dt")
    edges.repartition(6, "fan_uid").write.parquet(landing)
    agg = st.audience_size_stream
    for name, files in (("first", 1), ("second", 100)):
        stream = st.file_stream(spark, landing, st.FOLLOW_EDGES_SCHEMA, max_files_per_trigger=files)
        q = (agg(stream, "20250930").writeStream.outputMode("update")
             .option("checkpointLocation", os.path.join(work, name))
             .foreachBatch(batch_writer(table, ["uid"], part_batches=2))
             .trigger(availableNow=True).start())
        q.awaitTermination()
        assert {r.uid: r.fan_rows for r in st.read_audience_sizes(spark, table).collect()} == {0: 6, 1: 6}
