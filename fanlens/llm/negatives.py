"""Hard negatives: rows nearly as close to an anchor as its positives, under another label.

Scored pairs go through a shuffle that sorts them within its partitions by the packed key
(anchor, descending score, row), so the pairs of each anchor pass by as a stream.  A
positive opens a window of scores, and negatives that follow are given out for every
window that is open for them.  Only the windows of the current anchor are kept.

The anchors meet all rows in blocks, first for positives and then for negatives.  A block
passes on only what can matter: the best positives of an anchor among its own rows, and
then the first of them in each window.  So no anchor ever has all its pairs in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.llm.vectors import matrix, usable_vectors
from fanlens.session import run_folder

POSITIVES = 5
NEGATIVES = 3
# Percentages of the positive's score between which a negative's lies.
WINDOW = (50, 95)
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 1024

PAIRS = "anchor long, score long, negative boolean, id long"
MINED = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
         "negative_score long")


def hard_negatives(table: DataFrame, is_anchor: Column, label: Column, scale: int = 256,
                   key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each anchor and positive, the first ``NEGATIVES`` rows of another label in the window.

    ``is_anchor`` is a condition on ``id``, the key.  Scores are integer inner products of
    components floor(scale * x), exact below 2**49; higher ones come first, ties by smaller
    key.  An anchor's positives are its first ``POSITIVES`` other rows of the same integer
    label and dimension.  Rows with a NULL key, label or vector, or a component that is NULL
    or not finite, take no part; of rows with equal keys one counts.
    """
    spark = table.sparkSession
    # The label travels as the last component, so that a NULL label leaves the row out.
    marked = table.select(F.col(key).alias("id"), F.array_append(
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")),
        label.cast("double")).alias("vector"))
    # Floors of values that are not finite are no longer told apart, so those rows go first.
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    folder = run_folder(spark, "labelled-vectors")
    usable_vectors(marked.where(finite), "id", "vector").write.parquet(folder)
    # Read twice, as both sides of a cogroup need columns of their own.
    rows, anchors = (spark.read.parquet(folder).withColumn("dim", F.size("vector")) for _ in range(2))
    anchors = anchors.where(is_anchor)

    found = _stream(_in_blocks(rows, anchors.withColumn("positives", F.array().cast("array<long>")),
                               _best_positives), _first_positives, PAIRS)
    run = run_folder(spark, "positives")
    found.write.parquet(run)
    positives = spark.read.schema(PAIRS).parquet(run)
    scores = positives.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("positives"))
    near = _in_blocks(rows, anchors.join(scores, "id"), _in_windows)
    return _stream(positives.unionByName(near), _mine, MINED)


def _in_blocks(rows: DataFrame, anchors: DataFrame, cell) -> DataFrame:
    """Let every block of rows meet every block of anchors of the same dimension once."""
    sizes = [max(1, -(-frame.count() // most)) for frame, most in
             ((rows, BLOCK_ROWS), (anchors, BLOCK_ANCHORS))]

    def dealt(frame, own, other, names):
        block = F.pmod(F.xxhash64("id", F.lit(names[0])), F.lit(own)).cast("int").alias(names[0])
        return frame.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(names[1]))

    keys = ("dim", "block", "against")
    left = dealt(rows, *sizes, ("block", "against")).groupBy(*keys)
    right = dealt(anchors, *sizes[::-1], ("against", "block")).groupBy(*keys)

    def scored(own: pa.Table, asked: pa.Table) -> pa.Table:
        if not own.num_rows or not asked.num_rows:
            return pa.table([pa.array([], t) for t in ("int64", "int64", "bool", "int64")], names=NAMES)
        own = own.sort_by("id")
        x, a = matrix(own), matrix(asked)
        scores = (a[:, :-1] @ x[:, :-1].T).astype(np.int64)
        ids, anchor_ids = own.column("id").to_numpy(), asked.column("id").to_numpy()
        same = a[:, -1:] == x[:, -1]
        pair, row = cell(scores, same, same & (anchor_ids[:, None] != ids), asked)
        return pa.table([anchor_ids[pair], scores[pair, row], ~same[pair, row], ids[row]], names=NAMES)

    return left.cogroup(right).applyInArrow(scored, PAIRS)


NAMES = ["anchor", "score", "negative", "id"]


def _first(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Which cells are among the ``k`` allowed ones of their row with the highest scores; ties
    go to the first column."""
    n = scores.shape[1]
    worth = np.where(allowed, scores * n + np.arange(n)[::-1], np.iinfo(np.int64).min)
    least = np.partition(worth, max(0, n - k), axis=1)[:, max(0, n - k), None]
    return allowed & (worth >= least)


def _best_positives(scores, same, others, asked):
    return np.nonzero(_first(scores, others, POSITIVES))


def _in_windows(scores, same, others, asked):
    low, high = WINDOW
    positives = [p + [None] * (POSITIVES - len(p)) for p in asked.column("positives").to_pylist()]
    wanted = np.zeros(scores.shape, dtype=bool)
    for column in zip(*positives):
        known = np.array([p is not None for p in column])[:, None]
        score = np.array([p or 0 for p in column])[:, None]
        window = known & ~same & (low * score <= 100 * scores) & (100 * scores <= high * score)
        wanted |= _first(scores, window, NEGATIVES)
    return np.nonzero(wanted)


def _stream(pairs: DataFrame, read, schema: str) -> DataFrame:
    """Feed each partition's pairs to ``read`` in the order of the packed key.

    A positive comes before negatives of the same score.
    """
    key = F.struct("anchor", (-F.col("score")).alias("down"), "negative", "id")
    ordered = pairs.select(key.alias("key")).repartition(F.col("key.anchor")).sortWithinPartitions("key")
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches):
        def rows():
            for batch in batches:
                columns = batch.column(0).flatten()
                yield from zip(*(c.to_pylist() for c in columns))

        out = []
        for row in read(rows()):
            out.append(row)
            if len(out) == 10_000:
                yield table(out)
                out = []
        if out:
            yield table(out)

    def table(out):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}
    types = [kinds[part.split()[1]] for part in schema.split(", ")]
    return ordered.mapInArrow(run, schema)


def _first_positives(rows):
    current, n = None, 0
    for anchor, down, negative, row in rows:
        if anchor != current:
            current, n = anchor, 0
        if n < POSITIVES:
            n += 1
            yield anchor, -down, negative, row


def _mine(rows):
    low, high = WINDOW
    current, windows = None, []
    for anchor, down, negative, row in rows:
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([row, -down, 0])
            continue
        for window in windows:
            positive, score, given = window
            if given < NEGATIVES and low * score <= -100 * down <= high * score:
                window[2] = given + 1
                yield anchor, positive, given + 1, row, score, -down


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every 50th row of the ``embeddings`` table; every 7th row has the next
    label, so that labels differ between near vectors."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("id") % 50 == 0, label)
