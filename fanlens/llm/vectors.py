"""Searches of a set of query vectors against all vectors, dealt over tasks in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 2048
BLOCK_QUERIES = 4096


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, vector`` with vectors of doubles; NULL vectors, keys and components, and
    components that are not finite, leave a row out.  Of rows with equal keys the one with
    the least vector counts."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite)
            .select(F.col(key).cast("long").alias("id"),
                    F.col(vector).cast("array<double>").alias("vector"))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def matrix(rows: pa.Table) -> np.ndarray:
    flat = rows.column("vector").combine_chunks().flatten().to_numpy()
    return flat.reshape(rows.num_rows, -1)


def distinct_vectors(ids: np.ndarray, x: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Equal vectors once, with the least ``most`` ids of each (-1 where there are fewer)."""
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], np.ascontiguousarray(x[order]) + 0.0  # -0.0 equals 0.0
    raw = x.view(np.dtype((np.void, x.itemsize * x.shape[1]))).ravel()
    _, first, group = np.unique(raw, return_index=True, return_inverse=True)
    order = np.argsort(group, kind="stable")
    place = np.arange(len(ids)) - np.searchsorted(group[order], group[order])
    kept = np.full((len(first), most), -1, dtype=np.int64)
    near = place < most
    kept[group[order][near], place[near]] = ids[order[near]]
    return kept, x[first]


def best_of(query_ids: np.ndarray, query: np.ndarray, scores: np.ndarray, holders: np.ndarray,
            k: int) -> pa.Table:
    """The ``k`` best of scored pairs for each query, by score and then by least id.

    Pair i is query number ``query[i]`` with all ids in ``holders[i]``.
    """
    width = holders.shape[1]
    query, scores, ids = np.repeat(query, width), np.repeat(scores, width), holders.ravel()
    keep = (ids >= 0) & (ids != query_ids[query])
    query, scores, ids = query[keep], scores[keep], ids[keep]
    order = np.lexsort((ids, -scores, query))
    query, scores, ids = query[order], scores[order], ids[order]
    near = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pa.table({"query_id": query_ids[query[near]], "vec_id": ids[near],
                     "score": scores[near]})


def search_in_blocks(vectors: DataFrame, is_query: Column, k: int,
                     search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], pa.Table],
                     score_type: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows for each query row but itself.

    ``search`` gets ids and vectors of a block of rows, then of a block of queries, and
    gives its ``k`` best rows for each.  Every block of rows meets every block of queries
    of the same dimension once; the best of all blocks are merged by query.
    """
    counts = vectors.agg(F.count("*").alias("n"), F.count_if(is_query).alias("q")).first()
    blocks = max(1, -(-counts.n // BLOCK_VECTORS))
    query_blocks = max(1, -(-counts.q // BLOCK_QUERIES))

    def dealt(rows, own, others, mark):
        block = F.pmod(F.xxhash64("id", F.lit(mark)), F.lit(own)).cast("int")
        return rows.select("id", "vector", F.size("vector").alias("dim"), F.lit(mark).alias("query"),
                           block.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
                           .alias("other"))

    rows = dealt(vectors, blocks, query_blocks, 0).withColumnsRenamed({"own": "block", "other": "against"})
    asked = dealt(vectors.where(is_query), query_blocks, blocks, 1).withColumnsRenamed(
        {"own": "against", "other": "block"})

    def cell(table: pa.Table) -> pa.Table:
        mark = table.column("query").to_numpy()
        parts = [table.filter(pa.array(mark == m)) for m in (0, 1)]
        if not all(p.num_rows for p in parts) or not table.column("dim")[0].as_py():
            return schema.empty_table()
        pair = [x for p in parts for x in (p.column("id").to_numpy(), matrix(p))]
        return search(*pair).cast(schema)

    kind = {"double": pa.float64(), "long": pa.int64()}[score_type]
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", kind)])
    found = rows.unionByName(asked).groupBy("dim", "block", "against").applyInArrow(
        cell, f"query_id long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
