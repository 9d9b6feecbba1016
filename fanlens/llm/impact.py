"""Exact top-k search by inner product over an impact-ordered index.

Vectors of integers are indexed as postings: for every component, the vectors with a
certain impact (their value there, by size) form a segment.  Segments are processed
by descending impact for a whole block of queries, and scores add up.  What a vector
has left bounds how much its score can still change, so processing stops as soon as
few vectors can be among the best; those are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.llm.vectors import best_of, distinct_vectors, search_in_blocks, usable_vectors

SEGMENTS = 8  # of impact, with about equally many postings


class ImpactIndex:
    """Postings of a block of integer vectors, by descending impact."""

    def __init__(self, x: np.ndarray):
        self.x = x
        sizes = np.abs(x)
        bounds = np.unique(np.quantile(sizes, np.linspace(0, 1, SEGMENTS + 1)[:-1], method="lower"))
        level = np.searchsorted(bounds, sizes, side="right") - 1
        self.segments = []  # the postings of a level and what they leave of each vector's length
        for impact in range(len(bounds) - 1, -1, -1):
            docs, parts = np.nonzero(level == impact)
            order = np.argsort(parts, kind="stable")
            cuts = np.searchsorted(parts[order], np.arange(x.shape[1] + 1))
            postings = [(part, docs[order[a:b]]) for part, (a, b) in
                        enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            rest = np.sqrt(np.where(level < impact, x, 0.0).__pow__(2).sum(axis=1))
            self.segments.append((postings, rest * (1 + 1e-9)))

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of query, vector and exact score that hold the ``k`` best of every query."""
        k = min(k, len(self.x))
        sums = np.zeros((len(self.x), len(queries)))
        lengths = np.sqrt((queries ** 2).sum(axis=1)) * (1 + 1e-9)
        for postings, rest in self.segments:
            for part, docs in postings:
                sums[docs] += self.x[docs, part, None] * queries[:, part]
            slack = rest[:, None] * lengths
            least = np.partition(sums - slack, len(self.x) - k, axis=0)[len(self.x) - k]
            possible = sums + slack >= least
            if np.count_nonzero(possible) <= 4 * k * len(queries):
                break  # proven: no other vector can reach the k-th best
        vector, query = np.nonzero(possible)
        scores = np.concatenate([np.einsum("ij,ij->i", self.x[v], queries[q]) for v, q in
                                 zip(*(np.array_split(a, len(vector) // 65536 + 1)
                                       for a in (vector, query)))])
        return query, vector, scores


def exact_top_k(table: DataFrame, is_query, k: int = 5, scale: int = 256, key: str = "vec_id",
                vector: str = "embedding") -> DataFrame:
    """For each query row, the ``k`` other rows with the largest integer inner products.

    A component x counts as floor(scale * x).  Ties go to the smaller key; a query with
    fewer than ``k`` other rows of its dimension gets all of them.  Rows without a usable
    vector take no part.  Scores are exact below 2**53.
    """
    rows = usable_vectors(table, key, vector).select(
        F.col("id"), F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))

    def search(ids, x, query_ids, queries) -> pa.Table:
        holders, x = distinct_vectors(ids, x, k + 1)
        query, found, scores = ImpactIndex(x).search(queries, k + 1)
        best = best_of(query_ids, query, scores, holders[found], k)
        return best.set_column(2, "score", pa.array(best.column("score").to_numpy().astype(np.int64)))

    return search_in_blocks(rows, is_query, k, search, "long")


def embedding_top_five(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every 50th row of the ``embeddings`` table."""
    return exact_top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("id") % 50 == 0)
