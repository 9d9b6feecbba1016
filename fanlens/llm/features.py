"""Sparse features of texts for linear and factorised classifiers, and their labelled sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.llm.batches import text_slices
from fanlens.llm.textcodes import chunks, codes_of, prefix_hashes, span_hashes, word_spans


@dataclass
class Sparse:
    """Rows of a sparse matrix: values ``value`` at columns ``column`` of rows ``row``, in row order."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    n: int

    def lists(self) -> tuple[pa.Array, pa.Array]:
        """Columns and values as Arrow lists, one per row."""
        ends = np.append(0, np.cumsum(np.bincount(self.row, minlength=self.n))).astype(np.int32)
        return (pa.ListArray.from_arrays(pa.array(ends), pa.array(self.column.astype(np.int32))),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(self.value.astype(np.float32))))

    @classmethod
    def from_lists(cls, columns: pa.ChunkedArray, values: pa.ChunkedArray) -> Sparse:
        columns, values = columns.combine_chunks(), values.combine_chunks()
        sizes = columns.value_lengths().to_numpy()
        return cls(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
                   columns.flatten().to_numpy(), values.flatten().to_numpy(), len(sizes))

    def part(self, begin: int, end: int) -> Sparse:
        """Rows ``begin`` to ``end``."""
        a, b = np.searchsorted(self.row, [begin, end])
        return Sparse(self.row[a:b] - begin, self.column[a:b], self.value[a:b], end - begin)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The sum of ``weights`` (one per entry) of each row."""
        return np.bincount(self.row, weights, self.n)


def hashed_words(texts: list[str], bits: int, prefixes: tuple[int, ...] = ()) -> Sparse:
    """Lower-case words, and their first letters in the given numbers, hashed to 2**bits columns.

    A value is the logarithm of one plus the count, over the root of the text's length.
    """
    columns, rows = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    length = np.zeros(len(texts))
    for joined, offsets, owner in chunks([t.lower() for t in texts]):
        codes = codes_of(joined)
        starts, ends = word_spans(codes, offsets)
        sums = prefix_hashes(codes)
        row = owner[np.searchsorted(offsets, starts, side="right") - 1]
        length += np.bincount(row, minlength=len(texts))
        found = [(span_hashes(sums, starts, ends) * np.uint64(3), row)]
        for size in prefixes:
            long = ends - starts >= size
            found.append((span_hashes(sums, starts[long], starts[long] + size), row[long]))
        for hashes, row in found:
            columns.append((hashes >> np.uint64(64 - bits)).astype(np.int64))
            rows.append(row)
    keys = np.sort(np.concatenate(rows) << bits | np.concatenate(columns))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else keys
    counts = np.diff(np.append(first, len(keys)))
    row = keys[first] >> bits
    return Sparse(row, keys[first] & (1 << bits) - 1,
                  2 * np.log1p(counts) / np.sqrt(length[row] + 5), len(texts))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out, bound: int,
                    key: str = "doc_id") -> DataFrame:
    """``key, text, label`` of at most ``bound`` labelled rows that are not held out.

    The rows are those with the least hashes of their key, so every run takes the same.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull() & ~held_out)
              .select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("key", F.lit(17)), "key", "label").limit(bound))
    texts = docs.select(F.col(key).alias("key"), "text")
    return texts.join(F.broadcast(chosen), "key").orderBy(F.xxhash64("key"), "key", "label")


class Adam:
    """Gradient steps with a rate for each number of some arrays."""

    def __init__(self, tables: list[np.ndarray], rate: float):
        self.tables, self.rate, self.step = tables, rate, 0
        self.means, self.squares = ([np.zeros(t.shape) for t in tables] for _ in range(2))

    def move(self, slopes: list[np.ndarray]) -> None:
        self.step += 1
        for table, slope, mean, square in zip(self.tables, slopes, self.means, self.squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            table -= (self.rate * mean / (1 - 0.9 ** self.step)
                      / (np.sqrt(square / (1 - 0.99 ** self.step)) + 1e-7))


def keep_scored(docs: DataFrame, model, inputs, least: float = 0.0, below: float = 2.0,
                text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text ``model`` scores from ``least`` to ``below``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for part, texts in text_slices(batches, text, size=2 << 20):
            score = shared.value.score(inputs(texts))
            yield part.filter(pa.array((score >= least) & (score < below)))

    return docs.mapInArrow(keep, docs.schema)
