"""A factorisation machine that scores the quality of texts.

Its inputs are hashed words, and statistics of a text's structure and length that
are cut into levels.  Besides a weight, every input has a short vector, and each
two inputs interact by the product of theirs.  All interactions together cost
linear time: half the difference of the squared sum and the sum of squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.llm.batches import text_slices
from fanlens.llm.features import Adam, Sparse, hashed_words, labelled_sample
from fanlens.llm.textcodes import (LETTER, NUMBER, OTHER, SPACE, chunks, class_table, codes_of,
                                   prefix_hashes, span_hashes, word_spans)

WORD_BITS = 13
LEVELS = 24
RANK = 8
SAMPLE_ROWS = 8000
THRESHOLD = 0.7


def structure(texts: list[str]) -> np.ndarray:
    """Statistics of each text between 0 and 1, one column each."""
    n = len(texts)
    kinds, upper, lines, words, letters = np.zeros((4, n)), *(np.zeros(n) for _ in range(4))
    doubled = np.zeros(n)
    seen, seen_rows = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for joined, offsets, owner in chunks(texts):
        codes = codes_of(joined)
        kind = class_table()[codes]
        row = np.repeat(owner, np.diff(offsets))
        for k in (OTHER, LETTER, NUMBER, SPACE):
            kinds[k] += np.bincount(row[kind == k], minlength=n)
        capital = codes != codes_of(joined.lower()) if len(joined.lower()) == len(joined) else (
            np.fromiter(map(str.isupper, joined), dtype=bool, count=len(joined)))
        upper += np.bincount(row[capital], minlength=n)
        lines += np.bincount(row[codes == 10], minlength=n)
        again = np.flatnonzero((kind[1:] == OTHER) & (codes[1:] == codes[:-1]))
        doubled += np.bincount(row[again], minlength=n)
        starts, ends = word_spans(codes, offsets)
        of = owner[np.searchsorted(offsets, starts, side="right") - 1]
        words += np.bincount(of, minlength=n)
        letters += np.bincount(of, ends - starts, minlength=n)
        hashes = span_hashes(prefix_hashes(codes), starts, ends)
        seen.append(hashes)
        seen_rows.append(of)
    hashes, rows = np.concatenate(seen), np.concatenate(seen_rows)
    repeated = np.bincount(rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])],
                           minlength=n)
    keys = np.sort(rows.astype(np.uint64) << np.uint64(44) | hashes >> np.uint64(20))
    distinct = np.bincount((keys[np.append(True, keys[1:] != keys[:-1])] >> np.uint64(44))
                           .astype(np.int64), minlength=n) if len(keys) else np.zeros(n)
    size = np.maximum(kinds.sum(axis=0), 1)
    count = np.maximum(words, 1)
    return np.stack([
        kinds[OTHER] / size * 3, kinds[NUMBER] / size * 3, kinds[SPACE] / size * 3,
        upper / np.maximum(kinds[LETTER], 1), np.minimum(1, lines / count * 5),
        doubled / size * 4, repeated / count, distinct / count,
        np.log1p(count) / 12 * (1 - distinct / count), letters / count / 16,
        np.log1p(size) / 16, np.log1p(words) / 14], axis=1)


def inputs(texts: list[str]) -> Sparse:
    """Hashed words, then a column for each level of each statistic."""
    words = hashed_words(texts, WORD_BITS)
    levels = np.clip(structure(texts) * LEVELS, 0, LEVELS - 1).astype(np.int64)
    n, m = levels.shape
    row = np.concatenate([words.row, np.repeat(np.arange(n), m)])
    column = np.concatenate([words.column, ((1 << WORD_BITS) + np.arange(m) * LEVELS + levels).ravel()])
    value = np.concatenate([words.value, np.full(n * m, 0.5)])
    order = np.argsort(row, kind="stable")
    return Sparse(row[order], column[order], value[order], n)


@dataclass
class FactorisationMachine:
    """``bias``, a weight per input and a vector per input."""

    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, x: Sparse) -> np.ndarray:
        """The probability of label 1 for each row."""
        total = self.bias + x.sums(self.weights[x.column] * x.value)
        for vector in self.vectors:
            part = vector[x.column] * x.value
            total += (x.sums(part) ** 2 - x.sums(part ** 2)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(x: Sparse, labels: np.ndarray, columns: int, rank: int = RANK, passes: int = 12,
        batch: int = 512, rate: float = 0.05, decay: float = 1e-5) -> FactorisationMachine:
    """Fit by gradient steps over batches of rows; a constant if there is only one label."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    draw = np.random.default_rng(7)
    machine = FactorisationMachine(np.array([np.log(share / (1 - share))]), np.zeros(columns),
                                   draw.normal(0, 0.02, (rank, columns)))
    if len(np.unique(labels)) < 2:
        machine.vectors[:] = 0
        return machine
    steps = Adam([machine.bias, machine.weights, *machine.vectors], rate)
    for _ in range(passes):
        for begin in range(0, x.n, batch):
            end = min(begin + batch, x.n)
            rows = x.part(begin, end)
            error = (machine.score(rows) - labels[begin:end]) / (end - begin)
            pull = error[rows.row] * rows.value
            slopes = [error.sum(keepdims=True),
                      np.bincount(rows.column, pull, columns) + decay * machine.weights]
            for vector in machine.vectors:
                part = vector[rows.column] * rows.value
                slopes.append(np.bincount(rows.column, pull * (rows.sums(part)[rows.row] - part),
                                          columns) + decay * vector)
            steps.move(slopes)
    return machine


def train_quality(docs: DataFrame, labels: DataFrame, held_out: Column,
                  sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit to ``labels.quality`` of at most ``sample_rows`` rows that are not held out.

    Tasks turn texts into inputs; the driver gets those of the sample only.
    """
    def features(batches):
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column(part.schema.get_field_index("label")), *inputs(texts).lists()],
                names=["label", "columns", "values"])

    rows = labelled_sample(docs, labels, "quality", held_out, sample_rows).mapInArrow(
        features, "label int, columns array<int>, values array<float>").toArrow()
    x = Sparse.from_lists(rows.column("columns"), rows.column("values"))
    return fit(x, rows.column("label").to_numpy().astype(float), input_columns())


def input_columns() -> int:
    return (1 << WORD_BITS) + structure([""]).shape[1] * LEVELS


def quality_scores(docs: DataFrame, machine: FactorisationMachine, text: str = "text",
                   key: str = "doc_id") -> DataFrame:
    """``key, score`` for every row: how likely its whole text is of good quality.

    NULL texts count as empty and get the score of an empty text; repeated rows are
    scored each; columns besides text and key are left out.
    """
    model = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches):
        for part, texts in text_slices(batches, size=2 << 20):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(model.value.score(inputs(texts)))], names=[key, "score"])

    rows = docs.select(F.col(key), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"`{key}` {rows.schema[key].dataType.simpleString()}, score double")


def held_out_quarter(key: str = "doc_id") -> Column:
    """Rows whose labels are never learnt from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the ``documents`` table, learnt from the ``labels`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    machine = train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), held_out_quarter())
    return quality_scores(docs, machine).select(
        "doc_id", held_out_quarter().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
