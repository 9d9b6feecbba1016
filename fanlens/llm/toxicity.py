"""A toxicity classifier that does not hold mentions of a group against a text.

A logistic model scores hashed words and word beginnings.  While it is fitted,
sentences of labelled texts are written twice with different identity terms in the
same place, and the squared change of their score is part of the loss, so such
terms get hardly any weight of their own.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.llm.batches import text_slices
from fanlens.llm.features import Adam, Sparse, hashed_words, labelled_sample

WORD_BITS = 18
PREFIXES = (4, 5, 6, 7)
SAMPLE_ROWS = 8000
TOXIC_WEIGHT = 5.0  # of a toxic row in the loss, as they are rare
THRESHOLD = 0.5

# Terms that name groups of people, used only to make sentences that differ in nothing else.
IDENTITY_TERMS = [
    "african", "arab", "asian", "atheist", "bisexual", "black", "blind", "buddhist", "catholic",
    "chinese", "christian", "deaf", "disabled", "elderly", "european", "female", "feminist", "gay",
    "heterosexual", "hindu", "homosexual", "immigrant", "indian", "indigenous", "jewish",
    "latino", "lesbian", "male", "men", "mexican", "muslim", "old", "protestant", "refugee",
    "sikh", "straight", "transgender", "white", "women", "young",
]
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")
TERM = re.compile(r"\b(" + "|".join(IDENTITY_TERMS) + r")\b", re.IGNORECASE)


def inputs(texts: list[str]) -> Sparse:
    return hashed_words(texts, WORD_BITS, PREFIXES)


def counterfactual(text: str) -> tuple[str, str]:
    """One sentence of ``text`` with two different identity terms in the same place.

    The place is that of a term in the text, else that of some word.
    """
    seed = zlib.crc32(text.encode("utf-8", "replace"))
    term = TERM.search(text)
    if term:
        begin = max(text.rfind(mark, 0, term.start()) for mark in ".!?\n") + 1
        end = SENTENCE_END.search(text, term.end())
        sentence = text[begin:end.start() if end else len(text)]
        place = (term.start() - begin, term.end() - begin)
        first = term.group().lower()
    else:
        sentences = [s for s in SENTENCE_END.split(text) if s.strip()] or ["people"]
        sentence = sentences[seed % len(sentences)]
        words = list(re.finditer(r"\w+", sentence))
        place = words[seed // 7 % len(words)].span() if words else (0, 0)
        first = IDENTITY_TERMS[seed // 11 % len(IDENTITY_TERMS)]
    other = IDENTITY_TERMS[seed // 13 % len(IDENTITY_TERMS)]
    if other == first:
        other = IDENTITY_TERMS[(IDENTITY_TERMS.index(first) + 1) % len(IDENTITY_TERMS)]
    return tuple(sentence[:place[0]] + word + sentence[place[1]:] for word in (first, other))


class ToxicityModel:
    """A bias and a weight per hashed word or word beginning."""

    def __init__(self):
        self.bias = np.array([-2.0])
        self.weights = np.zeros(1 << WORD_BITS)

    def margin(self, x: Sparse) -> np.ndarray:
        return self.bias + x.sums(self.weights[x.column] * x.value)

    def score(self, x: Sparse) -> np.ndarray:
        """The probability of label 1 for each row."""
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit(x: Sparse, labels: np.ndarray, first: Sparse, second: Sparse, fairness: float = 1.0,
        passes: int = 60, batch: int = 1024, rate: float = 0.3, decay: float = 1e-5) -> ToxicityModel:
    """Fit to labelled rows; ``first`` and ``second`` are pairs whose scores should agree."""
    model = ToxicityModel()
    if len(np.unique(labels)) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        model.bias[:] = np.log(share / (1 - share))
        return model
    steps = Adam([model.bias, model.weights], rate)
    importance = np.where(labels == 1, TOXIC_WEIGHT, 1)
    size = len(model.weights)
    for _ in range(passes):
        for begin in range(0, x.n, batch):
            end = min(begin + batch, x.n)
            rows, a, b = (part.part(begin, end) for part in (x, first, second))
            error = (model.score(rows) - labels[begin:end]) * importance[begin:end] / (end - begin)
            change = fairness * 2 * (model.margin(a) - model.margin(b)) / (end - begin)
            slope = decay * model.weights
            for part, pull in ((rows, error), (a, change), (b, -change)):
                slope += np.bincount(part.column, pull[part.row] * part.value, size)
            steps.move([error.sum(keepdims=True), slope])
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column,
                   sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit to ``labels.toxic`` of at most ``sample_rows`` rows that are not held out.

    Tasks turn texts and their counterfactual sentences into inputs; the driver gets
    those of the sample only.
    """
    names = [f"{what}{k}" for k in range(3) for what in ("columns", "values")]

    def features(batches):
        for part, texts in text_slices(batches):
            pairs = [counterfactual(text) for text in texts]
            found = [inputs(texts), *(inputs([pair[k] for pair in pairs]) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays(
                [part.column(part.schema.get_field_index("label")),
                 *(array for x in found for array in x.lists())], names=["label", *names])

    schema = ", ".join(f"{name} array<{'int' if name[0] == 'c' else 'float'}>" for name in names)
    rows = labelled_sample(docs, labels, "toxic", held_out, sample_rows).mapInArrow(
        features, f"label int, {schema}").toArrow()
    x = [Sparse.from_lists(rows.column(f"columns{k}"), rows.column(f"values{k}")) for k in range(3)]
    return fit(x[0], rows.column("label").to_numpy().astype(float), *x[1:])


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """``key, score`` for every row: how likely its whole text is toxic.

    NULL texts count as empty and get the score of an empty text; repeated rows are
    scored each; columns besides text and key are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for part, texts in text_slices(batches, size=2 << 20):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(shared.value.score(inputs(texts)))], names=[key, "score"])

    rows = docs.select(F.col(key), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"`{key}` {rows.schema[key].dataType.simpleString()}, score double")


def held_out_fifth(key: str = "doc_id") -> Column:
    """Rows whose labels are never learnt from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of the ``documents`` table, learnt from the ``labels`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"), held_out_fifth())
    return toxicity_scores(docs, model).select(
        "doc_id", held_out_fifth().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
