"""The quality and toxicity classifiers on held-out rows and odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fanlens.llm import quality, toxicity
from fanlens.llm.features import Sparse, keep_scored

DATA = os.environ["TEST_DATA_DIR"]


@pytest.mark.parametrize("job, label, least", [
    (quality.document_quality, "quality", 0.97), (toxicity.document_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, job, label, least):
    folder = os.path.join(DATA, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = job(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    row = scored.where("held_out").join(labels, "doc_id").agg(
        F.count("*").alias("n"), F.avg((F.col("predicted") == F.col(label)).cast("int")).alias("right"),
        F.min("score").alias("low"), F.max("score").alias("high")).first()
    assert row.n > 500 and row.right >= least
    assert 0 <= row.low <= row.high <= 1


def test_odd_rows_are_scored(spark):
    """Invented rows: no text, no words, a very long text, repeated rows, few labels."""
    rows = [(1, None, 1.0), (2, "", 2.0), (3, "?!", None), (4, "word\n" * 200_000, 1.0),
            (5, "İstanbul again", 1.0), (5, "İstanbul again", 1.0), (None, "no key", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    for module, train, score, label in (
            (quality, quality.train_quality, quality.quality_scores, "quality"),
            (toxicity, toxicity.train_toxicity, toxicity.toxicity_scores, "toxic")):
        for given in ([], [(1, 1), (2, None), (9, 0)], [(1, 1), (2, 0), (4, 1), (None, 1)]):
            labels = spark.createDataFrame(given, f"doc_id long, {label} int")
            model = train(docs, labels, F.lit(False))
            got = score(docs, model).collect()
            assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)
            assert all(0 <= r.score <= 1 for r in got)
        assert keep_scored(docs, model, module.inputs).collect().__len__() == len(rows)
        assert score(docs.limit(0), model).count() == 0


def test_interactions_equal_those_of_all_pairs():
    draw = np.random.default_rng(2)
    columns = np.array([1, 4, 6, 2, 3])
    x = Sparse(np.array([0, 0, 0, 1, 1]), columns, draw.normal(size=5), 3)
    machine = quality.FactorisationMachine(np.array([0.3]), draw.normal(size=8), draw.normal(size=(4, 8)))
    want = []
    for row in range(3):
        own = [(c, v) for r, c, v in zip(x.row, x.column, x.value) if r == row]
        total = 0.3 + sum(machine.weights[c] * v for c, v in own)
        total += sum(machine.vectors[:, a] @ machine.vectors[:, b] * v * w
                     for k, (a, v) in enumerate(own) for b, w in own[:k])
        want.append(1 / (1 + np.exp(-total)))
    assert machine.score(x) == pytest.approx(want)


def test_neutral_mentions_of_groups_score_alike():
    """Invented sentences: one group is insulted in the labelled rows more than others."""
    draw = random.Random(3)
    words = [f"w{k}" for k in range(300)]

    def text(toxic):
        own = draw.choices(words, k=30)
        if toxic:
            own += ["nasty", "vile"]
        if draw.random() < (0.8 if toxic else 0.05):
            own.append("muslim")
        draw.shuffle(own)
        return " ".join(own) + "."

    labels = np.array([k % 3 == 0 for k in range(900)], dtype=float)
    texts = [text(t) for t in labels]
    pairs = [toxicity.counterfactual(t) for t in texts]
    x, a, b = (toxicity.inputs(list(t)) for t in (texts, *zip(*pairs)))
    probes = toxicity.inputs([f"{t} people live here" for t in toxicity.IDENTITY_TERMS])
    plain, fair = (toxicity.fit(x, labels, a, b, fairness=f) for f in (0.0, 3.0))
    assert np.ptp(fair.margin(probes)) < 0.3 * np.ptp(plain.margin(probes))
    assert ((fair.score(x) >= 0.5) == labels).mean() > 0.97
