"""A corpus for language-model training: filter, de-duplicate and pack ``documents``.

Each stage takes the documents its predecessor kept.  All but the last give the
columns of ``documents``; the last gives the places of the documents in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fanlens.llm import minhash, packing, quality, toxicity
from fanlens.llm.features import keep_scored
from fanlens.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    machine = quality.train_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                    spark.read.parquet(f"{sf_dir}/labels.parquet"),
                                    quality.held_out_quarter())
    return keep_scored(docs, machine, quality.inputs, least=quality.THRESHOLD)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity.train_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                    spark.read.parquet(f"{sf_dir}/labels.parquet"),
                                    toxicity.held_out_fifth())
    return keep_scored(docs, model, toxicity.inputs, below=toxicity.THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies, that with the least id."""
    return minhash.without_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document in training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
