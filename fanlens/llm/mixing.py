"""Mixing of sources to target weights by balanced sampling (the cube method).

A source that is to give r times its words takes every document floor(r) times; the rest
of r is the probability of one more copy.  In blocks of documents, these probabilities are
moved together in directions that change neither the expected number of words nor that of
documents, until all but a few are 0 or 1.  Those and the longest and shortest documents of
all blocks are balanced again, until the last two of a source are drawn.  So the words that
a source gives miss its target by about one small document.  Where one long document can only
be made up for by many short ones, the number of words goes before that of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanlens.operators.sizing import broadcast_if_small
from fanlens.session import run_folder

BLOCK_UNITS = 2048
# What a block leaves open: its largest units, which need each other to be balanced, as many
# of the smallest, which even out the rest, and the last ones in between.
LEFT_UNITS = 32
MOST = 3  # times that a document may be taken
WEIGHTS = (1, 2, 3)
WORD = r"[^\x20\x09-\x0D]+"
CERTAIN = 1e-9  # probabilities this close to 0 or 1 are decided


def direction(sizes: np.ndarray) -> np.ndarray:
    """How to move probabilities so that the first one moves most for what the others do.

    It is the part of the first unit's own direction that changes neither the number of
    units nor the sum of sizes.  Where no such part is left, it keeps the sum of sizes, and
    a single unit moves alone.
    """
    one = np.zeros(len(sizes))
    one[0] = 1
    n, total, squares = len(sizes), sizes.sum(), (sizes * sizes).sum()
    spread = n * squares - total * total
    if spread > CERTAIN * n * squares:
        first = (squares - total * sizes[0]) / spread
        second = (n * sizes[0] - total) / spread
        change = one - first - second * sizes
    else:
        change = one - 1 / n
    if abs(change[0]) < CERTAIN and n > 1 and squares:
        change = one - sizes[0] / squares * sizes
    return change if abs(change[0]) >= CERTAIN else one


def balance(p: np.ndarray, sizes: np.ndarray, seed: int, land: bool = True) -> np.ndarray:
    """Decide most units, or with ``land`` all: each ``p`` becomes 0 or 1 by chance.

    Every unit keeps its expected value, and the sums of ``p`` and of ``p * sizes`` stay the
    same but for the landing.  Large units are decided first.
    """
    p, chance = np.array(p, dtype=float), np.random.default_rng(seed)
    left = np.argsort(-sizes, kind="stable")
    left = left[(p[left] > 0) & (p[left] < 1)]
    if not land:
        left = left[LEFT_UNITS:-LEFT_UNITS]
    while len(left) > (0 if land else LEFT_UNITS):
        x = p[left]
        change = direction(sizes[left] / max(1, sizes[left[0]]))
        with np.errstate(divide="ignore", invalid="ignore"):
            ups = np.where(change > 0, (1 - x) / change, np.where(change < 0, -x / change, np.inf))
            downs = np.where(change > 0, x / change, np.where(change < 0, (x - 1) / change, np.inf))
        up, down = ups.min(), downs.min()
        rises = chance.random() * (up + down) < down
        x = x + (up if rises else -down) * change
        edge = int((ups if rises else downs).argmin())
        x[edge] = round(x[edge])
        p[left] = np.where(x < CERTAIN, 0.0, np.where(x > 1 - CERTAIN, 1.0, x))
        left = left[(p[left] > 0) & (p[left] < 1)]
    return p


def shared_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row each.

    Sources in order of their code points, NULL last, weigh ``weights`` in turn and share the
    sum of all sizes.  None gets more than ``most`` times its size; what is above goes to the
    others by weight.
    """
    spark = sources.sparkSession
    folder = run_folder(spark, "source-weights")
    (sources.orderBy(F.col("source").isNull(), "source")
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(folder))
    rows = spark.read.parquet(folder)
    # The place holds the number of the sorted part and the row in it.
    part = F.shiftright("place", 33).alias("part")
    before = rows.groupBy(part).agg(F.count("*").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    number = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    weighed = (rows.withColumn("part", part).join(F.broadcast(before), "part").withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))))
    total = weighed.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    share = (total["size"] or 0) / (total["weight"] or 1)
    while True:
        full = F.col("weight") * F.lit(share) >= most * F.col("source_size")
        now = weighed.agg(F.sum(F.when(full, F.col("source_size"))).alias("size"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if not now["weight"]:
            break
        more = (total["size"] - most * (now["size"] or 0)) / now["weight"]
        if more <= share:
            break
        share = more
    return weighed.select("source", "source_size", F.least(
        (most * F.col("source_size")).cast("double"), F.col("weight") * F.lit(share)).alias("target"))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS, most: int = MOST,
                key: str = "doc_id", source: str = "source") -> DataFrame:
    """How often the mix takes each document: ``key, source, size, source_size, target, copies``.

    ``size`` is an expression over ``docs``, NULL counting as 0.  No document is taken more
    than ``most`` times.  Every row of ``docs`` gives one row; rows equal in key, source and
    size are interchangeable, so it does not matter which of them is taken more often.  Chance
    comes from hashes of these columns: the same rows always give the same mix.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "source-mix")
    (docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                 F.coalesce(size, F.lit(0)).cast("long").alias("size"))
     .groupBy("key", "source", "size").agg(F.count("*").alias("rows")).write.parquet(f"{folder}/units"))
    units = spark.read.parquet(f"{folder}/units")
    targets = shared_targets(units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size")), weights, most)
    targets = targets.withColumnRenamed("source", "name")
    times = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    more = F.col("rows") * (times - F.floor(times))  # rows that get one more copy
    drawn = F.shiftrightunsigned(F.xxhash64("key", "source", "size"), 1)
    left = (units.join(broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("name"))).drop("name")
            .select("*", F.floor(times).alias("whole"), F.floor(more).alias("more"),
                    (more - F.floor(more)).alias("p"), drawn.alias("draw")))
    columns = left.columns
    parts, level = [], 0
    while True:
        open_ = (F.col("p") > CERTAIN) & (F.col("p") < 1 - CERTAIN)
        parts.append(left.where(~open_))
        left = left.where(open_)
        blocks = left.groupBy(F.col("source").alias("name")).agg(
            F.ceil(F.count("*") / BLOCK_UNITS).alias("blocks"))
        block = F.pmod(F.xxhash64("key", "size", F.lit(level)), "blocks")
        dealt = (left.join(broadcast_if_small(blocks), F.col("source").eqNullSafe(F.col("name")))
                 .select(*columns, "blocks", block.alias("block")))
        (dealt.groupBy("source", "block").applyInArrow(_decide, dealt.schema).select(*columns)
         .write.parquet(f"{folder}/level-{level}"))
        left = spark.read.schema(left.schema).parquet(f"{folder}/level-{level}")
        if left.where(open_).isEmpty():
            break
        level += 1
    mixed = left
    for part in parts:
        mixed = mixed.unionByName(part)
    row = F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")
    return mixed.select("*", row).select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
        (F.col("whole") + (F.col("row") <= F.col("more") + F.round("p")).cast("long")).alias("copies"))


def _decide(rows: pa.Table) -> pa.Table:
    """One block of a source.  A unit of several rows stands for one copy of one of them."""
    rows = rows.sort_by([("draw", "ascending"), ("size", "ascending"), ("key", "ascending")])
    seed, last = (rows.column(name)[0].as_py() for name in ("draw", "blocks"))
    p = balance(rows.column("p").to_numpy(), rows.column("size").to_numpy(), seed, land=last == 1)
    return rows.set_column(rows.schema.get_field_index("p"), "p", pa.array(p))


def repeat_documents(docs: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` takes it; keys must be unique."""
    copies = mix.where("copies > 0").select(key, F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return docs.join(copies.select(key), key).select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the sources of the ``documents`` table, by words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mix = mix_sources(docs, F.regexp_count("text", F.lit(WORD)))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"))
