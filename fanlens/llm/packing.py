"""Best-fit packing of documents into training sequences of several permitted lengths.

Pieces of documents are dealt over shards of a few thousand.  In each shard the
longest pieces go first, each into the open sequence that it fills best.  If none has
room, a sequence is opened in the length with the least cost per token, given how
well the pieces still to come can fill it.  At the end every sequence shrinks to the
shortest permitted length that holds its contents.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.llm.bpe import token_counts
from fanlens.session import run_folder

LENGTHS = (512, 1024, 2048, 4096, 8192)
ATTENTION = 1 / 32768  # cost of a token for each other token of its sequence
SHARD_PIECES = 2048
COPIES_AT_ONCE = 1 << 16


def sequence_cost(length: int) -> float:
    """What a sequence costs in training: its tokens, and attention among them."""
    return length * (1 + ATTENTION * length)


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS, cost=sequence_cost):
    """The sequence, offset and sequence length of each piece; no size is above the last length."""
    order = np.argsort(sizes, kind="stable")
    ascending = sizes[order]
    mass = np.append(0, np.cumsum(ascending))
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    filled: list[int] = []
    room: list[tuple[int, int]] = []  # what is left in open sequences, and which they are
    for k in range(len(order) - 1, -1, -1):
        size = int(ascending[k])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            def per_token(length):
                still = mass[min(k, int(np.searchsorted(ascending, length - size, side="right")))]
                return cost(length) / max(1, min(length, size + still)), length

            left = min((n for n in lengths if n >= size), key=per_token)
            chosen = len(filled)
            filled.append(0)
        piece = order[k]
        bins[piece], offsets[piece] = chosen, filled[chosen]
        filled[chosen] += size
        if left > size:
            insort(room, (left - size, chosen))
    capacity = np.array(lengths)[np.searchsorted(lengths, filled)]
    return bins, offsets, capacity[bins] if len(bins) else bins


def pack_documents(counts: DataFrame, lengths: tuple[int, ...] = LENGTHS, key: str = "doc_id",
                   count: str = "n_tokens", shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Where each document's tokens go: one row per piece of a document.

    ``counts`` has the number of tokens of each document; one end token is added, so
    empty documents (NULL counts too) take one place.  A document longer than the
    longest sequence is cut into full sequences and a rest.  Gives ``key``, ``piece``
    (from 0), ``begin`` and ``size`` of the piece in the document, ``sequence``,
    ``offset`` in it, and its ``length``.  Repeated rows are packed each, and rows with equal or
    NULL keys spread over the shards like others.
    """
    lengths = tuple(sorted(lengths))
    longest = lengths[-1]
    total = F.greatest(F.coalesce(F.col(count), F.lit(0)), F.lit(0)) + 1
    # Equal rows are counted and then numbered, so that each has a number to be dealt by.
    rows = (counts.select(F.col(key).alias("doc"), total.cast("long").alias("total"))
            .groupBy("doc", "total").agg(F.count("*").alias("copies"))
            .select("*", F.explode(F.expr(f"sequence(1L, copies, {COPIES_AT_ONCE}L)")).alias("first"))
            .select("doc", "total", F.explode(F.expr(
                f"sequence(first, least(first + {COPIES_AT_ONCE - 1}L, copies))")).alias("copy")))
    pieces = (rows.select("*", F.explode(F.sequence(
                  F.lit(0), F.floor((F.col("total") - 1) / longest))).alias("piece"))
              .select("doc", "total", "copy", F.col("piece").cast("int").alias("piece"),
                      (F.col("piece") * longest).alias("begin"),
                      F.least(F.lit(longest), F.col("total") - F.col("piece") * longest)
                      .cast("long").alias("size")))
    shards = max(1, -(-pieces.count() // shard_pieces))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64(
        "doc", "total", "copy", "piece"), F.lit(shards))).drop("total", "copy")

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in ("doc", "piece", "size")])
        bins, offsets, capacity = pack(rows.column("size").to_numpy(), lengths)
        shard = rows.column("shard")[0].as_py()
        return rows.drop_columns("shard").append_column(
            "sequence", pa.array((shard << 32) + bins)).append_column(
            "offset", pa.array(offsets)).append_column("length", pa.array(capacity.astype(np.int32)))

    kind = dealt.schema["doc"].dataType.simpleString()
    return dealt.groupBy("shard").applyInArrow(
        place, f"doc {kind}, piece int, begin long, size long, sequence long, offset long, "
               "length int").withColumnRenamed("doc", key)


def pack_texts(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``pack_documents`` by the token counts of whole texts.

    ``tokenizers`` is the folder of the rank file, by default that in TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    out = run_folder(docs.sparkSession, "token-counts")
    token_counts(docs, path).write.parquet(out)
    return pack_documents(docs.sparkSession.read.parquet(out))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The packing of the ``documents`` table."""
    return pack_texts(spark.read.parquet(f"{folder}/documents.parquet"))
