"""Token ids of a corpus in compressed files, in document order.

The documents are sorted by key over many tasks.  Each task encodes its texts
with a tokenizer of the ``tokenizers`` library and writes its ids as blocks of
``idcoder``; a block holds whole documents.  A row of the Parquet files that
carry the blocks has the block, its place in its part, and the keys and
lengths of its documents, so any block can be read without the others.
"""

from __future__ import annotations

import functools
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanlens.llm.batches import text_slices
from fanlens.llm.bpe import PieceCache
from fanlens.llm.idcoder import decode_block, encode_block
from fanlens.session import run_folder

BLOCK_IDS = 1 << 21
END_ID = 0
BLOCKS = ("part int, block int, first long, n_ids long, doc_ids array<long>, sizes array<long>, "
          "ids binary")


@functools.lru_cache(maxsize=2)
def _cache(definition: str) -> PieceCache:
    """A tokenizer and the pieces it has met, per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def ids_of(texts: list[str]) -> list[np.ndarray]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=np.int32) for e in found]

    line_end = ids_of(["\n"])[0]

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces are put on lines of one text, which the library encodes much faster."""
        if len(line_end) != 1:
            ids = ids_of(pieces)
            return np.concatenate(ids), np.array([len(x) for x in ids])
        blank = np.array([p.isspace() for p in pieces])
        out: list[np.ndarray] = [None] * len(pieces)
        for at, ids in zip(np.flatnonzero(blank), ids_of([p for p in pieces if p.isspace()])):
            out[at] = ids
        lines = np.flatnonzero(~blank)
        for begin in range(0, len(lines), 4096):
            part = lines[begin:begin + 4096]
            ids = ids_of(["\n".join(pieces[k] for k in part)])[0]
            cuts = np.flatnonzero(ids == line_end[0])
            for at, a, b in zip(part, [0, *(cuts + 1)], [*cuts, len(ids)]):
                out[at] = ids[a:b]
        return np.concatenate(out), np.array([len(x) for x in out])

    return PieceCache(encode)


def write_ids(docs: DataFrame, tokenizer_path: str, folder: str, text: str = "text",
              key: str = "doc_id", parts: int | None = None) -> None:
    """Write the ids of every whole text to ``folder``, documents in ascending order of ``key``.

    Each document ends with id 0; a NULL or empty text has only that one.  Rows with
    equal keys are ordered by text, rows with a NULL key come first.  The tokenizer file
    lies on the driver's machine and reaches the tasks as a broadcast variable.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    parts = parts or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                         spark.sparkContext.defaultParallelism)
    rows = (docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text"))

    def encode(batches):
        cache = _cache(definition.value)
        part = TaskContext.get().partitionId()
        first = block = 0
        keys, sizes, ids = [], [], []

        def row():
            joined = np.concatenate(ids)
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "first": first, "n_ids": len(joined),
                "doc_ids": keys, "sizes": sizes, "ids": encode_block(joined)}], schema=schema)

        for rows_, texts in text_slices(batches, size=BLOCK_IDS):
            found, counts = cache.encode_texts(texts)
            if keys and sum(sizes) + len(found) + len(counts) > BLOCK_IDS:
                yield row()
                first, block = first + sum(sizes), block + 1
                keys, sizes, ids = [], [], []
            keys += rows_.column(0).to_pylist()
            sizes += (counts + 1).tolist()
            ids.append(np.insert(found, np.cumsum(counts), END_ID))
        if keys:
            yield row()

    whole = pa.int64()
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first", whole),
                        ("n_ids", whole), ("doc_ids", pa.list_(whole)),
                        ("sizes", pa.list_(whole)), ("ids", pa.binary())])
    rows.mapInArrow(encode, BLOCKS).write.mode("errorifexists").parquet(folder)


def read_ids(spark: SparkSession, folder: str, digest: bool = False) -> DataFrame:
    """The documents of ``write_ids``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids of all documents before it.  With ``digest`` the
    column ``ids_crc32`` (of the ids as little-endian 32-bit integers) takes the place
    of ``ids``.  A block that does not match its checksum fails the read.
    """
    blocks = spark.read.schema(BLOCKS).parquet(folder)
    # One row per written part, of which there are as many as tasks wrote.
    before = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
              .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n"))
                      .alias("before")))

    def decode(batches):
        for batch in batches:
            for row in range(len(batch)):
                part, first, keys, sizes, data = (
                    batch.column(name)[row] for name in ("part", "first", "doc_ids", "sizes", "ids"))
                ids = decode_block(data.as_py()).astype("<u4")
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                if digest:
                    view = memoryview(ids.tobytes())
                    last = pa.array([zlib.crc32(view[4 * (e - n):4 * e])
                                     for e, n in zip(ends.tolist(), sizes.tolist())], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(
                        pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.view("<i4")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), part.as_py(), dtype=np.int32)), keys.values,
                     pa.array(first.as_py() + ends - sizes), pa.array(sizes), last],
                    names=["part", "doc_id", "start", "n_tokens", name])

    name, kind = ("ids_crc32", "long") if digest else ("ids", "array<int>")
    docs = (blocks.select("part", "first", "doc_ids", "sizes", "ids")
            .mapInArrow(decode, f"part int, doc_id long, start long, n_tokens long, {name} {kind}"))
    return docs.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", name)


def documents_to_id_files(spark: SparkSession, folder: str, tokenizers: str | None = None,
                          out: str | None = None) -> DataFrame:
    """Write the ids of the ``documents`` table to files and describe what they hold.

    ``tokenizers`` is the folder of the tokenizer file, by default that in TOKENIZER_DIR;
    ``out`` is where the files go, by default a new folder of this run.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = out or run_folder(spark, "token-ids")
    write_ids(spark.read.parquet(f"{folder}/documents.parquet"), path, out)
    return read_ids(spark, out, digest=True)
