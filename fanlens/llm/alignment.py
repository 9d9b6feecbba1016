"""Alignment of two tokenizers over a corpus: which tokens cover the same bytes.

Both tokenizers break before a blank that follows a character other than white space,
so a text falls into words that can be aligned one by one, each distinct word once per
task.  Where tokens of both end at the same byte, a group of tokens ends, and its last
two tokens are linked.

How often two ids are linked in the whole corpus is counted in two ways.  An array
gives, for each id of the first tokenizer, the id with the same bytes in the second;
links that follow it are counted in one vector per task.  Only the other links take
part in a shuffle, each distinct pair once per block of documents.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.llm.batches import text_slices
from fanlens.llm.textcodes import ragged
from fanlens.session import run_folder

BLOCK_BYTES = 2 << 20
CACHED_WORDS = 250_000
LEARNED_WORDS = 4096  # at once

# White space before a blank, or a blank at either end: such texts are cut by CUT.
LOOSE = re.compile(r"\s |^ | $")
CUT = re.compile(r"(?<=\S)(?= +[^ ])")

# Byte-level vocabularies write these bytes as the character of that number, the others
# as characters from 256 on.
PLAIN_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]


def words_of(text: str) -> list[str]:
    """The words of a text; each stands for itself with one blank before it."""
    if LOOSE.search(text):
        return [part[1:] for part in CUT.split(" " + text)]
    return text.split(" ")


def stretch_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of successive stretches of integers, which may be empty."""
    sums = np.append(0, np.cumsum(values, dtype=np.int64))
    ends = np.cumsum(sizes)
    return sums[ends] - sums[ends - sizes]


class WordAligner:
    """The words met so far, with the aligned tokens of each."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = SentencePieceProcessor(model_proto=model)
        others = [b for b in range(256) if b not in PLAIN_BYTES]
        byte_of = {chr(b): b for b in PLAIN_BYTES} | {chr(256 + n): b for n, b in enumerate(others)}
        tokens = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        self.bytes_a = [bytes(byte_of.get(c, 0) for c in t) for t in tokens]
        sp = self.second
        pieces = range(sp.get_piece_size())
        self.bytes_b = [bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else
                        sp.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        by_bytes = {self.bytes_b[i]: i for i in sorted(pieces, key=lambda i: not sp.is_byte(i))}
        self.same = np.array([by_bytes.get(t, -1) for t in self.bytes_a], dtype=np.int64)
        self.length_a, self.length_b = (np.array([len(t) for t in b], dtype=np.int64)
                                        for b in (self.bytes_a, self.bytes_b))
        most = range(max(len(self.bytes_a), len(self.bytes_b)))
        self.marked = {m: np.array([f"{i}{m}" for i in most], dtype=object) for m in ",|;"}
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.groups: list[str] = []  # of each word, as text
        self.sizes = np.zeros((0, 3), dtype=np.int64)  # tokens of both, and groups
        self.good = np.zeros(0, dtype=bool)
        self.starts = np.zeros(0, dtype=np.int64)  # of a word's links
        self.links = np.zeros(0, dtype=np.int64)

    def learn(self, words: list[str]) -> None:
        raw = [b" " + w.encode() for w in words]
        found = self.first.encode_batch_fast([" " + w for w in words], add_special_tokens=False)
        a, b = [e.ids for e in found], self.second.encode(words, num_threads=1)
        good = np.array([b"".join(map(self.bytes_a.__getitem__, x)) == r
                         == b"".join(map(self.bytes_b.__getitem__, y)) for x, y, r in zip(a, b, raw)])
        size_a, size_b, size = (np.where(good, [len(x) for x in part], 0) for part in (a, b, raw))
        a, b = (np.array([i for ids, ok in zip(part, good) if ok for i in ids], dtype=np.int64)
                for part in (a, b))
        # Both token lists cover the same bytes, so their ends compare over all words at once.
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, common), np.searchsorted(ends_b, common)
        groups = np.diff(np.searchsorted(common, np.append(0, np.cumsum(size)), side="right"))

        # Texts of the groups: tokens of the first, then of the second, each with its mark.
        text = np.empty(len(a) + len(b), dtype=object)
        before_b = np.append(0, last_b + 1)
        for ids, ends, last, mark, shift in (
                (a, ends_a, last_a, "|", before_b), (b, ends_b, last_b, ";", last_a + 1)):
            at = np.arange(len(ids)) + shift[np.searchsorted(common, ends)]
            text[at] = self.marked[","][ids]
            text[at[last]] = self.marked[mark][ids[last]]
        cuts = np.append(0, np.cumsum(size_a + size_b)).tolist()
        text = text.tolist()
        self.groups += ["".join(text[x:y]) for x, y in zip(cuts[:-1], cuts[1:])]
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        self.sizes = np.concatenate([self.sizes, np.stack([size_a, size_b, groups], axis=1)])
        self.good = np.append(self.good, good)
        self.starts = np.append(self.starts, len(self.links) + np.cumsum(groups) - groups)
        self.links = np.append(self.links, a[last_a] * len(self.bytes_b) + b[last_b])

    def block(self, texts: list[str], digest: bool) -> dict[str, np.ndarray | list]:
        """What the texts hold: see ``BLOCK``."""
        if len(self.index) > CACHED_WORDS:
            self.clear()
        parts = [words_of(t) if t else [] for t in texts]
        new = list(set().union(*parts).difference(self.index))
        for k in range(0, len(new), LEARNED_WORDS):
            self.learn(new[k:k + LEARNED_WORDS])
        rows = [list(map(self.index.__getitem__, words)) for words in parts]
        counts = np.array([len(r) for r in rows])
        flat = np.fromiter(chain.from_iterable(rows), dtype=np.int64, count=counts.sum())
        # A text that either tokenizer does not give back byte for byte has no tokens.
        bad = stretch_sums(~self.good[flat], counts) > 0
        flat = flat[~np.repeat(bad, counts)]
        counts[bad] = 0
        groups = ("" if b else "".join(map(self.groups.__getitem__, r))[:-1] for r, b in zip(rows, bad))
        groups = [hashlib.sha256(g.encode()).hexdigest() if g and digest else g for g in groups]

        uses = np.bincount(flat, minlength=len(self.index))
        words = np.flatnonzero(uses)
        place = np.zeros(len(self.index), dtype=np.int32)
        place[words] = np.arange(len(words))
        sizes = self.sizes[words, 2]
        links, at = np.unique(self.links[ragged(self.starts[words], sizes)], return_inverse=True)
        times = np.zeros(len(links), dtype=np.int64)
        np.add.at(times, at, np.repeat(uses[words], sizes))
        known = self.same[links // len(self.bytes_b)] == links % len(self.bytes_b)
        order = np.argsort(~known, kind="stable")  # links by the array first
        rank = np.empty(len(order), dtype=np.int32)
        rank[order] = np.arange(len(order))
        return {"sizes": self.sizes[flat], "counts": counts, "groups": groups,
                "words": place[flat], "word_links": rank[at], "word_sizes": sizes,
                "same": links[known] // len(self.bytes_b), "same_counts": times[known],
                "pairs": links[~known], "pair_counts": times[~known]}


@functools.lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> WordAligner:
    """One aligner per Python worker, kept between tasks."""
    return WordAligner(definition, model)


# A block of documents.  ``held`` is a compressed Arrow batch of what its documents need later:
# for each, its key, tokens of both tokenizers, groups (as text or digest) and number of words;
# the words by their place among the block's distinct ones; the links of each of those, by
# their place in ``same`` (ids linked to the id with the same bytes) followed by ``pairs``, the
# other links, as id_a * size of the second vocabulary + id_b.
# A row without ``held`` closes a task: ``totals`` counts the links of kind ``same``.
BLOCK = "block long, held binary, pairs array<long>, pair_counts array<long>, totals array<long>"
HELD = ("groups", "n_a", "n_b", "n_groups", "counts", "words", "word_links", "word_sizes", "same")


def _pack(keys: pa.Array, columns: dict) -> bytes:
    """Arrays of any lengths as one row of lists, compressed."""
    flat = [keys, *(pa.array(columns[name]) for name in HELD)]
    lists = [pa.LargeListArray.from_arrays(pa.array([0, len(x)], pa.int64()), x) for x in flat]
    row = pa.RecordBatch.from_arrays(lists, names=["keys", *HELD])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(row)
    return sink.getvalue().to_pybytes()


def _unpack(data: bytes) -> tuple[pa.Array, pa.Array, dict[str, np.ndarray]]:
    """Keys, groups and the other columns."""
    with pa.ipc.open_stream(data) as file:
        keys, groups, *others = (c[0].values for c in file.read_next_batch().columns)
    return keys, groups, {name: c.to_numpy() for name, c in zip(HELD[1:], others)}


def align_tokenizers(docs: DataFrame, tokenizer_path: str, model_path: str, text: str = "text",
                     key: str = "doc_id", digest: bool = False) -> tuple[DataFrame, DataFrame]:
    """Align a byte-level BPE (``tokenizers`` file) with a ``sentencepiece`` model.

    The first frame has a row per document: ``key``, ``n_a`` and ``n_b`` (its tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most frequent one of its
    second id, ties included), ``count_sum`` (corpus-wide counts of its links, added up) and
    ``groups``, text like ``a1,a2|b1;a3|b2,b3``, or with ``digest`` its SHA-256.  The second
    has the corpus-wide count of every linked pair: ``id_a``, ``id_b``, ``links``.

    One blank is put before each text.  A text that is NULL or empty, or that a tokenizer
    does not give back byte for byte, has no tokens and zeros.  Repeated keys stay separate
    rows, NULL keys too.  Both files lie on the driver's machine; tasks get them broadcast.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as a, open(model_path, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    own = _aligner(*files.value)
    same, size_b = own.same, len(own.bytes_b)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    whole = pa.list_(pa.int64())
    schema = pa.schema([("block", pa.int64()), ("held", pa.binary()), ("pairs", whole),
                        ("pair_counts", whole), ("totals", whole)])

    def read(batches):
        aligner = _aligner(*files.value)
        block = TaskContext.get().partitionId() << 32
        totals, used = np.zeros(len(aligner.same), dtype=np.int64), False
        for part, texts in text_slices(batches, size=BLOCK_BYTES):
            found = aligner.block(texts, digest)
            totals[found["same"]] += found["same_counts"]
            sums = found["sizes"]
            found |= {name: stretch_sums(sums[:, k], found["counts"])
                      for k, name in enumerate(("n_a", "n_b", "n_groups"))}
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(
                    (block, _pack(part.column(0), found), found["pairs"], found["pair_counts"], None),
                    schema.types)], schema=schema)
            block, used = block + 1, True
        if used:
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(
                (None, None, None, None, totals), schema.types)], schema=schema)

    folder = run_folder(spark, "aligned-tokens")
    rows.mapInArrow(read, BLOCK).write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema(BLOCK).parquet(f"{folder}/blocks")

    # Pairs outside the array, once per block, then corpus-wide.
    pairs = blocks.where("block IS NOT NULL").selectExpr(
        "block", "inline(arrays_zip(pairs, pair_counts)) AS (pair, n)")
    pairs.groupBy("pair").agg(F.sum("n").alias("links")).write.parquet(f"{folder}/pairs")
    counted = spark.read.schema("pair long, links long").parquet(f"{folder}/pairs")
    # At most one row per id of a vocabulary reaches the driver.
    by_a, best = np.zeros(len(same), dtype=np.int64), np.zeros(size_b, dtype=np.int64)
    for row in (blocks.where("block IS NULL").selectExpr("posexplode(totals) AS (id, n)")
                .where("n > 0").groupBy("id").agg(F.sum("n").alias("n")).collect()):
        by_a[row.id] = row.n
    for row in counted.groupBy((F.col("pair") % size_b).alias("id")).agg(F.max("links").alias("n")).collect():
        best[row.id] = row.n
    used = np.flatnonzero(by_a)
    np.maximum.at(best, same[used], by_a[used])
    vectors = spark.sparkContext.broadcast((by_a, best))

    def finish(batches):
        by_a, best = vectors.value
        for batch in batches:
            for k in range(len(batch)):
                keys, groups, x = _unpack(batch.column(0)[k].as_py())
                pairs, links = (batch.column(c)[k].values.to_numpy() for c in (1, 2))
                times = np.concatenate([by_a[x["same"]], links])
                ids = np.concatenate([same[x["same"]], pairs % size_b])
                totals = [stretch_sums(stretch_sums(v[x["word_links"]], x["word_sizes"])[x["words"]],
                                       x["counts"]) for v in (times == best[ids], times)]
                links = stretch_sums(x["word_sizes"][x["words"]], x["counts"])
                yield pa.RecordBatch.from_arrays(
                    [keys, *(pa.array(v) for v in (x["n_a"], x["n_b"], x["n_groups"], links, *totals)),
                     groups], names=[key, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                     "groups"])

    known = (pairs.join(counted, "pair").groupBy("block")
             .agg(F.array_sort(F.collect_list(F.struct("pair", "links"))).alias("known")))
    none = F.array().cast("array<long>")
    result = (blocks.where("block IS NOT NULL").select("block", "held").join(known, "block", "left")
              .select("held", F.coalesce("known.pair", none).alias("pairs"),
                      F.coalesce("known.links", none).alias("links"))
              .mapInArrow(finish, f"`{key}` {kind}, n_a long, n_b long, n_groups long, n_links long, "
                                  "n_best long, count_sum long, groups string"))
    regular = spark.createDataFrame([(int(i), int(same[i]), int(by_a[i])) for i in used],
                                    "id_a int, id_b int, links long")
    return result, regular.unionByName(counted.select(
        F.expr(f"cast(pair DIV {size_b} AS int) AS id_a"),
        (F.col("pair") % size_b).cast("int").alias("id_b"), "links"))


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in each row of ``documents``.

    ``tokenizers`` is the folder of the tokenizer files, by default that in TOKENIZER_DIR.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    docs, _ = align_tokenizers(
        spark.read.parquet(f"{folder}/documents.parquet"),
        os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"),
        digest=True)
    return docs.withColumnRenamed("groups", "groups_sha256")
