"""Byte-level BPE encoding and decoding with a rank queue on a bitmap hierarchy.

Pieces of text are laid out as one linked list of bytes.  The queue keeps, per
merge rank, the list positions whose pair has that rank; a three-level bitmap
of the ranks in use gives the lowest one by find-first-set.  All positions of a
rank are merged in one array step, entries whose pair has changed meanwhile
are skipped, and pairs that a merge brings about are queued under their rank.
The time grows with the length of a piece, not with its square, which suits
very long pieces.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.llm.batches import text_slices
from fanlens.llm.textcodes import HashIndex, chunks, codes_of, mix, piece_starts, ragged, text_hashes

CACHED_PIECES = 1 << 20


class RankBitmap:
    """A set of small integers with a fast minimum: 64-way bitmaps on three levels."""

    def __init__(self, size: int):
        self.levels = []
        while True:
            size = (size + 63) // 64
            self.levels.append([0] * size)
            if size == 1:
                break

    def add(self, x: int) -> None:
        for level in self.levels:
            x, bit = x >> 6, x & 63
            level[x] |= 1 << bit

    def discard(self, x: int) -> None:
        for level in self.levels:
            x, bit = x >> 6, x & 63
            level[x] &= ~(1 << bit)
            if level[x]:
                break

    def first(self) -> int:
        """The smallest member, -1 if there is none."""
        x = 0
        for level in reversed(self.levels):
            word = level[x]
            if not word:
                return -1
            x = x << 6 | (word & -word).bit_length() - 1
        return x


class BytePairs:
    """A byte-level BPE vocabulary given as ranks: the bytes of each token by its id."""

    def __init__(self, tokens: dict[bytes, int]):
        self.size = max(tokens.values()) + 1
        self.bytes_of = [b""] * self.size
        for token, rank in tokens.items():
            self.bytes_of[rank] = token
        self.byte_ids = np.array([tokens[bytes([b])] for b in range(256)], dtype=np.int32)
        left, right, merged = [], [], []
        for token, rank in tokens.items():
            for cut in range(1, len(token)):
                a, b = tokens.get(token[:cut]), tokens.get(token[cut:])
                if a is not None and b is not None:
                    left.append(a)
                    right.append(b)
                    merged.append(rank)
        left, right, merged = (np.array(x, dtype=np.int64) for x in (left, right, merged))
        self.pairs = HashIndex()
        self.pairs.add(mix((left << 32 | right).astype(np.uint64) + np.uint64(1)), merged)
        # Tokens that take part in a merge of a lower rank than their own: after such a
        # token is made, that merge comes before others of the token's rank.
        self.early = np.zeros(self.size, dtype=bool)
        self.early[left[merged < left]] = True
        self.early[right[merged < right]] = True

    @classmethod
    def from_lines(cls, data: bytes) -> BytePairs:
        """Read lines of a base64 token and its rank."""
        pairs = (line.split() for line in data.splitlines())
        return cls({base64.b64decode(p[0]): int(p[1]) for p in pairs if p})

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, -1 if they do not merge."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        return self.pairs.find(mix(keys.astype(np.uint64) + np.uint64(1)))

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after the other, and the number of ids of each."""
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        piece = np.repeat(np.arange(len(pieces)), sizes)
        n = len(data)
        ids = self.byte_ids[data]
        after = np.arange(1, n + 1)
        before = np.arange(-1, n - 1)
        edges = np.flatnonzero(piece[1:] != piece[:-1]) if n else np.zeros(0, dtype=np.int64)
        after[edges] = -1
        before[edges + 1] = -1
        if n:
            after[-1] = -1
        alive = np.ones(n, dtype=bool)
        buckets: dict[int, list[np.ndarray]] = {}
        queue = RankBitmap(self.size)

        def push(at: np.ndarray) -> None:
            at = at[after[at] >= 0]
            ranks = self.rank(ids[at], ids[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(at)]
            for rank, a, b in zip(ranks[bounds[:-1]].tolist(), bounds[:-1], bounds[1:]):
                if rank in buckets:
                    buckets[rank].append(at[a:b])
                else:
                    buckets[rank] = [at[a:b]]
                    queue.add(rank)

        push(np.arange(n))
        while (rank := queue.first()) >= 0:
            found = buckets.pop(rank)
            queue.discard(rank)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            at = at[alive[at]]
            at = at[after[at] >= 0]
            at = at[self.rank(ids[at], ids[after[at]]) == rank]  # others are stale
            if not len(at):
                continue
            if len(at) > 1:
                if self.early[rank]:
                    leftmost = np.ones(len(at), dtype=bool)
                    leftmost[1:] = piece[at[1:]] != piece[at[:-1]]
                    if not leftmost.all():
                        buckets[rank] = [at[~leftmost]]
                        queue.add(rank)
                        at = at[leftmost]
                else:
                    at = at[_every_other(after[at[:-1]] == at[1:])]
            gone = after[at]
            then = after[gone]
            ids[at] = rank
            after[at] = then
            alive[gone] = False
            linked = then >= 0
            before[then[linked]] = at[linked]
            back = before[at]
            push(np.unique(np.concatenate([at, back[back >= 0]])))
        return ids[alive], np.bincount(piece[alive], minlength=len(pieces))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def _every_other(chained: np.ndarray) -> np.ndarray:
    """Of entries that overlap the one before, keep the 1st, 3rd, ... of each run."""
    keep = np.ones(len(chained) + 1, dtype=bool)
    if chained.any():
        index = np.arange(len(keep))
        heads = np.where(np.concatenate([[False], chained]), 0, index)
        keep = (index - np.maximum.accumulate(heads)) % 2 == 0
    return keep


class PieceCache:
    """Ids of the pieces met so far in a task, held by hash; started anew when it is full."""

    def __init__(self, encode, limit: int = CACHED_PIECES):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.index = HashIndex()
        self.ids = np.zeros(1 << 16, dtype=np.int32)
        self.starts = np.zeros(1 << 14, dtype=np.int64)
        self.sizes = np.zeros(1 << 14, dtype=np.int32)
        self.count = self.filled = 0

    def learn(self, pieces: dict[int, str]) -> None:
        """Encode new pieces, given by their hash."""
        if not pieces:
            return
        ids, sizes = self.encode(list(pieces.values()))
        rows = np.arange(self.count, self.count + len(pieces))
        self.ids = _room(self.ids, self.filled + len(ids))
        self.starts = _room(self.starts, self.count + len(pieces))
        self.sizes = _room(self.sizes, self.count + len(pieces))
        self.ids[self.filled:self.filled + len(ids)] = ids
        self.starts[rows] = self.filled + np.cumsum(sizes) - sizes
        self.sizes[rows] = sizes
        self.index.add(np.fromiter(pieces, dtype=np.uint64, count=len(pieces)), rows)
        self.filled += len(ids)
        self.count += len(pieces)

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the number of ids of each."""
        if self.count > self.limit:
            self.clear()
        hashes, rows, new = [], [], {}
        for joined, offsets, owner in chunks(texts):
            codes = codes_of(joined)
            starts = piece_starts(codes, offsets)
            ends = np.append(starts[1:], len(codes))
            own = text_hashes(codes, starts, ends)
            own[own == 0] = 1
            hashes.append(own)
            rows.append(owner[np.searchsorted(offsets, starts, side="right") - 1])
            unknown = np.flatnonzero(self.index.find(own) < 0)
            keys, first = np.unique(own[unknown], return_index=True)
            for key, k in zip(keys.tolist(), unknown[first].tolist()):
                if key not in new:
                    new[key] = joined[starts[k]:ends[k]]
        self.learn(new)
        ids, counts = [], np.zeros(len(texts), dtype=np.int64)
        for own, row in zip(hashes, rows):
            found = self.index.find(own)
            sizes = self.sizes[found].astype(np.int64)
            ids.append(self.ids[ragged(self.starts[found], sizes)])
            counts += np.bincount(row, weights=sizes, minlength=len(texts)).astype(np.int64)
        return np.concatenate(ids) if ids else np.zeros(0, dtype=np.int32), counts


def _room(values: np.ndarray, size: int) -> np.ndarray:
    if size <= len(values):
        return values
    grown = np.zeros(max(size, 2 * len(values)), dtype=values.dtype)
    grown[:len(values)] = values
    return grown


@functools.lru_cache(maxsize=2)
def _pieces(data: bytes) -> tuple[BytePairs, PieceCache]:
    """One vocabulary and its piece cache per Python worker, kept between tasks."""
    pairs = BytePairs.from_lines(data)
    return pairs, PieceCache(lambda pieces: pairs.encode([p.encode() for p in pieces]))


def bpe_encode(docs: DataFrame, ranks_path: str, text: str = "text",
               key: str = "doc_id") -> DataFrame:
    """``key`` and ``ids``, the token ids of each row's whole text.

    ``ranks_path`` names a file of base64 tokens and ranks on the driver's machine;
    tasks get its content (about a megabyte) as a broadcast variable.  NULL and
    empty texts have no ids.  Rows with equal or NULL keys stay separate rows, and
    other columns are left out.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key), F.col(text).alias("text"))

    def encode(batches):
        _, cache = _pieces(ranks.value)
        for part, texts in text_slices(batches):
            ids, counts = cache.encode_texts(texts)
            offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))],
                names=[key, "ids"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{key}` {kind}, ids array<int>")


def token_counts(docs: DataFrame, ranks_path: str, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """``key`` and ``n_tokens``, the number of ids that ``bpe_encode`` gives each row."""
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key), F.col(text).alias("text"))

    def count(batches):
        _, cache = _pieces(ranks.value)
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cache.encode_texts(texts)[1])],
                                             names=[key, "n_tokens"])

    return rows.mapInArrow(count, f"`{key}` {rows.schema[key].dataType.simpleString()}, n_tokens long")


def bpe_decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of ``encoded`` with ``decoded``, the bytes that their ``ids`` stand for.

    NULL ``ids`` give empty bytes.
    """
    with open(ranks_path, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches):
        pairs, _ = _pieces(ranks.value)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            for at in range(0, len(batch), 256):
                decoded = [pairs.decode(x or ()) for x in ids.slice(at, 256).to_pylist()]
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())],
                                                 names=[*batch.schema.names, "decoded"])

    schema = encoded.select("*", F.lit(b"").alias("decoded")).schema
    return encoded.mapInArrow(decode, schema)


def document_ids_digest(spark: SparkSession, folder: str,
                        tokenizers: str | None = None) -> DataFrame:
    """Per document, the number of its token ids and digests of the ids and of their decoding.

    ``tokenizers`` is the folder of the rank file, by default that in TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    decoded = bpe_decode(bpe_encode(docs, path), path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
