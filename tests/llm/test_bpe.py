"""Byte-level BPE against the tiktoken library, and the rank bitmap."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from fanlens.llm.bpe import BytePairs, PieceCache, RankBitmap, bpe_decode, bpe_encode

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def words_of_equal_sums() -> tuple[str, str]:
    """Two made-up words of 1,024 letters whose sums of powers agree modulo 2**64 in any odd base."""
    odd = [bin(k).count("1") % 2 for k in range(1024)]
    return "".join("ab"[x] for x in odd), "".join("ba"[x] for x in odd)


def odd_texts() -> list[str]:
    draw = random.Random(5)
    marks = "aab'stredvml  \n\t 　 é7٣!'’—😀ß中文\r"
    made = ["".join(draw.choice(marks) for _ in range(draw.randint(0, 60))) for _ in range(3000)]
    return [*made, "", " " * 50, "a" * 50_000, "ab" * 20_000 + "x", "'s'S're we'll", "'", "\x00",
            *words_of_equal_sums()]


def test_ids_equal_those_of_the_library(library):
    with open(RANKS, "rb") as file:
        pairs = BytePairs.from_lines(file.read())
    cache = PieceCache(lambda pieces: pairs.encode([p.encode() for p in pieces]), limit=5000)
    texts = odd_texts()
    for at in range(0, len(texts), 500):
        part = texts[at:at + 500]
        ids, counts = cache.encode_texts(part)
        ids = ids.tolist()
        for text, count in zip(part, counts.tolist()):
            assert ids[:count] == library.encode_ordinary(text)
            ids = ids[count:]


def test_rows_with_nulls_repeats_and_clashing_names(spark, library):
    rows = [(1, "The same text", "x"), (1, "The same text", "y"), (None, None, "z"), (3, "", None),
            (4, " ".join(odd_texts()[:500]), "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = bpe_decode(bpe_encode(docs, RANKS), RANKS).collect()
    assert sorted((r.doc_id or 0, hashlib.md5(r.decoded).hexdigest()) for r in got) == sorted(
        (i or 0, hashlib.md5((t or "").encode()).hexdigest()) for i, t, _ in rows)
    want = {i: library.encode_ordinary(t or "") for i, t, _ in rows}
    assert all(r.ids == want[r.doc_id] for r in got)
    assert bpe_encode(docs.limit(0), RANKS).count() == 0


def test_rank_bitmap_gives_the_smallest_member():
    draw, members, bitmap = random.Random(1), set(), RankBitmap(300_000)
    for _ in range(5000):
        x = draw.randrange(300_000)
        if draw.random() < 0.5:
            members.add(x)
            bitmap.add(x)
        else:
            x = min(members, default=x)
            members.discard(x)
            bitmap.discard(x)
        assert bitmap.first() == min(members, default=-1)
