"""Alignment of two tokenizers against a plain computation on whole texts."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fanlens.llm import alignment
from fanlens.llm.alignment import align_tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = (os.path.join(FOLDER, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Whole texts through both libraries, tokens compared by the bytes before their ends."""
    first, second = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    # The same vocabulary as ranks gives the bytes of each id.
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as file:
        token = {int(i): base64.b64decode(t) for t, i in map(bytes.split, file)}
    docs, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [token[i] for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups, links = [], []
        if text and b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            i = j = at_a = at_b = 0
            one, two = [], []
            while i < len(a) or j < len(b):
                if at_a <= at_b and i < len(a):
                    one.append(a[i]), (at_a := at_a + len(bytes_a[i])), (i := i + 1)
                else:
                    two.append(b[j]), (at_b := at_b + len(bytes_b[j])), (j := j + 1)
                if at_a == at_b:
                    groups.append((one, two))
                    links.append((one[-1], two[-1]))
                    one, two = [], []
        counts.update(links)
        docs.append((groups, links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
             sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
             ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups))
            for groups, links in docs], counts


def made_texts() -> list[str | None]:
    draw = random.Random(5)
    marks = ["a", "b", "'s", "the", " ", "  ", "\n", "\t", "é", "7", "42", "中文", "😀", "-", ".", "\x85",
             " ", "　", "ing", "Hello", "\r\n"]
    texts = ["".join(draw.choice(marks) for _ in range(draw.randint(0, 40))) for _ in range(300)]
    return texts + [None, "", " ", "  ", "\n", "x ", " x", "x  ", "x \n", "x\n y", "a▁b c", "<0x41>",
                    "<|endoftext|> <s> </s> <unk>", "a\x00b c", "ends with words " * 3000, "x\x1c y",
                    "same words here", "same words here", "k" * 5000]


@pytest.mark.parametrize("block,cached", [(2 << 20, 250_000), (300, 50)])
def test_alignment_equals_plain_computation(spark, monkeypatch, block, cached):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    monkeypatch.setattr(alignment, "CACHED_WORDS", cached)
    texts = made_texts()
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(3)
    found, pairs = align_tokenizers(docs, FIRST, SECOND)
    want, counts = plain_alignment(texts)
    got = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    for k, row in enumerate(want):
        assert got[k] == row, repr(texts[k])
    assert {(r.id_a, r.id_b): r.links for r in pairs.collect()} == dict(counts)


def test_digests_repeated_keys_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "one two"), (3, "one two"), (3, "three"), (4, None)],
                                 "doc_id long, text string")
    plain = align_tokenizers(docs, FIRST, SECOND)[0].collect()
    digests = align_tokenizers(docs, FIRST, SECOND, digest=True)[0].collect()
    assert sorted(r.groups and hashlib.sha256(r.groups.encode()).hexdigest() for r in plain) \
        == sorted(r.groups for r in digests)
    assert sorted((r.doc_id or 0, r.n_groups > 0) for r in plain) == [(0, True), (3, True), (3, True),
                                                                     (4, False)]
    found, pairs = align_tokenizers(docs.limit(0), FIRST, SECOND)
    assert found.count() == pairs.count() == 0
