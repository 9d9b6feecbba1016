"""The range coder's round trip and the files of token ids."""

from __future__ import annotations

import os
import random
import uuid
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fanlens.llm.idcoder import CorruptBlock, decode_block, encode_block
from fanlens.llm.idfiles import read_ids, write_ids

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("n", [0, 1, 2, 300, 5000, 70_000])
def test_blocks_round_trip(n):
    draw = np.random.default_rng(n)
    for ids in (draw.integers(0, 50_257, n), np.minimum(draw.zipf(1.3, n), 50_256),
                np.zeros(n, dtype=int), np.arange(n) % 7, draw.integers(0, 1 << 22, n)):
        assert (decode_block(encode_block(ids)) == ids).all()


def test_repeated_ids_take_little_room():
    ids = np.tile(np.random.default_rng(3).integers(0, 50_000, 500), 400)
    assert len(encode_block(ids)) < len(ids) / 2


def test_a_changed_byte_is_noticed():
    block = bytearray(encode_block(np.arange(3000) % 91))
    for at in (0, 9, 30, len(block) - 1):
        block[at] ^= 4
        with pytest.raises(CorruptBlock):
            decode_block(bytes(block))
        block[at] ^= 4
    with pytest.raises(CorruptBlock):
        decode_block(b"TI")


def test_files_hold_the_library_ids_in_key_order(spark, tmp_path):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    draw = random.Random(8)
    marks = "aab'stredvml  \n\t 　 é7٣!'’—😀ß中文\r"
    rows = [(k * 7 % 401, "".join(draw.choice(marks) for _ in range(draw.randint(0, 80))), "x")
            for k in range(401)]
    rows += [(500, None, "x"), (501, "", "x"), (502, "<|endoftext|> and more", "x"),
             (503, "word " * 60_000, "x"), (503, "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = str(tmp_path / uuid.uuid4().hex)
    write_ids(docs, PATH, out, parts=5)
    want, start = [], 0
    for key, text, _ in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((key, start, len(ids), ids))
        start += len(ids)
    got = sorted(tuple(r) for r in read_ids(spark, out).collect())
    assert got == want
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in read_ids(spark, out, digest=True).collect()}
    assert sums == {(k, s): zlib.crc32(np.array(i, dtype="<u4").tobytes()) for k, s, _, i in want}


def test_no_documents(spark, tmp_path):
    out = str(tmp_path / "none")
    write_ids(spark.createDataFrame([], "doc_id long, text string"), PATH, out)
    assert read_ids(spark, out).count() == 0
