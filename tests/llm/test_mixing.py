"""Mixing of sources: targets, balance, repeated rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fanlens.llm import mixing
from fanlens.llm.mixing import balance, document_mix, mix_sources, repeat_documents


def plain_targets(sizes: dict) -> dict:
    """Weights 1, 2, 3 in turn; the excess over three times a size is shared out again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: k % 3 + 1 for k, s in enumerate(names)}
    target, rest, free = {}, float(sum(sizes.values())), set(names)
    while free:
        share = rest / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * share > 3 * sizes[s]}
        if not above:
            return target | {s: weight[s] * share for s in free}
        target |= {s: 3.0 * sizes[s] for s in above}
        rest -= sum(target[s] for s in above)
        free -= above
    return target


def made_rows() -> list[tuple]:
    draw = random.Random(11)
    rows = []
    for k in range(6000):
        source = draw.choice(["a", "a", "a", "a", "Z", "é", "tiny", "", None]) if k % 3 else "hot"
        if source == "tiny" and draw.random() < 0.9:
            source = "a"
        rows.append((k, source, " ".join(["w"] * min(4000, int(draw.paretovariate(1.1) * 9))), "x"))
    # Odd rows: no text, white space of several kinds, repeated rows, repeated and missing keys.
    return rows + [(9001, "a", None, "x"), (9002, "a", "", "x"), (9003, "none", "\t\n \r", "x"),
                   (9004, "a", "one\x0btwo three\n", None)] + [(None, "b", "no key at all", "x")] * 301


@pytest.mark.parametrize("block", [2048, 200])
def test_every_source_comes_near_its_target(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK_UNITS", block)
    monkeypatch.setattr(mixing, "LEFT_UNITS", block // 64)
    rows = made_rows()
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    words = F.regexp_count("text", F.lit(mixing.WORD))
    got = mix_sources(docs.repartition(7), words).collect()
    size = {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, _, t, _ in rows}
    assert Counter((r.doc_id, r.source, r.size) for r in got) == Counter((k, s, size[k]) for k, s, _, _ in rows)
    total, taken, kept = Counter(), Counter(), defaultdict(list)
    for r in got:
        total[r.source] += r.size
        taken[r.source] += r.size * r.copies
        kept[r.source].append(r.copies)
        assert 0 <= r.copies <= 3
    want = plain_targets({s: total[s] for s in {r.source for r in got}})
    for r in got:
        assert r.source_size == total[r.source] and r.target == pytest.approx(want[r.source])
    for source, target in want.items():
        # One text may hold a sixth of its source, which small blocks cannot even out as well.
        assert abs(taken[source] - target) <= max(12, target * (0.03 if block < 1000 else 0)), source
        if total[source]:  # documents are balanced too
            assert sum(kept[source]) == pytest.approx(len(kept[source]) * target / total[source],
                                                      rel=0.02, abs=3)
            assert max(kept[source]) - min(kept[source]) <= 1
    again = mix_sources(docs.repartition(3), words).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_each_unit_keeps_its_probability():
    p, sizes = np.array([0.3, 0.8, 0.5, 0.25, 0.6, 0.9]), np.array([5, 5, 9, 1, 0, 30])
    drawn = np.array([balance(p, sizes, seed) for seed in range(20_000)])
    assert set(drawn.ravel()) == {0, 1}
    assert drawn.mean(axis=0) == pytest.approx(p, abs=0.02)


def test_few_units_are_left_without_landing():
    draw = np.random.default_rng(1)
    p, sizes = draw.random(500), draw.integers(0, 5000, 500)
    done = balance(p, sizes, 3, land=False)
    assert ((done > 0) & (done < 1)).sum() <= 3 * mixing.LEFT_UNITS
    assert done.sum() == pytest.approx(p.sum()) and done @ sizes == pytest.approx(p @ sizes)


def test_documents_are_repeated(spark):
    docs = spark.createDataFrame([(k, "ab"[k % 2], "w " * k) for k in range(50)],
                                 "doc_id long, source string, text string")
    mix = mix_sources(docs, F.regexp_count("text", F.lit(mixing.WORD)))
    copies = {r.doc_id: r.copies for r in mix.collect()}
    found = Counter(r.doc_id for r in repeat_documents(docs, mix).collect())
    assert found == Counter({k: n for k, n in copies.items() if n})


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert document_mix(spark, str(tmp_path)).count() == 0
