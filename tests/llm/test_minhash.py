"""Dart MinHash classes against exact similarities."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fanlens.llm.components import connected_components
from fanlens.llm.minhash import near_duplicate_classes


def made_texts(seed: int) -> dict[int, str]:
    """Invented texts: originals, and copies with some words changed."""
    draw, texts = random.Random(seed), {}
    for base in range(0, 400, 20):
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([30, 200, 900]))]
        for k in range(draw.choice([1, 3, 20])):
            own = list(words)
            for _ in range(draw.choice([0, 0, 1, 2]) * len(words) // 200):
                own[draw.randrange(len(own))] = f"x{draw.randrange(5000)}"
            texts[base + k] = " ".join(own)
    return texts


def similarity(a: str, b: str) -> float:
    def bag(text):
        words = text.lower().split()
        return Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4)))
    a, b = bag(a), bag(b)
    return sum((a & b).values()) / sum((a | b).values())


def classes(texts: dict[int, str]) -> dict[int, int]:
    found = {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and found[a] != found[b] and similarity(texts[a], texts[b]) >= 0.8:
                old, new = max(found[a], found[b]), min(found[a], found[b])
                found = {k: new if v == old else v for k, v in found.items()}
    return found


@pytest.mark.parametrize("block_rows", [2048, 3])
def test_classes_equal_those_of_exact_similarities(spark, block_rows):
    texts = made_texts(4)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in
           near_duplicate_classes(docs, block_rows=block_rows).collect()}
    assert got == classes(texts)


def test_pairs_near_the_threshold(spark):
    """Invented pairs of texts with similarities from 0.74 to 0.86."""
    draw, texts = random.Random(11), {}
    for pair in range(300):
        words = [f"p{pair}w{draw.randrange(5000)}" for _ in range(400)]
        texts[2 * pair] = " ".join(words)
        for place in draw.sample(range(0, 400, 8), 6 + pair % 7):
            words[place] = "changed"
        texts[2 * pair + 1] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    near = [k for k in range(0, 600, 2) if similarity(texts[k], texts[k + 1]) >= 0.8]
    linked = [k for k in range(0, 600, 2) if got[k + 1] == k]
    assert 100 < len(near) < 250
    # Some pairs share no band of their signatures: 0.3 % of those at the threshold.
    assert set(linked) <= set(near) and len(linked) >= len(near) - 2


def test_odd_rows(spark):
    long = " ".join(f"a{k % 977}" for k in range(100_000))
    rows = [(1, None, 0), (2, "", 0), (3, "!?", 0), (4, "Two words", 0), (5, "two  WORDS.", 1),
            (5, "two words", 1), (6, long, 0), (7, long + " end", 0), (None, "two words", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id int")
    got = sorted((r.doc_id, r.class_id, r.copies) for r in near_duplicate_classes(docs).collect())
    assert got == [(1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 4, 3), (5, 4, 3), (5, 4, 3),
                   (6, 6, 1), (7, 6, 1)]
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_copies_without_words(spark):
    rows = [(1, "* * *"), (2, "* * *"), (3, "***"), (4, ""), (5, ""), (6, None), (7, None), (8, "* * *")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.class_id, r.copies) for r in near_duplicate_classes(docs).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 3, 1), (4, 4, 2), (5, 4, 2), (6, 6, 1), (7, 7, 1), (8, 1, 3)]


def test_long_words_of_equal_sums_are_no_copies(spark):
    """Two made-up words whose sums of powers agree modulo 2**64 in any odd base."""
    odd = [bin(k).count("1") % 2 for k in range(1024)]
    docs = spark.createDataFrame([(1, "".join("ab"[x] for x in odd)), (2, "".join("ba"[x] for x in odd))],
                                 "doc_id long, text string")
    assert {r.class_id for r in near_duplicate_classes(docs).collect()} == {1, 2}


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 300)] + [(5, 299), (3, 3)]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == ({k: 100 for k in range(100, 141)} | {k: 5 for k in (5, 7, *range(200, 300))})
