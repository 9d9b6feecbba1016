"""Licence notices in made documents and in a corpus."""

from __future__ import annotations

import os

from fanlens.llm.licence_texts import NOTICES
from fanlens.llm.licences import find_licences

# Invented documents around usual licence notices.
PROSE = "A quiet morning by the river.\nThe boats lay still and nobody spoke."
CASES = {
    1: ("Released under the MIT License.", "MIT"),
    2: ("LICENSED UNDER THE APACHE LICENSE, VERSION 2.0.", "Apache"),
    3: ("This work is licensed under the GNU General Public License, version 2.", "GPL"),
    4: ("Licensed under CC BY-NC 4.0.", "CC BY-NC"),
    5: ("Licensed under CC BY-SA 4.0.", "CC BY-SA"),
    6: ("Redistribution and use in source and binary forms, with or without modification, are\n"
        "permitted provided that the following conditions are met:", "BSD"),
    7: ("The dog needs a licence and a collar.", "unknown"),
    8: ("Their license to trade was revoked by the harbour master.", "unknown"),
    9: ("Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software, to deal in the Software without restriction.", "MIT"),
}


def test_families_and_odd_rows(spark):
    rows = [(k, f"{PROSE}\n{text}\n{PROSE}", "x") for k, (text, _) in CASES.items()]
    rows += [(20, None, "x"), (21, "", "x"), (22, PROSE, "x"), (1, rows[0][1], "again"),
             (23, "word " * 200_000 + ".\n" + CASES[1][0], "x"), (None, CASES[1][0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, passage string")
    found = sorted((r.doc_id or 0, r.family) for r in find_licences(docs).collect())
    assert found == sorted([(k, f) for k, (_, f) in CASES.items()]
                           + [(1, "MIT"), (23, "MIT"), (0, "MIT")])
    assert find_licences(docs.limit(0)).count() == 0


def test_every_known_notice_is_found(spark):
    rows = [(k, family, f"{PROSE}\n{text}\n{PROSE}") for k, (family, text) in enumerate(
        (family, text) for family, texts in NOTICES.items() for text in texts)]
    docs = spark.createDataFrame(rows, "doc_id long, family string, text string")
    found = {(r.doc_id, r.family) for r in find_licences(docs).collect()}
    assert [row for row in rows if row[:2] not in found] == []


def test_variants_and_unlisted_licences(spark):
    """Notices with other words and versions than the learnt ones, and licences of no known family."""
    cases = {
        "This text is under CC BY-NC-SA 3.0.": "CC BY-NC-SA", "Licensed under CC BY-ND 3.0.": "CC BY-ND",
        "Licensed under CC BY-NC-ND 2.0.": "CC BY-NC-ND", "Licensed under CC BY-NC 3.0.": "CC BY-NC",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 3.0 License.": "CC BY-ND",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Released under the WTFPL.": "unknown",
        "Licensed under the Eclipse Public License, version 2.0.": "unknown",
        "Licensed under the Common Public License, version 1.0.": "unknown",
        "Licensed under the European Union Public Licence, version 1.2.": "unknown",
        "Released under the Boost Software License 1.0.": "unknown",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string")
    for _ in range(2):
        found = {r.doc_id: r.family for r in find_licences(docs).collect()}
        assert {text: found.get(k) for k, text in enumerate(cases)} == cases


def test_neighbouring_notices_keep_their_families(spark):
    """Invented lists of parts under different licences."""
    docs = spark.createDataFrame([
        (1, "a: MIT License\nb: Apache License 2.0\nc: BSD License"),
        (2, "Released under the MIT License. Licensed under the Apache License, Version 2.0.")],
        "doc_id long, text string")
    found = sorted((r.doc_id, r.first, r.last, r.family) for r in find_licences(docs).collect())
    assert found == [(1, 0, 0, "MIT"), (1, 1, 1, "Apache"), (1, 2, 2, "BSD"),
                     (2, 0, 0, "MIT"), (2, 1, 1, "Apache")]


def test_many_notices_and_long_lines(spark):
    """Texts made up of thousands of notices, and a notice within one very long line."""
    apart = "\n".join(f"{CASES[1][0]}\nThe boats lay still." for _ in range(3000))
    together = "\n".join([CASES[4][0]] * 3000)
    line = "the boats lay still " * 20_000 + CASES[2][0]
    docs = spark.createDataFrame([(1, apart), (2, together), (3, line)], "doc_id long, text string")
    found = find_licences(docs).select("doc_id", "first", "last", "family").collect()
    by_doc = {k: sorted((r[1], r[2], r[3]) for r in found if r.doc_id == k)
              for k in (1, 2, 3)}
    assert by_doc[1] == [(2 * k, 2 * k, "MIT") for k in range(3000)]
    assert by_doc[2] == [(0, 2999, "CC BY-NC")]
    assert by_doc[3] == [(0, 0, "Apache")]


def test_notices_of_a_corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: r.family for r in find_licences(docs).collect()}
    want = {"MIT License.": "MIT", "Apache License, V": "Apache", "GNU General Public": "GPL",
            "CC BY-NC": "CC BY-NC"}
    for mark, family in want.items():
        ids = [r.doc_id for r in docs.where(docs.text.contains(mark)).select("doc_id").collect()]
        assert ids and all(got.get(i) == family for i in ids)
