"""Models on stored records and long lists, new candidates, and report lines."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from fanlens.plans import jobs
from fanlens.plans.audience import Audience, LONG_LISTS
from fanlens.operators.counting import long_counts, wide_counts
from fanlens.operators.features import standardize_features
from fanlens.operators.shares import production_shares
from fanlens.sources.sinks import write_fan_rows
from fanlens.sources.text import (FAN_ROW_COLUMNS, parse_fan_rows, read_count_records_wide,
                                  share_reports_to_table)

from .conftest import assert_same_rows, folder, table_vocabulary


def test_a_stored_baseline_changes_nothing(spark):
    base = folder("sf0.001")
    stored = jobs.field_run_on_built_baseline(spark, base).drop("field", "dt")
    assert_same_rows(stored.collect(), jobs.long_list_model(spark, base).collect(), rel=1e-7)


def test_lookalikes_match_a_plain_computation(spark):
    base = folder("sf0.001")
    a = Audience(spark, base, LONG_LISTS)
    everyone = spark.read.parquet(f"{base}/follow_edges.parquet").select("uid").distinct()
    shares = {r.uid: r for r in production_shares(a.account_counts(everyone), a.vocab).collect()}
    listed = {r.uid for r in a.newest_lists(["car"]).collect()}
    want = {}
    means = {}
    for v in a.vocab.values:
        known = [shares[u][f"s{v.ord}"] for u in listed if u in shares]
        known = [x for x in known if x is not None]
        means[v.ord] = sum(known) / len(known) if known else None
    for uid, row in shares.items():
        gaps = [(row[f"s{o}"] - m) ** 2 for o, m in means.items()
                if m is not None and row[f"s{o}"] is not None]
        if uid not in listed:
            want[uid] = math.sqrt(sum(gaps) / len(gaps)) if gaps else None
    got = {r.uid: r.distance for r in jobs.lookalike_accounts(spark, base).collect()}
    assert got == pytest.approx(want) and got


def test_account_reports_read_back_with_their_account(spark):
    out = tempfile.mkdtemp(prefix="fanlens-reports-")
    profiles = jobs.account_profiles(spark, folder("sf0.001"), out_dir=out).collect()
    lines = spark.read.parquet(os.path.join(out, "account-reports"))
    assert lines.where("ord = 0").first().value.startswith("0--")
    back = {(r.uid, r.label): r.share for r in share_reports_to_table(lines).collect()}
    assert back == pytest.approx({(p.uid, p.label): p.share for p in profiles}, abs=5.001e-5)


def test_a_record_without_an_account_fails(spark):
    lines = spark.createDataFrame([("0-1:1,0-2:2",)], "line string")
    with pytest.raises(Exception, match="account number"):
        read_count_records_wide(lines, table_vocabulary()).collect()


def test_field_profiles_equal_the_counts_of_the_accounts(spark):
    base = folder("sf0.001")
    a = Audience(spark, base, LONG_LISTS)
    rows = a.fan_rows(a.newest_lists(["car"]))
    want = {(r.uid, r.feat, r.val): r.cnt for r in long_counts(
        wide_counts(standardize_features(rows), a.vocab, ["uid"]), a.vocab).collect()}
    got = jobs.field_account_profiles(spark, base).collect()
    assert {(r.uid, r.feat, r.val): r.cnt for r in got} == want and len(got) == len(want)


def test_exported_text_keeps_every_character(spark):
    # Made-up attribute values with separators, line ends, backslashes and NULL's text.
    texts = ["", None, "\\N", "a\x01b", "a\nb\r", "\\\n", "\\n", "\\\\1", "\\"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "uid long, gender string")
    rows = rows.selectExpr(*[n if n in rows.columns else f"cast(NULL AS {t}) AS {n}"
                             for n, t in FAN_ROW_COLUMNS])
    path = os.path.join(tempfile.mkdtemp(prefix="fanlens-text-"), "rows")
    write_fan_rows(rows, path)
    back = parse_fan_rows(spark.read.text(path), line_col="value", escaped=True)
    assert {r.uid: r.gender for r in back.collect()} == dict(enumerate(texts))
