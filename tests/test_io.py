"""Readers and writers round-trip through fresh folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fanlens.operators.counting import wide_counts
from fanlens.operators.features import standardize_features
from fanlens.plans import jobs
from fanlens.sources import sinks
from fanlens.sources.tables import read_table
from fanlens.sources.text import (parse_fan_rows, read_count_records_wide, read_edge_list,
                                  read_user_totals, vocabulary_lines)
from fanlens.sources.vocabulary import Vocabulary

from .conftest import assert_same_rows, folder


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="fanlens-io-"), name)


def test_fan_rows_round_trip(spark):
    rows = parse_fan_rows(read_table(spark, folder("odd"), "fan_row_lines"))
    path = fresh("fan-rows")
    sinks.write_fan_rows(rows, path)
    sinks.write_fan_rows(rows, path)
    back = parse_fan_rows(spark.read.text(path), line_col="value")
    assert_same_rows(back.collect(), rows.collect())


def test_count_records_round_trip(spark):
    base = folder("odd")
    vocab = Vocabulary.from_lines(read_table(spark, base, "vocab_lines"))
    rows = parse_fan_rows(read_table(spark, base, "fan_row_lines")).where("uid IS NOT NULL")
    wide = wide_counts(standardize_features(rows), vocab, ["uid"]).drop("rows")
    path = fresh("records")
    sinks.write_count_records(wide, vocab, path)
    back = read_count_records_wide(spark.read.text(path), vocab, line_col="value")
    assert_same_rows(back.collect(), wide.select(*back.columns).collect())
    assert spark.read.text(path).first().value.count(",") == len(vocab) - 1


def test_edge_list_and_user_totals_round_trip(spark):
    edges = read_table(spark, folder("odd"), "follow_edges").select("uid", "fan_uid")
    path = fresh("edges")
    sinks.write_tsv(edges, path)
    assert_same_rows(read_edge_list(spark, path).collect(), edges.collect())
    totals = read_table(spark, folder("odd"), "user_totals")
    wide = totals.select("uid", F.lit("a").alias("x"), F.lit(None).cast("string").alias("y"),
                         "fans_num")
    path = fresh("totals")
    sinks.write_tsv(wide, path)
    assert_same_rows(read_user_totals(spark, path).collect(), totals.collect())


def test_vocabulary_in_a_legacy_encoding(spark):
    lines = [r.line for r in read_table(spark, folder("sf0.01"), "vocab_lines").collect()]
    path = fresh("vocab.txt")
    with open(path, "wb") as f:
        f.write(("\n".join(lines) + "\n").encode("gb2312"))
    got = vocabulary_lines(spark, path, encoding="GB2312")
    assert [r.line for r in got.collect()] == lines
    assert len(Vocabulary.from_lines(got)) == 110


def test_model_csv_in_vocabulary_order(spark):
    from fanlens.plans.audience import Audience
    a = Audience(spark, folder("sf0.001"))
    model = a.field_models(["car"])
    path = fresh("model-csv")
    sinks.write_model_csv(model, path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert len(lines) == 110
    assert [ln.split(",")[:2] for ln in lines] == [[v.feat, v.val] for v in a.vocab.values]


def test_id_list_and_export(spark):
    ids = spark.range(5).select(F.col("id").alias("uid"))
    path = fresh("ids")
    sinks.write_id_list(ids, path)
    assert sorted(int(r.value) for r in spark.read.text(path).collect()) == list(range(5))
    out = fresh("export")
    rows = jobs.export_dataset(spark, folder("odd"), "USER", "car", 0, out)
    back = [tuple(r.value.split("\t")) for r in spark.read.text(out).collect()]
    assert sorted(back) == sorted((str(r.uid), r.field, r.dt) for r in rows.collect())
    with pytest.raises(KeyError, match="unknown dataset kind"):
        jobs.export_dataset(spark, folder("odd"), "NOPE", "car", 0, out)


def test_each_account_has_one_report_file_and_one_csv_file(spark):
    out = tempfile.mkdtemp(prefix="fanlens-files-")
    reports, csv = os.path.join(out, "reports"), os.path.join(out, "csv")
    profiles = spark.createDataFrame([(u, o, f"label-{o}", o / 8) for o in (10, 2, 1) for u in (7, -8)],
                                     "uid long, ord int, label string, share double")
    for _ in range(2):
        sinks.write_account_reports(profiles, reports)
    table = jobs.share_report_table(spark, reports, csv)
    assert_same_rows(table.collect(), profiles.select("uid", "label", "share").collect(), rel=1e-3)
    for uid in ("7", "-8"):
        with open(os.path.join(reports, uid), encoding="utf-8") as file:
            assert [line.split("--")[0] for line in file.read().split("\n\n")] == ["1", "2", "10", ""]
        with open(os.path.join(csv, f"{uid}.csv"), encoding="utf-8") as file:
            assert file.read() == "label-1,0.125\nlabel-2,0.25\nlabel-10,1.25\n"
