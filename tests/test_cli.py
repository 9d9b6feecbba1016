"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

import pytest

from fanlens.__main__ import JOBS, main

from .conftest import folder


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in JOBS:
        assert name in out


def test_run_writes_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="fanlens-cli-"), "sizes")
    assert main(["largest_audiences", folder("sf0.001"), "--k", "5", "--out", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]


def test_run_passes_model_parameters(spark, capsys):
    assert main(["cohort_model", folder("sf0.001"), "--fraction", "0.5", "--min-fans", "20",
                 "--show", "2"]) == 0
    assert "gender" in capsys.readouterr().out


def test_options_reach_the_job_or_are_rejected(spark, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="fanlens-cli-"), "counts")
    assert main(["audience_counts", folder("sf0.001"), "--fraction", "1.0", "--min-fans", "1",
                 "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(SystemExit):
        main(["latest_snapshot", folder("sf0.001"), "--fraction", "0.5"])
