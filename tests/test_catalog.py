"""Versioned tables in the session's catalogue."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest

from fanlens.__main__ import main
from fanlens.plans import jobs
from fanlens.plans.audience import LONG_LISTS
from fanlens.sources import catalog
from fanlens.sources.snapshots import SnapshotOutOfRange

from .conftest import assert_same_rows, folder

# Made-up lists with stray field names.
ROWS = [(1, "car", "20250101"), (2, "car", "20250101"), (2, "car", "20250101"), (3, "car", "20250201"),
        (4, "Car", "20250201"), (5, "car ", "20250201"), (6, "", "20250101"), (7, "a/b=c%:+'\\", "20250101")]


@pytest.fixture
def table(spark):
    name = f"lists_{uuid.uuid4().hex[:12]}"
    rows = spark.createDataFrame(ROWS, "uid long, field string, dt string")
    catalog.create_versioned_table(rows, name, os.path.join(tempfile.mkdtemp(prefix="fanlens-cat-"), name))
    for _ in range(2):  # loading again changes nothing
        catalog.load_versions(rows, name)
    return name


def _rows(spark, table):
    return sorted(tuple(r) for r in spark.table(table).select("uid", "field", "dt").collect())


def test_versions_keep_their_text_and_repeats(spark, table):
    assert _rows(spark, table) == sorted(ROWS)
    assert catalog.catalog_versions(spark, table) == sorted({r[1:] for r in ROWS})
    for field in {r[1] for r in ROWS}:
        newest = max(dt for _, f, dt in ROWS if f == field)
        got = [tuple(r) for r in catalog.catalog_version(spark, table, field).collect()]
        assert sorted(got) == [r for r in sorted(ROWS) if r[1:] == (field, newest)]
    with pytest.raises(SnapshotOutOfRange, match="only 2"):
        catalog.catalog_version(spark, table, "car", 2)


def test_a_delivery_replaces_only_its_version(spark, table):
    older = catalog.catalog_version(spark, table, "car", 1)  # rows of the table itself
    for _ in range(2):
        catalog.replace_version(older.select("uid").distinct(), table, "car", "20250201")
    want = [r for r in ROWS if r[1:] != ("car", "20250201")] + [(1, "car", "20250201"), (2, "car", "20250201")]
    assert _rows(spark, table) == sorted(want)
    catalog.replace_version(older.limit(0), table, "car", "20250201")
    assert _rows(spark, table) == sorted(r for r in ROWS if r[1:] != ("car", "20250201"))
    report = {(r.field, r.dt): (r.rows, r.accounts, r.newest)
              for r in catalog.version_report(spark, {"USER": table}).collect()}
    assert report["car", "20250201"] == (0, 0, True) and report["car", "20250101"] == (3, 2, False)
    assert spark.conf.get(catalog.DYNAMIC_KEY).lower() == "static"


def test_versions_are_listed_without_reading_data(spark, table):
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "listing")
    catalog.catalog_versions(spark, table)
    spark.sparkContext.setJobGroup(None, None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(group)


def test_export_from_the_command_line(spark, table):
    out = tempfile.mkdtemp(prefix="fanlens-export-")
    assert main(["export_dataset", folder("sf0.001"), "--table", table, "--field", "car", "--n", "1",
                 "--path", os.path.join(out, "a")]) == 0
    lines = [r.value for r in spark.read.text(os.path.join(out, "a")).collect()]
    assert sorted(lines) == ["1\tcar\t20250101", "2\tcar\t20250101", "2\tcar\t20250101"]
    assert main(["export_dataset", folder("sf0.001"), "--kind", "USER", "--field", "car",
                 "--path", os.path.join(out, "b")]) == 0
    want = jobs.read_registered_dataset(spark, folder("sf0.001")).count()
    assert spark.read.text(os.path.join(out, "b")).count() == want > 0


def test_counts_and_profiles_from_exported_text(spark):
    base, out = folder("sf0.001"), tempfile.mkdtemp(prefix="fanlens-rows-")
    jobs.enrich_field_fans(spark, base, "car", LONG_LISTS, out)
    path = os.path.join(out, "fan-rows-car")
    profiles = jobs.field_account_profiles(spark, base)
    counts = jobs.count_job(spark, base, 1.0, 0, rows_path=path)
    assert_same_rows([tuple(r) for r in counts.collect()],
                     [tuple(r) for r in profiles.select("uid", "feat", "val", "cnt").collect()])
    shares = jobs.account_profiles(spark, base, rows_path=path)
    assert_same_rows([tuple(r) for r in shares.select("uid", "feat", "val", "share").collect()],
                     [tuple(r) for r in profiles.select("uid", "feat", "val", "share").collect()])
