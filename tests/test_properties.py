"""Properties of counts, shares and models over generated fan rows."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fanlens.operators.compare import cohort_moments, compare_cohorts
from fanlens.operators.counting import long_counts, wide_counts
from fanlens.operators.features import standardize_features
from fanlens.operators.shares import production_shares
from fanlens.plans import jobs
from fanlens.sources.text import FAN_ROW_COLUMNS

from .conftest import table_vocabulary

from .conftest import assert_same_rows, folder

VOCAB = table_vocabulary()
RAW_SCHEMA = ", ".join(f"{n} {t}" for n, t in FAN_ROW_COLUMNS)
CODES = {v.feat: [] for v in VOCAB.values}
for v in VOCAB.values:
    CODES[v.feat].append(v.val)


def maybe(values):
    return st.one_of(st.none(), st.sampled_from(values), st.sampled_from(["x", " 1", ""]))


counts = st.one_of(st.none(), st.integers(-5, 2000))
fan_rows = st.lists(st.tuples(
    st.integers(1, 4), st.integers(1, 30),
    maybe(["0", "1", "2"]), maybe(["0", "2", "7", "1"]), maybe(CODES["prov_id"][:4]),
    maybe(CODES["marriage"][:3]), maybe(CODES["edu"]), maybe(CODES["active_lev"]),
    maybe(CODES["age_group"][:3]), counts, counts, counts, maybe(CODES["conste"][:3]),
    st.one_of(st.none(), st.integers(0, 31)), st.one_of(st.none(), st.integers(0, 31)),
), min_size=1, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=fan_rows)
def test_every_account_has_every_value_and_shares_sum_to_one(spark, rows):
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    wide = wide_counts(standardize_features(df), VOCAB, ["uid"])
    long = long_counts(wide, VOCAB).collect()
    accounts = {r[0] for r in rows}
    assert len(long) == len(VOCAB) * len(accounts)
    shares = production_shares(wide, VOCAB).collect()
    for r in shares:
        for _, _, values in VOCAB.features:
            s = [r[f"s{v.ord}"] for v in values]
            assert all(x is None for x in s) or math.isclose(sum(s), 1.0, rel_tol=1e-12)


@SETTINGS
@given(rows=fan_rows, parts=st.integers(1, 5))
def test_partitioning_does_not_change_the_model(spark, rows, parts):
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    cohort = "CASE WHEN uid % 2 = 0 THEN 'a' ELSE 'b' END"

    def model(frame):
        feats = standardize_features(frame.selectExpr(f"{cohort} AS cohort", "*"),
                                     keys=("cohort", "uid", "fan_uid"))
        shares = production_shares(wide_counts(feats, VOCAB, ["cohort", "uid"]), VOCAB,
                                   keys=("cohort", "uid"))
        moments = cohort_moments(shares, VOCAB, group=("cohort",))
        return compare_cohorts(spark, moments, VOCAB, ["a"], "b").collect()

    assert_same_rows(model(df.repartition(parts)), model(df.coalesce(1)), rel=1e-9)


def test_all_fields_equal_single_field_runs(spark):
    base = folder("sf0.01")
    every = jobs.every_field_model(spark, base, fields=("car", "design"))
    for field in ("car", "design"):
        one = jobs.field_cohort_model(spark, base, field=field)
        mine = every.where(f"field = '{field}'").drop("field")
        assert_same_rows(mine.collect(), one.collect())
